"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: one weighted sum of hashed text features, shared by
all grades, and rising thresholds between the grades. The chance of a grade
above threshold k is the logistic function of the sum less that threshold. It
gives an expected grade for ranking, and the tail probability of at least a
given grade for selection. The features are how often each short pattern of
character classes occurs, and how often a word repeats the one before it; they
tell prose from tables, shouting, symbol noise and loops in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import free_name, read
from shopstream.llm.samples import features_of, sample

BUCKETS = 1024
RATED_SAMPLE = 8000
STEPS = 400
LEAST_GRADE = 1
# Character classes: letters as "a" or "A", digits as "0", white space as " ".
CLASSES = bytes(32 if chr(b).isspace() and b < 128 else 48 if 48 <= b <= 57 else
                65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b
                for b in range(256))


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed pattern of three character
    classes; the last number is for repeated words."""
    data = text.encode()
    found = np.zeros(BUCKETS + 1, np.float32)
    codes = np.frombuffer(data.translate(CLASSES), np.uint8).astype(np.uint32)
    if len(codes) >= 3:
        patterns = (codes[:-2] << 14 ^ codes[1:-1] << 7 ^ codes[2:]) * np.uint32(2654435761)
        found[:-1] = np.bincount(patterns >> np.uint32(22), minlength=BUCKETS) / len(patterns)
    words = data.split()
    if len(words) > 1:
        found[-1] = sum(map(eq, words, words[1:])) / (len(words) - 1)
    return np.sqrt(found)


@dataclass(frozen=True)
class Grading:
    """Shared weights and the rising thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """For each row, the chance of at least grade 1, of at least 2, ..."""
        margins = (features @ self.weights)[:, None] - self.thresholds
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def fit(features: np.ndarray, grades: np.ndarray) -> Grading:
    """Maximum likelihood with a small L2 penalty, by Adam. Thresholds stay in
    order as each is the one before plus an exponential. Without ratings of
    two different grades, every text is as likely to pass as not."""
    top = int(grades.max(initial=0))
    weights = np.zeros(features.shape[1])
    if len(set(grades.tolist())) < 2:
        return Grading(weights, np.zeros(max(top, 1)))
    shape = np.concatenate([weights, [0.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(shape), np.zeros_like(shape)
    rows = np.arange(len(grades))

    def thresholds(shape: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([shape[len(weights):][:1], np.exp(shape[len(weights) + 1:])]))

    for step in range(1, STEPS + 1):
        tails = Grading(shape[:len(weights)], thresholds(shape)).tails(features)
        bounded = np.hstack([np.ones((len(rows), 1)), tails, np.zeros((len(rows), 1))])
        chance = np.maximum(bounded[rows, grades] - bounded[rows, grades + 1], 1e-12)
        steep = bounded * (1 - bounded)
        lower, upper = steep[rows, grades] / chance, steep[rows, grades + 1] / chance
        by_threshold = np.zeros((len(rows), top + 2))
        by_threshold[rows, grades] += lower
        by_threshold[rows, grades + 1] -= upper
        each = by_threshold[:, 1:-1].mean(0)
        slope = np.concatenate([
            -features.T @ (lower - upper) / len(rows) + 1e-5 * shape[:len(weights)], [each.sum()],
            np.exp(shape[len(weights) + 1:]) * np.cumsum(each[::-1])[::-1][1:]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        shape -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return Grading(shape[:len(weights)], thresholds(shape))


def train(docs: DataFrame, ratings: DataFrame) -> Grading:
    """Fit on at most RATED_SAMPLE documents of ``ratings`` (doc_id, grade:
    0, 1, ...; null grades are left out)."""
    chosen = sample(ratings.filter("grade is not null").select("doc_id", "grade"), RATED_SAMPLE)
    rows = features_of(docs, chosen, lambda text: text_features(text).tobytes())
    features = np.array([np.frombuffer(r.features, np.float32) for r in rows], np.float32)
    return fit(features.reshape(-1, BUCKETS + 1), np.array([r.grade for r in rows], np.int64))


def grade(docs: DataFrame, model: Grading, name: str, least: int = LEAST_GRADE) -> DataFrame:
    """``docs`` with a column ``name`` holding ``expected_grade`` and
    ``pass_probability``, the chance of at least grade ``least``. Null counts
    as empty text."""
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tails = np.array([model.tails(text_features(t.as_py() or "")[None])[0] for t in batch]
                             ).reshape(-1, len(model.thresholds))
            yield pa.StructArray.from_arrays(
                [pa.array(tails.sum(1)), pa.array(tails[:, min(least, tails.shape[1]) - 1])],
                names=["expected_grade", "pass_probability"])

    graded.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    found = F.arrow_udf(graded, "expected_grade double, pass_probability double")
    return docs.withColumn(name, found(F.col("text").cast("string")))


def passing(docs: DataFrame, model: Grading) -> DataFrame:
    """The rows of ``docs`` that have at least grade LEAST_GRADE with a chance
    of one half or more, with their columns."""
    name = free_name(docs, "_graded")
    return grade(docs, model, name).filter(F.col(name).pass_probability >= 0.5).drop(name)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings of training text from ``labels`` (doc_id, quality, toxic):
    0 for junk, 1 for sound but toxic text, 2 for sound and clean text."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2)).alias("grade"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's expected grade, its chance of being sound text, and
    whether it is kept for that (from one half)."""
    docs = read(spark, tables_dir)
    model = train(docs, graded_labels(read(spark, tables_dir, "labels")))
    return grade(docs.select("doc_id", "text"), model, "graded").select(
        "doc_id", "graded.*", (F.col("graded.pass_probability") >= 0.5).alias("kept"))
