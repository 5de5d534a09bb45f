"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk on clean text isn't
measured on clean examples but as the risk on unlabelled text less the share
that the toxic part of it contributes, given the class prior. When that
difference falls below zero, the model fits the unlabelled sample too closely,
and the step is taken back. The model is linear in the presence of hashed
words, with an L1 penalty that leaves most weights at zero, so that long texts
don't gather noise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import read
from shopstream.llm.samples import features_of, sample

BUCKETS = 1 << 18
TOXIC_SAMPLE = 4000
UNLABELLED_SAMPLE = 8000
STEPS = 200
L1 = 6e-4
# ASCII letters in lower case, bytes of other letters as they are, spaces for all else.
LETTERS = bytes(b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper()
                else 32 for b in range(256))


def word_buckets(text: str) -> np.ndarray:
    """The hash buckets of a text's different words, sorted."""
    words = set(text.encode().translate(LETTERS).split())
    return np.unique(np.fromiter(map(zlib.crc32, words), np.uint32) & np.uint32(BUCKETS - 1))


@dataclass(frozen=True)
class Toxicity:
    """A linear model: the weight of each bucket, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        margin = float(self.weights[word_buckets(text)].sum()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def _sums(weights: np.ndarray, buckets: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of weights of each text; ``ends``: where its buckets end."""
    total = np.concatenate([[0], np.cumsum(weights[buckets])])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])]


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Toxicity:
    """Fit on the buckets of toxic and of unlabelled texts; ``prior``: the
    share of toxic texts among the latter. The bias is then set so that this
    share of them scores over one half. Without examples, every score is the
    prior."""
    if not toxic or not unlabelled:
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        return Toxicity(np.zeros(BUCKETS), float(np.log(prior / (1 - prior))))
    (p, p_ends), (u, u_ends) = ((np.concatenate(x), np.cumsum([len(v) for v in x]))
                                for x in (toxic, unlabelled))
    p_sizes, u_sizes = np.diff(p_ends, prepend=0), np.diff(u_ends, prepend=0)
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    bias, bias_squares = -2.0, 1e-8
    for _ in range(STEPS):
        p_margin, u_margin = _sums(weights, p, p_ends) + bias, _sums(weights, u, u_ends) + bias
        p_prob, u_prob = (1 / (1 + np.exp(-np.clip(m, -50, 50))) for m in (p_margin, u_margin))
        clean_risk = np.logaddexp(0, u_margin).mean() - prior * np.logaddexp(0, p_margin).mean()
        p_slope, u_slope = -prior * p_prob / len(toxic), u_prob / len(unlabelled)
        if clean_risk >= 0:
            p_slope -= prior * (1 - p_prob) / len(toxic)
        else:
            p_slope, u_slope = -p_slope, -u_slope
        slope = (np.bincount(p, np.repeat(p_slope, p_sizes), BUCKETS)
                 + np.bincount(u, np.repeat(u_slope, u_sizes), BUCKETS))
        bias_slope = p_slope.sum() + u_slope.sum()
        squares += slope ** 2
        bias_squares += bias_slope ** 2
        step = 0.5 / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * L1, 0)
        bias -= 0.5 * bias_slope / np.sqrt(bias_squares)
    return Toxicity(weights, -float(np.quantile(_sums(weights, u, u_ends), 1 - prior)))


def train(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Fit on at most TOXIC_SAMPLE documents that ``labels`` (doc_id, toxic)
    marks 1 and UNLABELLED_SAMPLE of all that it names, whatever it says of
    them. The class prior is the share of toxic rows among ``labels``, so the
    unlabelled texts must come from the same documents: toxic text can be more
    or less common in the rest of the corpus."""
    marked = labels.filter("toxic is not null")
    prior = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    chosen = (sample(marked.filter("toxic = 1").select("doc_id"), TOXIC_SAMPLE)
              .withColumn("toxic", F.lit(True))
              .union(sample(marked.select("doc_id"), UNLABELLED_SAMPLE)
                     .withColumn("toxic", F.lit(False))))
    rows = features_of(docs, chosen, lambda text: word_buckets(text).tobytes())
    texts = {side: [np.frombuffer(r.features, np.uint32) for r in rows if r.toxic is side]
             for side in (True, False)}
    return fit(texts[True], texts[False], float(prior))


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id, for measuring."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def score(docs: DataFrame, model: Toxicity) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``predicted`` (1 from one half) of each
    row of ``docs``. Null counts as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py() or "") for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string"))
            .mapInArrow(scored, "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that saw no label of a held-out one."""
    docs, labels = read(spark, tables_dir), read(spark, tables_dir, "labels")
    model = train(docs.filter(~is_held_out()), labels.filter(~is_held_out()))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
