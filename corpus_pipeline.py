"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, from Parquet. All but the last
return whole documents with the columns they came with; a row is either kept
as it is or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import decontamination, exact_dedup, packing, quality, rows, simhash
from shopstream.session import staged


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are rated as sound text, by a model of rated ones."""
    ratings = quality.graded_labels(rows.read(spark, sf_dir, "labels"))
    model = quality.train(rows.read(spark, sf_dir), ratings)
    return quality.passing(docs, model)


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.distinct_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, rows.read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", good_text),
    ("exact dedup", distinct_text),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = rows.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
