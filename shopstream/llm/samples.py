"""Bounded samples of documents to fit a classifier on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows with a ``doc_id``, the same ones at each run: those
    whose id has the least hash."""
    return (rows.filter("doc_id is not null")
            .orderBy(F.xxhash64("doc_id", F.lit("sample")), *rows.columns).limit(size))


def features_of(docs: DataFrame, chosen: DataFrame, extract: Callable[[str], bytes]) -> list:
    """Rows (columns of ``chosen``, features) on the driver, for the documents
    in ``chosen``, a table of bounded size with a ``doc_id``. Tasks turn texts
    into features; of documents with one id, one is taken."""
    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([extract(t.as_py() or "") for t in batch[1]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch[0], found], names=["doc_id", "features"])

    texts = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                         F.col("text").cast("string").alias("text"))
             .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id"))
    features = (texts.mapInArrow(extracted, "doc_id bigint, features binary")
                .groupBy("doc_id").agg(F.min("features").alias("features")))
    return features.join(F.broadcast(chosen), "doc_id").drop("doc_id").collect()
