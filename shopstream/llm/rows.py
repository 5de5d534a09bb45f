"""Rows of a document table: reading them, naming them, keeping some of them.

A ``doc_id`` can be null or repeated, so operators that decide about single
rows name a row by its place in the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import staged, table_path


def read(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that is unique to each row and the same
    at every reading: the file and the row number there. Rows that do not come
    straight from Parquet files are written out first."""
    try:
        return docs.withColumn(name, F.struct(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("place")))
    except AnalysisException:
        key = F.struct(F.lit(0).cast("bigint").alias("file"),
                       F.monotonically_increasing_id().alias("place"))
        return staged(docs.withColumn(name, key), "rows")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses
    it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` of ``with_row_key`` less the rows whose key is in ``dropped``
    (one column named ``key``), without the key."""
    return docs.join(dropped, key, "left_anti").drop(key)
