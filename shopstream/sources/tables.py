"""Read the input tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import TABLES
from shopstream.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    Filters and projections applied later reach the Parquet scan
    (pushed filters, pruned read schema).
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream (explicit schema): the file
    ``<name>.parquet`` in ``tables_dir`` and every file that arrives there as
    ``<name>-<anything>.parquet``, each new file joining the next micro-batch."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables_dir)
