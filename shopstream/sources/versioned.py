"""Tables written as immutable versions.

A version is a folder ``<root>/version=<n>`` written whole by one Spark job;
only after the write succeeds is ``n`` appended to ``<root>/_commits``. Readers
take the newest committed version, so they never see a half-written table,
and a writer never overwrites a version someone may be reading except when
it rewrites the same version with the same content (a replay).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

COMMITS = StructType([StructField("version", LongType(), False),
                      StructField("path", StringType(), False),
                      StructField("committed_at", TimestampType(), False)])


def write_once(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to its own folder (replacing an earlier attempt there)."""
    df.write.mode("overwrite").format(fmt).save(path)


def version_path(root: str, version: int) -> str:
    return f"{root}/version={int(version)}"


def commit(spark: SparkSession, root: str, version: int) -> None:
    row = [(int(version), version_path(root, version), dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, COMMITS).coalesce(1).write.mode("append").parquet(
        f"{root}/_commits")


def publish_partitions(spark: SparkSession, df: DataFrame, root: str, version) -> None:
    """Write several versions in one job (``version`` gives each row's
    version number), replacing only those versions, then commit them all."""
    # The write itself tells which versions it wrote, so the rows are worked out once.
    written = Observation()
    staged = df.withColumn("version", version.cast("long")).observe(
        written, F.collect_set("version").alias("versions"))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(root))
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(v, version_path(root, v), now) for v in sorted(written.get["versions"])]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
                  ) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there
    yet. Any other failure to read is raised."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed(spark: SparkSession, root: str) -> DataFrame:
    """Committed versions (empty when none)."""
    return read_or_empty(spark, f"{root}/_commits", COMMITS).select("version").distinct()


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Newest committed version (optionally below ``below``); one scalar."""
    versions = committed(spark, root)
    if below is not None:
        versions = versions.filter(F.col("version") < below)
    row = versions.agg(F.max("version")).first()
    return None if row is None else row[0]


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, version))


def publish(spark: SparkSession, df: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``df`` as ``version`` of the table at ``root``, commit it, and
    return the written table."""
    write_once(df, version_path(root, version))
    commit(spark, root, version)
    return read_version(spark, root, version)


def publish_next(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Like ``publish``, as the version after the newest committed one, so that
    running a job again never touches a table that may be being read."""
    return publish(spark, df, root, (latest_version(spark, root) or 0) + 1)
