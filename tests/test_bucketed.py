"""Tables in hash buckets: merges against a plain dictionary, what they write,
and old versions. The rows are made up for these tests."""

import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import catalog_jobs
from shopstream.sources import versioned

SCHEMA = "id bigint, part string, value string, seq bigint"
KEY = ["id", "part"]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="shopstream-buckets-") + "/table"


def test_a_refreshed_catalog_is_kept_and_merged_into(spark, sf001, root):
    once = catalog_jobs.catalog_refresh_job(spark, sf001, root)
    files = set(once.inputFiles())
    rows = sorted(once.collect(), key=str)
    again = catalog_jobs.catalog_refresh_job(spark, sf001, root)
    assert set(again.inputFiles()) == files and sorted(again.collect(), key=str) == rows


def test_batches_are_worked_out_once_and_committed_as_written(spark, root):
    """Batches written before stay as they are, committed or not."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    frame(spark, [(1, "a", "cut off", 1)]).write.partitionBy("seq").parquet(f"{root}/version=9")
    for rows in ([(i, "a", "v", i) for i in range(40)], [(1, "a", "w", 2), (2, "a", "w", None)], []):
        seen.value = 0
        versioned.publish_partitions(spark, frame(spark, rows).mapInArrow(counted, SCHEMA), root,
                                     F.col("seq") % 4)
        assert seen.value == len(rows)
    assert sorted(r.version for r in versioned.committed(spark, root).collect()
                  if r.version is not None) == [0, 1, 2, 3]
    kept = [versioned.read_version(spark, root, version).count() for version in range(4)]
    assert kept == [10, 10, 1, 10]
