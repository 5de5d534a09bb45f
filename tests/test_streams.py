"""Streaming jobs end where the batch jobs do, also across a restart."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from shopstream.plans import catalog_jobs, search_jobs
from shopstream.streaming import jobs as streaming
from tests.compare import canonical


def rows(df, cols=None):
    return canonical([tuple(r) for r in (df.select(*cols) if cols else df).collect()])


def test_gate_equals_asof_moderation(spark, sf001):
    stream = streaming.stream_block_products(spark, sf001)
    batch = catalog_jobs.block_products_asof(spark, sf001)
    assert rows(stream, batch.columns) == rows(batch)


def test_stream_catalog_equals_refresh_job(spark, sf001):
    assert rows(streaming.stream_catalog(spark, sf001)) == rows(
        catalog_jobs.catalog_refresh_job(spark, sf001))


def test_stream_event_log_equals_batch_landing(spark, sf001):
    assert rows(streaming.stream_event_log(spark, sf001)) == rows(
        search_jobs.append_event_log(spark, sf001))


def _split_tables(src: str, names: list[str], parts: int) -> tuple[str, list[list[str]]]:
    """Copy tables into a new folder, each cut into ``parts`` files that can
    be released one by one as ``<name>-<i>.parquet``."""
    folder = tempfile.mkdtemp(prefix="shopstream-stream-")
    staged = [[] for _ in range(parts)]
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by("seq")
        size = -(-table.num_rows // parts)
        for i in range(parts):
            path = os.path.join(folder, f".staged-{name}-{i}.parquet")
            pq.write_table(table.slice(i * size, size), path)
            staged[i].append((path, os.path.join(folder, f"{name}-{i}.parquet")))
    return folder, staged


def test_restart_resumes_from_checkpoint(spark, sf001):
    folder, staged = _split_tables(sf001, ["rule_changes", "product_feed"], 3)
    shutil.copy(os.path.join(sf001, "catalog_snapshot.parquet"), folder)
    root = tempfile.mkdtemp(prefix="shopstream-out-")
    for part in staged:
        for src, dst in part:
            shutil.copy(src, dst)
        rules = streaming.stream_latest_rules(spark, folder, root=root)
        gate = streaming.stream_block_products(spark, folder, root=root + "/gate")
    # The whole input was seen once, in three runs sharing one checkpoint.
    assert rows(rules) == rows(catalog_jobs.latest_rules(spark, sf001))
    assert rows(gate, ["seq"]) == rows(catalog_jobs.block_products_asof(spark, sf001), ["seq"])


def test_stream_latest_rules_equals_batch(spark, sf001):
    assert rows(streaming.stream_latest_rules(spark, sf001)) == rows(
        catalog_jobs.latest_rules(spark, sf001))
