"""Metric operators on a few samples whose answers follow by hand."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from shopstream.operators import metrics as X
from shopstream.plans import metric_jobs
from shopstream.schemas import JMX_READINGS, METRIC_SAMPLES

START = dt.datetime(2026, 1, 1)
ENV = {"env": "a"}


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def sample(seconds, metric, value, **labels):
    return at(seconds), metric, json.dumps({"env": "a", **labels}), float(value)


@pytest.fixture(scope="module")
def samples(spark):
    size, replicas = "kafka_log_size", "kafka_cluster_partition_replicascount"
    rows = [
        # Two brokers hold partition 0 of x; the second reading within a step counts.
        sample(0, size, 5, topic="x", partition="0", instance="i"),
        sample(20, size, 10, topic="x", partition="0", instance="i"),
        sample(20, size, 30, topic="x", partition="0", instance="j"),
        sample(30, size, math.nan, topic="x", partition="0", instance="j"),
        sample(20, size, 7, topic="x", partition="1", instance="i"),
        sample(20, size, 100, topic="y", partition="0", instance="i"),
        sample(70, size, 12.5, topic="x", partition="0", instance="i"),
        sample(20, replicas, 2, topic="x", partition="0", instance="i"),
        sample(20, replicas, 0, topic="x", partition="1", instance="i"),
        sample(20, replicas, 1, topic="z", partition="0", instance="i"),
        *(sample(15 * i, "up", value, instance="i") for i, value in enumerate([1, 0, 0, 0, 1, 0, 1, 0, 0])),
        *(sample(15 * i, "up", value, instance="j") for i, value in enumerate([0, 1, 1, 0])),
    ]
    return spark.createDataFrame([*rows, rows[1]], METRIC_SAMPLES)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_series_selection_and_current_values(samples):
    picked = X.select_series(samples, "kafka_log_size", {"topic": "x", "partition": "0"}, at(20), at(70))
    assert sorted((r.ts, r.series[-40:].count('"j"')) for r in picked.collect()) == [
        (at(20), 0), (at(20), 1), (at(30), 1), (at(70), 0)]
    now = X.current_values(samples, "kafka_log_size", {"topic": "x"})
    assert [(r["rank"], r.ts, r.value) for r in now.orderBy("rank").collect()] == [
        (1, at(20), 30), (2, at(70), 12.5), (3, at(20), 7)]
    assert dict(now.dtypes)["rank"] == "int"
    assert rows_of(X.label_values(samples, "kafka_log_size", "topic")) == [("x",), ("y",)]


def test_sums_per_step(samples):
    by_topic = X.sum_by_step(samples, "kafka_log_size", ENV, ["topic"], "size")
    assert rows_of(by_topic) == [(at(0), "x", 47), (at(0), "y", 100), (at(60), "x", 12.5)]
    by_broker = X.sum_by_step(samples, "kafka_log_size", ENV, ["instance"], "size", at(0), at(60))
    assert rows_of(by_broker) == [(at(0), "i", 117), (at(0), "j", 30)]
    # Only partition 0 of x has both a size and replicas.
    assert rows_of(X.logical_topic_size(samples, "a")) == [(at(0), "x", 20)]


def test_alerts_and_availability(samples):
    alerts = X.down_alerts(samples).select("instance", "started_at", "fired_at", "resolved_at")
    assert sorted(map(tuple, alerts.collect()), key=lambda r: r[1]) == [
        ("i", at(15), at(30), at(60)), ("i", at(105), at(120), None)]
    assert rows_of(X.scrape_availability(samples).select("instance", "scrapes", "up_scrapes")) == [
        ("i", 9, 3), ("j", 4, 2)]


def test_rollup(samples):
    rolled = X.series_rollup(samples.filter("value = 5 or value = 10 or value = 12.5"), 60)
    assert rows_of(rolled.drop("series")) == [(at(0), 2, 5, 10, 7.5, 10), (at(60), 1, 12.5, 12.5, 12.5, 12.5)]


@pytest.mark.parametrize("value, text", [
    (3.0, "3"), (-2.5, "-2.5"), (12345678.5, "12345678.5"), (0.0005, "0.0005"), (0.0, "0"),
    (0.1 + 0.2, "0.30000000000000004"), (1e15, "1000000000000000"), (1.5e-7, "0.00000015")])
def test_values_are_counted_by_their_decimal_text(spark, value, text):
    row = spark.range(1).select(X.value_text(F.lit(value)).alias("t")).first()
    assert row.t == text


def test_rules_may_use_any_java_pattern(spark):
    readings = spark.createDataFrame(
        [(at(0), "h", "kafka.log:type=Log,topic=Ab", "Value", 1.0)], JMX_READINGS)
    rules = [{"rule_no": 1, "name": "size_$1", "labels": '{"topic":"$2"}',
              "pattern": r"kafka\.(?<part>\p{Alpha}++)<type=Log, topic=([\p{L}&&[^x]]+)><>Value"}]
    row = X.relabel_readings(readings, rules).first()
    assert (row.metric, row.labels["topic"]) == ("size_log", "Ab")


def test_readings_that_come_in_parts_all_stay(spark, sf001, tmp_path):
    readings = spark.read.parquet(f"{sf001}/jmx_readings.parquet")
    middle = readings.selectExpr("percentile_approx(unix_micros(scraped_at), 0.5) as m").first().m
    early = F.unix_micros("scraped_at") < middle
    parts = {"early": readings.filter(early), "late": readings.filter(~early),
             "all": readings, "none": readings.limit(0)}
    for name, part in parts.items():
        part.write.parquet(f"{tmp_path}/{name}/jmx_readings.parquet")
        spark.read.parquet(f"{sf001}/relabel_rules.parquet").write.parquet(
            f"{tmp_path}/{name}/relabel_rules.parquet")

    def taken_in(name):
        return metric_jobs.metrics_ingest_job(spark, f"{tmp_path}/{name}", f"{tmp_path}/out").count()

    expected = metric_jobs.metrics_ingest_job(spark, f"{tmp_path}/all").count()
    assert taken_in("none") == 0
    assert 0 < taken_in("early") < expected
    assert [taken_in(name) for name in ("late", "late", "all", "none")] == [expected] * 4
