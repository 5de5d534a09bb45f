"""Monitoring jobs: broker readings intake, dashboard panels and alerts.

Defaults name one cluster (``env``) and one topic; every panel takes them as
parameters, as dashboard variables do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import metrics as X
from shopstream.session import new_run_dir
from shopstream.sources import versioned
from shopstream.sources.tables import read_table

DEFAULT_ENV = "fleet-00-a"
DEFAULT_TOPIC = "t00.an"
DEFAULT_STEP = 60


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "jmx_readings")


def filter_readings(spark: SparkSession, tables_dir: str, allow=None, deny=None) -> DataFrame:
    """Readings kept by the intake's allow and deny lists."""
    return X.filter_readings(_readings(spark, tables_dir), allow, deny)


def relabel_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading turned into a named, labelled sample by the relabel rules."""
    rules = X.collect_rules(read_table(spark, tables_dir, "relabel_rules"))
    return X.relabel_readings(_readings(spark, tables_dir), rules)


def metrics_ingest_job(spark: SparkSession, tables_dir: str, output_root: str | None = None
                       ) -> DataFrame:
    """Filter readings, relabel them and add them to the samples table, which is
    partitioned by day. Each sample is stored with the time and a hash of its
    reading, and readings that the table has already are passed over: so parts
    of a day can come one after the other, and running again adds nothing.
    Counts of dropped and unmatched readings are written beside the table."""
    root = output_root or new_run_dir(spark, "metrics_ingest")
    readings = _readings(spark, tables_dir)
    rules = X.collect_rules(read_table(spark, tables_dir, "relabel_rules"))
    X.intake_counts(readings, rules).write.mode("overwrite").json(f"{root}/intake_counts")
    samples = X.relabel_readings(X.filter_readings(readings), rules, keep_reading=True).withColumn(
        "day", F.to_date("ts"))
    stored = versioned.read_or_empty(spark, f"{root}/samples", samples.schema)
    (samples.join(stored.select("day", "ts", "reading"), ["day", "ts", "reading"], "left_anti")
     .select(samples.columns).write.mode("append").partitionBy("day").parquet(f"{root}/samples"))
    return versioned.read_or_empty(spark, f"{root}/samples", samples.schema).select(
        "ts", "metric", "labels", "value")


def select_series(spark: SparkSession, tables_dir: str, metric: str = "kafka_log_size",
                  matchers=None, start=None, end=None) -> DataFrame:
    """Graph panel: samples of one metric by label equality and time range."""
    m = {"env": DEFAULT_ENV} if matchers is None else matchers
    return X.select_series(_samples(spark, tables_dir), metric, m, start, end)


def current_values(spark: SparkSession, tables_dir: str, metric: str = "kafka_log_size",
                   matchers=None, at=None) -> DataFrame:
    """Single-value panel: latest value per series, ranked descending."""
    m = {"env": DEFAULT_ENV} if matchers is None else matchers
    return X.current_values(_samples(spark, tables_dir), metric, m, at)


def log_size_by_topic(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                      start=None, end=None, step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Total log size per topic at each step for one cluster."""
    return X.sum_by_step(_samples(spark, tables_dir), "kafka_log_size", {"env": env}, ["topic"],
                         "size", start, end, step_seconds)


def log_size_by_broker(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                       start=None, end=None, step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Total log size per broker instance at each step for one cluster."""
    return X.sum_by_step(_samples(spark, tables_dir), "kafka_log_size", {"env": env},
                         ["instance"], "size", start, end, step_seconds)


def topic_log_size(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                   topic: str = DEFAULT_TOPIC, start=None, end=None,
                   step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Total log size of one topic at each step."""
    return X.sum_by_step(_samples(spark, tables_dir), "kafka_log_size",
                         {"env": env, "topic": topic}, [], "size", start, end, step_seconds)


def consumer_lag_by_client(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                           topic: str = DEFAULT_TOPIC, start=None, end=None,
                           step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Records lag per topic, client and instance at each step."""
    return X.sum_by_step(_samples(spark, tables_dir),
                         "kafka_consumer_fetch_manager_metrics_records_lag",
                         {"env": env, "topic": topic}, ["topic", "client_id", "instance"], "lag",
                         start, end, step_seconds)


def under_min_isr_partitions(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                             topic: str = DEFAULT_TOPIC, start=None, end=None,
                             step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Partitions below the minimum in-sync replicas, for one topic per step."""
    return X.sum_by_step(_samples(spark, tables_dir), "kafka_cluster_partition_underminisr",
                         {"env": env, "topic": topic}, [], "partitions", start, end, step_seconds)


def under_replicated_partitions(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                                topic: str = DEFAULT_TOPIC, start=None, end=None,
                                step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Under-replicated partitions, for one topic per step."""
    return X.sum_by_step(_samples(spark, tables_dir), "kafka_cluster_partition_underreplicated",
                         {"env": env, "topic": topic}, [], "partitions", start, end, step_seconds)


def logical_topic_size(spark: SparkSession, tables_dir: str, env: str = DEFAULT_ENV,
                       start=None, end=None, step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """Topic size without replication at each step."""
    return X.logical_topic_size(_samples(spark, tables_dir), env, start, end, step_seconds)


def segment_count_histogram(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC,
                            start=None, end=None, step_seconds: int = DEFAULT_STEP) -> DataFrame:
    """How many partition series have each log segment count, per step."""
    return X.count_values(_samples(spark, tables_dir), "kafka_log_numlogsegments",
                          {"topic": topic}, start, end, step_seconds)


def label_values(spark: SparkSession, tables_dir: str, metric: str = "kafka_log_size",
                 label: str = "topic", matchers=None) -> DataFrame:
    """Dashboard variable: distinct values of a label among a metric's series."""
    return X.label_values(_samples(spark, tables_dir), metric, label, matchers)


def down_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert episodes of instances whose scrapes failed twice in a row."""
    return X.down_alerts(_samples(spark, tables_dir))


def scrape_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of successful scrapes per instance and hour."""
    return X.scrape_availability(_samples(spark, tables_dir))


def series_rollup(spark: SparkSession, tables_dir: str, width_seconds: int = 300) -> DataFrame:
    """Every series downsampled to fixed windows."""
    return X.series_rollup(_samples(spark, tables_dir), width_seconds)
