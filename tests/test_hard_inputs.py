"""Inputs that once were lost, doubled or refused. All rows are made up."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shopstream.functions import text
from shopstream.operators import metrics
from shopstream.operators.components import connected_components
from shopstream.operators.ranking import global_rank
from shopstream.sources import versioned
from shopstream.sources.tables import read_table


def test_escaped_line_break_in_a_term(spark):
    terms = spark.createDataFrame([("\\\n",), ("a\\\nb",)], "term string")
    row = terms.select(text.like_pattern(F.col("term")).alias("p")).select(
        "p", text.literal_head(F.col("p")).alias("head"),
        F.lit("a\nbc").like("a%").alias("x")).collect()
    assert [(r.p, r.head) for r in row] == [("\n%", "\n"), ("a\nb%", "a\nb")]


def test_relabel_rule_with_alternatives_and_dollar_in_capture(spark):
    at = dt.datetime(2024, 1, 1)
    readings = spark.createDataFrame(
        [(at, "h", "kafka.log:type=Log", "Value", 1.0), (at, "h", "java.lang:type=$1", "Value", 2.0)],
        "scraped_at timestamp, host string, object_name string, attribute string, value double")
    rules = [{"rule_no": 1, "pattern": r"kafka.log<.*|java.lang<type=(?<kind>.*)><>(.*)",
              "name": "m_$2", "labels": '{"kind": "$1"}'}]
    found = {r.value: (r.metric, r.labels["kind"])
             for r in metrics.relabel_readings(readings, rules).collect()}
    assert found == {1.0: ("m_", ""), 2.0: ("m_value", "$1")}


def test_ranks_count_every_row_once(spark):
    ranked = global_rank(spark.range(100_000).select((F.col("id") % 1000).alias("v"), "id"),
                         [F.col("v"), F.col("id")])
    row = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(row) == (1, 100_000, 100_000)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b")
    assert dict(map(tuple, found.collect())) == (
        {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 400)})


def test_versions_and_unreadable_commits(spark, tmp_path):
    root = str(tmp_path / "table")
    first = versioned.publish_next(spark, spark.range(3), root)
    versioned.publish_next(spark, spark.range(5), root)
    assert first.count() == 3 and versioned.latest_version(spark, root) == 2
    (tmp_path / "broken" / "_commits").mkdir(parents=True)
    (tmp_path / "broken" / "_commits" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|read") as error:
        versioned.latest_version(spark, str(tmp_path / "broken"))
    assert not isinstance(error.value, AnalysisException)
