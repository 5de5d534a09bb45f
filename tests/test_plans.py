"""Plan shape and partitioning: no pair-producing joins for search or
moderation, no window over a whole table, no Python in the batch jobs, and
results that do not depend on the number of partitions."""

import contextlib
import io
import re

import pytest

from shopstream.operators import categories
from shopstream.operators.search import matching_names
from shopstream.plans import catalog_jobs, metric_jobs, search_jobs
from shopstream.plans.inputs import accepted_rows
from tests.compare import canonical


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [search_jobs.search_products, catalog_jobs.block_products_asof,
                                 catalog_jobs.latest_products, metric_jobs.log_size_by_topic,
                                 search_jobs.top_search_terms_daily])
def test_no_pair_joins_and_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for forbidden in ["CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython",
                      "BatchEvalPython", "FlatMapGroupsInPandas"]:
        assert forbidden not in plan, forbidden


def window_arguments(plan: str) -> list[str]:
    lines = plan.splitlines()
    return [lines[i + 2] for i, line in enumerate(lines)
            if re.match(r"^\(\d+\) Window$", line) and i + 2 < len(lines)]


@pytest.mark.parametrize("job", [catalog_jobs.block_intervals, catalog_jobs.price_history,
                                 search_jobs.top_search_terms_daily, search_jobs.approx_top_terms,
                                 metric_jobs.down_alerts, metric_jobs.current_values])
def test_windows_are_partitioned(spark, sf001, job):
    # A partitioned window lists expressions, partition keys and ordering;
    # a window over the whole input has no partition keys.
    for arguments in window_arguments(plan_of(job(spark, sf001))):
        assert arguments.count("], [") == 2, arguments


@pytest.mark.parametrize("job", [catalog_jobs.latest_products, search_jobs.search_products,
                                 catalog_jobs.block_products_asof])
def test_results_ignore_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = canonical([tuple(r) for r in job(spark, sf001).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = canonical([tuple(r) for r in job(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_only_names_of_products_travel_to_the_rules(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many rules
        plan = plan_of(accepted_rows(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)", plan)
    assert {"name", "seq"} <= {key for _, key in moved}
    assert not [columns for columns, key in moved if key == "name" and "description" in columns]


def test_names_are_not_broadcast_to_patterns(spark):
    patterns = spark.createDataFrame([("ket%",), ("_ed%",), ("x%",)], "pattern string")
    names = spark.createDataFrame([("kettle",), ("bed",)], "lname string")
    found = matching_names(patterns, names)
    assert {tuple(r) for r in found.collect()} == {("ket%", "kettle"), ("_ed%", "bed")}
    assert "BroadcastHashJoin" not in plan_of(found)


@pytest.mark.parametrize("at_once", [1, 250_000])
def test_words_of_products_are_not_shuffled(spark, monkeypatch, at_once):
    """Also with a model in many parts."""
    monkeypatch.setattr(categories, "WEIGHTS_AT_ONCE", at_once)
    rows = [(i, ["red kettle", "blue kettle", "oak table"][i % 3], "", "", [],
             ["kitchen", "kitchen", "furniture"][i % 3]) for i in range(90)]
    products = spark.createDataFrame(rows, "id int, name string, brand string, description string, "
                                           "tags array<string>, category string")
    weights, priors = categories.train(products)
    suggested = categories.suggest(products, weights, priors, "id")
    assert {r.id: r.suggested_category for r in suggested.collect()} == {r[0]: r[5] for r in rows}
    assert not re.search(r"hashpartitioning\(word", plan_of(suggested))
