"""Laws the jobs must keep, checked on the small tables: row counts,
idempotence, round trips, agreement between related jobs, error bounds of
the approximate reports, and held-out accuracy of category suggestions."""

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.operators import catalog as C
from shopstream.operators import products as P
from shopstream.plans import catalog_jobs, inputs, search_jobs
from shopstream.schemas import CATALOG_FIELDS
from shopstream.sources.tables import read_table
from tests.compare import canonical


def rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_normalize_keeps_rows_and_leaves_no_nulls(spark, sf01):
    out = catalog_jobs.normalize_products(spark, sf01)
    assert out.count() == read_table(spark, sf01, "product_feed").count()
    nulls = out.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in out.columns]
                       + [F.sum(F.exists("images", lambda i: i["alt"].isNull()).cast("int"))
                          .alias("alt")]).first()
    assert all(v == 0 for v in nulls)


def test_valid_plus_rejected_is_all(spark, sf01):
    checked = catalog_jobs.check_products(spark, sf01)
    distinct = read_table(spark, sf01, "product_feed").select("seq").distinct().count()
    assert checked.count() == distinct
    assert checked.filter("valid").count() + checked.filter("not valid").count() == distinct


def test_upsert_is_idempotent_and_keeps_keys(spark, sf01):
    stored = inputs.catalog(spark, sf01)
    changes = P.catalog_rows(P.valid_products(inputs.feed_records(spark, sf01)))
    once = C.upsert_catalog(stored, changes)
    twice = C.upsert_catalog(once, changes)
    assert rows(once) == rows(twice)
    keys = stored.select(*C.KEY).union(changes.select(*C.KEY)).distinct().count()
    assert once.count() == keys


def test_refresh_job_is_repeatable_and_matches_compaction(spark, sf001):
    first = catalog_jobs.catalog_refresh_job(spark, sf001)
    again = catalog_jobs.catalog_refresh_job(spark, sf001)
    compacted = catalog_jobs.catalog_compaction(spark, sf001, batches=3)
    assert rows(first) == rows(again) == rows(compacted.select(*first.columns))


def test_db_round_trip(spark, sf01):
    imported = catalog_jobs.catalog_db_import(spark, sf01)
    assert rows(imported) == rows(inputs.catalog(spark, sf01).select(*CATALOG_FIELDS))


def test_find_product_agrees_with_bulk_search(spark, sf01):
    results = search_jobs.search_products(spark, sf01).filter("status = 'found'")
    sample = results.select("term", "product_id", "store_id").distinct().limit(5).collect()
    for r in sample:
        hit = search_jobs.find_product(spark, sf01, r.term).collect()
        assert [(h.product_id, h.store_id) for h in hit] == [(r.product_id, r.store_id)]
        upper = search_jobs.find_product(spark, sf01, r.term.upper()).collect()
        assert [(h.product_id, h.store_id) for h in upper] == [(r.product_id, r.store_id)]


def test_identity_groups_match_union_find(spark, sf01):
    got = {(r.product_id, r.store_id): (r.group_product_id, r.group_store_id, r.group_size)
           for r in catalog_jobs.product_identity_groups(spark, sf01).collect()}
    nodes = [(r.product_id, r.store_id, r.sku)
             for r in read_table(spark, sf01, "catalog_snapshot").collect()]
    parent = {(p, s): (p, s) for p, s, _ in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for p, s, sku in nodes:
        for token in [("p", p)] + ([("s", sku)] if sku != "" else []):
            if token in first:
                a, b = find(first[token]), find((p, s))
                parent[max(a, b)] = min(a, b)
            else:
                first[token] = (p, s)
    members = collections.defaultdict(list)
    for p, s, _ in nodes:
        members[find((p, s))].append((p, s))
    want = {}
    for group in members.values():
        least = min(group)
        for node in group:
            want[node] = (least[0], least[1], len(group))
    assert got == want


def test_approx_shoppers_within_five_percent(spark, sf01):
    exact = {r.day: r.shoppers for r in search_jobs.shopper_activity_daily(spark, sf01).collect()}
    approx = {r.day: r.shoppers
              for r in search_jobs.approx_distinct_shoppers_daily(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_price_quantiles_are_near_their_ranks(spark, sf01):
    snapshot = read_table(spark, sf01, "catalog_snapshot")
    prices = collections.defaultdict(list)
    for r in snapshot.select("category", "price_currency", "price_amount").collect():
        prices[(r.category, r.price_currency)].append(r.price_amount)
    got = catalog_jobs.approx_price_quantiles(spark, sf01).collect()
    assert len(got) == len(prices)
    for r in got:
        values = sorted(prices[(r.category, r.price_currency)])
        n = len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_category_suggestions_beat_the_majority_class(spark, sf01):
    # Trained on the stored catalog only; the feed's own categories are held out.
    scored = catalog_jobs.category_from_text(spark, sf01)
    total = scored.count()
    right = scored.filter(F.col("category") == F.col("suggested_category")).count()
    majority = scored.groupBy("category").count().agg(F.max("count")).first()[0]
    assert total == read_table(spark, sf01, "product_feed").select("seq").distinct().count()
    assert right > 1.5 * majority


def test_event_log_append_is_idempotent(spark, sf001):
    root = tempfile.mkdtemp(prefix="shopstream-test-")
    once = search_jobs.append_event_log(spark, sf001, log_root=root, batch_id="7")
    n = once.count()
    twice = search_jobs.append_event_log(spark, sf001, log_root=root, batch_id="7")
    assert twice.count() == n
    assert twice.filter(F.col("log_user") != F.lower("username")).count() == 0


def test_store_quality_adds_up(spark, sf01):
    bad = catalog_jobs.store_feed_quality(spark, sf01).filter(
        "blocked + invalid + accepted != submissions")
    assert bad.count() == 0


def test_bucketed_block_scan_equals_single_window(spark, sf01):
    from shopstream.operators import moderation as M
    changes = M.rule_changes(read_table(spark, sf01, "rule_changes"))
    whole = M.block_intervals(changes)
    bucketed = M.block_intervals(changes, rows_per_scan=3)
    assert rows(bucketed) == rows(whole)
    feed = inputs.feed_records(spark, sf01)
    assert rows(M.block_products_asof(feed, changes).select("seq")) == rows(
        catalog_jobs.block_products_asof(spark, sf01).select("seq"))


def test_bucketed_price_history_equals_single_window(spark, sf01):
    stored = inputs.catalog(spark, sf01).select("product_id", "store_id", "seq", "price_amount",
                                                "price_currency")
    incoming = inputs.accepted_rows(spark, sf01).select("product_id", "store_id", "seq",
                                                        "price_amount", "price_currency")
    versions = stored.unionByName(incoming)
    assert rows(C.price_history(versions, rows_per_scan=2)) == rows(C.price_history(versions))
