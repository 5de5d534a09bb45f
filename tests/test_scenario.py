"""A hand-worked day of the shop, built row by row: moderation, the catalog,
search and offers, with the outcome of every row known in advance."""

import pytest

from shopstream.operators import catalog as C
from shopstream.operators import moderation as M
from shopstream.operators import products as P
from shopstream.operators import search as S
from shopstream.schemas import PRODUCT_FEED, RULE_CHANGES, SEARCH_LOG


def feed_row(seq, product_id, store_id, name, amount):
    return (seq, None, product_id, name, "sku-" + product_id, "brand", "cat", "", amount, "EUR",
            1, '["t"]', "[]", "{}", store_id)


@pytest.fixture(scope="module")
def scenario(spark):
    feed = spark.createDataFrame([
        feed_row(1, "p1", "s1", "Kettle", 10.00),
        feed_row(3, "p1", "s1", "Kettle", 12.00),
        feed_row(4, "p2", "s1", "kettle", 9.00),
        feed_row(5, "p1", "s2", "Kettle", 11.00),
        feed_row(7, "p1", "s2", "Kettle", 13.006),
        feed_row(8, "p3", "s1", "Lamp", 5.00),
        feed_row(9, "p3", "s1", "Lamp XL", 6.00),
    ], PRODUCT_FEED)
    rules = spark.createDataFrame([(2, None, "Kettle", True), (6, None, "Kettle", False)],
                                  RULE_CHANGES)
    searches = spark.createDataFrame([
        (10, None, "Ann", "ket"), (11, None, "ann", "_amp"), (12, None, "", "l"),
        (13, None, "bob", "zz"), (14, None, "bob", ""), (15, None, "bob", "%xl"),
    ], SEARCH_LOG)
    products = P.normalize_products(feed)
    allowed = M.block_products_asof(products, M.rule_changes(rules))
    catalog = C.latest_products(P.catalog_rows(P.valid_products(allowed)))
    results = S.search_products(S.prepare_searches(searches), catalog)
    events = S.find_events(results, catalog)
    return allowed, catalog, results, events


def test_moderation_is_not_retroactive(scenario):
    allowed = scenario[0]
    assert sorted(r.seq for r in allowed.collect()) == [1, 4, 7, 8, 9]


def test_catalog_keeps_latest_allowed_version(scenario):
    catalog = {(r.product_id, r.store_id): r for r in scenario[1].collect()}
    assert {k: v.seq for k, v in catalog.items()} == {("p1", "s1"): 1, ("p2", "s1"): 4,
                                                       ("p1", "s2"): 7, ("p3", "s1"): 9}
    assert str(catalog[("p1", "s2")].price_amount) == "13.01"
    assert str(catalog[("p1", "s1")].price_amount) == "10.00"


def test_search_outcomes(scenario):
    got = {r.seq: (r.status, r.product_id, r.store_id) for r in scenario[2].collect()}
    assert got == {10: ("found", "p1", "s1"), 11: ("found", "p3", "s1"),
                   12: ("found", "p3", "s1"), 13: ("not_found", None, None),
                   14: ("invalid", None, None), 15: ("found", "p3", "s1")}
