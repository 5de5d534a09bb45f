"""The rule in force on arrival, for names with any number of rule changes."""

import random
from bisect import bisect_right
from collections import Counter

import pytest

from shopstream.operators import moderation


def flag_in_force(changes: list[tuple[int, bool]], seq: int | None) -> bool:
    place = 0 if seq is None else bisect_right([at for at, _ in changes], seq)
    return place > 0 and changes[place - 1][1]


@pytest.mark.parametrize("fanout", [3, 10, 200])
def test_flags_equal_plain_python_for_a_hot_name(spark, fanout):
    chosen = random.Random(fanout)
    rules = {"hot": [], "warm": [], "": [], "once": [(500, True)], "freed": [(500, False)]}
    for seq in chosen.sample(range(1_000), 700):
        rules[chosen.choice(["hot"] * 8 + ["warm", ""])].append((seq, chosen.random() < 0.5))
    for changes in rules.values():
        changes.sort()
    names = [*rules, "never", "Hot", None]
    products = [(chosen.choice(names), chosen.randrange(-5, 1_005), i) for i in range(3_000)]
    products += [("once", 499, -1), ("once", 500, -2), ("hot", None, -3)]
    changes = spark.createDataFrame(
        [(name, *change) for name in rules for change in rules[name]],
        "product_name string, seq bigint, blocked boolean")
    found = moderation.with_flag_in_force(
        spark.createDataFrame(products, "name string, seq bigint, id bigint"), changes,
        fanout=fanout).collect()
    assert len(found) == len(products)
    assert {r.id: r._blocked for r in found} == {
        i: flag_in_force(rules.get(name, []), seq) for name, seq, i in products}


def test_without_rules_nothing_is_blocked(spark):
    products = spark.createDataFrame([("a", 1), (None, 2)], "name string, seq bigint")
    none = spark.createDataFrame([], "product_name string, seq bigint, blocked boolean")
    assert moderation.block_products_asof(products, none).count() == 2
    assert moderation.blocked_products_asof(products, none).count() == 0


def test_products_with_a_key_are_judged_alike(spark):
    """Also those without a key, a name or an arrival, and rows that come twice."""
    products = spark.createDataFrame(
        [(1, "a", 5, "x"), (2, "a", 7, None), (3, "a", 9, "x"), (4, "b", 7, "x"), (5, None, 7, "x"),
         (6, "a", None, "x"), (None, "a", 5, "x"), (2, "a", 7, None), (4, "b", 7, "x")],
        "id int, name string, seq bigint, description string")
    changes = spark.createDataFrame([("a", 6, True), ("a", 8, False)],
                                    "product_name string, seq bigint, blocked boolean")
    kept = moderation.block_products_asof(products, changes, key="id")
    assert kept.columns == products.columns
    found = Counter(tuple(row) for row in kept.collect())
    assert found == Counter(tuple(row) for row in moderation.block_products_asof(products, changes).collect())
    assert found.total() == 7


def test_nodes_of_the_search_tree_are_bounded(spark):
    changes = spark.range(5_000).selectExpr("'hot' as product_name", "id as seq", "id % 2 = 0 as blocked")
    levels = moderation.search_tree(changes, "seq", 10)
    assert len(levels) == 4
    for level in levels:
        assert level.selectExpr("max(size(_entries))").first()[0] <= 10
