"""Names that a block missed, against plain Python and on odd spellings."""

from collections import defaultdict

from shopstream.operators import moderation
from shopstream.plans import catalog_jobs


def test_names_that_differ_in_case_or_white_space(spark):
    catalog = spark.createDataFrame(
        [("Lamp", "a"), ("lamp ", "a"), ("lamp ", "b"), ("lamp ", "b"), ("LA MP", "a"), ("Red\u00a0 Cup", "a"),
         ("red cup", "a"), ("Desk", "a"), ("desk", "a"), ("\u00c9t\u00e9", "c"), ("", "a")],
        "name string, store_id string")
    rules = spark.createDataFrame(
        [("Lamp", True), ("LAMP", True), ("red cup", True), ("DESK", False),
         ("\u2003\u00e9T\u00c9", True)], "product_name string, blocked boolean")
    found = moderation.near_miss_blocks(catalog, rules).collect()
    assert sorted(map(tuple, found)) == [
        ("LAMP", "lamp ", 3, 2), ("Lamp", "lamp ", 3, 2), ("red cup", "Red\u00a0 Cup", 1, 1),
        ("\u2003\u00e9T\u00c9", "\u00c9t\u00e9", 1, 1)]


def test_near_misses_of_the_shop_equal_plain_python(spark, sf001):
    stores = defaultdict(list)
    for r in catalog_jobs.refreshed_catalog(spark, sf001).select("name", "store_id").collect():
        stores[r.name].append(r.store_id)
    blocked = {r.product_name for r in catalog_jobs.latest_rules(spark, sf001).collect() if r.blocked}
    expected = {(b, name, len(s), len(set(s))) for name, s in stores.items() if name not in blocked
                for b in blocked if " ".join(b.lower().split()) == " ".join(name.lower().split())}
    found = catalog_jobs.near_miss_blocks(spark, sf001).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
