"""Edge cases of cutting, matching, constraints and strict decoding, on rows
built here."""

import base64

import pytest
from pyspark.sql import functions as F

from shopstream.functions.text import cut_utf8, like_pattern, literal_head
from shopstream.operators import products as P
from shopstream.operators import search as S
from shopstream.schemas import CATALOG_FIELDS, HTTP_REQUESTS, PRODUCT_FEED, TOPIC_RECORDS
from shopstream.sources import topics as T


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x"))).first()[0]


@pytest.mark.parametrize("text,expected", [
    ("a" * 120, "a" * 100),
    ("é" * 60, "é" * 50),
    ("a" + "€" * 40, "a" + "€" * 33),
    ("", ""),
    ("ab", "ab"),
])
def test_cut_never_splits_a_character(spark, text, expected):
    assert one(spark, text, cut_utf8) == expected


@pytest.mark.parametrize("term,pattern,head", [
    ("Ket", "ket%", "ket"),
    ("_amp", "_amp%", ""),
    ("\\a", "a%", "a"),
    ("50\\%", "50\\%%", "50%"),
    ("a\\", "a\\%", "a%"),
    ("%xl", "%xl%", ""),
    ("Кот", "кот%", "кот"),
])
def test_like_pattern_and_head(spark, term, pattern, head):
    assert one(spark, term, like_pattern) == pattern
    assert one(spark, pattern, literal_head) == head


def catalog_of(spark, names):
    rows = [(f"p{i}", "s1", n, "", "", "", "", None, "EUR", 0, [], [], {})
            for i, n in enumerate(names)]
    return spark.createDataFrame(
        rows, "product_id string, store_id string, name string, sku string, brand string, "
              "category string, description string, price_amount decimal(18,2), "
              "price_currency string, available_stock int, tags array<string>, "
              "images array<struct<url:string,alt:string>>, specifications map<string,string>")


def answer(spark, catalog, terms):
    searches = spark.createDataFrame([(i, None, "u", t) for i, t in enumerate(terms)],
                                     "seq bigint, searched_at timestamp, username string, "
                                     "term string")
    got = S.search_products(S.prepare_searches(searches), catalog).collect()
    return {r.seq: r.name for r in got}


def test_search_cases(spark):
    catalog = catalog_of(spark, ["Лампа Белая", "лампа", "50% Off", "a_b", "a\\b", "Zed"])
    got = answer(spark, catalog, ["лАМ", "50\\%", "a\\_", "a\\\\", "%ед", "_ed", "z", "q", "",
                                  "ЛАМПА Б"])
    assert got == {0: "Лампа Белая", 1: "50% Off", 2: "a_b", 3: "a\\b", 4: None, 5: "Zed",
                   6: "Zed", 7: None, 8: None, 9: "Лампа Белая"}


def test_search_ignores_case_of_term(spark):
    catalog = catalog_of(spark, ["Velora Kettle", "velora lamp"])
    assert answer(spark, catalog, ["VELORA"]) == answer(spark, catalog, ["velora"])


def test_search_on_empty_catalog(spark):
    assert answer(spark, catalog_of(spark, []), ["a", ""]) == {0: None, 1: None}


def feed(spark, **overrides):
    row = dict(seq=1, received_at=None, product_id="p", name="n", sku="s", brand="b",
               category="c", description="d", price_amount=1.0, price_currency="EUR",
               available_stock=1, tags='["t"]', images="[]", specifications="{}", store_id="s1")
    row.update(overrides)
    return spark.createDataFrame([tuple(row[f.name] for f in PRODUCT_FEED.fields)], PRODUCT_FEED)


@pytest.mark.parametrize("overrides,reasons", [
    ({}, []),
    ({"name": "x" * 100}, []),
    ({"name": "x" * 101}, ["name_length"]),
    ({"tags": '["' + "t" * 30 + '"]'}, []),
    ({"tags": '["' + "t" * 31 + '"]'}, ["tag_length"]),
    ({"available_stock": 2147483648}, ["stock_range"]),
    ({"available_stock": -5}, []),
    ({"price_amount": 1e16}, ["price_range"]),
    ({"price_amount": 9999999999999999.0}, ["price_range"]),
    ({"price_amount": -3.5}, []),
    ({"price_amount": float("nan")}, ["price_range"]),
    ({"store_id": "s" * 101, "price_currency": "c" * 31}, ["store_id_length", "currency_length"]),
    ({"name": None, "tags": None, "price_amount": None}, []),
])
def test_constraints(spark, overrides, reasons):
    checked = P.check_products(P.normalize_products(feed(spark, **overrides))).first()
    assert list(checked.reasons) == reasons
    assert checked.valid == (not reasons)


def test_normalize_leaves_no_nulls(spark):
    df = feed(spark, name=None, tags='["a", null]', images='[{"url": "u"}]',
              specifications='{"k": null}', price_amount=None, price_currency=None,
              available_stock=None, store_id=None)
    row = P.normalize_products(df).first()
    assert row.name == "" and row.store_id == "" and row.available_stock == 0
    assert list(row.tags) == ["a", ""]
    assert [tuple(i) for i in row.images] == [("u", "")]
    assert row.specifications == {"k": ""}
    assert tuple(row.price) == (0.0, "")


def test_rounding_half_away_from_zero(spark):
    rows = P.catalog_rows(P.normalize_products(feed(spark, price_amount=2.675))).first()
    assert str(rows.price_amount) == "2.68"
    rows = P.catalog_rows(P.normalize_products(feed(spark, price_amount=-2.675))).first()
    assert str(rows.price_amount) == "-2.68"


def requests(spark, rows):
    full = [(i, None, m, u, ct, auth, body) for i, (m, u, ct, auth, body) in enumerate(rows)]
    return spark.createDataFrame(full, HTTP_REQUESTS)


def basic(text: str) -> str:
    return "Basic " + base64.b64encode(text.encode()).decode()


def frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def test_product_records(spark):
    values = [frame(1, b'{"name": "Kettle", "available_stock": 3}'), b"\x00\x00",
              b"\x01" + frame(1, b"{}")[1:], frame(99, b"{}"), frame(1, b'{"name": "Ke'),
              frame(1, b'{"name": 1}'), frame(1, b'{"name": "Kettle", "available_stock": 3}')]
    rows = [("shop.products.submitted", 0, i, None, b"k", v) for i, v in enumerate(values)]
    rows.append(rows[0])
    good, rejects = T.read_product_records(spark.createDataFrame(rows, TOPIC_RECORDS))
    assert sorted((r.offset, r.name, r.available_stock) for r in good.collect()) == [
        (0, "Kettle", 3), (6, "Kettle", 3)]
    assert {r.offset: r.reason for r in rejects.collect()} == {
        1: "short", 2: "magic", 3: "schema_id", 4: "body", 5: "body"}


def test_rule_record_round_trip(spark):
    changes = spark.createDataFrame([(1, "Kettle", True), (2, "", False)],
                                    "seq bigint, product_name string, blocked boolean")
    records = T.rule_records(changes, "seq").select(
        "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"),
        F.current_timestamp().alias("timestamp"), "key", "value")
    good, rejects = T.read_rule_records(records)
    assert sorted((r.offset, r.product_name, r.blocked) for r in good.collect()) == [
        (1, "Kettle", True), (2, "", False)]
    assert rejects.count() == 0


def test_catalog_rows_shape(spark):
    rows = P.catalog_rows(P.normalize_products(feed(spark)))
    assert rows.columns == ["seq"] + CATALOG_FIELDS


@pytest.mark.parametrize("pattern,skip,literal,plain", [
    ("ket%", 0, "ket", True),
    ("_amp%", 1, "amp", True),
    ("__%", 2, "", True),
    ("%xl%", 0, "", False),
    ("_a_b%", 1, "a", False),
    ("50\\%%", 0, "50%", True),
    ("a\\%", 0, "a%", False),
])
def test_anchored_literal(spark, pattern, skip, literal, plain):
    from shopstream.functions.text import anchored_literal
    row = spark.createDataFrame([(pattern,)], "pattern string").select(
        *anchored_literal(F.col("pattern"))).first()
    assert tuple(row) == (skip, literal, plain)


@pytest.mark.parametrize("pattern,tail,floating", [
    ("%xl%", "xl", True),
    ("ab%c\\%d%", "c%d", True),
    ("a%%", "", True),
    ("ket%", "", False),
    ("%x_l%", "x", False),
    ("%a%b%", "a", False),
])
def test_floating_literal(spark, pattern, tail, floating):
    from shopstream.functions.text import floating_literal
    row = spark.createDataFrame([(pattern,)], "pattern string").select(
        *floating_literal(F.col("pattern"))).first()
    assert row[1] == floating and (not floating or row[0] == tail)


def test_search_wildcard_shapes(spark):
    catalog = catalog_of(spark, ["abc xl", "xlab", "a", "axb", "a%b"])
    got = answer(spark, catalog, ["%xl", "a%%", "%x_", "a%b", "%\\%", "_x", "a\\%b", "x%a"])
    assert got == {0: "abc xl", 1: "a", 2: "abc xl", 3: "a%b", 4: "a%b", 5: "axb", 6: "a%b",
                   7: "xlab"}


def test_catalog_documents_invert_catalog_rows(spark):
    products = P.normalize_products(feed(spark, price_amount=12.5, available_stock=7,
                                         tags='["a", "b,c"]', specifications='{"k": "v"}'))
    back = P.catalog_documents(P.catalog_rows(products))
    original = products.drop("seq").first().asDict(recursive=True)
    restored = back.drop("seq", "document").first().asDict(recursive=True)
    assert restored == original
    assert '"price":{"amount":12.5,"currency":"EUR"}' in back.first().document
