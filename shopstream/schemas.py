"""Explicit schemas of the input tables and of the records the jobs produce.

Every reader uses these; nothing relies on schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DecimalType, DoubleType,
                               IntegerType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE = _struct(("amount", DoubleType()), ("currency", StringType()))
IMAGE = _struct(("url", StringType()), ("alt", StringType()))
TAGS = ArrayType(StringType(), True)
IMAGES = ArrayType(IMAGE, True)
SPECIFICATIONS = MapType(StringType(), StringType(), True)
MONEY = DecimalType(18, 2)

# ---- input tables -------------------------------------------------------
PRODUCT_FEED = _struct(
    ("seq", LongType()), ("received_at", TimestampType()),
    ("product_id", StringType()), ("name", StringType()), ("sku", StringType()),
    ("brand", StringType()), ("category", StringType()), ("description", StringType()),
    ("price_amount", DoubleType()), ("price_currency", StringType()),
    ("available_stock", LongType()), ("tags", StringType()), ("images", StringType()),
    ("specifications", StringType()), ("store_id", StringType()))

RULE_CHANGES = _struct(("seq", LongType()), ("changed_at", TimestampType()),
                       ("product_name", StringType()), ("blocked", BooleanType()))

SEARCH_LOG = _struct(("seq", LongType()), ("searched_at", TimestampType()),
                     ("username", StringType()), ("term", StringType()))

HTTP_REQUESTS = _struct(
    ("request_id", LongType()), ("received_at", TimestampType()), ("method", StringType()),
    ("url", StringType()), ("content_type", StringType()), ("authorization", StringType()),
    ("body", StringType()))

TOPIC_RECORDS = _struct(("topic", StringType()), ("partition", IntegerType()),
                        ("offset", LongType()), ("timestamp", TimestampType()),
                        ("key", BinaryType()), ("value", BinaryType()))

CATALOG_SNAPSHOT = _struct(
    ("product_id", StringType()), ("store_id", StringType()), ("name", StringType()),
    ("sku", StringType()), ("brand", StringType()), ("category", StringType()),
    ("description", StringType()), ("price_amount", MONEY), ("price_currency", StringType()),
    ("available_stock", IntegerType()), ("tags", StringType()), ("images", StringType()),
    ("specifications", StringType()), ("seq", LongType()))

EVENT_LOG = _struct(("path", StringType()), ("line_no", LongType()), ("line", StringType()))

JMX_READINGS = _struct(("scraped_at", TimestampType()), ("host", StringType()),
                       ("object_name", StringType()), ("attribute", StringType()),
                       ("value", DoubleType()))

METRIC_SAMPLES = _struct(("ts", TimestampType()), ("metric", StringType()),
                         ("labels", StringType()), ("value", DoubleType()))

RELABEL_RULES = _struct(("rule_no", IntegerType()), ("pattern", StringType()),
                        ("name", StringType()), ("labels", StringType()))

CATALOG_COMMITS = _struct(("commit_id", LongType()), ("through_seq", LongType()),
                          ("committed_at", TimestampType()))

CURATED_PRODUCTS = _struct(("item_id", LongType()), ("listed_at", TimestampType()),
                           ("name", StringType()), ("brand", StringType()),
                           ("category", StringType()), ("description", StringType()),
                           ("tags", StringType()))

TABLES = {
    "product_feed": PRODUCT_FEED,
    "rule_changes": RULE_CHANGES,
    "search_log": SEARCH_LOG,
    "http_requests": HTTP_REQUESTS,
    "topic_records": TOPIC_RECORDS,
    "catalog_snapshot": CATALOG_SNAPSHOT,
    "event_log": EVENT_LOG,
    "jmx_readings": JMX_READINGS,
    "metric_samples": METRIC_SAMPLES,
    "relabel_rules": RELABEL_RULES,
    "catalog_commits": CATALOG_COMMITS,
    "curated_products": CURATED_PRODUCTS,
}

# ---- records produced by the jobs --------------------------------------
# The twelve product fields, in record order.
PRODUCT_FIELDS = ["product_id", "name", "sku", "brand", "category", "description", "price",
                  "available_stock", "tags", "images", "specifications", "store_id"]

# The stored catalog row (13 columns), in table order.
CATALOG_FIELDS = ["product_id", "store_id", "name", "sku", "brand", "category", "description",
                  "price_amount", "price_currency", "available_stock", "tags", "images",
                  "specifications"]

# The catalog that the jobs keep: those columns, parsed, and the seq of the row's version.
CATALOG = _struct(*((f.name, {"tags": TAGS, "images": IMAGES, "specifications": SPECIFICATIONS}
                     .get(f.name, f.dataType)) for f in CATALOG_SNAPSHOT))

# The eight fields of a find event as landed in the event log.
EVENT_FIELDS = ["username", "product_name", "brand", "category", "price", "tags",
                "specifications", "store_id"]

EVENT_LINE = _struct(("username", StringType()), ("product_name", StringType()),
                     ("brand", StringType()), ("category", StringType()), ("price", PRICE),
                     ("tags", TAGS), ("specifications", SPECIFICATIONS),
                     ("store_id", StringType()), ("seq", LongType()))
