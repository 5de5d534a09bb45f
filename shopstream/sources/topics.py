"""Broker records: keyed, schema-tagged frames.

A record value is one zero byte, the schema id as four big-endian bytes, and
the body. Here bodies are JSON text (the Avro body format needs the Avro
module on the cluster; the frame is the same). Records are identified by
``(topic, partition, offset)``; a re-read record repeats exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.functions import rows_where
from shopstream.schemas import EVENT_FIELDS, PRODUCT_FIELDS

# Topic names and schema ids of the four record types.
PRODUCTS_TOPIC, PRODUCTS_SCHEMA_ID = "shop.products.submitted", 1
RULES_TOPIC, RULES_SCHEMA_ID = "shop.products.rules", 2
EVENTS_TOPIC, EVENTS_SCHEMA_ID = "shop.find.events", 3
OFFERS_TOPIC, OFFERS_SCHEMA_ID = "shop.offers", 4

COORDINATES = ["partition", "offset", "timestamp"]


def frame(schema_id: int, body_json: Column) -> Column:
    """Framed value: zero byte, 4-byte big-endian schema id, UTF-8 body."""
    header = F.unhex(F.lit("00" + format(schema_id, "08x")))
    return F.concat(header, F.encode(body_json, "UTF-8"))


def key_bytes(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def records_of(records: DataFrame, topic: str, dedupe: bool = True) -> DataFrame:
    """Records of ``topic``, one per (partition, offset) unless ``dedupe`` is
    off (streams, where a re-read record is harmless downstream)."""
    picked = records.filter(F.col("topic") == topic)
    return picked.dropDuplicates(["topic", "partition", "offset"]) if dedupe else picked


def decode_frames(records: DataFrame, schema_id: int) -> DataFrame:
    """Adds ``_v`` (the body as VARIANT) and ``reason``: 'short' (under five
    bytes), 'magic' (first byte not 0), 'schema_id' (another id), 'body' (not
    a UTF-8 JSON document), or null when the frame is good."""
    value = F.coalesce(F.col("value"), F.lit(b"").cast("binary"))
    sid = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    body = F.try_validate_utf8(F.expr("substring(value, 6)").cast("string"))
    v = J.parse(body)
    reason = (F.when(F.octet_length(value) < 5, F.lit("short"))
              .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit("magic"))
              .when(sid != schema_id, F.lit("schema_id"))
              .when(v.isNull(), F.lit("body")))
    return records.withColumn("_v", v).withColumn("reason", reason)


def _split(decoded: DataFrame, body_ok: Column, columns: list[Column]):
    checked = decoded.withColumn("reason", F.when(
        F.col("reason").isNull() & ~body_ok, F.lit("body")).otherwise(F.col("reason")))
    good = rows_where(checked, F.col("reason").isNull()).select(*COORDINATES, "key", *columns)
    rejects = rows_where(checked, F.col("reason").isNotNull()).select("topic", *COORDINATES,
                                                                       "reason")
    return good, rejects


def _object_ok(checks: dict) -> Column:
    v = F.col("_v")
    return J.is_object(v) & J.first_type_error(v, checks).isNull()


def read_product_records(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Product rows (coordinates plus the twelve fields, none null) and rejects."""
    decoded = decode_frames(records_of(records, PRODUCTS_TOPIC, dedupe), PRODUCTS_SCHEMA_ID)
    return _split(decoded, _object_ok(J.PRODUCT_CHECKS), J.product_columns(F.col("_v")))


def read_event_records(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Find events (description dropped) and rejects."""
    checks = dict(J.EVENT_CHECKS, description=J.string_ok)
    decoded = decode_frames(records_of(records, EVENTS_TOPIC, dedupe), EVENTS_SCHEMA_ID)
    return _split(decoded, _object_ok(checks), J.event_columns(F.col("_v")))


RULE_CHECKS = {"product_name": J.string_ok, "blocked": J.boolean_ok}
OFFER_CHECKS = {"username": J.string_ok, "events": J.integer_ok}


def read_rule_records(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rule changes (missing name '', missing or null flag false) and rejects."""
    decoded = decode_frames(records_of(records, RULES_TOPIC, dedupe), RULES_SCHEMA_ID)
    v = F.col("_v")
    cols = [J.get_string(v, "$.product_name").alias("product_name"),
            F.coalesce(F.try_variant_get(v, "$.blocked", "boolean"), F.lit(False)).alias("blocked")]
    return _split(decoded, _object_ok(RULE_CHECKS), cols)


def read_offer_records(records: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Offers (username, events) and rejects."""
    decoded = decode_frames(records_of(records, OFFERS_TOPIC, dedupe), OFFERS_SCHEMA_ID)
    v = F.col("_v")
    cols = [J.get_string(v, "$.username").alias("username"),
            F.coalesce(F.try_variant_get(v, "$.events", "bigint"),
                       F.lit(0).cast("bigint")).alias("events")]
    return _split(decoded, _object_ok(OFFER_CHECKS), cols)


def rule_records(changes: DataFrame, *carried: str) -> DataFrame:
    """Rule changes as framed records of the rules topic, keyed by name, after
    the columns named in ``carried``."""
    body = F.to_json(F.struct(F.col("product_name"), F.col("blocked")))
    return changes.select(*carried, F.lit(RULES_TOPIC).alias("topic"),
                          key_bytes(F.col("product_name")).alias("key"),
                          frame(RULES_SCHEMA_ID, body).alias("value"))


def product_records(products: DataFrame, *carried: str) -> DataFrame:
    """Products (twelve fields) as framed records keyed by product name, after
    the columns named in ``carried``."""
    body = F.to_json(F.struct(*[F.col(c) for c in PRODUCT_FIELDS]))
    return products.select(*carried, F.lit(PRODUCTS_TOPIC).alias("topic"),
                           key_bytes(F.col("name")).alias("key"),
                           frame(PRODUCTS_SCHEMA_ID, body).alias("value"))


def event_records(events: DataFrame, *carried: str) -> DataFrame:
    """Find events as framed records keyed by username (description ''), after
    the columns named in ``carried``."""
    fields = [F.col(c) for c in EVENT_FIELDS[:4]] + [F.lit("").alias("description")] + \
        [F.col(c) for c in EVENT_FIELDS[4:]]
    return events.select(*carried, F.lit(EVENTS_TOPIC).alias("topic"),
                         key_bytes(F.col("username")).alias("key"),
                         frame(EVENTS_SCHEMA_ID, F.to_json(F.struct(*fields))).alias("value"))


def offer_records(offers: DataFrame) -> DataFrame:
    """Offers as framed records keyed by username."""
    body = F.to_json(F.struct("username", "events"))
    return offers.select(F.lit(OFFERS_TOPIC).alias("topic"),
                         key_bytes(F.col("username")).alias("key"),
                         frame(OFFERS_SCHEMA_ID, body).alias("value"))


def decode_published_offers(records: DataFrame) -> DataFrame:
    """(username, events) of framed offer records as written by :func:`publish`."""
    body = F.expr("substring(value, 6)").cast("string")
    return records.select(F.from_json(body, "username string, events bigint").alias("o")).select(
        "o.username", "o.events")


def publish(records: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Write framed records to a broker (``kafka_options`` with at least
    ``kafka.bootstrap.servers``) or, without options, to a Parquet folder
    standing in for the topic."""
    if kafka_options:
        (records.select("topic", "key", "value").write.format("kafka")
         .options(**kafka_options).save())
    else:
        records.write.mode("append").parquet(target)
