"""Streaming jobs over the shop's input streams.

Every job takes the folder its input files arrive in, a root folder for its
outputs and checkpoints, and a trigger: ``"available"`` processes what is
there and stops (a scheduled run), anything else is a processing-time
interval for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from shopstream.operators import catalog as C
from shopstream.operators import products as P
from shopstream.operators import search as S
from shopstream.plans.catalog_jobs import compact_catalog
from shopstream.schemas import CATALOG_FIELDS, IMAGES, PRICE, PRODUCT_FIELDS, SPECIFICATIONS, TAGS
from shopstream.session import new_run_dir, work_dir
from shopstream.sources import event_log as L
from shopstream.sources import topics as T
from shopstream.sources import bucketed, versioned
from shopstream.sources.tables import read_table, stream_table
from shopstream.streaming import gate as G

PRODUCT_RECORD = StructType(
    [StructField("seq", LongType())]
    + [StructField(c, StringType()) for c in ["product_id", "name", "sku", "brand", "category",
                                              "description"]]
    + [StructField("price", PRICE), StructField("available_stock", LongType()),
       StructField("tags", TAGS), StructField("images", IMAGES),
       StructField("specifications", SPECIFICATIONS), StructField("store_id", StringType())])


def _run(writer, name: str, root: str, trigger: str):
    writer = writer.option("checkpointLocation", f"{root}/_checkpoints/{name}")
    if trigger == "available":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=trigger).start()
    return query


def _root(spark: SparkSession, root: str | None, job: str) -> str:
    work_dir(spark)
    return root or new_run_dir(spark, job)


# ---- moderation ------------------------------------------------------------

def tagged_feed(spark: SparkSession, tables_dir: str, max_files: int | None = None
                ) -> DataFrame:
    """Rules and normalised products as one tagged stream in seq order."""
    rules = stream_table(spark, tables_dir, "rule_changes", max_files)
    products = P.normalize_products(stream_table(spark, tables_dir, "product_feed", max_files))
    payload = F.struct("seq", *[F.col(c) for c in PRODUCT_FIELDS])
    tagged_products = G.tag_products(products, [F.col("seq")], payload)
    return G.tag_rules(rules, [F.col("seq")], tagged_products.schema["payload"].dataType
                       .simpleString()).unionByName(tagged_products)


def stream_block_products(spark: SparkSession, tables_dir: str, root: str | None = None,
                          trigger: str = "available") -> DataFrame:
    """Continuous moderation gate: each micro-batch writes the products it
    lets through to its own folder; returns everything passed so far (one
    row per seq: a redelivered record is the same record)."""
    root = _root(spark, root, "stream_block_products")

    def gate(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        allowed = G.gate_batch(spark, batch, f"{root}/gate_state", batch_id)
        versioned.write_once(allowed.select("payload.*"), f"{root}/allowed/batch_id={batch_id}")
        batch.unpersist()

    _run(tagged_feed(spark, tables_dir).writeStream.foreachBatch(gate), "gate", root, trigger)
    allowed = versioned.read_or_empty(spark, f"{root}/allowed", PRODUCT_RECORD)
    return allowed.select(*PRODUCT_RECORD.names).dropDuplicates(["seq"])


def stream_latest_rules(spark: SparkSession, tables_dir: str, root: str | None = None,
                        trigger: str = "available") -> DataFrame:
    """Continuously maintained block list: a streaming aggregate keeps the
    latest flag per exact name in checkpointed state and emits the names a
    batch changed; each batch merges them into a new table version."""
    root = _root(spark, root, "stream_latest_rules")
    table = f"{root}/block_list"
    changes = stream_table(spark, tables_dir, "rule_changes").select(
        "seq", F.coalesce("product_name", F.lit("")).alias("product_name"),
        F.coalesce("blocked", F.lit(False)).alias("blocked"))
    updates = changes.groupBy("product_name").agg(F.max_by("blocked", "seq").alias("blocked"),
                                                  F.max("seq").alias("rule_seq"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = versioned.latest_version(spark, table, below=batch_id + 1)
        merged = batch
        if previous is not None:
            merged = C.latest_by_key(versioned.read_version(spark, table, previous)
                                     .unionByName(batch), ["product_name"], "rule_seq")
        versioned.publish(spark, merged, table, batch_id + 1)

    _run(updates.writeStream.outputMode("update").foreachBatch(merge), "rules", root, trigger)
    last = versioned.latest_version(spark, table)
    if last is None:
        return spark.createDataFrame([], "product_name string, blocked boolean, rule_seq bigint")
    return versioned.read_version(spark, table, last)


def stream_catalog(spark: SparkSession, tables_dir: str, root: str | None = None,
                   trigger: str = "available") -> DataFrame:
    """Continuously moderated, checked products merged into the catalog.

    Each micro-batch writes its accepted rows as one committed batch (and
    its invalid records, with reasons, to quarantine) before the stream
    commits its progress; a replayed batch rewrites the same folders. A fold
    merges the batches since the last one into the base catalog, writing only the
    buckets that they change; it runs at the end of a scheduled run (and can run
    on its own schedule for a continuous one).
    """
    root = _root(spark, root, "stream_catalog")
    if bucketed.latest_version(spark, f"{root}/base") is None:
        base = P.parse_catalog_snapshot(read_table(spark, tables_dir, "catalog_snapshot"))
        bucketed.create(C.latest_products(base), f"{root}/base", C.KEY)

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        allowed = G.gate_batch(spark, batch, f"{root}/gate_state", batch_id).select("payload.*")
        checked = P.check_products(allowed)
        versioned.write_once(checked.filter(~F.col("valid")).select(
            "seq", "product_id", "store_id", "reasons"), f"{root}/quarantine/batch_id={batch_id}")
        rows = P.catalog_rows(checked.filter("valid").drop("valid", "reasons"))
        versioned.publish(spark, rows.select(*CATALOG_FIELDS, "seq"), f"{root}/batches", batch_id)
        batch.unpersist()

    _run(tagged_feed(spark, tables_dir).writeStream.foreachBatch(stage), "catalog", root,
         trigger)
    return compact_catalog(spark, root)


# ---- search and offers -----------------------------------------------------

def stream_event_log(spark: SparkSession, tables_dir: str, root: str | None = None,
                     trigger: str = "available") -> DataFrame:
    """Continuously answer incoming searches against one catalog snapshot per
    micro-batch and append the find events to the event log."""
    root = _root(spark, root, "stream_event_log")
    log_root = f"{root}/event_log"

    def land(batch: DataFrame, batch_id: int) -> None:
        catalog = P.parse_catalog_snapshot(read_table(spark, tables_dir, "catalog_snapshot"))
        results = S.search_products(S.prepare_searches(batch), catalog)
        L.land_once(S.find_events(results, catalog), log_root, batch_id)

    _run(stream_table(spark, tables_dir, "search_log").writeStream.foreachBatch(land), "searches",
         root, trigger)
    return L.read_event_log(spark, log_root)


def stream_offers(spark: SparkSession, tables_dir: str, root: str | None = None,
                  trigger: str = "available", interval: str = "30 seconds") -> DataFrame:
    """Each shopper's cumulative find-event count, kept in streaming state
    (no time window: a late line still counts) and published to the offers
    topic for the shoppers a batch changed. Corrupt lines go to a rejects
    folder. With ``trigger`` other than "available" the query runs every
    ``interval``. Returns the latest published offer per shopper."""
    root = _root(spark, root, "stream_offers")
    lines = L.decode_event_lines(stream_table(spark, tables_dir, "event_log"))
    good = lines.filter(F.col("reason").isNull())
    counts = (good.groupBy(F.lower("username").alias("user"))
              .agg(F.min_by("username", F.struct("path", "line_no")).alias("username"),
                   F.count("*").alias("events")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        records = T.offer_records(batch).withColumn("batch_id", F.lit(batch_id))
        versioned.write_once(records, f"{root}/offers_topic/batch_id={batch_id}")

    when = trigger if trigger == "available" else interval
    _run(lines.filter(F.col("reason").isNotNull()).select("path", "line_no", "reason")
         .writeStream.format("parquet").option("path", f"{root}/rejected_lines"),
         "rejects", root, when)
    _run(counts.writeStream.outputMode("update").foreachBatch(publish), "offers", root, when)
    published = versioned.read_or_empty(spark, f"{root}/offers_topic", StructType([
        StructField("batch_id", LongType()), StructField("value", BinaryType())]))
    body = F.from_json(F.expr("substring(value, 6)").cast("string"),
                       "username string, events bigint")
    decoded = published.select("batch_id", body.alias("o")).select("batch_id", "o.*")
    return (C.latest_by_key(decoded.withColumn("_user", F.lower("username")), ["_user"],
                            "batch_id").select("username", "events"))


# ---- broker-fed paths ------------------------------------------------------

def topic_to_catalog_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                            trigger: str = "available") -> DataFrame:
    """Products and rules decoded from their topics, gated by the rules in
    force in (timestamp, rules first, partition, offset) order, checked, and
    kept as the latest catalog row per (product_id, store_id)."""
    root = _root(spark, root, "topic_to_catalog")
    records = stream_table(spark, tables_dir, "topic_records")
    products, product_rejects = T.read_product_records(records, dedupe=False)
    rules, rule_rejects = T.read_rule_records(records, dedupe=False)
    order = [F.unix_micros("timestamp"), F.col("partition"), F.col("offset")]
    payload = F.struct("partition", "offset", *[F.col(c) for c in PRODUCT_FIELDS])
    tagged_products = G.tag_products(products, order, payload)
    tagged = G.tag_rules(rules, order, tagged_products.schema["payload"].dataType.simpleString()
                         ).unionByName(tagged_products)

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        allowed = G.gate_batch(spark, batch, f"{root}/gate_state", batch_id)
        allowed = allowed.select(F.col("_order.o1").alias("o1"), "payload.*")
        checked = P.check_products(allowed)
        versioned.write_once(checked.filter(~F.col("valid")).select(
            "partition", "offset", "product_id", "store_id", "reasons"),
            f"{root}/quarantine/batch_id={batch_id}")
        rows = P.catalog_rows(checked.filter("valid").drop("valid", "reasons"))
        versioned.publish(spark, rows, f"{root}/batches", batch_id)
        batch.unpersist()

    _run(product_rejects.unionByName(rule_rejects).writeStream.format("parquet")
         .option("path", f"{root}/rejects"), "rejects", root, trigger)
    _run(tagged.writeStream.foreachBatch(stage), "catalog", root, trigger)
    ids = [r[0] for r in versioned.committed(spark, f"{root}/batches").collect()]
    if not ids:
        empty = P.catalog_rows(spark.createDataFrame([], PRODUCT_RECORD)).drop("seq")
        return empty.select(*CATALOG_FIELDS, F.lit(0).alias("partition"),
                            F.lit(0).cast("long").alias("offset"))
    rows = spark.read.parquet(*[versioned.version_path(f"{root}/batches", b) for b in ids])
    latest = C.latest_by_key(rows, C.KEY, ["o1", "partition", "offset"])
    return latest.select(*CATALOG_FIELDS, F.col("partition").cast("int").alias("partition"),
                         "offset")


def event_topic_landing_job(spark: SparkSession, tables_dir: str, root: str | None = None,
                            trigger: str = "available") -> DataFrame:
    """Find events consumed from their topic and appended to the event log
    under each event's own lower-cased username, one folder per micro-batch
    (a replay rewrites it, and a record that comes again later is passed over); undecodable records go to a rejects folder."""
    root = _root(spark, root, "event_topic_landing")
    log_root = f"{root}/event_log"
    events, rejects = T.read_event_records(stream_table(spark, tables_dir, "topic_records"),
                                           dedupe=False)

    def land(batch: DataFrame, batch_id: int) -> None:
        L.land_once(batch, log_root, batch_id, keys=("partition", "offset"))

    _run(rejects.writeStream.format("parquet").option("path", f"{root}/rejects"), "rejects",
         root, trigger)
    _run(events.writeStream.foreachBatch(land), "events", root, trigger)
    return L.read_event_log(spark, log_root, keys=("partition", "offset"))


def stream_rule_topic_block_list(spark: SparkSession, tables_dir: str, root: str | None = None,
                                 trigger: str = "available") -> DataFrame:
    """The block list kept current from the rules topic. Streaming state holds
    the newest record per (exact name, partition) by offset; each batch merges
    the changed pairs into a versioned table, and the list picks per name the
    greatest (timestamp, partition, offset) among its partitions' newest
    records. Undecodable records go to a rejects folder."""
    root = _root(spark, root, "rule_topic_block_list")
    table = f"{root}/per_partition"
    rules, rejects = T.read_rule_records(stream_table(spark, tables_dir, "topic_records"),
                                         dedupe=False)
    newest = (rules.groupBy("product_name", "partition")
              .agg(F.max_by(F.struct("blocked", "timestamp"), "offset").alias("_l"),
                   F.max("offset").alias("offset"))
              .select("product_name", "partition", "offset", "_l.blocked", "_l.timestamp"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        previous = versioned.latest_version(spark, table, below=batch_id + 1)
        merged = batch
        if previous is not None:
            merged = C.latest_by_key(versioned.read_version(spark, table, previous)
                                     .unionByName(batch), ["product_name", "partition"], "offset")
        versioned.publish(spark, merged, table, batch_id + 1)

    _run(rejects.writeStream.format("parquet").option("path", f"{root}/rejects"), "rejects",
         root, trigger)
    _run(newest.writeStream.outputMode("update").foreachBatch(merge), "rules", root, trigger)
    last = versioned.latest_version(spark, table)
    if last is None:
        return spark.createDataFrame([], "product_name string, blocked boolean, partition int, "
                                         "offset bigint")
    current = versioned.read_version(spark, table, last)
    return (C.latest_by_key(current, ["product_name"], ["timestamp", "partition", "offset"])
            .select("product_name", "blocked", "partition", "offset"))
