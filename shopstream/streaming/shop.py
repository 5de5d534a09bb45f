"""The whole shop as one streaming query: moderation, catalog, search answers,
event log and offers, kept current while submissions, rules and searches arrive.

All three inputs share one order, ``seq``, but may arrive in any. A batch
that reaches back to an earlier seq makes everything from there on be worked out
again, from the records kept; what earlier batches wrote for that stretch no
longer counts. So results never depend on how the input was cut into batches.
A list of segments tells up to which seq the outputs of each batch count.

Every few batches the catalog, the block list and the offers are folded into
tables of their own. A batch that comes in order reads the newest fold and what
came after it, not the history.

``start`` returns the running query: its ``lastProgress`` shows what it does,
``stop()`` ends it, and a failure in any part ends it with its error, which
``awaitTermination`` raises. Started again on the same folder it goes on where it
was; a batch that was cut short is run again and replaces what it had written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators import catalog as C
from shopstream.operators import history as H
from shopstream.operators import moderation as M
from shopstream.operators import products as P
from shopstream.operators import search as S
from shopstream.schemas import CATALOG_FIELDS, PRODUCT_FIELDS
from shopstream.session import new_run_dir, staged
from shopstream.sources import event_log as L
from shopstream.sources import topics as T
from shopstream.sources import versioned
from shopstream.sources.tables import read_table, stream_table

RULE, PRODUCT, SEARCH = range(3)
FOLD_EVERY = 10  # batches
FIRST, LAST = -(2**63), 2**63 - 1


def arriving(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Rules, products and searches as one stream of (kind, seq, rule, product, search)."""
    rule = M.rule_columns(stream_table(spark, tables_dir, "rule_changes", max_files))
    product = P.normalize_products(stream_table(spark, tables_dir, "product_feed", max_files))
    search = S.search_columns(stream_table(spark, tables_dir, "search_log", max_files))
    parts = {"rule": rule.select("seq", F.struct("product_name", "blocked").alias("rule")),
             "product": product.select("seq", F.struct(*PRODUCT_FIELDS).alias("product")),
             "search": search.select("seq", F.struct("username", "term").alias("search"))}
    kinds = {name: part.schema[name].dataType for name, part in parts.items()}
    tagged = [part.select(F.lit(kind).alias("kind"), "seq", *(
        F.col(c) if c == name else F.lit(None).cast(kinds[c]).alias(c) for c in kinds))
        for kind, (name, part) in enumerate(parts.items())]
    return tagged[0].unionByName(tagged[1]).unionByName(tagged[2])


@dataclass(frozen=True)
class Fold:
    """The tables after batch ``batch``, which hold everything up to ``through``."""

    batch: int = -1
    through: int = FIRST


class Shop:
    """The tables of a shop under ``root``, and what a batch does to them."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame,
                 fold_every: int = FOLD_EVERY):
        self.spark, self.root, self.fold_every = spark, root, fold_every
        self.snapshot = snapshot.select(*CATALOG_FIELDS, "seq")

    def segments(self, before: int | None = None) -> DataFrame:
        """(batch_id, since, until, through): outputs of a batch count from seq
        ``since`` up to ``until``; ``through`` is set if the tables were folded then."""
        schema = "batch_id long, since long, until long, through long"
        version = versioned.latest_version(self.spark, f"{self.root}/segments", before)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return versioned.read_version(self.spark, f"{self.root}/segments", version)

    def newest_fold(self, segments: DataFrame, since: int = LAST) -> Fold:
        """The last fold that nothing before ``since`` has changed."""
        row = (segments.filter((F.col("through") < F.least("until", F.lit(since))))
               .agg(F.max(F.struct("through", "batch_id"))).first()[0])
        return Fold() if row is None else Fold(row.batch_id, row.through)

    def folded(self, fold: Fold, name: str, empty: DataFrame) -> DataFrame:
        if fold.batch < 0:
            return empty
        return self.spark.read.parquet(f"{self.root}/{name}/batch_id={fold.batch}")

    def counted(self, outputs: DataFrame, segments: DataFrame, fold: Fold) -> DataFrame:
        """The rows of ``outputs`` written after ``fold`` that still count."""
        batch = F.col("batch_id").cast("long")
        until = segments.filter(F.col("batch_id") > fold.batch).select(
            F.col("batch_id").alias("_batch"), "until")
        return (outputs.filter(batch > fold.batch).join(until, batch == F.col("_batch"))
                .filter(F.col("seq") < F.col("until")).drop("_batch", "until", "batch_id"))

    def versions(self, segments: DataFrame, fold: Fold) -> DataFrame:
        """Every version of a product from the one in force at ``fold`` on."""
        schema = self.snapshot.withColumn("batch_id", F.lit(0).cast("long")).schema
        later = versioned.read_or_empty(self.spark, f"{self.root}/versions", schema)
        base = self.folded(fold, "catalog", self.snapshot.limit(0))
        return base.unionByName(self.snapshot.filter(F.col("seq") > fold.through)).unionByName(
            self.counted(later, segments, fold))

    def totals(self, segments: DataFrame, fold: Fold) -> DataFrame:
        """Find events per shopper: user, username (first spelling), first_seq, events."""
        events = self.counted(L.read_event_log(self.spark, f"{self.root}/event_log", (
            "seq", "batch_id")), segments, fold)
        new = events.select(F.col("log_user").alias("user"), "username",
                            F.col("seq").alias("first_seq"), F.lit(1).cast("long").alias("events"))
        return (self.folded(fold, "totals", new.limit(0)).unionByName(new).groupBy("user")
                .agg(F.min_by("username", "first_seq").alias("username"),
                     F.min("first_seq").alias("first_seq"), F.sum("events").alias("events")))

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date with the records of one batch."""
        def output(name: str) -> str:
            return f"{self.root}/{name}/batch_id={batch_id}"

        # Records that came before are passed over.
        least, greatest = batch.agg(F.min("seq"), F.max("seq")).first()
        schema = batch.withColumn("batch_id", F.lit(0).cast("long")).schema
        records = versioned.read_or_empty(self.spark, f"{self.root}/records", schema)
        known = records.filter((F.col("batch_id") < batch_id) & F.col("seq").between(least, greatest))
        versioned.write_once(batch.dropDuplicates(["kind", "seq"]).join(
            known.select("kind", "seq"), ["kind", "seq"], "left_anti"), output("records"))
        since = self.spark.read.schema(batch.schema).parquet(output("records")).agg(
            F.min("seq")).first()[0]
        if since is None:
            return

        before = self.segments(batch_id + 1)
        fold = self.newest_fold(before, since)
        segments = (before.withColumn("until", F.least("until", F.lit(since)))
                    .filter("since < until or through < until"))
        records = versioned.read_or_empty(self.spark, f"{self.root}/records", schema).filter(
            F.col("batch_id") <= batch_id)
        again = records.filter(F.col("seq") >= since)

        rules = records.filter((F.col("kind") == RULE) & (F.col("seq") > fold.through)
                               & (F.col("batch_id") > fold.batch)).select("seq", "rule.*")
        rules = self.folded(fold, "block_list", rules.limit(0)).unionByName(rules)
        products = again.filter(F.col("kind") == PRODUCT).select("seq", "product.*")
        checked = staged(P.check_products(M.block_products_asof(products, rules)), "checked")
        versioned.write_once(checked.filter("not valid").select(
            "seq", "product_id", "store_id", "reasons"), output("quarantine"))
        versioned.write_once(P.catalog_rows(checked.filter("valid").drop("valid", "reasons"))
                             .select(*CATALOG_FIELDS, "seq"), output("versions"))

        now = self.spark.createDataFrame([(batch_id, since, LAST, None)], before.schema)
        segments = staged(segments.unionByName(now), "segments")
        searches = again.filter(F.col("kind") == SEARCH).select("seq", "search.*")
        versions = self.versions(segments, fold)
        alive = staged(H.with_lifetimes(versions.drop("description", "images")), "versions")
        found = H.search_history(searches, alive)
        events = S.find_events(found, alive.withColumnRenamed("seq", "version"), version=("version",))
        L.append_event_log(events, f"{self.root}/event_log", batch_id)

        totals = staged(self.totals(segments, fold), "totals")
        landed = L.read_event_log(self.spark, f"{self.root}/event_log", ("seq", "batch_id"))
        changed = landed.filter((F.col("seq") >= since) & (F.col("batch_id").cast("long") > fold.batch))
        versioned.write_once(T.offer_records(totals.join(
            changed.select(F.col("log_user").alias("user")).distinct(), "user", "left_semi")
            .select("username", "events")), output("offers"))
        if (batch_id + 1) % self.fold_every == 0:
            versioned.write_once(C.latest_products(versions), output("catalog"))
            versioned.write_once(C.latest_by_key(rules, ["product_name"]), output("block_list"))
            versioned.write_once(totals, output("totals"))
            through = records.agg(F.max("seq")).first()[0]
            through = F.when(F.col("batch_id") == batch_id, through).otherwise(F.col("through"))
            segments = segments.withColumn("through", through)
        versioned.publish(self.spark, segments, f"{self.root}/segments", batch_id + 1)

    def catalog(self) -> DataFrame:
        """The catalog as it is now."""
        segments = self.segments()
        return C.latest_products(self.versions(segments, self.newest_fold(segments)))

    def offers(self) -> DataFrame:
        """Each shopper's find events so far."""
        segments = self.segments()
        return self.totals(segments, self.newest_fold(segments)).select("username", "events")


def open_shop(spark: SparkSession, tables_dir: str, root: str, fold_every: int = FOLD_EVERY) -> Shop:
    snapshot = P.parse_catalog_snapshot(read_table(spark, tables_dir, "catalog_snapshot"))
    return Shop(spark, root, snapshot, fold_every)


def start(shop: Shop, tables_dir: str, trigger: str = "30 seconds", max_files: int | None = None
          ) -> StreamingQuery:
    """Run the shop on what arrives in ``tables_dir``: every ``trigger``, or
    once through all that is there if that is "available"."""
    writer = (arriving(shop.spark, tables_dir, max_files).writeStream.queryName("shop")
              .option("checkpointLocation", f"{shop.root}/_checkpoint").foreachBatch(shop.take_in))
    when = {"availableNow": True} if trigger == "available" else {"processingTime": trigger}
    return writer.trigger(**when).start()


def shop_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the shop through all that has arrived and return each shopper's
    offers: the number of find events."""
    shop = open_shop(spark, tables_dir, root or new_run_dir(spark, "shop"))
    start(shop, tables_dir, "available").awaitTermination()
    return shop.offers()
