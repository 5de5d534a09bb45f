"""Product path jobs: moderation, constraints, the catalog and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import catalog as C
from shopstream.operators import categories as G
from shopstream.operators import moderation as M
from shopstream.operators import products as P
from shopstream.operators.freshness import commit_lags, lags_per_store
from shopstream.plans.inputs import (accepted_rows, allowed_records, catalog, changes,
                                     feed_records)
from shopstream.schemas import CATALOG
from shopstream.session import new_run_dir
from shopstream.sources import bucketed, versioned
from shopstream.sources.tables import read_table


def normalize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product_feed row projected onto the twelve product fields, no nulls."""
    return P.normalize_products(read_table(spark, tables_dir, "product_feed"))


def check_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record with its validity and every violated constraint."""
    return P.check_products(feed_records(spark, tables_dir)).select(
        "seq", "product_id", "store_id", "valid", "reasons")


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records in the stored catalog row shape."""
    return P.catalog_rows(P.valid_products(feed_records(spark, tables_dir)))


def latest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block list: latest flag per exact product name."""
    return M.latest_rules(changes(spark, tables_dir))


def block_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product name, the seq spans during which it was blocked."""
    return M.block_intervals(changes(spark, tables_dir))


def block_products_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions kept by the rule in force for their name on arrival."""
    return M.block_products_asof(feed_records(spark, tables_dir), changes(spark, tables_dir)
                                 ).select("seq", "product_id", "store_id", "name")


def block_products_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions tested against the current block list."""
    block_list = M.latest_rules(changes(spark, tables_dir))
    return M.block_products_snapshot(feed_records(spark, tables_dir), block_list).select(
        "seq", "product_id", "store_id", "name")


def blocked_submissions_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product name, how many submissions moderation stopped."""
    blocked = M.blocked_products_asof(feed_records(spark, tables_dir), changes(spark, tables_dir))
    return M.blocked_submissions_by_name(blocked)


def latest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog built from allowed, valid submissions alone."""
    return C.latest_products(accepted_rows(spark, tables_dir))


def merge_into_catalog(spark: SparkSession, tables_dir: str, rows: DataFrame, root: str
                       ) -> DataFrame:
    """Merge catalog-shaped ``rows`` into the catalog kept at ``root`` and return
    it. Where none is kept yet, it starts from the stored catalog in ``tables_dir``;
    from then on a merge writes only the buckets that it changes."""
    rows = rows.select(*CATALOG.names)
    if bucketed.latest_version(spark, root) is None:
        bucketed.create(C.upsert_catalog(catalog(spark, tables_dir), rows), root, C.KEY)
    else:
        bucketed.merge(rows, root, C.KEY)
    return bucketed.read(spark, root, CATALOG)


def upsert_catalog(spark: SparkSession, tables_dir: str, output_root: str | None = None
                   ) -> DataFrame:
    """The stored catalog merged with every valid feed record (no moderation).
    With the same ``output_root`` again, the feed is merged into the catalog there."""
    changes_ = P.catalog_rows(P.valid_products(feed_records(spark, tables_dir)))
    return merge_into_catalog(spark, tables_dir, changes_,
                              output_root or new_run_dir(spark, "upsert_catalog"))


def refreshed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after a feed run, as a plan (not yet written)."""
    return C.upsert_catalog(catalog(spark, tables_dir), accepted_rows(spark, tables_dir))


def catalog_refresh_job(spark: SparkSession, tables_dir: str,
                        output_root: str | None = None) -> DataFrame:
    """The product path: moderate the feed by rules in force on arrival, set
    aside invalid records with their reasons, and merge the rest into the stored
    catalog as a new version (readers of the old version are never disturbed; a
    re-run changes nothing). With the same ``output_root`` again, the feed is merged
    into the catalog there, and only what it changes is written."""
    root = output_root or new_run_dir(spark, "catalog_refresh")
    allowed = M.block_products_asof(feed_records(spark, tables_dir), changes(spark, tables_dir))
    # One pass stages every moderated record with its verdict; the invalid
    # ones are the quarantine, the valid ones feed the merge.
    staged = f"{root}/checked"
    versioned.write_once(P.check_products(allowed), staged)
    checked = spark.read.parquet(staged)
    rows = P.catalog_rows(checked.filter("valid").drop("valid", "reasons"))
    return merge_into_catalog(spark, tables_dir, rows, f"{root}/catalog")


def quarantine(spark: SparkSession, refresh_root: str) -> DataFrame:
    """Records a refresh run set aside, with every violated constraint."""
    return (spark.read.parquet(f"{refresh_root}/checked").filter(~F.col("valid"))
            .select("seq", "product_id", "store_id", "reasons"))


def near_miss_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For moderators: products in the refreshed catalog whose name differs from a
    blocked one only in case or white space."""
    return M.near_miss_blocks(refreshed_catalog(spark, tables_dir),
                              M.latest_rules(changes(spark, tables_dir)))


def catalog_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalog keys a feed run inserted, updated or left unchanged."""
    old = read_table(spark, tables_dir, "catalog_snapshot").select("product_id", "store_id", "seq")
    return C.catalog_change_summary(old, refreshed_catalog(spark, tables_dir))


def catalog_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assortment overview per category and currency."""
    return C.catalog_by_category(read_table(spark, tables_dir, "catalog_snapshot"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quantiles per category and currency."""
    return C.approx_price_quantiles(read_table(spark, tables_dir, "catalog_snapshot"))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price intervals per product and store across stored and accepted versions."""
    stored = catalog(spark, tables_dir).select("product_id", "store_id", "seq", "price_amount",
                                               "price_currency")
    incoming = accepted_rows(spark, tables_dir).select("product_id", "store_id", "seq",
                                                       "price_amount", "price_currency")
    return C.price_history(stored.unionByName(incoming))


def store_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: submissions blocked on arrival, rejected as invalid, accepted."""
    records = feed_records(spark, tables_dir)
    allowed = M.block_products_asof(records, changes(spark, tables_dir)).select(
        "seq", F.lit(True).alias("_allowed"))
    checked = P.check_products(records.join(allowed, "seq", "left"))
    kind = (F.when(F.col("_allowed").isNull(), "blocked")
            .when(~F.col("valid"), "invalid").otherwise("accepted"))
    return (checked.withColumn("_kind", kind).groupBy("store_id")
            .agg(F.count("*").alias("submissions"),
                 F.count(F.when(F.col("_kind") == "blocked", 1)).alias("blocked"),
                 F.count(F.when(F.col("_kind") == "invalid", 1)).alias("invalid"),
                 F.count(F.when(F.col("_kind") == "accepted", 1)).alias("accepted")))


def reject_reasons_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each constraint rejects records, and across how many stores."""
    checked = P.check_products(feed_records(spark, tables_dir))
    return (checked.select("store_id", F.explode("reasons").alias("reason"))
            .groupBy("reason")
            .agg(F.count("*").alias("records"), F.countDistinct("store_id").alias("stores")))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input stream, the seqs delivered more than once and whether all
    copies are identical. Rows are compared by the least and greatest hash of
    all columns per seq, so no group of copies is gathered in one place. Whether
    a column is null is hashed too, as the hash passes over nulls."""
    out = None
    for stream in ["product_feed", "rule_changes", "search_log"]:
        df = read_table(spark, tables_dir, stream)
        row = F.xxhash64(*df.columns, *(F.isnull(c) for c in df.columns))
        per_seq = (df.groupBy("seq")
                   .agg(F.count("*").alias("copies"),
                        (F.min(row) == F.max(row)).alias("identical"))
                   .filter(F.col("copies") > 1)
                   .select(F.lit(stream).alias("stream"), "seq", "copies",
                           "identical"))
        out = per_seq if out is None else out.unionByName(per_seq)
    return out


def catalog_db_export(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                      table: str = "products", properties: dict[str, str] | None = None
                      ) -> DataFrame:
    """The stored catalog in the relational table's row shape; with a JDBC
    URL the rows are also upserted into the table by (product_id, store_id)."""
    from shopstream.sources import relational as R
    rows = R.to_table_rows(catalog(spark, tables_dir))
    if jdbc_url:
        R.write_jdbc(spark, rows, jdbc_url, table, properties or {})
    return rows


def catalog_db_import(spark: SparkSession, tables_dir: str, jdbc_url: str | None = None,
                      table: str = "products", properties: dict[str, str] | None = None
                      ) -> DataFrame:
    """Typed catalog rows read back from the relational table. Without a JDBC
    URL the table's rows come straight from the export shape, which checks
    that the exchange format round-trips."""
    from shopstream.sources import relational as R
    if jdbc_url:
        return R.read_jdbc(spark, jdbc_url, table, properties or {})
    return R.from_table_rows(R.to_table_rows(catalog(spark, tables_dir)))


def stage_batches(spark: SparkSession, rows: DataFrame, root: str, batch: F.Column) -> None:
    """Stage accepted catalog rows as batches (``batch`` gives each row's
    integer batch id) in one write; each batch counts once committed."""
    versioned.publish_partitions(spark, rows, f"{root}/batches", batch)


def compact_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Fold the batches committed since the last fold into the base catalog and
    return it. Version ``n`` of the base holds every batch below ``n``, so batch ids
    must rise. Only the buckets that a batch changes are written, and readers of
    the old base are untouched."""
    base = f"{root}/base"
    folded = bucketed.latest_version(spark, base)
    new = sorted(r.version for r in versioned.committed(spark, f"{root}/batches")
                 .filter(F.col("version") >= folded).collect())
    if new:
        batches = spark.read.parquet(*[versioned.version_path(f"{root}/batches", b) for b in new])
        bucketed.merge(batches.select(*CATALOG.names), base, C.KEY, version=new[-1] + 1)
    return bucketed.read(spark, base, CATALOG)


def catalog_compaction(spark: SparkSession, tables_dir: str, batches: int = 4,
                       root: str | None = None) -> DataFrame:
    """Periodic compaction: the stored catalog is the first base, the feed's
    accepted records are staged as batches (split by seq), and one fold merges
    them into the next base."""
    root = root or new_run_dir(spark, "catalog_compaction")
    bucketed.create(C.latest_products(catalog(spark, tables_dir)), f"{root}/base", C.KEY)
    stage_batches(spark, accepted_rows(spark, tables_dir), root,
                  F.pmod(F.col("seq"), F.lit(batches)))
    return compact_catalog(spark, root)


def product_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows grouped into articles shared across stores (by product id
    or non-empty sku, transitively)."""
    from shopstream.operators.identity import identity_groups
    from shopstream.session import work_dir
    work_dir(spark)
    rows = read_table(spark, tables_dir, "catalog_snapshot").select("product_id", "store_id", "sku")
    return identity_groups(rows)


def category_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested category for each submitted record (one per seq), learned
    from the words of the stored catalog."""
    weights, priors = G.train(catalog(spark, tables_dir))
    records = feed_records(spark, tables_dir)
    suggested = G.suggest(records, weights, priors, "seq")
    return records.select("seq", "product_id", "store_id", "category").join(suggested, "seq")


def category_backtest(spark: SparkSession, tables_dir: str,
                      cutoff: str = "2026-03-22 00:00:00 UTC", output_root: str | None = None
                      ) -> DataFrame:
    """How well categories can be suggested: learn from the products filed by
    hand before ``cutoff`` and suggest one for each listed since. The share of
    right suggestions, for each category and overall (category null), is
    written beside the suggestions."""
    root = output_root or new_run_dir(spark, "category_backtest")
    items = read_table(spark, tables_dir, "curated_products").withColumn(
        "tags", P.parsed_tags(F.col("tags")))
    earlier = F.col("listed_at") < F.lit(cutoff).cast("timestamp")
    later = items.filter(~earlier)
    suggested = G.suggest(later, *G.train(items.filter(earlier)), "item_id")
    result = versioned.publish_next(
        spark, later.select("item_id", "category").join(suggested, "item_id").select(
            "item_id", "category", F.col("suggested_category").alias("suggested")),
        f"{root}/suggestions")
    right = F.avg((F.col("category") == F.col("suggested")).cast("int")).alias("right")
    versioned.publish_next(spark, result.filter("category is not null").rollup("category").agg(
        F.count("*").alias("items"), right), f"{root}/accuracy")
    return result


def catalog_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, how long accepted submissions take from being received to
    the first commit of the catalog that holds them."""
    accepted = P.valid_products(allowed_records(spark, tables_dir, "received_at"))
    lags = commit_lags(accepted, read_table(spark, tables_dir, "catalog_snapshot"),
                       read_table(spark, tables_dir, "catalog_commits"))
    return lags_per_store(lags)
