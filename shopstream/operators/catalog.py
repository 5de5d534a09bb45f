"""The catalog: latest version per (product_id, store_id), merges and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.scans import ROWS_PER_SCAN, prev_and_next
from shopstream.schemas import CATALOG_FIELDS

KEY = ["product_id", "store_id"]


def latest_by_key(rows: DataFrame, key: list[str], order: str | list[str] = "seq") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Written as an aggregate (``max_by`` over a struct of the row) rather than
    a ranking window, so every task keeps only its local winner per key before
    the shuffle; a key with many versions never lands whole in one task.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    value_cols = [c for c in rows.columns if c not in key]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    return (rows.groupBy(*key)
            .agg(F.max_by(F.struct(*value_cols), ordering).alias("_v"))
            .select(*key, *[F.col("_v")[c].alias(c) for c in value_cols]))


def latest_products(candidates: DataFrame) -> DataFrame:
    """Catalog from catalog-shaped candidates: the highest ``seq`` per key,
    also when several versions arrive together. A rename is just a newer
    version."""
    return latest_by_key(candidates.select(*CATALOG_FIELDS, "seq"), KEY).select(
        *CATALOG_FIELDS, "seq")


def upsert_catalog(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge catalog-shaped changes into the stored catalog: new keys are
    inserted, existing keys take the version with the highest ``seq`` (so a
    replayed old record changes nothing), and no key is ever deleted."""
    both = stored.select(*CATALOG_FIELDS, "seq").unionByName(changes.select(*CATALOG_FIELDS, "seq"))
    return latest_products(both)


def catalog_change_summary(old: DataFrame, new: DataFrame) -> DataFrame:
    """Which keys of the new catalog were inserted, updated or left unchanged."""
    o = old.select(*KEY, F.col("seq").alias("old_seq"))
    n = new.select(*KEY, F.col("seq").alias("new_seq"))
    return (n.join(o, KEY, "left")
            .withColumn("change", F.when(F.col("old_seq").isNull(), "inserted")
                        .when(F.col("old_seq") != F.col("new_seq"), "updated")
                        .otherwise("unchanged"))
            .select(*KEY, "change", "old_seq", "new_seq"))


def catalog_by_category(catalog: DataFrame) -> DataFrame:
    """Assortment per category and currency: products, in stock, price range."""
    return (catalog.groupBy("category", "price_currency")
            .agg(F.count("*").alias("products"),
                 F.count(F.when(F.col("available_stock") > 0, 1)).alias("in_stock"),
                 F.min("price_amount").alias("min_price"),
                 F.max("price_amount").alias("max_price"),
                 F.avg(F.col("price_amount").cast("double")).alias("avg_price")))


def price_history(versions: DataFrame, rows_per_scan: int = ROWS_PER_SCAN) -> DataFrame:
    """Price intervals per key: consecutive versions with the same price merge;
    ``to_seq`` is the first seq of the next interval (null for the current).
    Both steps are ordered scans per key that split a hot key into buckets."""
    price = F.struct("price_amount", "price_currency")
    marked = prev_and_next(versions, KEY, "seq", price, F.lit(False), rows_per_scan)
    starts = marked.filter(F.col("_prev").isNull() | (F.col("_prev") != price)).drop("_prev", "_next")
    bounded = prev_and_next(starts, KEY, "seq", F.lit(0), F.lit(True), rows_per_scan)
    return bounded.select(*KEY, F.col("seq").alias("from_seq"), F.col("_next").alias("to_seq"),
                          "price_amount", "price_currency")


def approx_price_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile price per category and currency, from
    a mergeable quantile sketch (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx("price_amount", [0.5, 0.9, 0.99], accuracy)
    return (catalog.groupBy("category", "price_currency").agg(q.alias("_q"))
            .select("category", "price_currency",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(18,2)").alias("p99")))
