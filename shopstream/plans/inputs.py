"""Prepared inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import moderation as M
from shopstream.operators import products as P
from shopstream.sources.tables import read_table


def feed_records(spark: SparkSession, tables_dir: str, *carried: str) -> DataFrame:
    """product_feed, one record per seq, normalised to the twelve product fields,
    with the columns named in ``carried``."""
    feed = read_table(spark, tables_dir, "product_feed")
    return P.normalize_products(P.one_per_seq(feed), *carried)


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rule_changes(read_table(spark, tables_dir, "rule_changes"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalog with tags, images and specifications parsed."""
    return P.parse_catalog_snapshot(read_table(spark, tables_dir, "catalog_snapshot"))


def allowed_records(spark: SparkSession, tables_dir: str, *carried: str) -> DataFrame:
    return M.block_products_asof(feed_records(spark, tables_dir, *carried),
                                 changes(spark, tables_dir), key="seq")


def accepted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records kept by moderation and valid, in catalog row shape."""
    return P.catalog_rows(P.valid_products(allowed_records(spark, tables_dir)))


def day(ts_col: str) -> F.Column:
    return F.to_date(F.col(ts_col)).alias("day")
