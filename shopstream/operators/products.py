"""Product records: normalisation, table constraints and the stored row shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import price_in_range, stock_in_range, to_money
from shopstream.schemas import IMAGES, PRICE, SPECIFICATIONS, TAGS

# Longest text the catalog table stores in each column, in characters.
TEXT_LIMIT = 100
SHORT_TEXT_LIMIT = 30


def one_per_seq(df: DataFrame) -> DataFrame:
    """One record per ``seq``: a redelivered record repeats its row exactly,
    so any copy will do. Partial aggregation removes copies before the shuffle."""
    return df.dropDuplicates(["seq"])


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def parsed_tags(text: Column) -> Column:
    tags = F.coalesce(F.from_json(text, TAGS), F.array().cast(TAGS))
    return F.transform(tags, lambda t: F.coalesce(t, F.lit("")))


def parsed_images(text: Column) -> Column:
    images = F.coalesce(F.from_json(text, IMAGES), F.array().cast(IMAGES))
    return F.transform(images, lambda i: F.struct(F.coalesce(i["url"], F.lit("")).alias("url"),
                                                  F.coalesce(i["alt"], F.lit("")).alias("alt")))


def parsed_specifications(text: Column) -> Column:
    spec = F.coalesce(F.from_json(text, SPECIFICATIONS), F.create_map().cast(SPECIFICATIONS))
    return F.transform_values(spec, lambda k, v: F.coalesce(v, F.lit("")))


def normalize_products(feed: DataFrame, *carried: str) -> DataFrame:
    """Project decoded product records onto the twelve product fields, with
    zero values for nulls everywhere (nested fields included) and nothing else
    changed: no trimming, no case change, order and out-of-range values kept.
    One output row per input row, with the columns named in ``carried``."""
    return feed.select(
        "seq",
        _text("product_id").alias("product_id"),
        _text("name").alias("name"),
        _text("sku").alias("sku"),
        _text("brand").alias("brand"),
        _text("category").alias("category"),
        _text("description").alias("description"),
        F.struct(F.coalesce("price_amount", F.lit(0.0)).alias("amount"),
                 _text("price_currency").alias("currency")).cast(PRICE).alias("price"),
        F.coalesce("available_stock", F.lit(0).cast("bigint")).alias("available_stock"),
        parsed_tags(F.col("tags")).alias("tags"),
        parsed_images(F.col("images")).alias("images"),
        parsed_specifications(F.col("specifications")).alias("specifications"),
        _text("store_id").alias("store_id"),
        *carried,
    )


# Constraint names, in the order rejects list them.
REASONS = ["product_id_length", "name_length", "sku_length", "brand_length", "category_length",
           "store_id_length", "currency_length", "tag_length", "price_range", "stock_range"]


def reasons(products: DataFrame | None = None) -> Column:
    """Array of the table constraints a normalised product violates, in
    constraint order; empty when the catalog table accepts it."""
    too_long = {c: F.char_length(F.col(c)) > TEXT_LIMIT
                for c in ["product_id", "name", "sku", "brand", "category", "store_id"]}
    checks = [(too_long["product_id"], "product_id_length"),
              (too_long["name"], "name_length"),
              (too_long["sku"], "sku_length"),
              (too_long["brand"], "brand_length"),
              (too_long["category"], "category_length"),
              (too_long["store_id"], "store_id_length"),
              (F.char_length(F.col("price.currency")) > SHORT_TEXT_LIMIT, "currency_length"),
              (F.exists("tags", lambda t: F.char_length(t) > SHORT_TEXT_LIMIT), "tag_length"),
              (~price_in_range(F.col("price.amount")), "price_range"),
              (~stock_in_range(F.col("available_stock")), "stock_range")]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def check_products(products: DataFrame) -> DataFrame:
    """Mark each normalised product valid or not, with every violated
    constraint. Empty strings, negative prices and negative stock are valid."""
    return products.withColumn("reasons", reasons()).withColumn(
        "valid", F.size("reasons") == 0)


def valid_products(products: DataFrame) -> DataFrame:
    return check_products(products).filter("valid").drop("valid", "reasons")


def rejected_products(products: DataFrame) -> DataFrame:
    return check_products(products).filter(~F.col("valid")).drop("valid")


def catalog_rows(products: DataFrame) -> DataFrame:
    """Stored catalog shape of valid products: price flattened and rounded to
    cents (half away from zero), stock narrowed to 32 bits. Extra columns
    (seq, ordering keys) are carried through."""
    extra = [c for c in products.columns
             if c not in {"product_id", "name", "sku", "brand", "category", "description",
                          "price", "available_stock", "tags", "images", "specifications",
                          "store_id"}]
    return products.select(
        *extra, "product_id", "store_id", "name", "sku", "brand", "category", "description",
        to_money(F.col("price.amount")).alias("price_amount"),
        F.col("price.currency").alias("price_currency"),
        F.col("available_stock").cast("int").alias("available_stock"),
        "tags", "images", "specifications")


def catalog_documents(catalog: DataFrame) -> DataFrame:
    """The inverse of :func:`catalog_rows`: stored rows back to the nested
    product (price as {amount, currency}, stock as a 64-bit number) plus its
    JSON document as the API returns it. Other columns are carried through."""
    extra = [c for c in catalog.columns if c not in CATALOG_COLUMNS]
    product = F.struct(
        "product_id", "name", "sku", "brand", "category", "description",
        F.struct(F.col("price_amount").cast("double").alias("amount"),
                 F.col("price_currency").alias("currency")).alias("price"),
        F.col("available_stock").cast("bigint").alias("available_stock"),
        "tags", "images", "specifications", "store_id")
    return catalog.select(*extra, product.alias("product")).select(
        *extra, "product.*", F.to_json("product").alias("document"))


CATALOG_COLUMNS = {"product_id", "store_id", "name", "sku", "brand", "category", "description",
                   "price_amount", "price_currency", "available_stock", "tags", "images",
                   "specifications"}


def parse_catalog_snapshot(snapshot: DataFrame) -> DataFrame:
    """Stored catalog rows with tags, images and specifications parsed from
    their JSON text."""
    return snapshot.select(
        "product_id", "store_id", "name", "sku", "brand", "category", "description",
        "price_amount", "price_currency", "available_stock",
        parsed_tags(F.col("tags")).alias("tags"),
        parsed_images(F.col("images")).cast(IMAGES).alias("images"),
        parsed_specifications(F.col("specifications")).alias("specifications"),
        "seq")
