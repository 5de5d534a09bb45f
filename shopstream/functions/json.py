"""Strict JSON typing on top of Spark's VARIANT type.

``from_json`` is forgiving: it wraps a lone object in an array, turns numbers
into strings and nulls a mistyped value. The jobs must instead reject a body
whose fields have the wrong JSON type, as a typed decoder would. Parsing to a
VARIANT keeps each value's JSON type, which ``schema_of_variant`` exposes;
``try_parse_json`` also refuses duplicate keys and truncated text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import IMAGES, PRICE, SPECIFICATIONS, TAGS

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_TYPES = INTEGER_TYPES + ["FLOAT", "DOUBLE"]


def parse(text: Column) -> Column:
    """VARIANT of ``text``, or null when it is not one valid JSON document."""
    return F.try_parse_json(text)


def jtype(v: Column, path: str = "$") -> Column:
    """JSON type name at ``path``: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' (null)...
    Null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _absent_or(t: Column, cond: Column) -> Column:
    return t.isNull() | (t == "VOID") | cond


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(jtype(v, path).startswith("OBJECT<"), F.lit(False))


def is_array(v: Column, path: str = "$") -> Column:
    return F.coalesce(jtype(v, path).startswith("ARRAY<"), F.lit(False))


def string_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    return _absent_or(t, t == "STRING")


def boolean_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    return _absent_or(t, t == "BOOLEAN")


def _is_number_type(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL(")


def _is_integer_type(t: Column) -> Column:
    # A fraction of zero (1.0) has a decimal type.
    return t.isin(*INTEGER_TYPES)


def number_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    return _absent_or(t, _is_number_type(t))


def integer_ok(v: Column, path: str) -> Column:
    """An integral JSON number that fits a 64-bit integer (no fraction, no exponent)."""
    t = jtype(v, path)
    fits = F.try_variant_get(v, path, "bigint").isNotNull()
    return _absent_or(t, _is_integer_type(t) & fits)


def string_array_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    items = F.try_variant_get(v, path, "array<variant>")
    all_strings = F.forall(items, lambda x: F.schema_of_variant(x).isin("STRING", "VOID"))
    return _absent_or(t, t.startswith("ARRAY<") & all_strings)


def string_map_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    entries = F.try_variant_get(v, path, "map<string,variant>")
    all_strings = F.forall(F.map_values(entries),
                           lambda x: F.schema_of_variant(x).isin("STRING", "VOID"))
    return _absent_or(t, t.startswith("OBJECT<") & all_strings)


def price_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    return _absent_or(t, t.startswith("OBJECT<") & number_ok(v, path + ".amount")
                      & string_ok(v, path + ".currency"))


def images_ok(v: Column, path: str) -> Column:
    t = jtype(v, path)
    items = F.try_variant_get(v, path, "array<variant>")

    def image_ok(x: Column) -> Column:
        xt = F.schema_of_variant(x)
        return (xt == "VOID") | (xt.startswith("OBJECT<") & string_ok(x, "$.url")
                                 & string_ok(x, "$.alt"))

    return _absent_or(t, t.startswith("ARRAY<") & F.forall(items, image_ok))


# Typed fields of a product object and the check each must pass.
PRODUCT_CHECKS = {
    "product_id": string_ok, "name": string_ok, "sku": string_ok, "brand": string_ok,
    "category": string_ok, "description": string_ok, "store_id": string_ok,
    "price": price_ok, "available_stock": integer_ok, "tags": string_array_ok,
    "images": images_ok, "specifications": string_map_ok,
}

# Typed fields of a find event object and the check each must pass.
EVENT_CHECKS = {
    "username": string_ok, "product_name": string_ok, "brand": string_ok,
    "category": string_ok, "store_id": string_ok, "price": price_ok,
    "tags": string_array_ok, "specifications": string_map_ok,
}


def first_type_error(v: Column, checks: dict, prefix: str = "$") -> Column:
    """Name of the first field failing its type check, or null when all pass."""
    expr = F.lit(None).cast("string")
    for name in reversed(list(checks)):
        expr = F.when(~checks[name](v, f"{prefix}.{name}"), F.lit(name)).otherwise(expr)
    return expr


def get_string(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "string"), F.lit(""))


def get_price(v: Column, path: str) -> Column:
    return F.struct(
        F.coalesce(F.try_variant_get(v, path + ".amount", "double"), F.lit(0.0)).alias("amount"),
        get_string(v, path + ".currency").alias("currency"))


def get_tags(v: Column, path: str) -> Column:
    tags = F.coalesce(F.try_variant_get(v, path, "array<string>"), F.array().cast(TAGS))
    return F.transform(tags, lambda t: F.coalesce(t, F.lit("")))


def get_images(v: Column, path: str) -> Column:
    items = F.coalesce(F.try_variant_get(v, path, "array<variant>"),
                       F.array().cast("array<variant>"))
    return F.transform(items, lambda x: F.struct(get_string(x, "$.url").alias("url"),
                                                 get_string(x, "$.alt").alias("alt"))
                       ).cast(IMAGES)


def get_specifications(v: Column, path: str) -> Column:
    spec = F.coalesce(F.try_variant_get(v, path, "map<string,string>"),
                      F.create_map().cast(SPECIFICATIONS))
    return F.transform_values(spec, lambda k, x: F.coalesce(x, F.lit("")))


def product_columns(v: Column, prefix: str = "$") -> list[Column]:
    """The twelve product fields of a checked product object, zero values for
    missing or null fields."""
    p = prefix
    return [
        get_string(v, f"{p}.product_id").alias("product_id"),
        get_string(v, f"{p}.name").alias("name"),
        get_string(v, f"{p}.sku").alias("sku"),
        get_string(v, f"{p}.brand").alias("brand"),
        get_string(v, f"{p}.category").alias("category"),
        get_string(v, f"{p}.description").alias("description"),
        get_price(v, f"{p}.price").cast(PRICE).alias("price"),
        F.coalesce(F.try_variant_get(v, f"{p}.available_stock", "bigint"),
                   F.lit(0).cast("bigint")).alias("available_stock"),
        get_tags(v, f"{p}.tags").alias("tags"),
        get_images(v, f"{p}.images").alias("images"),
        get_specifications(v, f"{p}.specifications").alias("specifications"),
        get_string(v, f"{p}.store_id").alias("store_id"),
    ]


def event_columns(v: Column, prefix: str = "$") -> list[Column]:
    """The eight find-event fields of a checked event object."""
    p = prefix
    return [
        get_string(v, f"{p}.username").alias("username"),
        get_string(v, f"{p}.product_name").alias("product_name"),
        get_string(v, f"{p}.brand").alias("brand"),
        get_string(v, f"{p}.category").alias("category"),
        get_price(v, f"{p}.price").cast(PRICE).alias("price"),
        get_tags(v, f"{p}.tags").alias("tags"),
        get_specifications(v, f"{p}.specifications").alias("specifications"),
        get_string(v, f"{p}.store_id").alias("store_id"),
    ]
