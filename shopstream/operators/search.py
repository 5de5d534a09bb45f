"""Prefix search over the catalog, in bulk, and the find events it yields.

A search term becomes the LIKE pattern ``term || '%'`` matched against product
names ignoring case; the hit is the matching product with the smallest name
(UTF-8 byte order), then product_id, then store_id.

Answering every logged search with a theta join would cost searches times
products. Instead:

* searches collapse to distinct patterns, and the catalog to one candidate
  per lower-cased name (the smallest ``(name, product_id, store_id)``, since
  names equal ignoring case match the same patterns);
* after its leading '_' wildcards, every match has the pattern's next literal
  text at a fixed offset, so candidates are keyed by the name substrings at
  the (offset, length) pairs that occur and equi-joined to patterns;
* a pattern that is just that key plus the final '%' is decided by the join,
  one shaped ``key%literal%`` by a substring search after the key; only the
  others run the full LIKE test, on the pairs the key admits. The
  smallest candidate per pattern is the answer, joined back to every search.

A pattern that starts with '%' meets the names that hold the rarest three
letters of its literal text (fewer, if it has no three in a row). Only patterns
without any literal text meet every candidate, each task keeping its least one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import (anchored_literal, floating_literal, like_pattern,
                                       literal_runs, search_term, stretches)
from shopstream.schemas import PRICE

STRETCH = 3  # characters of a stretch by which names are looked up
FOUND, NOT_FOUND, INVALID = "found", "not_found", "invalid"


def prepare_searches(search_log: DataFrame) -> DataFrame:
    """One search per ``seq``; null username and term as ''; the term cut to
    its byte limit. Other columns are kept."""
    return search_columns(search_log.dropDuplicates(["seq"]))


def search_columns(search_log: DataFrame) -> DataFrame:
    return (search_log.withColumn("username", F.coalesce("username", F.lit("")))
            .withColumn("term", search_term(F.col("term"))))


def _candidates(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy(F.lower("name").alias("lname"))
            .agg(F.min(F.struct("name", "product_id", "store_id")).alias("best")))


def with_pattern(searches: DataFrame) -> DataFrame:
    """``searches`` with the LIKE ``pattern`` of their term, null if that is
    empty. Terms of nothing but wildcards that mean the same share a pattern, so
    there are at most 100 of those, whatever was searched."""
    pattern = like_pattern(F.col("term"))
    any_name = F.concat(F.repeat(F.lit("_"), F.char_length(F.replace(pattern, F.lit("%")))), F.lit("%"))
    return searches.withColumn("pattern", F.when(F.col("term") != "", F.when(
        pattern.rlike("^[%_]+$"), any_name).otherwise(pattern)))


def matching_names(patterns: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct LIKE ``pattern`` (lower-case) with the rows of ``names``
    whose lower-case name ``lname`` it matches."""
    skip, literal, plain = anchored_literal(F.col("pattern"))
    tail, floating = floating_literal(F.col("pattern"))
    longest = F.array_max(F.transform(literal_runs(F.col("pattern")), F.char_length))
    keyed = (patterns.select("pattern").distinct()
             .select("pattern", skip.alias("skip"), literal.alias("head"), plain.alias("plain"),
                     tail.alias("tail"), floating.alias("floating"),
                     F.when(longest > 0, F.least(longest, F.lit(STRETCH))).alias("stretch"))
             .withColumn("head_len", F.char_length("head")))
    anywhere = (F.col("head_len") == 0) & F.col("stretch").isNotNull()
    # Cut terms are at most 100 bytes, so skip + head_len <= 100: the shapes
    # are a small, bounded set.
    shapes = sorted((r[0], r[1], r[2] or 0) for r in keyed.select(
        "skip", "head_len", F.when(anywhere, F.col("stretch"))).distinct().collect())
    found = [_found_at_head(keyed.filter(~anywhere), names, heads)] if (
        heads := [shape[:2] for shape in shapes if not shape[2]]) else []
    if stretch_sizes := sorted({shape[2] for shape in shapes} - {0}):
        loose = names_with_rarest_stretch(keyed.filter(anywhere), names, stretch_sizes)
        found.append(loose.filter(F.like(F.col("lname"), F.col("pattern"), F.lit("\\"))))
    if not found:
        return keyed.select("pattern").crossJoin(names).limit(0)
    return reduce(DataFrame.union, found)


def _found_at_head(keyed: DataFrame, names: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """Patterns whose literal text starts at a fixed place, joined by that text."""
    shape = F.explode(F.array(*[F.struct(F.lit(a).alias("skip"), F.lit(b).alias("head_len"))
                                for a, b in shapes]))
    keys = (names.withColumn("_shape", shape)
            .select(*names.columns, "_shape.skip", "_shape.head_len")
            .filter(F.char_length("lname") >= F.col("skip") + F.col("head_len"))
            .withColumn("head", F.expr("substring(lname, skip + 1, head_len)")))
    # Decided by the key; by one substring search after the key; or by LIKE.
    found_after = F.expr("tail = '' OR locate(tail, lname, skip + head_len + 1) > 0")
    # Spark's size estimate leaves out the rows that explode adds and the text columns
    # of a pattern; without the hint, either side might be broadcast however large it is.
    matches = (keys.hint("merge").join(keyed, ["skip", "head_len", "head"])
               .filter(F.when(F.col("plain"), F.lit(True))
                       .when(F.col("floating"), found_after)
                       .otherwise(F.like(F.col("lname"), F.col("pattern"), F.lit("\\")))))
    return matches.select("pattern", *names.columns)


def names_with_rarest_stretch(keyed: DataFrame, names: DataFrame, sizes: list[int]) -> DataFrame:
    """What patterns without a fixed start could match, by an inverted index of
    the short stretches of text that names hold: each ``pattern`` (with the size of
    its ``stretch``) meets the names with the rarest stretch of its literal text."""
    pieces = F.flatten(F.transform(literal_runs(F.col("pattern")),
                                   lambda run: stretches(run, F.col("stretch"))))
    asked = keyed.select("pattern", F.explode(F.array_distinct(pieces)).alias("piece"))
    every = F.flatten(F.array(*(stretches(F.col("lname"), F.lit(size)) for size in sizes)))
    held = names.select("*", F.explode(every).alias("piece")).join(
        asked.select("piece").distinct(), "piece")
    times = held.groupBy("piece").agg(F.count("*").alias("names"))
    rarest = (asked.join(times, "piece", "left").groupBy("pattern")
              .agg(F.min(F.struct(F.coalesce("names", F.lit(0)), "piece")).alias("_rarest"))
              .select("pattern", "_rarest.piece"))
    return held.join(rarest, "piece").select("pattern", *names.columns)


def answer_patterns(patterns: DataFrame, catalog: DataFrame) -> DataFrame:
    """For distinct LIKE ``pattern`` values (lower-case), the first matching
    catalog product as ``hit`` struct(name, product_id, store_id); patterns
    without a match are absent."""
    return matching_names(patterns, _candidates(catalog)).groupBy("pattern").agg(
        F.min("best").alias("hit"))


def status(hit: Column) -> Column:
    """What became of a search with a ``term``, by its ``hit``."""
    return (F.when(F.col("term") == "", F.lit(INVALID))
            .when(hit.isNotNull(), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)))


def search_products(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer each prepared search: status 'found' with the hit's product_id,
    store_id and name, 'not_found', or 'invalid' for an empty term. Other
    search columns (``searched_at``...) are carried through."""
    s = with_pattern(searches)
    answers = answer_patterns(s.filter(F.col("term") != ""), catalog)
    joined = s.join(answers, "pattern", "left")
    extra = [c for c in searches.columns if c not in ("seq", "username", "term")]
    return joined.select("seq", "username", "term", status(F.col("hit")).alias("status"),
                         F.col("hit.product_id").alias("product_id"),
                         F.col("hit.store_id").alias("store_id"),
                         F.col("hit.name").alias("name"), *extra)


def find_product(catalog: DataFrame, term: str) -> DataFrame:
    """The single lookup: the first catalog row matching one term, or no row
    when the cut term is empty or nothing matches. A top-1 sort, which Spark
    plans as a per-task top-k followed by one small merge."""
    t = search_term(F.lit(term))
    hit = (catalog.filter(t != "")
           .filter(F.like(F.lower("name"), like_pattern(t), F.lit("\\")))
           .orderBy("name", "product_id", "store_id").limit(1))
    return hit


def find_events(results: DataFrame, catalog: DataFrame, keep_product_id: bool = False,
                version: tuple[str, ...] = ()) -> DataFrame:
    """Find events: found searches by named shoppers, carrying the matched
    product's attributes (not the term or product id, unless
    ``keep_product_id`` asks for the id, for reports by product). Where the
    catalog holds several versions of a product, ``version`` names the column
    that tells them apart in both tables."""
    hits = results.filter((F.col("status") == FOUND) & (F.col("username") != ""))
    extra = [c for c in results.columns
             if c not in ("seq", "username", "term", "status", "product_id", "store_id", "name",
                          *version)]
    products = catalog.select("product_id", "store_id", *version,
                              F.col("name").alias("product_name"),
                              "brand", "category", "price_amount", "price_currency", "tags",
                              "specifications")
    return (hits.join(products, ["product_id", "store_id", *version])
            .select("seq", "username", "product_name", "brand", "category",
                    F.struct(F.col("price_amount").cast("double").alias("amount"),
                             F.col("price_currency").alias("currency")).cast(PRICE).alias("price"),
                    "tags", "specifications", "store_id",
                    *(["product_id"] if keep_product_id else []), *extra))
