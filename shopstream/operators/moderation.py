"""Moderation: the block list and the gate that drops blocked submissions.

Rules and products share one arrival order, ``seq``. A product is judged by
the rule in force for its exact name when it arrived (at equal ``seq`` the
rule counts first); blocking is never retroactive and unblocking replays
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.ranking import global_rank
from shopstream.operators.scans import ROWS_PER_SCAN, prev_and_next

LONG_MIN = -(2**63)
# Entries in a node of the search tree over a name's rule changes.
FANOUT = 200


def rule_changes(rules: DataFrame) -> DataFrame:
    """One change per ``seq`` (copies collapse), without nulls."""
    return rule_columns(rules.dropDuplicates(["seq"]), "changed_at")


def rule_columns(rules: DataFrame, *carried: str) -> DataFrame:
    """Null name as '' and a null (missing) flag as false, i.e. unblock."""
    return rules.select("seq", *carried, F.coalesce("product_name", F.lit("")).alias("product_name"),
                        F.coalesce("blocked", F.lit(False)).alias("blocked"))


def latest_rules(changes: DataFrame) -> DataFrame:
    """Block list: the flag of the latest change per exact name (last write
    wins; unblocked names stay with false). A plain aggregate, so each task
    pre-aggregates before the shuffle and a hot name costs nothing extra."""
    return (changes.groupBy("product_name")
            .agg(F.max_by("blocked", "seq").alias("blocked"), F.max("seq").alias("rule_seq")))


def block_intervals(changes: DataFrame, order: str = "seq",
                    rows_per_scan: int = ROWS_PER_SCAN) -> DataFrame:
    """Per name, the ``[blocked_from_seq, blocked_to_seq)`` spans in which it
    was blocked; ``blocked_to_seq`` is null while the block still holds.
    ``order`` names the arrival-order column (``seq``, or any orderable
    column such as a struct of timestamp and offsets); the span columns then
    hold values of that column.

    A span starts at a blocking change whose previous change unblocked (or
    did not exist) and ends at the next unblocking change. A name with more
    than ``rows_per_scan`` changes is scanned in buckets, so no task sorts a
    hot name's whole history.
    """
    marked = prev_and_next(changes, ["product_name"], order, F.col("blocked"),
                           ~F.col("blocked"), rows_per_scan)
    extra = ["changed_at"] if "changed_at" in changes.columns else []
    return (marked.filter(F.col("blocked") & ~F.coalesce("_prev", F.lit(False)))
            .select("product_name", F.col(order).alias("blocked_from_seq"),
                    F.col("_next").alias("blocked_to_seq"), *extra))


def search_tree(changes: DataFrame, order: str, fanout: int) -> list[DataFrame]:
    """The changes of every name as a search tree, one table for each level from
    the root down: ``_name``, the number ``_node`` of a node, and ``_entries``, at
    most ``fanout`` pairs of the first ``order`` ``at`` which something is found and
    what is ``found`` there: a node of the next level or, on the last one, the flag.
    """
    named = changes.select(F.col("product_name").alias("_name"), F.col(order).alias("_at"), "blocked")
    most = named.groupBy("_name").count().agg(F.max("count")).first()[0] or 0
    if most <= fanout:
        numbered = named.withColumn("_node", F.lit(0).cast("bigint"))
    else:
        numbered = global_rank(named, [F.col("_name"), F.col("_at")], "_node")
    entries = numbered.select("_name", "_node", F.struct(
        F.col("_at").alias("at"), F.col("blocked").alias("found")).alias("_entry"))
    levels = []
    while most > fanout:
        # Neighbours in the order share a node, so a name with n entries has n / fanout + 2 nodes at most.
        level = (entries.withColumn("_node", F.floor(F.col("_node") / fanout))
                 .groupBy("_name", "_node").agg(F.collect_list("_entry").alias("_entries")))
        levels.append(level)
        entries = level.select("_name", "_node", F.struct(
            F.array_min("_entries")["at"].alias("at"), F.col("_node").alias("found")).alias("_entry"))
        most = most // fanout + 2
    root = (entries.groupBy("_name").agg(F.collect_list("_entry").alias("_entries"))
            .withColumn("_node", F.lit(0).cast("bigint")))
    return [root, *reversed(levels)]


def with_flag_in_force(products: DataFrame, changes: DataFrame, order: str = "seq",
                       fanout: int = FANOUT) -> DataFrame:
    """Adds ``_blocked``: the flag of the latest change of the product's exact name
    at or before its ``order``; false when there is none.

    Each product walks down the search tree of its name, one equality join for each
    level. So its work grows with the logarithm of the name's changes, most names
    need one join, and adaptive execution broadcasts small levels and splits a hot
    name's products across tasks.
    """
    found = products.withColumn("_found", F.lit(0).cast("bigint"))
    for level in search_tree(changes, order, fanout):
        level = level.withColumnRenamed("_node", "_level_node")
        same = (F.col("name") == F.col("_name")) & (F.col("_found") == F.col("_level_node"))
        latest = F.array_max(F.filter("_entries", lambda entry: entry["at"] <= F.col(order)))
        found = (found.join(level, same, "left").withColumn("_found", latest["found"])
                 .drop("_name", "_level_node", "_entries"))
    return found.withColumn("_blocked", F.coalesce("_found", F.lit(False))).drop("_found")


def block_products_asof(products: DataFrame, changes: DataFrame, order: str = "seq",
                        key: str | None = None) -> DataFrame:
    """Products not blocked by the rule in force for their exact name at their
    arrival ``order`` (at an equal order the rule counts first).

    Where a column ``key`` tells the products apart, name it: then only key, name
    and order travel to the rules, not whole products. These are read twice for
    that, so leave it out where they are costly to compute.
    """
    if key is not None:
        judged = products.select(*dict.fromkeys([key, "name", order]))
        return products.join(blocked_products_asof(judged, changes, order).select(key), key, "left_anti")
    return with_flag_in_force(products, changes, order).filter(~F.col("_blocked")).drop("_blocked")


def blocked_products_asof(products: DataFrame, changes: DataFrame, order: str = "seq"
                          ) -> DataFrame:
    """The complement of :func:`block_products_asof`: products stopped on arrival."""
    return with_flag_in_force(products, changes, order).filter("_blocked").drop("_blocked")


def block_products_snapshot(products: DataFrame, block_list: DataFrame) -> DataFrame:
    """Products whose exact name is not blocked in the current block list,
    whatever the arrival order."""
    blocked = block_list.filter("blocked").select(F.col("product_name").alias("name"))
    return products.join(blocked, "name", "left_anti")


def blocked_submissions_by_name(blocked: DataFrame) -> DataFrame:
    """Per exact name: how many submissions were stopped, across how many
    stores, and the first and last such arrival."""
    return (blocked.groupBy("name")
            .agg(F.count("*").alias("blocked"), F.countDistinct("store_id").alias("stores"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def near_miss_blocks(catalog: DataFrame, block_list: DataFrame) -> DataFrame:
    """Catalog names that a block missed because they differ from the blocked name
    only in case or white space, with how many ``products`` and ``stores`` have
    each. A name similar to several blocked ones has a row for each of them."""
    def alike(name: str) -> Column:
        return F.btrim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " ")).alias("_alike")

    blocked = block_list.filter("blocked").select(F.col("product_name").alias("blocked_name"))
    names = (catalog.groupBy("name").agg(F.count("*").alias("products"),
                                         F.countDistinct("store_id").alias("stores"))
             .join(blocked, F.col("name") == F.col("blocked_name"), "left_anti"))
    return (names.select("*", alike("name")).join(blocked.select("*", alike("blocked_name")), "_alike")
            .select("blocked_name", "name", "products", "stores"))
