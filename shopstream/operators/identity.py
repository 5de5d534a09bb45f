"""Product identity: catalog rows that are the same article across stores.

Rows are linked when they share a product id, or share a non-empty sku; the
groups are the connected components of those links. The graph has a node for
each product id and for each sku, so a sku of very many products adds one link
for each of them, not for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.components import connected_components


def identity_groups(rows: DataFrame) -> DataFrame:
    """For each (product_id, store_id, sku) row: the least (product_id,
    store_id) of its group and the group's size."""
    product = F.concat(F.lit("p"), "product_id")
    links = rows.filter(F.col("sku") != "").select(
        product.alias("product"), F.concat(F.lit("s"), "sku").alias("sku")).distinct()
    reached = connected_components(links, "product", "sku")
    grouped = (rows.select("product_id", "store_id", product.alias("node"))
               .join(reached, "node", "left")
               .select("product_id", "store_id", F.coalesce("low", "node").alias("label")))
    groups = grouped.groupBy("label").agg(F.min(F.struct("product_id", "store_id")).alias("first"),
                                          F.count("*").alias("group_size"))
    return (grouped.join(groups, "label")
            .select("product_id", "store_id", F.col("first.product_id").alias("group_product_id"),
                    F.col("first.store_id").alias("group_store_id"), "group_size"))
