"""Ranking helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import staged


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..n per group (ties broken by ``order``). Spark plans the
    ``row_number() <= n`` filter as a per-task group limit before the shuffle,
    so each task forwards at most n rows per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N (bigint) in ``order`` without gathering them in
    one task.

    Rows are range-partitioned by the order and sorted within partitions;
    ``monotonically_increasing_id`` then holds the partition in its upper bits
    and the row's place there in its lower 33. The rows are written with that
    id before anything is counted, so the numbers stay consistent however
    often they are read. One row count per partition gives its offset.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = staged(ordered.withColumn("_slot", F.monotonically_increasing_id()), "ranked")
    numbered = numbered.withColumn("_part", F.shiftright("_slot", 33))
    offsets, total = [], 0
    for part, size in sorted(tuple(r) for r in numbered.groupBy("_part").count().collect()):
        offsets.append((part, total))
        total += size
    before = df.sparkSession.createDataFrame(offsets, "_part bigint, _before bigint")
    place = F.col("_slot").bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.join(F.broadcast(before), "_part")
            .withColumn(rank_col, place + F.col("_before") + 1)
            .drop("_slot", "_part", "_before"))


def median_per_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact ``median`` of ``value`` per ``group`` (the mean of the two middle
    values of an even number), with the number of ``rows`` and the ``greatest``
    value. The middle is found by rank, so no group is gathered in one place."""
    ranked = global_rank(df.select(group, value), [F.col(group), F.col(value)], "_rank")
    groups = ranked.groupBy(F.col(group).alias("_group")).agg(
        F.count("*").alias("rows"), F.max(value).alias("greatest"), F.min("_rank").alias("_first"))
    low = F.col("_first") + F.floor((F.col("rows") - 1) / 2)
    high = F.col("_first") + F.floor(F.col("rows") / 2)
    return (ranked.join(groups, F.col(group).eqNullSafe(F.col("_group")))
            .filter(F.col("_rank").between(low, high))
            .groupBy(group, "rows", "greatest").agg(F.avg(value).alias("median")))
