"""How long submissions take until the catalog holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.catalog import KEY
from shopstream.operators.ranking import median_per_group
from shopstream.operators.scans import prev_and_next


def commit_lags(submitted: DataFrame, stored: DataFrame, commits: DataFrame) -> DataFrame:
    """``lag`` in seconds from ``received_at`` of each submitted version (key,
    seq, received_at) to the first commit that holds it; one that a newer
    version, submitted or ``stored``, overtook before that commit has none.

    Versions and commits are laid in one arrival order, where the next commit
    after a version is the one that took it in. Of each key's versions between
    two commits, the newest is held.
    """
    taken_in = (commits.filter("committed_at is not null").groupBy(F.col("through_seq").alias("seq"))
                .agg(F.min("committed_at").alias("committed_at")))
    versions = (submitted.select(*KEY, "seq", "received_at", F.lit(True).alias("submitted"))
                .unionByName(stored.select(*KEY, "seq", F.lit(False).alias("submitted")),
                             allowMissingColumns=True))
    line = versions.unionByName(taken_in, allowMissingColumns=True).select(
        F.lit(0).alias("_line"), *KEY, "received_at", "submitted",
        F.struct("seq", F.isnull("submitted").alias("commit"), "committed_at").alias("at"))
    placed = (prev_and_next(line, ["_line"], "at", F.lit(0), F.col("at.commit"))
              .filter(~F.col("at.commit") & F.col("_next").isNotNull()))
    held = (placed.groupBy(*KEY, "_next")
            .agg(F.max_by(F.struct("submitted", "received_at"), F.struct("at.seq", "submitted"))
                 .alias("_held"))
            .filter("_held.submitted"))
    return held.select("store_id", ((F.unix_micros("_next.committed_at")
                                     - F.unix_micros("_held.received_at")) / 1e6).alias("lag"))


def lags_per_store(lags: DataFrame) -> DataFrame:
    """How many versions each store has, their median lag and the longest."""
    return median_per_group(lags, "store_id", "lag").select(
        "store_id", F.col("rows").alias("records"), F.col("median").alias("median_lag_seconds"),
        F.col("greatest").alias("max_lag_seconds"))
