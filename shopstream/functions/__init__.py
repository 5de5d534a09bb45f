"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, kept by exploding a zero- or
    one-element array instead of a filter. A filter on a computed column is
    pushed below the projection that computes it, so expensive expressions
    (JSON parsing, regex chains) would run once for the filter and again for
    the projection; the explode keeps them to one evaluation per row."""
    keep = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.withColumn("_keep", F.explode(keep)).drop("_keep")
