"""Category suggestions for products, learned from products with a category.

A word speaks for a category as far as it is more frequent there than
elsewhere. The model is a table of (word, category, weight) with positive
weights only, so a category that shares no word with a product keeps just its
prior, and the best of those is the most frequent category. Learning and
suggesting are joins and aggregates.

A product has dozens of words, and each speaks for many categories. So the model
goes to the products, in parts if it is large, and these rows are summed where they
arise instead of being shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import staged

# Products by which a word's share in a category is drawn towards the average.
SMOOTHING = 30
# Scores are whole millionths, so that a sum doesn't depend on its order.
MILLIONTHS = 1_000_000
WEIGHTS_AT_ONCE = 250_000  # a larger model is broadcast in parts of about so many weights


def words(df: DataFrame, *carried: str) -> DataFrame:
    """(carried..., word) for every different word of a row: lower-cased runs
    of letters and digits of name, brand, description and tags."""
    text = F.concat_ws(" ", "name", "brand", "description", F.array_join("tags", " "))
    found = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return df.select(*carried, F.explode(found).alias("word")).filter("word != ''")


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The model of rows with a ``category``: (word, category, weight) and
    (category, prior). Rows without one are passed over."""
    labelled = labelled.filter("category is not null")
    sizes = labelled.groupBy("category").agg(F.count("*").alias("size"))
    total = sizes.select(F.sum("size")).scalar()
    priors = sizes.select("category", "size", (F.col("size") / total).alias("share"))
    counts = words(labelled, "category").groupBy("word", "category").agg(F.count("*").alias("here"))
    overall = counts.groupBy("word").agg(F.sum("here").alias("anywhere"))
    lift = F.log((F.col("here") / F.col("share") + SMOOTHING) / (F.col("anywhere") + SMOOTHING))
    weights = (counts.join(overall, "word").join(priors, "category")
               .select("word", "category", F.round(lift * MILLIONTHS).cast("bigint").alias("weight"))
               .filter("weight > 0"))
    return weights, priors.select(
        "category", F.round(F.log("share") * MILLIONTHS).cast("bigint").alias("prior"))


def suggest(products: DataFrame, weights: DataFrame, priors: DataFrame,
            key: str) -> DataFrame:
    """(key, suggested_category, score) for each product, unique by ``key``:
    the category with the greatest sum of its prior and the weights of the
    product's words. Null only if the model has no category."""
    model = staged(weights.join(priors, "category"), "category_model")
    parts = 1 + model.count() // WEIGHTS_AT_ONCE
    matched = reduce(DataFrame.union, [
        words(products, key).join(F.broadcast(
            model.filter(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)), "word")
        .select(key, "category", "prior", "weight") for part in range(parts)])
    scored = (matched.groupBy(key, "category")
              .agg((F.max("prior") + F.sum("weight")).alias("score"))
              .select(key, F.struct("score", "category").alias("choice")))
    best = scored.groupBy(key).agg(F.max("choice").alias("best"))
    commonest = priors.select(F.max(F.struct(F.col("prior").alias("score"), "category"))).scalar()
    return (products.select(key).join(best, key, "left")
            .withColumn("best", F.greatest("best", commonest))
            .select(key, F.col("best.category").alias("suggested_category"),
                    (F.col("best.score") / MILLIONTHS).alias("score")))
