"""Benchmark passages in training documents, found with SQL expressions only.

Spaced seeds: a mask picks some words of a short window and ignores the
others, so a hash of the picked words survives a replaced word in between.
The hashes of all windows of a document meet those of the benchmark items, and
around each hit the item is laid over the document and compared word by word.
With these two masks every copy of an item of 8 to 60 words, with up to a
fifth of the words replaced, has at least one hit wherever the replacements are.
An item quoted in part, or with a word inserted, is known by a shorter stretch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import free_name, read, with_row_key, without
from shopstream.session import staged

MASKS = ["1111", "10111"]
LEAST_OVERLAP = 0.8
STRETCH_WORDS = 10  # so much of an item is enough, if LEAST_OVERLAP of it is equal
SEEDS_AT_ONCE = 500_000  # a larger benchmark is broadcast in blocks of about so many seeds
SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space."""
    return F.split(F.lower(F.btrim(text.cast("string"), F.lit(SPACE))), f"[{SPACE}]+")


def with_seeds(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``words``) once for each mask and window: ``at``, the
    place of the window's first word, and ``seed``."""
    span = max(map(len, MASKS))
    shifted = F.arrays_zip(*(F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0)))
                             .alias(f"w{i}") for i in range(span)))
    windows = rows.select("*", F.posexplode(shifted).alias("at", "_window"))
    seeds = []
    for nth, mask in enumerate(MASKS):
        picked = [F.col(f"_window.w{i}") for i, bit in enumerate(mask) if bit == "1"]
        seeds.append(F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(nth), *picked)))
    return (windows.select(*rows.columns, "at", F.explode(F.array(*seeds)).alias("seed"))
            .filter("seed is not null"))


def passages(docs: DataFrame, benchmark: DataFrame,
             least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, ``start`` (the
    item's first word in the document, counted from 0), ``item_words`` and
    ``equal_words``, where at least ``least_overlap`` of the item or of any
    STRETCH_WORDS words in a row of it are equal; also the document's ``file`` and ``place``, from the row key ``_key``.

    Null and empty texts match nothing, nor do items of under four words. Each
    of several items with one id or one text is reported.
    """
    items = staged(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                   .filter("size(words) >= 4").withColumn("item", F.monotonically_increasing_id()),
                   "benchmark")
    seeds = staged(with_seeds(items.select("item", "words")).select(
        "item", F.size("words").alias("length"), F.col("at").alias("item_at"), "seed").distinct(),
        "seeds")
    blocks = max(1, -(-seeds.count() // SEEDS_AT_ONCE))
    windows = with_seeds(docs.select("doc_id", "_key", words_of(F.col("text")).alias("words")))
    found = reduce(DataFrame.union, [
        _verified(windows, least_overlap, *(t.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
                             for t in (seeds, items))) for block in range(blocks)])
    return found.select("doc_id", "_key.file", "_key.place", "item_id", "start", "item_words",
                        "equal_words")


def _verified(windows: DataFrame, least_overlap: float, seeds: DataFrame,
              items: DataFrame) -> DataFrame:
    """The item laid over the document at each hit of a seed, where enough is equal.

    Of a document only the words under the item are kept, once for all hits that lay
    it there. So a long text with many hits takes no more memory than a short one.
    """
    start = F.col("at") - F.col("item_at")
    ahead = F.greatest(-F.col("start"), F.lit(0))  # item words before the document's first
    hits = (windows.join(F.broadcast(seeds), "seed").withColumn("start", start)
            .select("doc_id", "_key", "item", "start", F.slice(
                "words", F.col("start") + ahead + 1, F.col("length") - ahead).alias("under"))
            .distinct()
            .join(F.broadcast(items.withColumnRenamed("words", "item_text")), "item"))
    length = F.size("item_text")
    pairs = F.zip_with("under", F.slice("item_text", ahead + 1, length), lambda a, b: a == b)
    laid = hits.select("doc_id", "_key", "item", "item_id", "start", length.alias("item_words"),
                       pairs.alias("pairs")).withColumn("equal_words", _equal(F.col("pairs")))
    enough = least_overlap * STRETCH_WORDS
    places = F.sequence(F.lit(1), F.greatest(F.size("pairs") - STRETCH_WORDS + 1, F.lit(1)))
    stretch = F.exists(places, lambda at: _equal(
        F.slice("pairs", at, F.lit(STRETCH_WORDS))) >= enough)
    return laid.filter((F.col("equal_words") >= least_overlap * F.col("item_words"))
                       | ((F.col("equal_words") >= enough) & stretch)).drop("pairs")


def _equal(pairs: Column) -> Column:
    return F.size(F.filter(pairs, lambda same: same))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, one row for each place."""
    docs = with_row_key(read(spark, tables_dir).select("doc_id", "text"), "_key")
    return passages(docs, read(spark, tables_dir, "benchmark")).drop("file", "place")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all columns."""
    key = free_name(docs, "_row")
    keyed = with_row_key(docs, key)
    found = passages(keyed.select("doc_id", "text", F.col(key).alias("_key")), benchmark)
    return without(keyed, key, found.select(F.struct("file", "place").alias(key)).distinct())
