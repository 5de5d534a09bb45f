"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits, and
linked documents form groups. Different fingerprints are compared once each,
however many documents share them. Pairs to compare come from equal parts: if
fingerprints differ in at most two bits, at least four of six parts are equal.
Each fingerprint also carries its distances to fixed reference fingerprints.
By the triangle inequality no such distance can differ by more than the two
fingerprints do, so a pair with a larger coordinate difference is discarded;
the survivors are verified bit by bit. A fingerprint has at most 2,080 others
within two bits, so the links grow with the fingerprints, not with their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import free_name, read, with_row_key, without
from shopstream.operators.components import connected_components
from shopstream.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
PARTS = 4  # equal parts that a pair within MAX_BITS has at least
# Reference fingerprints: 16, from the digests of "0" to "15".
PIVOTS = [int.from_bytes(hashlib.sha256(str(i).encode()).digest()[:8], "big", signed=True)
          for i in range(16)]
HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (signed): a bit is 1 if it is 1 in
    over half of their XXH64 hashes. ASCII letters count as lower case, and
    words are what ASCII white space separates. A text of fewer words is one
    shingle; without words, the fingerprint is 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False))
    count, ones = len(found) - size + 1, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    for at in range(0, count, HASHES_AT_ONCE):
        some = np.fromiter(hashes, ">u8", min(HASHES_AT_ONCE, count - at))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row key ``_key`` and ``bits`` of each row of ``docs``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(t.as_py(), words) for t in batch.column("text")]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(bits, pa.int64())],
                                             names=[*kept.schema.names, "bits"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "_key.file", "_key.place",
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, file bigint, place bigint, bits bigint")


def part_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks (signed) of every choice of PARTS out of PARTS + max_bits
    parts of the 64 bits."""
    edges = np.linspace(0, 64, PARTS + max_bits + 1).astype(int)
    parts = [sum(1 << b for b in range(lo, hi))
             for lo, hi in zip(edges, edges[1:], strict=False)]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(parts, PARTS)]


def _packed_distances(pivots: list[int]) -> Column:
    """Distances of ``bits`` to up to 8 pivots, one byte each."""
    return reduce(Column.bitwiseOR, [
        F.shiftleft(F.bit_count(F.col("bits").bitwiseXOR(F.lit(p))).cast("bigint"), 8 * i)
        for i, p in enumerate(pivots)])


def links(different: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of ``bits`` that differ in at most ``max_bits``."""
    tables = [PIVOTS[i:i + 8] for i in range(0, len(PIVOTS), 8)]
    parts = F.array(*(F.struct(F.lit(i).alias("part"),
                               F.col("bits").bitwiseAND(F.lit(m)).alias("same"))
                      for i, m in enumerate(part_masks(max_bits))))
    keyed = different.select("bits", *(_packed_distances(t).alias(f"far{i}")
                                       for i, t in enumerate(tables)), F.inline(parts))
    a, b = keyed.alias("a"), keyed.alias("b")

    def distance(side: str, table: int, nth: int) -> Column:
        return F.shiftright(f"{side}.far{table}", 8 * nth).bitwiseAND(F.lit(127))

    near = [F.abs(distance("a", t, i) - distance("b", t, i)) <= max_bits
            for t, pivots in enumerate(tables) for i in range(len(pivots))]
    verified = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    return (a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.same") == F.col("b.same"))
                   & (F.col("a.bits") < F.col("b.bits")) & reduce(Column.__and__, near) & verified)
            .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b")))


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprints`` with ``best``: doc_id and place of the row of the same
    group with the smallest doc_id (null last)."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "place")
    different = staged(rows.groupBy("bits").agg(F.min(order).alias("first")), "fingerprints")
    reached = connected_components(links(different.select("bits"), max_bits), "a", "b")
    labelled = (different.join(reached, different.bits == reached.node, "left")
                .select("bits", "first", F.coalesce("low", "bits").alias("low")))
    best = labelled.groupBy("low").agg(F.min("first").alias("best"))
    return rows.join(labelled.select("bits", "low").join(best, "low").select("bits", "best"), "bits")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """For each row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of all documents that it reaches over
    links of at most ``max_bits`` differing bits. Null and empty texts have
    fingerprint 0 and are linked like others; a null doc_id is the smallest
    only in a group without any other."""
    keyed = with_row_key(docs.select("doc_id", "text"), "_key")
    rows = staged(fingerprints(keyed, words), "fingerprints")
    return _grouped(rows, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` less the near-duplicates: of each group the row with the
    smallest doc_id stays, with all its columns; exactly one, also where rows
    repeat."""
    key = free_name(docs, "_row")
    keyed = with_row_key(docs, key)
    rows = staged(fingerprints(keyed.select("doc_id", "text", F.col(key).alias("_key")), words),
                  "fingerprints")
    place = F.struct("file", "place")
    others = _grouped(rows, max_bits).filter(place != F.struct("best.file", "best.place"))
    return without(keyed, key, others.select(place.alias(key)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return near_duplicates(read(spark, tables_dir))
