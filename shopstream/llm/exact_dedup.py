"""Exact deduplication of texts, white space aside, by a cuckoo-filter index.

Texts are compared by the SHA-256 digest of what remains without white space.
Each task keeps an index of the digests it has met: a cuckoo filter answers
"certainly new" from two small buckets, and a hit is verified against the
stored digests. Tasks first combine the copies among their own rows, so a text
that fills a third of the table leaves each task as one row; after a shuffle
by digest and a sort, the same index combines what the tasks found. It holds a
bounded number of live digests: when it is full, the older half is handed on
and deleted from the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import free_name, read, with_row_key, without
from shopstream.session import staged

LIVE_DIGESTS = 200_000
SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Digests (bytes) with a value each: insertion, lookup and deletion.

    A digest's one-byte fingerprint lies in one of two buckets of four slots;
    either bucket follows from the other and the fingerprint, so fingerprints
    can move without their digest. Stored digests are kept by their first
    bucket. If no slot can be freed, the table doubles and is filled anew from
    the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.content: list[dict[bytes, object]] = []
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.slots: list[list[int]] = [[] for _ in range(buckets)]
        self.content = [{} for _ in range(buckets)]

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        mark = digest[0]
        first = int.from_bytes(digest[1:8], "little") & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 + 1 & self.mask)

    def get(self, digest: bytes) -> object | None:
        """The value of a stored digest, else None."""
        mark, first, second = self._place(digest)
        if mark in self.slots[first] or mark in self.slots[second]:
            return self.content[first].get(digest)
        return None

    def put(self, digest: bytes, value: object) -> None:
        """Store a new digest, or replace the value of a stored one."""
        mark, first, second = self._place(digest)
        known = digest in self.content[first]
        self.content[first][digest] = value
        if known:
            return
        self.size += 1
        at = first if len(self.slots[first]) <= len(self.slots[second]) else second
        for move in range(MAX_MOVES):
            if len(self.slots[at]) < SLOTS:
                self.slots[at].append(mark)
                return
            nth = move % SLOTS
            mark, self.slots[at][nth] = self.slots[at][nth], mark
            at ^= mark * 0x5BD1E995 + 1 & self.mask
        self._grow()

    def delete(self, digest: bytes) -> object | None:
        """Forget a digest; its value, or None if it isn't stored."""
        mark, first, second = self._place(digest)
        value = self.content[first].pop(digest, None)
        if value is not None:
            self.size -= 1
            self.slots[first if mark in self.slots[first] else second].remove(mark)
        return value

    def _grow(self) -> None:
        stored = [item for bucket in self.content for item in bucket.items()]
        self._clear(2 * len(self.slots))
        self.size = 0
        for digest, value in stored:
            self.put(digest, value)


GROUPS = ("text_sha256 string, group_size bigint, chars bigint, keep_id bigint, "
          "file bigint, place bigint")


def _better(a: tuple, b: tuple) -> tuple:
    """Of two rows (chars, doc_id, file, place), the one that stays."""
    return min(a, b, key=lambda r: (-r[0], r[1] is None, r[1] or 0, r[2:]))


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal digests among rows of GROUPS. If equal digests are not
    adjacent, a digest may come out more than once, with a part of its group
    each time."""
    index, order = CuckooIndex(), []

    def handed_on(digests: list[bytes]) -> pa.RecordBatch:
        rows = [(d.hex(), n, *best) for d in digests for n, best in [index.delete(d)]]
        kinds = [pa.string()] + [pa.int64()] * 5
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=[c.split()[0] for c in GROUPS.split(", ")])

    for batch in batches:
        for text_sha256, n, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            digest = bytes.fromhex(text_sha256)
            found = index.get(digest)
            if found is None:
                order.append(digest)
                index.put(digest, (n, tuple(row)))
            else:
                index.put(digest, (found[0] + n, _better(found[1], tuple(row))))
        if index.size > LIVE_DIGESTS:
            half = len(order) // 2
            yield handed_on(order[:half])
            order = order[half:]
    yield handed_on(order)


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256, chars and the place of each row of ``docs`` (with
    ``doc_id``, ``text`` and a row key named ``_key``)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.sha2(bare, 256).alias("text_sha256"),
                       F.char_length(text).cast("bigint").alias("chars"),
                       "_key.file", "_key.place")


def groups(rows: DataFrame) -> DataFrame:
    """One row (GROUPS) for each different text among ``digests``: how many
    rows have it, and which of them stays."""
    ones = rows.select("text_sha256", F.lit(1).cast("bigint").alias("group_size"), "chars",
                       F.col("doc_id").alias("keep_id"), "file", "place")
    return (ones.mapInArrow(combine, GROUPS).repartition("text_sha256")
            .sortWithinPartitions("text_sha256").mapInArrow(combine, GROUPS))


def deduplicate(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id (doc_id of the row that stays
    in its place), group_size, kept and text_sha256.

    Texts are equal if they differ in white space only; null counts as empty.
    The row with the most code points stays, then the one with the smallest
    doc_id (null last); of rows equal in both, exactly one stays.
    """
    keyed = with_row_key(docs.select("doc_id", "text"), "_key")
    return _with_verdicts(staged(digests(keyed), "digests")).drop("file", "place")


def _with_verdicts(rows: DataFrame) -> DataFrame:
    best = groups(rows).select("text_sha256", "group_size", "keep_id",
                               F.struct("file", "place").alias("_best"))
    return rows.join(best, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.struct("file", "place") == F.col("_best")).alias("kept"), "text_sha256",
        "file", "place")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    key = free_name(docs, "_row")
    keyed = with_row_key(docs, key)
    rows = staged(digests(keyed.select("doc_id", "text", F.col(key).alias("_key"))), "digests")
    return without(keyed, key, _with_verdicts(rows).filter("not kept")
                   .select(F.struct("file", "place").alias(key)))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one stays for them."""
    return deduplicate(read(spark, tables_dir))
