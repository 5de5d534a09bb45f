"""Long passages that repeat across documents, by a sparse suffix array.

Of a document's suffixes only those are retained that start where a hash of
the next few words is the least in its surroundings. Such places depend on
nothing but the words there, so equal passages retain equal suffixes. Sorted,
the suffixes that share the most words are neighbours. Each is compared with
the nearest ones from other documents, the match is extended right and left from the retained places, and
matches that are long enough in total are merged into passages.

The nearest suffix shares the most words to the right, but another one may share
more in total. So every window of LEAST_WORDS words that no match covers is also
looked up by a hash among the windows of all rows. Each window belongs to one
retained place, the same wherever the window occurs.

Suffixes that share no start with any other are dropped before the sort. The
sort spreads equal suffixes over tasks, and each is compared with its
neighbours only, so a passage in a third of all documents costs no more than
many different ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import read, with_row_key
from shopstream.operators.ranking import global_rank
from shopstream.session import staged

LEAST_WORDS = 50
# A hash of so many words selects the places that are retained.
CHOOSING_WORDS = 8
# Of so many places in a row, one is retained at least.
SPACING = 30
# Any passage of LEAST_WORDS goes on for so many words from its first retained place.
START_WORDS = LEAST_WORDS - SPACING + 1
COMPARED_AT_ONCE = 1_000
# Rows are dealt to so many parts, so that no start is looked up in one task.
PARTS = 64
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _joint_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring word hashes."""
    found = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        found = (found ^ words[i:i + len(found)]) * MULTIPLIER
        found ^= found >> np.uint64(29)
    return found


def retained_suffixes(text: str) -> tuple[np.ndarray, ...]:
    """Places (word numbers) of the retained suffixes of START_WORDS words or
    more, the hashes of their starts, the first and the last window of
    LEAST_WORDS words that belongs to each, and a mark for each word of the
    text: its hash, from 1."""
    found = text.encode().split()
    words = np.fromiter(map(zlib.crc32, found), np.uint64, len(found))
    marks = np.maximum(words, np.uint64(1)).astype(np.uint32)
    starts = _joint_hashes(words, START_WORDS)
    choosing = _joint_hashes(words, CHOOSING_WORDS)
    if len(choosing) < SPACING:
        none = np.zeros(0, np.int64)
        return none, starts[:0], none, none, marks
    around = np.lib.stride_tricks.sliding_window_view(choosing, SPACING)
    places, first, windows = np.unique(np.arange(len(around)) + around.argmin(1),
                                       return_index=True, return_counts=True)
    whole = places < len(starts)
    places, first, windows = places[whole], first[whole], windows[whole]
    return places, starts[places], first, first + windows - 1, marks


def _context(marks: np.ndarray, places: np.ndarray, first: int, step: int) -> np.ndarray:
    """For each place, SPACING - 1 words' marks from ``first`` words on, in
    either direction; 0 beyond the text."""
    padded = np.concatenate([np.zeros(SPACING, np.uint32), marks,
                             np.zeros(LEAST_WORDS, np.uint32)])
    return padded[places[:, None] + SPACING + first + step * np.arange(SPACING - 1)]


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def starts(docs: DataFrame) -> DataFrame:
    """The retained suffixes of ``docs`` (file, place, text): the row, the word
    number ``at`` and ``start``, the hash of the first words."""
    def retained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                places, hashes, *_ = retained_suffixes(text.as_py() or "")
                if len(places):
                    yield pa.RecordBatch.from_pydict({
                        "file": pa.repeat(batch.column("file")[i], len(places)),
                        "place": pa.repeat(batch.column("place")[i], len(places)),
                        "at": pa.array(places), "start": pa.array(hashes.view(np.int64))})

    return docs.select("file", "place", "text").mapInArrow(
        retained, "file bigint, place bigint, at bigint, start bigint")


def with_context(docs: DataFrame) -> DataFrame:
    """The suffixes of ``docs`` (doc_id, file, place, text) at the word numbers
    ``wanted``, with the ``most`` and the ``least`` words before each in the windows
    that belong to it, and what follows and precedes it."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                places, hashes, first, last, marks = retained_suffixes(text.as_py())
                wanted = np.isin(places, batch.column("wanted")[i].values.to_numpy())
                at = places[wanted]
                columns = {name: pa.repeat(batch.column(name)[i], len(at))
                           for name in ("doc_id", "file", "place")}
                yield pa.RecordBatch.from_pydict({
                    "start": pa.array(hashes[wanted].view(np.int64)), **columns, "at": pa.array(at),
                    "most": pa.array((at - first[wanted]).astype(np.int32)),
                    "least": pa.array((at - last[wanted]).astype(np.int32)),
                    "after": _binary(_context(marks, at, START_WORDS, 1)),
                    "before": _binary(_context(marks, at, -1, -1))})

    return docs.select("doc_id", "file", "place", "text", "wanted").mapInArrow(
        described, "start bigint, doc_id bigint, file bigint, place bigint, at bigint, "
                   "most int, least int, after binary, before binary")


def repeated_suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes of ``docs`` (doc_id, text and row key ``_key``) whose start
    another row has too, with context. Only these have their context written."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "_key.file", "_key.place",
                        F.col("text").cast("string").alias("text"))
    row = F.xxhash64("file", "place")
    places = staged(starts(texts), "starts").withColumn("row", row).withColumn(
        "part", F.pmod("row", F.lit(PARTS)).cast("int"))
    # The parts that hold a start are the bits of one number.
    shared = (places.groupBy("start")
              .agg(F.min("row").alias("low"), F.max("row").alias("high"),
                   F.expr("bit_or(shiftleft(1L, part))").alias("parts"))
              .filter("low < high").select("start", F.explode(F.expr(
                  f"filter(sequence(0, {PARTS - 1}), part -> getbit(parts, part) = 1)")).alias("part")))
    wanted = (places.drop("row").join(shared, ["start", "part"])
              .groupBy("file", "place").agg(F.collect_list("at").alias("wanted")))
    return with_context(texts.join(wanted, ["file", "place"]))


MATCHES = ("doc_id bigint, file bigint, place bigint, first_word bigint, end_word bigint, "
           "other bigint, window bigint")


def _marks(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), np.uint32).reshape(-1, SPACING - 1)


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the hashes of the windows that start 0 to SPACING - 1
    words before it, and which of these belong to it and are whole."""
    def hashes(marks: np.ndarray) -> np.ndarray:
        found = np.ones((len(marks), SPACING), np.uint64)
        for i in range(1, SPACING):
            found[:, i] = (found[:, i - 1] ^ marks[:, i - 1]) * MULTIPLIER
            found[:, i] ^= found[:, i] >> np.uint64(29)
        return found

    after, before = _marks(table, "after"), _marks(table, "before")
    start = table["start"].to_numpy().view(np.uint64)[:, None]
    found = (start ^ hashes(before)) * MULTIPLIER
    found = ((found ^ found >> np.uint64(31)) + hashes(after)[:, ::-1]) * MULTIPLIER
    found ^= found >> np.uint64(29)
    ahead = np.arange(SPACING)
    whole = np.concatenate([after[:, ::-1] > 0, np.ones((len(after), 1), bool)], axis=1)
    own = (ahead >= table["least"].to_numpy()[:, None]) & (ahead <= table["most"].to_numpy()[:, None])
    return found.view(np.int64), own & whole


def windows_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that belong to suffixes, each with its row."""
    for batch in batches:
        if len(batch):
            found, own = _windows(batch)
            which = pa.array(np.nonzero(own)[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[own]), batch["row"].take(which), batch["doc_id"].take(which)],
                names=["window", "row", "doc_id"])


def _shared(marks: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many marks the rows ``one`` and ``other`` share from their first on."""
    equal = (marks[one] == marks[other]) & (marks[one] > 0)
    return np.cumprod(equal, axis=1, dtype=np.uint8).sum(1, np.int64)


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of at least LEAST_WORDS between each suffix and its nearest
    neighbours from other rows, in either direction, in suffixes sorted by
    ``rank``; also the windows that these do not cover, with their hash."""
    carried = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if carried is None else [carried, batch])
        table = table.combine_chunks()
        number = {n: table[n].to_numpy() for n in ("start", "file", "place", "at")}
        after, before = _marks(table, "after"), _marks(table, "before")
        windows, unmatched = _windows(table)
        names = [c.split()[0] for c in MATCHES.split(", ")]
        ahead = np.arange(SPACING)

        def rows(which: np.ndarray, first: np.ndarray, end: np.ndarray, other: pa.Array,
                 window: pa.Array, table: pa.Table = table,
                 names: list[str] = names) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [*(table[n].combine_chunks().take(pa.array(which)) for n in names[:3]),
                 pa.array(first), pa.array(end), other, window], names=names)

        # Suffixes of one row in a row have the same neighbours: those around them all.
        new = np.ones(len(table) + 1, bool)
        new[1:-1] = (np.diff(number["file"]) != 0) | (np.diff(number["place"]) != 0)
        edges = np.nonzero(new)[0]
        streak = np.cumsum(new[:-1]) - 1
        for neighbour in (edges[streak] - 1, edges[streak + 1]):
            one = np.nonzero((neighbour >= 0) & (neighbour < len(table)))[0]
            one = one[number["start"][one] == number["start"][neighbour[one]]]
            other = neighbour[one]
            right, left = START_WORDS + _shared(after, one, other), _shared(before, one, other)
            long = left + right >= LEAST_WORDS
            one, other, left, right = one[long], other[long], left[long], right[long]
            at = number["at"][one]
            unmatched[one] &= (ahead > left[:, None]) | (LEAST_WORDS - ahead > right[:, None])
            yield rows(one, at - left, at + right, table["doc_id"].combine_chunks().take(
                pa.array(other)), pa.nulls(len(one), pa.int64()))
        which, before_it = np.nonzero(unmatched)
        first = number["at"][which] - before_it
        yield rows(which, first, first + LEAST_WORDS, pa.nulls(len(which), pa.int64()),
                   pa.array(windows[unmatched]))
        # The next batch starts with the last suffix and the nearest one from another row.
        carried = table.take(pa.array(sorted({max(edges[-2] - 1, 0), len(table) - 1})))
        carried = carried.combine_chunks().to_batches()[0]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least LEAST_WORDS words (between ASCII white space) that
    another row of ``docs`` has as well: doc_id, first_word and end_word
    (counted from 0, end exclusive), words, and ``also_in``, the doc_id of one
    such row. Overlapping passages of a document are merged. Null and shorter
    texts have none; repeated rows repeat each other."""
    docs = with_row_key(docs.select("doc_id", "text"), "_key")
    repeated = staged(repeated_suffixes(docs), "suffixes")
    ranked = global_rank(repeated, [F.col(c) for c in (
        "start", "after", "before", "file", "place", "at")])
    # Each run of ranks also gets the first row of the next, its last row's neighbour.
    run = F.floor((F.col("rank") - 1) / COMPARED_AT_ONCE)
    runs = F.when((F.col("rank") - 1) % COMPARED_AT_ONCE == 0, F.array(run - 1, run)).otherwise(
        F.array(run))
    found = staged(ranked.withColumn("run", F.explode(runs)).repartition("run")
                   .sortWithinPartitions("run", "rank").drop("run").mapInArrow(compared, MATCHES),
                   "matches")
    number = F.xxhash64("file", "place")
    windows = staged(
        repeated.withColumn("row", number).mapInArrow(
            windows_of_rows, "window bigint, row bigint, doc_id bigint")
        .groupBy("window").agg(F.min("row").alias("low"), F.max("row").alias("high"),
                               F.min_by("doc_id", "row").alias("low_id"),
                               F.max_by("doc_id", "row").alias("high_id"))
        .filter("low < high"), "windows")
    looked_up = found.filter("window is not null").join(windows, "window").withColumn(
        "other", F.when(F.col("low") == number, F.col("high_id")).otherwise(F.col("low_id")))
    matches = found.filter("window is null").union(looked_up.select(found.columns)).drop("window")
    row = Window.partitionBy("file", "place").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(row.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("_new", (F.col("first_word") > F.coalesce(reached, F.lit(-1)))
                               .cast("int"))
            .withColumn("_passage", F.sum("_new").over(row))
            .groupBy("doc_id", "file", "place", "_passage")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                 F.min("other").alias("also_in"))
            .select("doc_id", "first_word", "end_word",
                    (F.col("end_word") - F.col("first_word")).alias("words"), "also_in"))


def repeated_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long passages that each document shares with others."""
    return repeated_passages(read(spark, tables_dir))
