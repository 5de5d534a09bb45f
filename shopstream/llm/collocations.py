"""Phrases whose words occur together more often than apart.

Texts are hashed as whole columns with numpy: prefix sums of a polynomial give
the hash of any word, and prefix sums over the words' hashes that of any phrase
(Rabin-Karp). These fingerprints tell which phrases may be frequent.

Phrases are counted by length. A phrase is as rare as its rarest part, so a
longer one is only counted where its first and its last words were frequent
enough; a bitmap of fixed size tells, which may let through too many but never
too few. The words of the phrases that it lets through are then read from the
texts and counted as they are. So phrases that share a fingerprint come apart,
and each has its own count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import read, with_row_key
from shopstream.operators.ranking import top_n_per_group
from shopstream.session import staged

LEAST_COUNT = 30
LONGEST = 4
TOP = 2000
COVERED_PERCENT = 80
# Bytes that are hashed together, and fingerprints and bytes of phrases that are
# counted before the shuffle.
BYTES_AT_ONCE = 1 << 19
PHRASES_AT_ONCE = 1 << 20
SPELLED_AT_ONCE = 1 << 25
PHRASES_IN_GROUP = 1 << 21  # that are counted together after it
BITMAP_BITS = 1 << 27
BITMAP_PART = 1 << 15  # bits in each value of Spark's bitmap functions
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
A_WORD = r"[^\x20\t.,;:!?\n\x0B\f\r]+"
BLANK, LINE_END = pa.scalar(" ", pa.large_string()), pa.scalar("\n", pa.string())
WORD, SPACE, END = range(3)
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\f\r")] = END
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[list(UPPER.encode())] = list(LOWER.encode())
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
FINGERPRINT = 32  # bits; more than the bitmap tells apart


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``values`` over all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Polynomial:
    """Hashes of any stretch of a sequence, modulo 2**64."""

    def __init__(self, base: int):
        self.base = base
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if len(self.powers) < size:
            def powers(base: int) -> np.ndarray:
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                return np.cumprod(factors)
            self.powers, self.inverses = powers(self.base), powers(pow(self.base, -1, 1 << 64))

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each start and end."""
        self._reach(len(values) + 1)
        prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=prefix[1:])
        return _mixed((prefix[ends] - prefix[starts]) * self.inverses[starts])


class Words:
    """The words of some neighbouring texts: where they are, which piece of a
    text they belong to, and a hash of each."""

    def __init__(self, data: np.ndarray, edges: np.ndarray, polynomial: Polynomial):
        """``edges`` are the places where a text starts."""
        kinds = KINDS[data]
        starts_text = np.zeros(len(data) + 1, bool)
        starts_text[edges] = starts_text[-1] = True
        word = np.concatenate([[False], kinds == WORD, [False]])
        self.starts = np.flatnonzero(word[1:-1] & (~word[:-2] | starts_text[:-1]))
        self.ends = np.flatnonzero(word[1:-1] & (~word[2:] | starts_text[1:])) + 1
        self.pieces = np.cumsum((kinds == END) | starts_text[:-1], dtype=np.int64)[self.starts]
        self.letters = LOWERED[data]
        self.hashes = polynomial.hashes(self.letters.astype(np.uint64) + np.uint64(1),
                                        self.starts, self.ends)
        self.polynomial = polynomial

    def phrases(self, size: int) -> np.ndarray:
        """The first words of all phrases of ``size`` words in one piece."""
        last = len(self.pieces) - size + 1
        return np.flatnonzero(self.pieces[:max(last, 0)] == self.pieces[size - 1:])

    def phrase_hashes(self, first: np.ndarray, size: int) -> np.ndarray:
        return self.polynomial.hashes(self.hashes, first, first + size)

    def spelled(self) -> pa.Array:
        """The words themselves, in lower case."""
        edges = np.stack([self.starts, self.ends], 1).reshape(-1)
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(edges) - 1,
            [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(self.letters)])
        return words_and_gaps.take(pa.array(np.arange(0, len(edges), 2)))


def slices(data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about BYTES_AT_ONCE that end where a piece ends."""
    at = 0
    while at < len(data):
        end = min(at + BYTES_AT_ONCE, len(data))
        if end < len(data):
            before = edges[np.searchsorted(edges, end, "right") - 1]
            stops = np.flatnonzero(KINDS[data[max(at, before):end]] == END)
            if len(stops):
                end = max(at, before) + stops[-1] + 1
            elif before > at:
                end = before
            else:  # one long piece
                after = np.searchsorted(edges, end)
                limit = edges[after] if after < len(edges) else len(data)
                stops = np.flatnonzero(KINDS[data[end:limit]] == END)
                end = end + stops[0] + 1 if len(stops) else limit
        yield at, end
        at = end


class Hashed:
    """Fingerprints of the phrases in batches of texts (with their lang)."""

    def __init__(self, bits: int, frequent: np.ndarray):
        """``frequent`` is a bitmap of the frequent fingerprints known so far."""
        self.kept = np.uint64((1 << bits) - 1)
        self.frequent = frequent
        self.polynomial = Polynomial(BASE)

    def prints(self, words: Words, first: np.ndarray, size: int, langs: np.ndarray) -> np.ndarray:
        return _mixed(words.phrase_hashes(first, size) + langs[first] + np.uint64(size)) & self.kept

    def texts(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Words of neighbouring texts, with the row of each and the hash of its
        language."""
        texts = batch["text"].cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        if offsets[-1] == offsets[0]:
            return
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        names = batch["lang"].dictionary_encode()
        lang = np.array([hash_of_text(name, self.polynomial) for name in
                         names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
        edges = offsets[:-1][np.diff(offsets) > 0]
        for at, end in slices(data, edges):
            inside = edges[np.searchsorted(edges, at):np.searchsorted(edges, end)] - at
            words = Words(data[at:end], inside, self.polynomial)
            if len(words.starts):
                rows = np.searchsorted(offsets, words.starts + at, "right") - 1
                yield words, rows, lang[rows]

    def candidates(self, batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
        """Fingerprints of the phrases of ``size`` words that may be frequent."""
        for words, _, langs in self.texts(batch):
            first = words.phrases(size)
            if size > 1:
                parts = np.arange(max(len(langs) - size + 2, 0))
                near = has_bit(self.frequent, self.prints(words, parts, size - 1, langs))
                first = first[near[first] & near[first + 1]]
            yield self.prints(words, first, size, langs)

    def phrases(self, batch: pa.RecordBatch, limits: np.ndarray) -> Iterator[pa.Table]:
        """The phrases whose fingerprints are in the bitmap, each time they occur,
        with the ``part`` between ``limits`` where the fingerprint lies."""
        for words, rows, langs in self.texts(batch):
            spelled = words.spelled()
            for size in range(1, LONGEST + 1):
                first = words.phrases(size)
                found = self.prints(words, first, size, langs)
                near = has_bit(self.frequent, found)
                first, found = first[near], found[near]
                parts = [spelled.take(pa.array(first + i)) for i in range(size)]
                # Arrow groups strings several times faster than large strings.
                phrase = pc.binary_join_element_wise(*parts, BLANK).cast(pa.string())
                yield pa.table({
                    "lang": batch["lang"].take(pa.array(rows[first])),
                    "part": np.searchsorted(limits, found, "right").astype(np.int32),
                    "phrase": phrase,
                    "times": np.ones(len(first), np.int64)})


def limits_of(groups: int, bits: int) -> np.ndarray:
    """Where to cut the fingerprints into ``groups`` ranges."""
    return np.array([(i << bits) // groups for i in range(1, groups)], np.uint64)


def spelled_phrases(docs: DataFrame, frequent: Broadcast, bits: int, groups: int) -> DataFrame:
    """(lang, phrase, times) of the phrases of ``docs`` (lang and text) that a
    language has LEAST_COUNT times or more, among those whose fingerprints are in
    the bitmap ``frequent``. Each task sends every group its phrases, one a line
    (as no phrase holds a line end), with their counts."""
    limits = limits_of(groups, bits)

    def summed(found: pa.Table, key: list[str]) -> pa.Table:
        times = found.group_by(key, use_threads=False).aggregate([("times", "sum")])
        return times.select([*key, "times_sum"]).rename_columns([*key, "times"])

    def lines(found: pa.Table) -> pa.RecordBatch:
        found = found.sort_by([("lang", "ascending"), ("part", "ascending")]).combine_chunks()
        lang, part, phrase, times = (found[name].combine_chunks() for name in found.column_names)
        lang_code = lang.dictionary_encode().indices.to_numpy()
        new = (np.diff(lang_code) != 0) | (np.diff(part.to_numpy()) != 0)
        edges = [0, *np.flatnonzero(new) + 1, len(found)]
        first = pa.array(edges[:-1])
        counts = times.to_numpy().astype(np.uint32)
        return pa.RecordBatch.from_pydict({
            "lang": lang.take(first), "part": part.take(first),
            "phrases": pc.binary_join(pa.LargeListArray.from_arrays(edges, phrase), LINE_END),
            "times": pa.array([counts[a:b].tobytes() for a, b in pairwise(edges)], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = Hashed(bits, frequent.value)
        key = ["lang", "part", "phrase"]
        waiting: list[pa.Table] = []
        for batch in batches:
            for found in hashed.phrases(batch, limits):
                if len(found):
                    waiting.append(found)
                if sum(table.nbytes for table in waiting) >= SPELLED_AT_ONCE:
                    waiting = [summed(pa.concat_tables(waiting), key)]
                    if waiting[0].nbytes >= SPELLED_AT_ONCE // 2:
                        yield lines(waiting.pop())
        if waiting:
            yield lines(summed(pa.concat_tables(waiting), key))

    def total(key: tuple, group: pa.Table) -> pa.Table:
        found = summed(pa.table({
            "phrase": pc.list_flatten(pc.split_pattern(group["phrases"], "\n")),
            "times": np.frombuffer(b"".join(group["times"].to_pylist()), np.uint32).astype(np.int64),
        }), ["phrase"])
        found = found.filter(pc.greater_equal(found["times"], LEAST_COUNT))
        return found.add_column(0, "lang", pa.repeat(key[0], len(found)))

    return (docs.mapInArrow(run, "lang string, part int, phrases string, times binary")
            .groupBy("lang", "part").applyInArrow(total, "lang string, phrase string, times bigint"))


def frequent_prints(docs: DataFrame, size: int, frequent: Broadcast, bits: int, groups: int
                    ) -> DataFrame:
    """The fingerprints (``print``) that LEAST_COUNT phrases of ``size`` words or
    more have. These are most of what is shuffled, so they travel as arrays: each
    task sends every group one sorted range of its fingerprints with their counts.
    Counts above LEAST_COUNT are sent as LEAST_COUNT, which is as good to reach it."""
    limits = limits_of(groups, bits)
    width = np.uint32 if bits <= 32 else np.uint64

    def ranges(prints: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(prints), return_counts=True)
        edges = [0, *np.searchsorted(values, limits), len(values)]
        full = [i for i in range(groups) if edges[i] < edges[i + 1]]
        return pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32())} | {
            name: pa.array([column[edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary())
            for name, column in (("prints", values.astype(width)),
                                 ("times", np.minimum(times, LEAST_COUNT).astype(np.uint8)))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = Hashed(bits, frequent.value)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for prints in hashed.candidates(batch, size):
                waiting.append(prints)
                if sum(map(len, waiting)) >= PHRASES_AT_ONCE:
                    yield ranges(waiting)
                    waiting = []
        if waiting:
            yield ranges(waiting)

    def total(group: pa.Table) -> pa.Table:
        prints, times = (np.frombuffer(b"".join(group[name].to_pylist()), kind)
                         for name, kind in (("prints", width), ("times", np.uint8)))
        order = np.argsort(prints)
        prints = prints[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        often = np.add.reduceat(times[order].astype(np.int64), first) >= LEAST_COUNT
        return pa.table({"print": prints[first][often].astype(np.int64)})

    return (docs.mapInArrow(run, "part int, prints binary, times binary")
            .groupBy("part").applyInArrow(total, "print bigint"))


def hash_of_text(text: str, polynomial: Polynomial) -> np.uint64:
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    return polynomial.hashes(data, np.array([0]), np.array([len(data)]))[0]


def has_bit(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bit = prints & np.uint64(BITMAP_BITS - 1)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def bitmap_of(prints: DataFrame) -> np.ndarray:
    """A bitmap of BITMAP_BITS with the bit of each ``print`` set, however many there are."""
    bit = F.col("print").bitwiseAND(F.lit(BITMAP_BITS - 1))
    parts = prints.groupBy(F.floor(bit / BITMAP_PART).alias("part")).agg(
        F.bitmap_construct_agg(bit % BITMAP_PART).alias("bits")).collect()
    bitmap = np.zeros((BITMAP_BITS // BITMAP_PART, BITMAP_PART // 8), np.uint8)
    for part, bits in parts:
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def frequent_phrases(docs: DataFrame, bits: int = FINGERPRINT) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, times) of all phrases of up to LONGEST words that a
    language has LEAST_COUNT times or more; and (lang, n), the number of all its
    words. ``bits`` is the size of a fingerprint."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    # Read several times, so rows that do not come from files are written out first.
    docs = with_row_key(docs.select("lang", "text"), "_key").select(lang, text)
    totals = staged(docs.groupBy("lang").agg(
        F.sum(F.regexp_count("text", F.lit(A_WORD))).alias("n")), "words")
    groups = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // PHRASES_IN_GROUP
    send = docs.sparkSession.sparkContext.broadcast
    frequent = np.zeros(BITMAP_BITS // 8, np.uint8)
    for size in range(1, LONGEST + 1):
        frequent |= bitmap_of(frequent_prints(docs, size, send(frequent), bits, groups))
    phrases = spelled_phrases(docs, send(frequent), bits, groups)
    return phrases.withColumn("size", F.size(F.split("phrase", " "))), totals


def parts_of(words: Column, least: int) -> Column:
    """All stretches of ``least`` words or more that are shorter than ``words``."""
    sizes = F.sequence(F.lit(least), F.size(words) - 1)
    return F.flatten(F.transform(sizes, lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1),
        lambda at: F.array_join(F.slice(words, at, size), " "))))


def collocations(docs: DataFrame, top: int = TOP, bits: int = FINGERPRINT) -> DataFrame:
    """The ``top`` phrases of each language (null: 'und') that belong together
    most: lang, rank, phrase, ``a``, how often it occurs, ``l`` and ``r``, the
    same for the two parts where it comes apart most easily, ``n``, the words of
    the language, and ``score``, 2000000 * a / (l + r) rounded down.

    Phrases lie between punctuation marks and line ends. One that mostly occurs
    inside a longer one is left out. Null and empty texts hold no phrases;
    repeated rows count each. Ties are broken by ``a`` and then by the phrase.
    """
    phrases, totals = frequent_phrases(docs, bits)
    phrases = staged(phrases, "phrases")
    words = F.split("phrase", " ")
    longer = phrases.filter("size > 1")
    exact = "decimal(38,0)"
    covered = (longer.filter("size > 2")
               .select("lang", F.explode(parts_of(words, 2)).alias("phrase"), "times")
               .groupBy("lang", "phrase").agg(F.max("times").alias("_inside")))
    cuts = longer.join(covered, ["lang", "phrase"], "left").filter(
        F.col("_inside").isNull() | (F.col("_inside").cast(exact) * 100
                                     < F.col("times").cast(exact) * COVERED_PERCENT))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = cuts.select("lang", "phrase", F.col("times").alias("a"), "size", cut.alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("_left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side),
                                        F.col("times").alias(name)), ["lang", side])
    score = F.expr(f"(cast(a as {exact}) * 2000000) div (cast(l as {exact}) + r)")
    weakest = (cuts.groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut")))
    ranked = top_n_per_group(weakest.select("lang", "phrase", "a", "_cut.*"), ["lang"],
                             [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest phrases of every language of the documents."""
    return collocations(read(spark, tables_dir))
