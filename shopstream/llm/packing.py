"""Packing of tokenized documents into training sequences of fixed capacity.

Packing needs only how many pieces there are of each length, and those counts
are at most as many as the capacity. So the driver packs counts, not pieces:
pieces above a third of the capacity are matched in pairs, the largest with
the largest that still fits; smaller ones, in falling order of length, go
where the smallest sufficient gap is. The resulting plan is a list of runs,
"the next n pieces of this length lie in these sequences", which the pieces
look up by their rank in order of length. No sequence, piece or text passes
through the driver, and the result is the same for any partitioning.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import read
from shopstream.operators.ranking import global_rank
from shopstream.session import staged

CAPACITY = 2048
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
# Words whose ids a Python worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 1_200_000
MARKS = b"!#$%&()*+,-./:;=?@[]_|~"


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of words (lower-case UTF-8) as little-endian 32-bit numbers.

    The tokenizer lowers letters, drops white space, and never joins what white
    space separates or a letter with the punctuation after it. So the ids of a
    text are those of its words and their last marks, and each is encoded once.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(MARKS)
            parts[word] = (stem, word[len(stem):]) if stem[-1:].isalnum() else (word, b"")
        new = list({part for pair in parts.values() for part in pair if part not in self})
        encoded = self.tokenizer.encode_batch_fast([part.decode() for part in new],
                                                   add_special_tokens=False)
        for part, found in zip(new, encoded, strict=True):
            self[part] = pack_ids(found.ids)
        for word, (stem, marks) in parts.items():
            self[word] = self[stem] + self[marks]

    def encode(self, text: str) -> bytes:
        data = text.encode()
        words = data.lower().split()
        if b"<|" in data:  # special tokens are only those in their own case
            words = [own if b"<|" in own else word
                     for own, word in zip(data.split(), words, strict=True)]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = {word for word in words if word not in self}
        if new:
            self._learn(new)
        return b"".join(map(self.__getitem__, words))


@cache
def word_ids(tokenizer_path: str) -> WordIds:
    """One for each worker process, shared by its tasks."""
    return WordIds(tokenizer_path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                     end_id: int = 0) -> DataFrame:
    """Pieces of the documents' ids, each text closed by ``end_id``. Only a
    longer document is cut, every ``capacity`` ids. A null text is empty: one
    piece holding only ``end_id``."""
    end = pack_ids([end_id])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer_path)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                data = memoryview(ids.encode(text.as_py() or "") + end)
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")
                       ).mapInArrow(cut, PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Runs of pieces for ``counts`` pieces of each length, as rows (rank of
    the run's first piece, first sequence, pieces in each sequence, offset of
    the first of them, length), sorted by rank. Ranks count from 0 over all
    pieces in rising order of length."""
    first_rank, total = {}, 0
    for length in sorted(counts):
        first_rank[length], total = total, total + counts[length]
    left = dict(counts)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, pieces: int, sequence: int, each: int, gap: int) -> None:
        at = first_rank[length] + counts[length] - left[length]
        runs.append((at, sequence, each, capacity - gap, length))
        left[length] -= pieces

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= min(length, capacity - length)
                            and left[n] > (n == length)), None)
            if partner is None:
                n = left[length]
                put(length, n, sequences, 1, capacity)
                gaps[capacity - length].append((sequences, n))
            elif partner == length:
                n = left[length] // 2
                put(length, 2 * n, sequences, 2, capacity)
                gaps[capacity - 2 * length].append((sequences, n))
            else:
                n = min(left[length], left[partner])
                put(length, n, sequences, 1, capacity)
                put(partner, n, sequences, 1, capacity - length)
                gaps[capacity - length - partner].append((sequences, n))
            sequences += n
    for length in sorted(set(counts) - set(large), reverse=True):
        for gap in range(length, capacity + 1):
            each = gap // length
            while left[length] and (gaps[gap] or gap == capacity):
                if gaps[gap]:
                    sequence, n = gaps[gap].pop()
                else:
                    sequence, n = sequences, -(-left[length] // each)
                    sequences += n
                full = min(n, left[length] // each)
                if full:
                    put(length, full * each, sequence, each, gap)
                    gaps[gap - each * length].append((sequence, full))
                rest = left[length] if full < n else 0
                if rest:
                    put(length, rest, sequence + full, rest, gap)
                    gaps[gap - rest * length].append((sequence + full, 1))
                if n > full + bool(rest):
                    gaps[gap].append((sequence + full + bool(rest), n - full - bool(rest)))
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``, and the columns of
    ``tokenized_pieces``) with ``sequence_id`` and ``offset``. Pieces of equal
    length are placed in order of doc_id and piece; repeated rows are placed
    like any others."""
    pieces = staged(pieces, "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy() - 1
            first, sequence, each, offset, length = plan[
                np.searchsorted(plan[:, 0], rank, "right") - 1].T
            nth = rank - first
            kept = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence + nth // each),
                 pa.array(offset + nth % each * length)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    ranked = global_rank(pieces, [F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")],
                         "_rank")
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most
    2048 tokens."""
    return pack_texts(read(spark, tables_dir))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` tokenized and packed with the standard settings."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, tokenizer))
