"""Token counts of texts under a byte-level BPE vocabulary.

A count needs no token ids: a word starts as one symbol for each byte, and
every merge makes one symbol of two. So the count is the number of bytes less
the number of merges. Merging pops the lowest-ranked adjacent pair from a heap;
the symbols form a linked list, so a word of n bytes takes n log n steps
however long it is. Words repeat, so each worker remembers their counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import read

TOKEN_LIMIT = 1024
# How many stretches and words a Python worker remembers the counts of; beyond
# these it starts anew. Words take longer to count.
REMEMBERED_STRETCHES = 300_000
REMEMBERED_WORDS = 1_200_000
# What byte-level BPE merges within: contractions, letters, digits, other marks
# (each with one space before it) and white space.
WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)|\x20?\p{L}+|\x20?\p{N}+|\x20?[^\s\p{L}\p{N}]+"
                     r"|\s+(?!\S)|\s+")
# No such word goes on across a single space, which belongs to the next one.
SINGLE_SPACE = re.compile(r"\x20(?<=\S\x20)(?=\S)")


class Merges:
    """Ranked pairs of symbols, each with the symbol that it becomes.

    Symbols are numbers below SYMBOLS. A pair is looked up as one number, and so
    is what is found: the rank and the merged symbol, so the least comes first.
    """

    SYMBOLS = 1 << 20

    def __init__(self, pairs: list[tuple[str, str]], alphabet: dict[str, int]):
        number = dict(alphabet)
        self.found: dict[int, int] = {}
        for rank, (left, right) in enumerate(pairs):
            merged = number.setdefault(left + right, len(number))
            self.found[number[left] * self.SYMBOLS + number[right]] = rank * self.SYMBOLS + merged

    def symbols_left(self, word: bytes) -> int:
        """How many symbols remain of ``word`` when no pair can be merged."""
        found, many, size = self.found.get, self.SYMBOLS, len(word)
        symbols = [*word, -1]
        after = list(range(1, size + 1))
        before = list(range(-1, size))
        heap = [merge * size + at for at in range(size - 1)
                if (merge := found(symbols[at] * many + symbols[at + 1])) is not None]
        heapify(heap)
        left = size
        while heap:
            merge, at = divmod(heappop(heap), size)
            right = after[at]
            # A pair is out of date once either of its symbols was merged.
            if symbols[at] < 0 or found(symbols[at] * many + symbols[right]) != merge:
                continue
            left -= 1
            merged = merge % many
            symbols[at], symbols[right] = merged, -1
            end = after[at] = after[right]
            before[end] = at
            if end < size and (merge := found(merged * many + symbols[end])) is not None:
                heappush(heap, merge * size + at)
            start = before[at]
            if start >= 0 and (merge := found(symbols[start] * many + merged)) is not None:
                heappush(heap, merge * size + start)
        return left


class Counts(dict):
    """Token counts of stretches of text between single spaces."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        self.merges = Merges([tuple(pair) for pair in tokenizer["model"]["merges"]],
                             byte_letters())
        special = [re.escape(token["content"]) for token in tokenizer["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.words: dict[str, int] = {}

    def __missing__(self, stretch: str) -> int:
        total = 0
        for word in WORD.findall(stretch):
            count = self.words.get(word)
            if count is None:
                count = self.words[word] = self.merges.symbols_left(word.encode())
            total += count
        self[stretch] = total
        return total

    def of(self, text: str) -> int:
        """Tokens of ``text``; a special token's string counts as one."""
        if len(self) > REMEMBERED_STRETCHES:
            self.clear()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            first, *others = SINGLE_SPACE.split(part)
            total += self[first] + sum(map(self.__getitem__, [" " + other for other in others]))
        return total


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: the
    printable Latin-1 characters for themselves, those from U+0100 on for the
    other bytes in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(0x100 + others.index(byte) if byte in others else byte): byte
            for byte in range(256)}


@cache
def counts_of(tokenizer_path: str) -> Counts:
    """One for each worker process, shared by its tasks."""
    return Counts(tokenizer_path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """For each row of ``docs``: doc_id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``, whether these are more than ``limit``. Null and empty texts
    have no tokens; repeated rows are counted each."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counts_of(tokenizer_path)
        for batch in batches:
            tokens = [counts.of(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(batch["text"]).cast(pa.int64()),
                 pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
            .mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(read(spark, tables_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
