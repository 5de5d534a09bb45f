"""Secrets in texts: passwords, access keys and tokens.

An Aho-Corasick automaton finds every keyword of a text in one pass; regular
expressions are tried only where a keyword starts. Tokens that carry a
checksum of their own count only if it is right. Long hexadecimal strings have
no keyword, so one plain expression looks for them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import read

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([a-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# A prefix, 30 random characters and the CRC-32 of these in six base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
}
KINDS = ["assign", "access", "hex", "checked"]
FOUND = ("n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
         "n_checked bigint")


@cache
def keyword_automaton() -> ahocorasick.Automaton:
    """Finds all keywords, each with its kind."""
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def has_checksum(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    while len(digits) < 6:
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and kind; code points.

    Per kind, matches don't overlap, the leftmost first. A match that is too
    short or has a wrong checksum is dropped without looking inside it again.
    """
    data = text.encode()
    exact, lower = data.decode("latin-1"), data.lower().decode("latin-1")
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(exact)]
    hits = sorted((end + 1 - size, kind) for end, (kind, size) in keyword_automaton().iter(lower))
    ends = dict.fromkeys(KEYWORDS, 0)
    for start, kind in hits:
        if start < ends[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(lower, start)
            right = match and len(match[2]) >= 8
        elif kind == "access":
            match = ACCESS.match(exact, start)
            right = match and len(match[0]) >= 16
        else:
            match = CHECKED.match(exact, start)
            right = match and has_checksum(match[1], match[2])
        if match:
            ends[kind] = match.end()
            if right:
                spans.append((start, match.end(), kind))
    if len(data) != len(text):
        points, count, last = {}, 0, 0
        for at in sorted({at for span in spans for at in span[:2]}):
            count += len(data[last:at].decode())
            points[at], last = count, at
        spans = [(points[start], points[end], kind) for start, end, kind in spans]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, the number of secrets of each kind,
    ``spans`` ("kind:start:end" of all, comma-joined, by start) and
    ``base_sha256``, the digest of such a list without checksummed tokens.
    Null and empty texts have none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = secret_spans(text.as_py() or "")
                named = [(kind, f"{kind}:{start}:{end}") for start, end, kind in spans]
                base = ",".join(name for kind, name in named if kind != "checked")
                kinds = [kind for kind, _ in named]
                rows.append((*map(kinds.count, KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(),
                             ",".join(name for _, name in named), kinds.count("checked")))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", *(c.split()[0] for c in FOUND.split(", "))])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text")
                       ).mapInArrow(scan, f"doc_id bigint, {FOUND}")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(read(spark, tables_dir))
