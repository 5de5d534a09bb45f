"""Text expressions: byte-limited cuts, search patterns, series names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search term is limited to this many UTF-8 bytes.
TERM_MAX_BYTES = 100


def cut_utf8(text: Column, max_bytes: int = TERM_MAX_BYTES) -> Column:
    """First ``max_bytes`` UTF-8 bytes of ``text``, dropping a character the cut
    would split. The cut splits a character exactly when the next byte is a
    continuation byte (0x80-0xBF); the split character's leading bytes then
    become one replacement character at the end, which is dropped."""
    raw = F.encode(text, "UTF-8")
    splits = F.hex(F.substring(raw, max_bytes + 1, 1)).between("80", "BF")
    kept = F.make_valid_utf8(F.substring(raw, 1, max_bytes).cast("string"))
    return F.when(splits, F.regexp_replace(kept, "\uFFFD$", "")).otherwise(kept)


def search_term(term: Column) -> Column:
    """A logged term as searched: null as '', cut to the byte limit, spaces kept."""
    return cut_utf8(F.coalesce(term, F.lit("")))


def like_pattern(term: Column) -> Column:
    """The case-folded LIKE pattern of a (cut, non-empty) term.

    The pattern is the term plus '%'. '%' and '_' are wildcards and a backslash
    makes the next character literal; a backslash before an ordinary character
    just means that character, so it is dropped here (Spark rejects such
    escapes), and a trailing backslash turns the appended '%' into a literal.
    Case is ignored by matching lower-case forms on both sides.
    """
    canonical = F.regexp_replace(F.concat(term, F.lit("%")), r"(?s)(\\[%_\\])|\\(.)", "$1$2")
    return F.lower(canonical)


def literal_head(pattern: Column) -> Column:
    """The literal text every match must start with: the pattern up to its first
    unescaped wildcard, with escapes resolved."""
    return F.regexp_replace(_raw_literal(pattern), r"(?s)\\(.)", "$1")


def _raw_literal(pattern: Column) -> Column:
    return F.regexp_extract(pattern, r"(?s)^((?:[^%_\\]|\\.)*)", 1)


def literal_runs(pattern: Column) -> Column:
    """The stretches of literal text between a LIKE pattern's wildcards, with
    escapes resolved."""
    runs = F.regexp_extract_all(pattern, F.lit(r"(?s)((?:[^%_\\]|\\.)+)"), F.lit(1))
    return F.transform(runs, lambda run: F.regexp_replace(run, r"(?s)\\(.)", "$1"))


def stretches(text: Column, size: Column) -> Column:
    """All stretches of ``size`` characters in ``text``, each once."""
    last = F.char_length(text) - size + 1
    return F.when(last > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.substr(text, i, size)))
        ).otherwise(F.array().cast("array<string>"))


def _after(text: Column, n: Column) -> Column:
    """``text`` without its first ``n`` characters."""
    return F.substr(text, n + 1)


def anchored_literal(pattern: Column) -> tuple[Column, Column, Column]:
    """Split a LIKE pattern into ``(skip, literal, plain)``: ``skip`` leading
    '_' wildcards, then the literal text (escapes resolved) that every match
    has at that offset, and ``plain`` when nothing but the final '%' follows,
    so that the offset and literal alone decide a match."""
    skip, literal, remainder = _anchored(pattern)
    return skip, literal, remainder == "%"


def _anchored(pattern: Column) -> tuple[Column, Column, Column]:
    skip = F.char_length(F.regexp_extract(pattern, r"^(_*)", 1))
    rest = _after(pattern, skip)
    raw = _raw_literal(rest)
    remainder = _after(rest, F.char_length(raw))
    return skip, F.regexp_replace(raw, r"(?s)\\(.)", "$1"), remainder


def floating_literal(pattern: Column) -> tuple[Column, Column]:
    """For patterns shaped ``<anchored part>%<literal>%``, the second literal
    (escapes resolved) and true; it may occur anywhere after the anchored
    part, so a substring search decides the match without a regex."""
    _, _, remainder = _anchored(pattern)
    rest = _after(remainder, F.lit(1))
    raw = _raw_literal(rest)
    shaped = remainder.startswith("%") & (_after(rest, F.char_length(raw)) == "%")
    return F.regexp_replace(raw, r"(?s)\\(.)", "$1"), shaped


def series_text(metric: Column, labels: Column) -> Column:
    """Canonical series name: metric{k1="v1",k2="v2"} with labels sorted by key
    in byte order."""
    entries = F.array_sort(F.map_entries(labels))
    body = F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'),
                                                                 e["value"], F.lit('"'))), ",")
    return F.concat(metric, F.lit("{"), F.coalesce(body, F.lit("")), F.lit("}"))
