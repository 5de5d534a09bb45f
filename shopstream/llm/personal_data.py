"""Personal data in texts, found with SQL expressions only.

Regular expressions propose spans; checksums (Luhn for cards, mod 97 for bank
accounts) and value ranges confirm them; words nearby adjust a score. E-mail
addresses, IP addresses, cards and phone numbers are kept whatever their
score, which is for callers that want the surest ones. Bank accounts and
social security numbers are kept from a score of one half.

The expressions use possessive quantifiers and start only where a run of their
characters starts, so that a long text without white space takes time in
proportion to its length. Neither changes what they match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.rows import let, read

NEARBY = 40  # code points before and after a span that are searched for context words
CHUNK = 200  # spans that are listed together
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """The remainder that is 1 for a valid account number: the first four
    characters last, A to Z as 10 to 35."""
    bare = F.regexp_replace(value, "\\x20", "")
    moved = F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise(
            (rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(
        char == "", rest).otherwise(add(rest, char)))


@dataclass(frozen=True)
class Kind:
    """What spans of a kind look like and how sure they are."""

    name: str
    pattern: str
    valid: object  # Column -> Column
    score: float
    context: str  # words that make it surer
    least_score: float = 0.0


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.8, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), 0.5, "address|host|server|client"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: (F.length(_digits(v)).between(13, 19)
                    & F.call_function("luhn_check", _digits(v))), 0.6,
         "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|call|tel|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|"
                 r"(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         lambda v: _mod_97(v) == 1, 0.7, "iban|account|bank", 0.5),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda v: F.lit(True), 0.3, "ssn|social security", 0.5),
]
BASE = [k.name for k in KINDS if not k.least_score]
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def found_spans(text: Column, kind: Kind) -> Column:
    """Array of SPAN for a kind, in order. SQL has no function for the places
    of all matches, so they follow from the lengths of the matches and of what
    lies between them."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = let(F.split(text, kind.pattern, -1), lambda between: F.transform(
        matches, lambda value, i: F.struct(value.alias("value"), F.get(between, i).alias("before"),
                                           F.get(between, i + 1).alias("after"))))

    def end_of(at: Column, part: Column) -> Column:
        return at + F.length(part["before"]) + F.length(part["value"])

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        near = F.lower(F.concat_ws(" ", F.right(part["before"], F.lit(NEARBY)),
                                   F.left(part["after"], F.lit(NEARBY))))
        score = F.round(kind.score + F.when(near.rlike(kind.context), 0.2).otherwise(0.0), 1)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        score.alias("score"))
        right = kind.valid(part["value"]) & (score >= kind.least_score)
        return F.struct(end.alias("at"), F.when(
            right, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def spans_of(chunk: Column, start: Column) -> Column:
        none = F.struct(start.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(chunk, none, step, lambda done: done["spans"])

    # Each span is added to a copy of those before it, so they are listed in chunks.
    chunks = let(parts, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(every) / CHUNK).cast("int")),
        lambda i: F.slice(every, i * CHUNK + 1, F.lit(CHUNK))))
    return let(chunks, lambda every: let(
        F.transform(every, lambda chunk: F.aggregate(chunk, F.lit(0), end_of)),
        lambda lengths: F.flatten(F.transform(every, lambda chunk, i: spans_of(chunk, F.aggregate(
            F.slice(lengths, F.lit(1), i), F.lit(0), lambda at, length: at + length))))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, the number of spans of each base
    kind, ``spans`` ("kind:start:end" of all, comma-joined, by kind and start;
    code points), ``base_sha256`` (the digest of such a list of the base kinds)
    and ``findings`` (all spans with their scores). Null and empty texts have
    none."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        *(found_spans(text, k).alias(k.name) for k in KINDS))
    base = _listed(F.concat(*BASE))
    every = F.concat(*(k.name for k in KINDS))
    return found.select("doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in BASE),
                        F.sha2(base, 256).alias("base_sha256"), _listed(every).alias("spans"),
                        every.alias("findings"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read(spark, tables_dir))
