"""A Merkle manifest of a document table: one digest for each language and one
for all, with the proof that a row belongs to them.

Rows are the leaves, in order of language and doc_id. On each level every
FANOUT nodes in a row form a run and are hashed to one node. Fixed-offset lag
and lead columns give a node its siblings, and the first row of a run hashes
its parent. A window ends with its run, which masks what lies beyond it, so no
task ever holds more than a run of a language at once. Levels shrink by FANOUT
each; proofs are then handed down from the root, level by level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import read
from shopstream.operators.ranking import global_rank
from shopstream.session import staged

FANOUT = 8
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PROOF = "array<struct<before:string,after:string>>"


def digest(*inputs: Column) -> Column:
    """Hex SHA-256 of the inputs in a row; nulls are left out."""
    return F.sha2(F.concat_ws("", *inputs), 256)


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row: each value with its length in bytes, '-' for null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                               F.lit("-")) for t in texts))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, digest) with ``run``, the place of their parent,
    and the joined digests of the siblings ``before`` and ``after`` them."""
    run = Window.partitionBy("tree", "run").orderBy("place")
    return (nodes.withColumn("run", F.floor(F.col("place") / FANOUT))
            .withColumn("before", F.concat_ws("", *(
                F.lag("digest", i).over(run) for i in range(FANOUT - 1, 0, -1))))
            .withColumn("after", F.concat_ws("", *(
                F.lead("digest", i).over(run) for i in range(1, FANOUT)))))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` (tree, place from 0, nodes: how many their tree has, digest)
    and every level above them, up to where the largest tree has one node."""
    found = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        first = with_siblings(found[-1].filter("nodes > 1")).filter(F.col("place") % FANOUT == 0)
        found.append(staged(first.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
            digest(F.col("digest"), F.col("after")).alias("digest")), "manifest"))
        most = -(-most // FANOUT)
    return found


def topmost(trees: list[DataFrame]) -> DataFrame:
    """(tree, digest): the node that remains of each tree."""
    return reduce(DataFrame.union, [level.filter("nodes = 1").select("tree", "digest")
                                    for level in trees])


def handed_down(trees: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``trees`` (from ``levels``) with what ``tops`` has for
    their tree, its ``proof`` led by the siblings from the leaf up."""
    above = None
    for level in reversed(trees):
        found = level.filter("nodes = 1").join(tops, "tree")
        if above is not None:
            parents = above.select(F.col("place").alias("run"), *tops.columns)
            siblings = F.array(F.struct("before", "after"))
            lower = with_siblings(level.filter("nodes > 1")).join(parents, ["tree", "run"])
            found = found.unionByName(lower.withColumn("proof", F.concat(siblings, "proof"))
                                      .drop("run", "before", "after"))
        above = found
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its siblings give."""
    return F.aggregate(proof, leaf, lambda node, level: digest(
        level["before"], node, level["after"]))


def manifest(docs: DataFrame, text_again: Column | None = None) -> DataFrame:
    """For each row of ``docs`` (with FIELDS): doc_id, its ``leaf``, the
    ``subroot`` of its language, the ``root`` of all, and ``proof_sha256``, the
    digest of all siblings up to the root. ``folded_root`` is what these siblings
    give with the row as it is read again, where ``text_again`` is its text, and
    ``verified`` whether that is the root.

    Rows without a language form a tree of their own, the first. Rows with equal
    doc_id are ordered by leaf, null first; copies are leaves like any others.
    An empty table has no rows.
    """
    fields = [F.col(name) for name in FIELDS]
    again = [*fields[:-1], fields[-1] if text_again is None else text_again]
    rows = staged(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        leaf_digest(fields).alias("digest"), leaf_digest(again).alias("again")), "leaves")
    ranked = global_rank(rows, [F.col(c) for c in ("lang", "doc_id", "digest")])
    # A tree is named by the rank of its first row, so that names keep the order.
    langs = staged(ranked.groupBy("lang").agg(F.min("rank").alias("tree"),
                                              F.count("*").alias("nodes")), "languages")
    leaves = (ranked.join(langs.withColumnRenamed("lang", "_lang"),
                          F.col("lang").eqNullSafe(F.col("_lang")))
              .withColumn("place", F.col("rank") - F.col("tree")).drop("lang", "_lang", "rank"))
    trees = levels(leaves)

    subroots = global_rank(topmost(trees), [F.col("tree")])
    crown = levels(subroots.select(
        F.lit(0).alias("tree"), (F.col("rank") - 1).alias("place"), F.lit(langs.count())
        .alias("nodes"), "digest", F.col("tree").alias("of")))
    root = topmost(crown).select("tree", F.col("digest").alias("root"),
                                 F.array().cast(PROOF).alias("proof"))
    tops = staged(handed_down(crown, root).select(
        F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "subroots")

    every = F.flatten(F.transform("proof", lambda level: F.array(level["before"], level["after"])))
    return (handed_down(trees, tops)
            .withColumn("folded_root", folded(F.col("again"), F.col("proof")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    digest(every).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it notices that a third of the
    texts are read again in lower case."""
    text = F.col("text").cast("string")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return manifest(read(spark, tables_dir),
                    F.when(changed, F.translate(text, UPPER, LOWER)).otherwise(text))
