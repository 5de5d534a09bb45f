"""Token counts, collocations and the manifest against plain versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopstream.llm import collocations, manifest, token_counts
from tests.llm.conftest import prose


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_token_counts_equal_the_tokenizer(spark, docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a  b\n\n c\t", "it's 'LL I'll", "<|endoftext|><|endoftext|> x", "é \x1c \x85\xa0 ½²",
           "ab1" * 20_000, "don''t" * 50, " <|endof|> "]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    expected = Counter()
    for doc_id, text in [*texts, *((100 + i, t) for i, t in enumerate(odd))]:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id, len((text or "").encode()), n, n > 50] += 1
    both = docs.select("doc_id", "text").union(more)
    assert Counter(tuple(r) for r in token_counts.count_tokens(both, path, 50).collect()) == expected
    assert token_counts.count_tokens(no_docs, path).count() == 0


def plain_collocations(rows, top):
    times, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for size in range(1, 5):
                times[lang].update(zip(*(words[i:] for i in range(size)), strict=False))
    found = set()
    for lang, count in times.items():
        inside, scored = Counter(), []
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    part = phrase[at:at + size]
                    inside[part] = max(inside[part], a)
        for phrase, a in phrases.items():
            if 100 * inside[phrase] < 80 * a:
                score, _, l, r = min(
                    (2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]],
                     count[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found |= {(lang, i + 1, phrase.decode(), -a, l, r, words_of[lang], -score)
                  for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top])}
    return found


@pytest.fixture(scope="module")
def phrase_rows():
    """Few words, so that phrases repeat; odd spaces, marks and languages."""
    rows = []
    for i in range(400):
        words = prose(i % 37, 30).split() + prose(i % 5, 12).split()
        text = " ".join(words[i % 11:])
        text = text.replace(" ", "\t ", i % 3).replace("a ", "A, ", i % 2) + ["", ".", "\n", " É"][i % 4]
        rows.append((["en", "de", None][i % 3], text))
    return rows + [("en", None), ("fr", ""), (None, " .,; "), ("en", "x" * 9000), ("fr", "a" * 3 + " b")]


@pytest.mark.parametrize("bits", [64, 8])
def test_collocations_equal_plain_counts(spark, phrase_rows, monkeypatch, bits):
    """Also with fingerprints of eight bits, which many phrases share."""
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 300)
    docs = spark.createDataFrame(phrase_rows, "lang string, text string").repartition(3)
    expected = plain_collocations(phrase_rows, 25)
    assert len({lang for lang, *_ in expected}) == 3
    assert {tuple(r) for r in collocations.collocations(docs, 25, bits).collect()} == expected


def test_words_with_equal_hashes_are_counted_apart(spark):
    """The two long words are made up for the test: their polynomial hashes modulo
    2**64 are the same, whatever the base."""
    word, other = "a", "b"
    for _ in range(11):
        word, other = word + other, other + word
    rows = [("en", f"big {word}")] * 40 + [("en", f"big {other} end")] * 31
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = {tuple(r) for r in collocations.collocations(docs).collect()}
    assert found == plain_collocations(rows, 2000)


def test_phrases_are_grouped_as_plain_strings():
    """Arrow has a fast way to group these, but not large strings."""
    every = np.full(collocations.BITMAP_BITS // 8, 255, np.uint8)
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "und", "en"], "text": ["A b, a b", "", " é"]})
    found = pa.concat_tables(collocations.Hashed(32, every).phrases(batch, collocations.limits_of(1, 32)))
    assert {found[key].type for key in ("lang", "phrase")} == {pa.string()}
    assert Counter(found["phrase"].to_pylist()) == {"a": 2, "b": 2, "a b": 2, "é": 1}


def test_collocations_of_no_documents(no_docs):
    assert collocations.collocations(no_docs.withColumn("lang", F.lit("en"))).count() == 0


def digest(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def plain_manifest(rows):
    """Counter of (doc_id, leaf, subroot, root, digest of the proof)."""
    leaves = [digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)) for r in rows]
    proofs = defaultdict(str)

    def root_of(nodes):
        while len(nodes) > 1:
            runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
            for run in runs:
                for i, (_, members) in enumerate(run):
                    for member in members:
                        proofs[member] += "".join(d for j, (d, _) in enumerate(run) if j != i)
            nodes = [(digest(*(d for d, _ in run)), [m for _, ms in run for m in ms]) for run in runs]
        return nodes[0]

    trees = defaultdict(list)
    for i, row in enumerate(rows):
        trees[row[2] is not None, (row[2] or "").encode()].append(
            ((row[0] is not None, row[0] or 0, leaves[i]), i))
    subroots = [root_of([(leaves[i], [i]) for _, i in sorted(tree)]) for _, tree in sorted(trees.items())]
    root = root_of(subroots)[0]
    return Counter((rows[i][0], leaves[i], subroot, root, digest(proofs[i]))
                   for subroot, members in subroots for i in members)


@pytest.mark.parametrize("langs", [1, 3, 11])
def test_manifest_equals_a_plain_tree(spark, langs):
    names = [None, "é", "en", "", *"abcdefg"][:langs]
    rows = [(i, "web", names[min(i % 13, langs - 1)], i, f"Text {i}") for i in range(150)]
    rows += [(5, None, names[0], None, None)] * 2 + [(None, "", names[-1], 0, "É ß")]
    docs = spark.createDataFrame(
        [(*r, "x", 1) for r in rows],
        "doc_id long, source string, lang string, n_chars long, text string, tree string, place int")
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest.manifest(docs.repartition(3), changed).collect()
    assert Counter(tuple(r)[:5] for r in found) == plain_manifest(rows)
    for r in found:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 2 == 1)
    assert manifest.manifest(docs.limit(0)).count() == 0

