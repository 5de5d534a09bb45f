"""Each operator against a plain version on the same rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from shopstream.llm import (decontamination, exact_dedup, licenses, packing, personal_data,
                            quality, repeats, secrets, simhash, toxicity)
from shopstream.llm.rows import with_row_key


def test_packing_is_gapless_and_holds_every_token(docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.tokenized_pieces(docs, path, 512), 512).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = ids[at:at + 512]
            expected[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i])
                                            for i in range(len(places))]
        assert sum(n for _, n in places) <= 512
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= tokens / 512 * 1.05 + 1
    assert packing.pack(packing.tokenized_pieces(no_docs, path), 512).count() == 0


@pytest.mark.parametrize("counts", [{1: 1}, {2048: 3}, {1024: 3, 700: 5, 683: 2, 682: 9, 1: 100},
                                    {n: n % 7 for n in range(1, 2049) if n % 7}])
def test_packing_plan_places_every_piece_once(counts):
    plan = packing.packing_plan(counts, 2048)
    edges = [*plan[:, 0], sum(counts.values())]
    filled, placed = Counter(), Counter()
    for (first, sequence, each, offset, length), end in zip(plan, edges[1:], strict=True):
        placed[int(length)] += int(end - first)
        for nth in range(end - first):
            assert offset + nth % each * length + length <= 2048
            filled[sequence + nth // each] += length
    assert placed == Counter(counts) and max(filled.values()) <= 2048


def test_words_like_special_tokens_have_the_tokenizer_s_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), packing.WordIds(path)
    for text in ("A <|EndOfText|> b", "<|STARTOFTEXT|>", "x<|endoftext|>Y <|endoftext|>.", "<|Éa|> <| B"):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.encode(text) == packing.pack_ids(expected)


def test_personal_data_equals_plain_expressions(spark):
    """Also in a text with very many findings. All data is made up."""
    chosen = random.Random(4)
    bits = ["a@b.c", "x_y%z@q-r.st.u", "@", " ", " ", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111",
            "+1 (555) 123-4567", "é", ".", "5-", "+", "word"]
    texts = ["".join(chosen.choices(bits, k=chosen.randint(0, 25))) for _ in range(400)]
    texts.append("é a@b.c 1.2.3.4 " * 20_000)

    def spans(text):
        found = [("email", m) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if max(map(int, m[0].split("."))) <= 255]
        return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(rows).collect():
        found = ",".join(s for s in r.spans.split(",") if s.startswith(("email", "ip")))
        assert found == spans(texts[r.doc_id])


def test_exact_dedup_keeps_the_longest_of_equal_texts(docs, texts, no_docs):
    groups = defaultdict(list)
    for doc_id, text in texts:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(bare.encode()).hexdigest()].append(
            (-len(text or ""), doc_id is None, doc_id or 0))
    rows = exact_dedup.deduplicate(docs).collect()
    assert len(rows) == len(texts)
    for digest, members in groups.items():
        found = [r for r in rows if r.text_sha256 == digest]
        best = min(members)
        assert len(found) == len(members) == found[0].group_size
        assert {r.keep_id for r in found} == {None if best[1] else best[2]}
        assert sum(r.kept for r in found) == 1
    kept = exact_dedup.distinct_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.deduplicate(no_docs).count() == 0


def test_cuckoo_index_inserts_deletes_and_grows():
    index = exact_dedup.CuckooIndex(buckets=4)
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        assert index.get(key) is None
        index.put(key, i + 1)
    assert [index.get(k) for k in keys] == list(range(1, 3001))
    assert [index.delete(k) for k in keys[::2]] == list(range(1, 3001, 2))
    assert all(index.get(k) is None for k in keys[::2]) and index.size == 1500
    assert all(index.get(k) for k in keys[1::2])


def test_simhash_groups_match_union_find(docs, texts, no_docs):
    bits = [simhash.text_fingerprint(t) for _, t in texts]
    parent = list(range(len(bits)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(bits)):
        for j in range(i):
            if ((bits[i] ^ bits[j]) & (2**64 - 1)).bit_count() <= 2:
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(texts):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    expected = Counter((doc_id, f"{bits[i] & (2**64 - 1):016x}", least.get(root(i)))
                       for i, (doc_id, _) in enumerate(texts))
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs).collect()) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({root(i) for i in range(len(bits))})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_find_every_pair_within_two_bits(spark):
    flips = [0, 1, 3, 1 << 63, 1 << 20 | 1 << 40, 7, 1 << 10 | 1 << 30 | 1 << 50]
    values = [simhash.PIVOTS[0] ^ (f - (1 << 64) if f >> 63 else f) for f in flips]
    found = {tuple(r) for r in simhash.links(
        spark.createDataFrame([(v,) for v in values], "bits bigint")).collect()}
    assert found == {(a, b) for a in values for b in values
                     if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}


def test_quality_separates_grades(spark, no_docs):
    rows = [(i, [prose(i, 60), prose(i, 60).upper(), prose(i, 60).replace(" ", " %% ")][i % 3])
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    ratings = spark.createDataFrame([(i, 2 - i % 3) for i in range(200)] + [(1, None)],
                                    "doc_id bigint, grade int")
    model = quality.train(docs, ratings)
    assert model.thresholds[0] < model.thresholds[1]
    graded = quality.grade(docs.filter("doc_id >= 200"), model, "g").collect()
    assert np.mean([round(r.g.expected_grade) == 2 - r.doc_id % 3 for r in graded]) > 0.95
    assert quality.passing(no_docs, model).columns == no_docs.columns
    assert quality.train(no_docs, ratings).thresholds.tolist() == [0]


def test_personal_data_and_secrets_of_known_texts(spark, docs, no_docs):
    # Invented addresses, numbers and tokens; the checksums are right.
    body = "0123456789abcdefghijABCDEFGHIJ"
    value, check = zlib.crc32(body.encode()), ""
    while len(check) < 6:
        value, digit = divmod(value, 62)
        check = secrets.BASE62[digit] + check
    rows = spark.createDataFrame([
        (1, "é a@b.c_x@y.z 1.2.3.4.5.6.7.8 999.1.1.1 x 4111-1111 1111 1111 +1 (555) 123-4567."),
        (2, "account GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32"),
        (3, f"é Token: abcdefgh api_key='short' AKIAAKIAAKIAAKIA1 ghp_{body}{check} "
            f"ghp_{body}000000 {'0af' * 11}"), (4, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert found[1].spans == ("email:2:7,email:7:13,ip:14:21,ip:22:29,card:42:61,phone:62:79")
    assert found[2].spans == "iban:8:35"
    assert found[4].spans == "" and found[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    hidden = {r.doc_id: r for r in secrets.find_secrets(rows).collect()}
    assert hidden[3].spans == "assign:2:17,access:34:51,checked:52:92,hex:134:167"
    assert personal_data.find_personal_data(docs).count() == secrets.find_secrets(docs).count()
    assert personal_data.find_personal_data(no_docs).count() == 0
    assert secrets.find_secrets(no_docs).count() == 0


def test_licenses_inside_other_text(spark, docs, no_docs):
    notice = licenses.TEMPLATES["GPL-3.0-only"]
    rows = spark.createDataFrame(
        [(i, f"{prose(i, 13 * i)} {notice.upper() if i % 2 else notice} {prose(i + 50, i)}")
         for i in range(40)] + [(100, "licensed under the sun"), (101, None)],
        "doc_id bigint, text string")
    found = licenses.find_licenses(rows).collect()
    assert sorted(r.doc_id for r in found) == list(range(40))
    assert {r.license for r in found} == {"GPL-3.0-only"}
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(no_docs).count() == 0


def test_licenses_in_full_texts_headers_and_other_wordings(spark):
    header = ("# {0} is free software; you can redistribute it and/or modify it\n# under the terms "
              "of the GNU {1} as published by\n# the Free Software Foundation; either version {2} "
              "of the License, or\n# (at your option) any later version.")
    expected = [
        ("We publish it licensed under the MIT License, as always", {"MIT"}),
        ("distributed under the terms of the MIT licence", {"MIT"}),
        (header.format("This program", "General Public License", 3), {"GPL-3.0-or-later"}),
        (header.format("Foo", "General Public License", 2), {"GPL-2.0-or-later"}),
        (header.format("This library", "Lesser General Public License", 2.1), {"LGPL-2.1-or-later"}),
        ("available under the GPLv3 or later", {"GPL-3.0-or-later"}),
        ("/* SPDX-License-Identifier: BSD-2-Clause */", {"BSD-2-Clause"}),
        ("Code is under Apache 2.0, texts are under CC BY-SA 4.0.", {"Apache-2.0", "CC-BY-SA-4.0"}),
        ("people under the sun need no license", set())]
    for path in sorted(licenses.TEXTS.glob("*.txt")):
        name = path.name.removesuffix(".txt")
        for variant in (".header", ".holder"):
            name = name.removesuffix(variant)
        expected.append((f"{prose(1, 70)} {path.read_text('utf-8')} {prose(2, 50)}", {name}))
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(expected)],
                                 "doc_id bigint, text string")
    found = defaultdict(set)
    for r in licenses.find_licenses(rows).collect():
        found[r.doc_id].add(r.license)
    assert [found[i] for i in range(len(expected))] == [names for _, names in expected]


def test_license_texts_with_changed_words_equal_plain_containment(spark):
    """Texts of 21 words and more with words replaced, cut off or put in anywhere."""
    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    draw = random.Random(4)
    known = [(f"L{size}", prose(700 + size, size)) for size in (21, 24, 40, 90, 400)]
    rows, expected = [], {}
    for license, text in known:
        for changes in range(8):
            words = text.split()
            for _ in range(changes * len(words) // 100 + changes % 2):
                at = draw.randrange(len(words))
                words[at:at + draw.randrange(2)] = ["changed"] * draw.randrange(2)
            share = len(shingles(words) & shingles(text.split())) / len(shingles(text.split()))
            if share >= licenses.LEAST_CONTAINMENT:
                expected[len(rows)] = (license, round(share, 9))
            rows.append((len(rows), f"{prose(len(rows), 30 + len(rows))} {' '.join(words)} end"))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), known)
    assert {r.doc_id: (r.license, round(r.containment, 9)) for r in found.collect()} == expected
    assert 15 < len(expected) < len(rows)


def test_benchmark_items_with_replaced_words(spark, docs, no_docs):
    items = [(i, prose(1000 + i, 8 + i)) for i in range(40)] + [(None, None), (50, "a b")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = []
    for i, text in items[:40]:
        words = text.split(" ")
        for at in range(i % 5, len(words), 5)[:len(words) // 5]:
            words[at] = "other"
        rows.append((i, f"{prose(i, i)} {' '.join(words)} {prose(i + 60, 9)}"))
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    keyed = rows.selectExpr("*", "struct(0L as file, doc_id as place) as _key")
    found = {(r.doc_id, r.item_id) for r in decontamination.passages(keyed, benchmark).collect()}
    assert found == {(i, i) for i in range(40)}
    assert decontamination.without_benchmark(rows, benchmark).count() == 0
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontamination.without_benchmark(docs, no_docs.selectExpr(
        "doc_id as item_id", "text")).count() == docs.count()


def test_benchmark_items_quoted_in_part_or_with_a_word_inserted(spark):
    items = [prose(1000 + i, 20 + i) for i in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = []
    for i, text in enumerate(items):
        words = text.split(" ")
        half = len(words) // 2
        part = words[:len(words) * 3 // 4] if i % 2 else [*words[:half], "inserted", *words[half:]]
        rows.append((i, f"{prose(i, 15)} {' '.join(part)} {prose(i + 60, 15)}"))
    rows.append((99, f"{prose(99, 15)} {' '.join(items[0].split(' ')[:6])} {prose(98, 15)}"))
    rows = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = decontamination.without_benchmark(rows, benchmark).collect()
    assert [r.doc_id for r in kept] == [99]


def test_long_text_full_of_benchmark_items(spark):
    # Made-up items. Each of their many hits once held all words of the text in memory.
    items = [" ".join(f"item{i}word{j}" for j in range(40)) for i in range(200)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    rows = with_row_key(spark.createDataFrame([(1, " ".join(items * 2))], "doc_id int, text string"),
                        "_key")
    found = decontamination.passages(rows, benchmark).select("item_id", "start", "equal_words")
    assert {tuple(r) for r in found.collect()} == {(i % 200, 40 * i, 40) for i in range(400)}


def test_repeated_passages(spark, docs, no_docs):
    shared = prose(5, 70)
    rows = spark.createDataFrame(
        [(i, f"{prose(i + 10, 40 + i)} {shared} {prose(i + 90, 30)}") for i in range(30)]
        + [(50 + i, f"{prose(i + 200, 40)} {' '.join(shared.split()[:20])} {prose(i + 300, 40)}")
           for i in range(5)] + [(99, None)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in repeats.repeated_passages(rows).collect()}
    assert sorted(found) == list(range(30))
    for i, r in found.items():  # the words beside the passage can be equal by chance
        assert r.first_word <= 40 + i and r.end_word >= 110 + i and r.words <= 72
    assert {r.doc_id for r in repeats.repeated_passages(docs).collect()} == {None, 1, 2, 3, 4}
    assert repeats.repeated_passages(no_docs).count() == 0


def test_repeated_passages_equal_plain_python_around_the_least_length(spark):
    texts = []
    for i in range(1_500):  # two texts share 48 to 51 words between words of their own
        shared = [f"s{i}w{n}" for n in range(48 + i % 4)]
        texts += [" ".join([*(f"{side}{i}b{n}" for n in range(i % 37)), *shared,
                            *(f"{side}{i}a{n}" for n in range(33))]) for side in "lr"]
    texts += [f"{texts[3]} {texts[3]}", texts[7], "", f"own {texts[11]}"]
    holders = defaultdict(set)
    for row, text in enumerate(texts):
        words = text.split()
        for n in range(len(words) - 49):
            holders[tuple(words[n:n + 50])].add(row)
    expected = set()
    for row, text in enumerate(texts):
        words, passage = text.split(), None
        for n in range(len(words) - 49):
            if len(holders[tuple(words[n:n + 50])]) > 1:
                if passage and n > passage[2]:
                    expected.add(passage)
                    passage = None
                passage = (row, passage[1] if passage else n, n + 50)
        expected |= {passage} if passage else set()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeats.repeated_passages(rows).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in found} == expected
    assert len(found) == len(expected) > 1_500


def test_repeated_passages_that_a_document_holds_several_times(spark):
    shared, alone = prose(5, 70), prose(6, 70)
    texts = [" ".join([prose(11, 40), *shared.split()[20:50], prose(12, 45), shared, prose(13, 60),
                       shared, prose(14, 30)]),
             f"{prose(15, 33)} {shared} {prose(16, 20)}",
             f"{alone} {prose(17, 40)} {alone}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = sorted((r.doc_id, r.first_word // 5 * 5, r.also_in)
                   for r in repeats.repeated_passages(rows).collect())
    assert found == [(0, 115, 1), (0, 245, 1), (1, 30, 0)]


def test_repeated_passages_around_a_line_that_many_documents_hold(spark):
    line = prose(7, 40)
    texts = [f"{prose(1000 + i, 45)} {line} {prose(3000 + i, 45)}" for i in range(600)]
    for i in range(20):  # each pair shares 55 words: 15 more before or after the line
        more = prose(6000 + i, 15)
        for n in (7000 + i, 8000 + i):
            middle = f"{more} {line}" if i % 2 else f"{line} {more}"
            texts.append(f"{prose(n, 45)} {middle} {prose(n + 2000, 45)}")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in repeats.repeated_passages(rows).collect()}
    assert sorted(found) == list(range(600, 640))
    assert all(r.words >= 55 and r.also_in == 600 + (r.doc_id - 600 ^ 1) for r in found.values())


def test_toxicity_learns_from_positives_and_unlabelled_text(spark, docs, no_docs):
    # "grubble" and "snarkle" stand for insults; both are made up.
    rows = [(i, prose(i, 80) + (" grubble snarkle" if i % 8 == 0 else "")) for i in range(1200)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 8 = 0 as int) as toxic").filter("doc_id < 800")
    model = toxicity.train(texts.filter("doc_id < 800"), labels)
    scored = toxicity.score(texts.filter("doc_id >= 800"), model).collect()
    assert np.mean([r.predicted == (r.doc_id % 8 == 0) for r in scored]) > 0.97
    assert toxicity.score(docs, model).filter("score between 0 and 1").count() == docs.count()
    assert toxicity.train(no_docs, labels.limit(0)).score("") < 0.5
