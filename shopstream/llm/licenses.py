"""License notices and license texts in documents, found with SQL expressions only.

Documents are read in short overlapping windows. MinHash values of a window look up
the wordings that may stand there, and an exact comparison decides.

Notices ("under the MIT License") have windows of their own length and must be there
word for word. License texts and file headers have windows of WINDOW shingles, in
documents every STEP words, in the texts at every word. At least one such window lies
whole in any occurrence that counts and is met for sure, unless changed words
are spread so that none is left; then a window with seven of nine shingles in common is still
met with a probability of 1 - (2/9)**4 = 0.998. Then the shingles of the text that are
there are counted in spans sized to the text, so that every occurrence lies whole in one of them.

Licenses quote and resemble each other. Where several claim the same words, the
one that explains the most of them has them, so the three-clause BSD text is not
reported as the two-clause one, nor "version 3 or later" as "version 3".
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.rows import let, read, with_row_key
from shopstream.session import staged

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
# Wordings of up to so many words must be there whole.
NOTICE_WORDS = 20
WINDOW = 8
STEP = 6
MASK = 0x5555555555555555  # hashes with these bits flipped have another order
TEXTS = Path(__file__).parent / "license_texts"  # <SPDX identifier>[.<variant>].txt
# A usual notice of each license, by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
               "v. 2.0.",
}
# What notices call a license. "LicenseRef-" marks names that leave the version open.
NAMES = {
    "MIT": ["MIT License", "MIT/Expat License", "Expat License", "MIT Open Source License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache License, Version 2", "Apache 2.0", "Apache 2 License",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0",
                   "Apache Public License 2.0"],
    "LicenseRef-Apache": ["Apache License", "Apache Software License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD License",
                     "FreeBSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD License",
                     "Modified BSD License", "Revised BSD License",
                     'BSD 3-Clause "New" or "Revised" License'],
    "LicenseRef-BSD": ["BSD License", "BSD-style License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Unlicense": ["Unlicense License", "The Unlicense"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0",
                "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL v2.0", "MPLv2"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0",
                "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0",
                "Eclipse Public License, Version 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "Artistic-2.0": ["Artistic License 2.0"],
}
GNU_NAMES = {
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License",
              "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["1.0", "3.0"]),
    "GFDL": (["GNU Free Documentation License", "GNU FDL", "GFDL"], ["1.1", "1.2", "1.3"]),
}
LATER = ["or later", "or any later version", "or (at your option) any later version",
         "or newer", "or higher", "or greater"]
CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def words_of(text: str) -> list[str]:
    """Letters and digits in lower case, as documents are read too."""
    return re.findall(r"[^\W_]+", text.lower())


def _gnu_wordings() -> Iterable[tuple[str, str]]:
    """Notices and the central sentence of the file headers of the GNU licenses."""
    for family, (names, versions) in GNU_NAMES.items():
        for name in names:
            yield f"{family}-{versions[0]}-or-later", name  # any version, if none is named
        for name, version in itertools.product(names, versions):
            short = version.removesuffix(".0")
            forms = {f"{name}{sep}{v}" for v in (short, version)
                     for sep in (" version ", " v", " v. ", " ", *["v"] * (name == family))}
            for form in sorted(forms):
                yield f"{family}-{version}-only", form
                for later in LATER:
                    yield f"{family}-{version}-or-later", f"{form} {later}"
            published = f"under the terms of the {name} as published by the Free Software Foundation"
            yield f"{family}-{version}-only", f"{published}; version {short} of the License"
            yield (f"{family}-{version}-or-later", f"{published}; either version {short} of the "
                   "License, or (at your option) any later version")


def _creative_commons_wordings() -> Iterable[tuple[str, str]]:
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        long = " ".join(CC_TERMS[term] for term in kind.split("-"))
        split = long.replace("NonC", "Non C").replace("ShareA", "Share A").replace("NoD", "No D")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{kind}-{version}"
            yield license, f"creativecommons.org/licenses/{kind}/{version}"
            for name in {f"CC {kind}", f"Creative Commons {kind}", f"Creative Commons {long}",
                         f"Creative Commons {split}"}:
                yield license, f"{name} {version}"
                yield license, f"{name} License {version}"


def wordings() -> list[tuple[str, str]]:
    """(license, wording) of all known notices, file headers and license texts."""
    named = [(license, name) for license, names in NAMES.items() for name in names]
    found = {*TEMPLATES.items()}
    for license, name in [*named, *_gnu_wordings(), *_creative_commons_wordings()]:
        if len(words_of(name)) > NOTICE_WORDS or name.startswith(("under", "creativecommons")):
            found.add((license, name))
            continue
        found.update((license, f"{before} {name}") for before in (
            "under", "under the", "under a", "under an", "terms of the", "terms of",
            "conditions of the", "OSI Approved"))
    for license in {license for license, _ in found if not license.startswith("LicenseRef")}:
        found.add((license, f"SPDX-License-Identifier: {license}"))
        # Two words alone could be the end and the start of two sentences.
        found.update((license, f"{before} {license}") for before in ("license", "licensed under")
                     if len(words_of(f"{before} {license}")) > 2)
    found |= {(license, wording.replace("License", "Licence")) for license, wording in found}
    found |= {(path.name.removesuffix(".txt").removesuffix(".header").removesuffix(".holder"),
               path.read_text("utf-8")) for path in TEXTS.glob("*.txt")}
    return sorted(found)


def shingle_at(words: Column, i: Column) -> Column:
    """The hash of the shingle that starts at word ``i``; the last ones are shorter."""
    return F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS)))


def with_min_hashes(hashes: Column, body: Callable[[list[Column]], Column]) -> Column:
    """``body`` of the MinHash values: the first and the last hash in two orders."""
    def in_both_orders(one: Column) -> Column:
        return let(F.transform(one, lambda value: value.bitwiseXOR(F.lit(MASK))), lambda other: body(
            [first(order) for order in (one, other) for first in (F.array_min, F.array_max)]))

    return let(hashes, in_both_orders)


def text_bands(shingles: Column, i: Column) -> Column:
    """The keys of the window that starts at shingle ``i``: one MinHash value each."""
    return with_min_hashes(F.slice(shingles, i + 1, F.lit(WINDOW)), lambda values: F.array(*(
        F.xxhash64(F.lit(band), value) for band, value in enumerate(values))))


def notice_band(words: Column) -> Column:
    """The key of a window as long as a notice: all MinHash values of its words
    together, since a notice must be there whole."""
    return with_min_hashes(F.transform(words, lambda word: F.xxhash64(word)),
                           lambda values: F.xxhash64(F.size(words), *values))


def shingles_of(words: Column) -> Column:
    return F.transform(words, lambda _, i: shingle_at(words, i))


def wording_table(spark: SparkSession, known: list[tuple[str, list[str]]]) -> DataFrame:
    """One row for each wording: its number ``wording``, license, ``notice`` (the
    number of words, for those that must be there whole), ``exact`` (the hash of such a
    one), ``all`` (the hashes of the shingles of the others), ``hashes``, the number
    of these, ``reach``, the least power of two that is no smaller (spans have
    twice as many words), and ``bands``, the keys of its windows."""
    rows = F.from_json(F.lit(json.dumps([
        {"wording": i, "license": license, "words": words}
        for i, (license, words) in enumerate(known)])),
        "array<struct<wording: int, license: string, words: array<string>>>")
    short = F.size("words") <= NOTICE_WORDS
    whole = F.slice(shingles_of(F.col("words")), 1, F.size("words") - SHINGLE_WORDS + 1)
    places = F.sequence(F.lit(0), F.size("_shingles") - WINDOW)
    return (spark.range(1).select(F.inline(rows))
            .withColumn("notice", F.when(short, F.size("words")))
            .withColumn("exact", F.when(short, F.xxhash64("words")))
            .withColumn("_shingles", F.when(~short, whole))
            .withColumn("all", F.array_distinct("_shingles"))
            .withColumn("hashes", F.coalesce(F.size("all"), F.lit(1)))
            .withColumn("hashes", F.greatest("hashes", F.lit(1)))
            .withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2("hashes"))).cast("int"))
            .withColumn("bands", F.when(short, F.array(notice_band(F.col("words")))).otherwise(
                F.array_distinct(F.flatten(F.transform(
                    places, lambda i: text_bands(F.col("_shingles"), i))))))
            .drop("words", "_shingles"))


def windows_of(words: Column, notices: list[list[str]]) -> Column:
    """The windows of a document: where each starts (``at``), its key ``band``
    and, for those as long as one of the ``notices`` that can start there, the
    hash ``exact`` of all its words."""
    lengths: dict[int, set[str]] = {}
    for notice in notices:
        lengths.setdefault(len(notice), set()).add(notice[0])
    whole = [(length, sorted(first)) for length, first in sorted(lengths.items())]
    starts = sorted({notice[0] for notice in notices})
    none = F.lit(None).cast("bigint")

    def window(at: Column, band: Column, exact: Column) -> Column:
        return F.struct(at.alias("at"), band.alias("band"), exact.alias("exact"))

    def of_notices(word: Column, i: Column) -> Column:
        return F.when(word.isin(starts), F.array_compact(F.array(*(
            F.when(word.isin(first), let(F.slice(words, i + 1, F.lit(length)), lambda part: window(
                i, notice_band(part), F.xxhash64(part))))
            for length, first in whole))))

    def of_texts(shingles: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(STEP))
        return F.flatten(F.transform(places, lambda i: F.transform(
            text_bands(shingles, i), lambda band: window(i, band, none))))

    texts = F.when(F.size(words) > NOTICE_WORDS * LEAST_CONTAINMENT, let(shingles_of(words), of_texts))
    found = [F.coalesce(texts, F.array().cast("array<struct<at:int,band:bigint,exact:bigint>>"))]
    if whole:
        found.append(F.flatten(F.array_compact(F.transform(words, of_notices))))
    return F.concat(*found)


def find_licenses(docs: DataFrame, known: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Documents that hold a license notice or text: doc_id, license,
    ``containment`` (1 for a notice; for a text or file header the share of its
    five-word shingles that is there, at least 0.8) and ``first_word``, where it
    starts, counted from 0.

    ``known`` are pairs of a license and a wording, by default ``wordings()``.
    Null and empty texts hold none. Each of several rows with one doc_id is
    reported. A notice whose words also stand in a license text around it
    counts as a part of that text.
    """
    split = [(license, words) for license, text in (wordings() if known is None else known)
             if (words := words_of(text))]
    table = staged(wording_table(docs.sparkSession, split), "wordings")
    about = ["wording", "license", "notice", "hashes", "reach"]
    notices = [words for _, words in split if len(words) <= NOTICE_WORDS]
    words = F.regexp_extract_all(F.lower(F.col("text").cast("string")),
                                 F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))
    row = ["doc_id", "file", "place"]
    docs = with_row_key(docs.select("doc_id", "text"), "_key").select(
        "doc_id", "_key.file", "_key.place", words.alias("words"))
    keys = table.select(*about, F.col("exact").alias("_exact"), F.explode("bands").alias("band"))
    retrieved = staged(
        docs.select(*row, F.inline(let(F.col("words"), lambda w: windows_of(w, notices))))
        .join(F.broadcast(keys), "band").filter(F.col("exact").eqNullSafe(F.col("_exact")))
        .select(*row, "at", "exact", *about), "retrieved")
    texts = retrieved.filter("notice is null").select("file", "place", "wording").distinct()
    shingles = table.filter("notice is null").select(*about, F.explode("all").alias("hash"))
    # Only documents in which a text was retrieved are compared with it.
    compared = (docs.join(texts.select("file", "place").distinct(), ["file", "place"], "left_semi")
                .select(*row, F.posexplode(let(F.col("words"), shingles_of)).alias("at", "hash"))
                .join(F.broadcast(shingles), "hash")
                .join(texts, ["file", "place", "wording"], "left_semi"))
    hits = (retrieved.filter("notice is not null").withColumnRenamed("exact", "hash")
            .unionByName(compared))
    block = F.floor(F.col("at") / F.col("reach"))
    blocks = F.when(F.col("notice").isNotNull() | (block == 0), F.array(block)).otherwise(
        F.array(block - 1, block))
    occurrence = [*row, "wording", "license", "notice", "hashes", "block"]
    share = F.size("_found") / F.col("hashes")
    occurrences = (hits.withColumn("block", F.explode(blocks)).groupBy(*occurrence)
                   .agg(F.collect_set("hash").alias("_found"), F.collect_set("at").alias("_at"))
                   .withColumn("containment", share)
                   .filter(F.col("containment") >= LEAST_CONTAINMENT)
                   .withColumn("explained", F.coalesce("notice", F.size("_found"))))
    claimed = F.when(F.col("notice").isNotNull(), F.sequence(
        F.get("_at", F.lit(0)), F.get("_at", F.lit(0)) + F.col("notice") - 1)).otherwise(F.col("_at"))
    claims = occurrences.select(*occurrence, "containment", "explained",
                                F.explode(claimed).alias("word"))
    best = F.max(F.struct("explained", "containment", "license")).over(
        Window.partitionBy("file", "place", "word"))
    return (claims.withColumn("_has", (best["license"] == F.col("license")).cast("int"))
            .groupBy(*occurrence, "containment")
            .agg(F.avg("_has").alias("_share"), F.min("word").alias("first_word"))
            .filter("_share > 0.5")
            .groupBy(*row, "license")
            .agg(F.max("containment").alias("containment"),
                 F.max_by("first_word", F.struct("containment", -F.col("first_word")))
                 .alias("first_word"))
            .drop("file", "place"))


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices and texts in every document."""
    return find_licenses(read(spark, tables_dir))
