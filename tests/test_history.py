"""Search over the catalog's history against a replay in plain Python."""

import random
import re
from collections import defaultdict

import pytest
from shopstream.operators import search as S
from shopstream.plans.inputs import accepted_rows, catalog
from shopstream.sources import topics as T


def matches(term: str, name: str) -> bool:
    """``name`` is LIKE ``term || '%'``, whatever the case."""
    pattern, chars = "", iter(term + "%")
    for c in chars:
        if c == "\\":
            pattern += re.escape(next(chars))
        else:
            pattern += {"%": ".*", "_": "."}.get(c, re.escape(c))
    return re.fullmatch(pattern.lower(), name.lower(), re.S) is not None


def test_wildcard_patterns_equal_plain_matching(spark):
    chosen = random.Random(3)
    names = {"".join(chosen.choices("aAbcé _%\\", k=chosen.randint(0, 9))) for _ in range(300)}
    terms = {"".join(chosen.choices(["%", "%", "_", "a", "B", "c", "é", " ", "\\%", "\\_", "\\a", "\\\\"],
                                    k=chosen.randint(1, 6))) for _ in range(300)}
    catalog = spark.createDataFrame([("p", "s", n) for n in names],
                                    "product_id string, store_id string, name string")
    searches = spark.createDataFrame([(i, "u", t) for i, t in enumerate(sorted(terms))],
                                     "seq long, username string, term string")
    for r in S.search_products(searches, catalog).collect():
        assert r.name == min((n for n in names if matches(r.term, n)), key=str.encode, default=None)


def test_a_leading_wildcard_meets_few_names(spark):
    """With ten times the names, no more are compared if none has the letters."""
    patterns = spark.createDataFrame([("%zebra%", 3), ("%e%zeb%", 3)], "pattern string, stretch int")
    for size in (300, 3000):
        names = spark.createDataFrame([(f"name {i} ebra",) for i in range(size)] + [("the zebra",)],
                                      "lname string")
        assert S.names_with_rarest_stretch(patterns, names, [3]).count() == 2


def replay(versions, searches):
    """seq -> (product_id, store_id, name, version) or None, one step at a time."""
    steps = sorted([(v.seq, 0, v) for v in versions] + [(s.seq, 1, s) for s in searches],
                   key=lambda step: step[:2])
    stored, found = {}, {}
    for seq, kind, row in steps:
        if kind == 0:
            stored[row.product_id, row.store_id] = row
        elif row.term:
            hits = [(v.name.encode(), v.product_id, v.store_id, v.seq) for v in stored.values()
                    if matches(row.term, v.name)]
            if hits:
                name, product_id, store_id, version = min(hits)
                found[seq] = (product_id, store_id, name.decode(), version)
    return found
