"""Small document tables with odd rows. Their texts, names, numbers and
secrets are made up for these tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, words string, _row string, start bigint"


def prose(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdeinorst", k=chosen.randint(1, 9)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """(doc_id, text): copies, near copies, repeated and null ids, odd texts."""
    base = prose(1, 300)
    near = base.replace(" ", "  ", 3)
    changed = base.rsplit(" ", 1)[0] + " else"
    return ([(1, base), (2, near), (3, changed), (4, base), (4, base), (None, base), (None, None),
             (5, None), (6, ""), (7, " \n\t "), (8, "one"), (8, "two words"), (9, prose(2, 40_000)),
             (10, "É ß 漢字 \x1c\x85 <|endoftext|>. it's"), (11, "x" * 50_000)]
            + [(20 + i, prose(20 + i, 30 + 7 * i)) for i in range(60)])


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns whose names operators use as well."""
    return spark.createDataFrame([(i, t, "w", "r", 0) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
