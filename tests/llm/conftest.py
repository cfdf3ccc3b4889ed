from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences from a fixed seed: ``prose(seed, words)``."""

    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """Null, empty, long, repeated and foreign rows beside plain ones, and columns with awkward names."""
    long = prose(1, 5000)
    rows = [(1, prose(2, 80)), (2, None), (3, ""), (4, " \n\t"), (5, long), (6, long), (6, long), (7, "one"), (8, "ΑΒΓ ünï <|x|> 42"), (None, "lost id")]
    return spark.createDataFrame(
        [(i, t, "en" if i != 8 else None, None if i == 1 else f"s{(i or 0) % 3}", len(t or ""), "x", 1) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, line string, size int",
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
