"""Made-up documents for the corpus operators, with the odd rows that real tables have."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, n: int, syllables: str = "ta ri mo ne ka lu so vi der ing") -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables.split(), k=rng.randint(1, 3))) for _ in range(n)]


def table(spark, texts: list, source=lambda i: f"s{i % 3}"):
    """A documents table with ids 0, 1, ..."""
    rows = [(i, t, None, source(i), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


#: Null, empty, blank, one-word, very long, repeated and non-ASCII texts.
ODD_TEXTS = [
    None, "", " \n\t ", "word", "a b c", " ".join(words(1, 60_000)), "same text here again", "same text here again",
    "naïve Übung — “quoted” 漢字 emoji 👩‍👩‍👧", "line one\nline one\n\n  line two", "no\u00a0break\u2003space\x0bhere",
]


@pytest.fixture()
def odd_documents(spark):
    """Odd texts, a row that occurs twice, a row without doc_id, and one without source."""
    d = table(spark, ODD_TEXTS)
    more = spark.createDataFrame(
        [(4, "a b c", None, "s1", 5), (None, "no id", None, "s0", 5), (99, "no source", None, None, 9)], COLUMNS
    )
    return d.union(more)
