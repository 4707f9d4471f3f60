"""Line removal against a plain dictionary of lines."""

import random

import numpy as np

from tally.llm import line_dedup
from tests.llm.conftest import table, words

WHITE = " \t\n\x0b\x0c\r"
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(texts, min_chars=10):
    """(text, lines, dropped) of each text, which are in order of their ids."""
    keys = [[line.strip(WHITE).translate(CAPITALS) for line in (t or "").split("\n")] for t in texts]
    first = {}
    for i, lines in enumerate(keys):
        for key in lines:
            first.setdefault(key, i)
    out = []
    for i, (text, lines) in enumerate(zip(texts, keys)):
        kept = [line for line, key in zip((text or "").split("\n"), lines) if len(key) < min_chars or first[key] == i]
        out.append((None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def check(spark, texts):
    df = table(spark, texts).repartition(5)
    got = {r.doc_id: (r.text, r.lines.n_lines, r.lines.n_dropped) for r in line_dedup.drop_shared_lines(df).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_equals_plain_removal(spark, monkeypatch):
    rng = random.Random(3)
    pool = [" ".join(words(i, rng.randint(1, 6))) for i in range(300)] + ["All Rights RESERVED", "ÉCOLE normale", "漢字漢字漢字漢字漢", "漢字漢字漢字漢字漢字"]
    change = [str, str.upper, lambda s: f" {s}\t", lambda s: s + "\r", lambda s: s + " "]
    texts = ["\n".join(rng.choice(change)(rng.choice(pool)) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "\n\n", "Common menu line\n" * 3] + [f"common MENU line\nown text {i}" for i in range(200)]
    check(spark, texts)
    monkeypatch.setattr(line_dedup, "PACK_LINES", 50)  # many packs and shards
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 40)
    check(spark, texts)


def test_odd_documents(spark, odd_documents):
    result = line_dedup.drop_shared_lines(odd_documents.selectExpr("*", "1 AS lost", "2 AS lines", "3 AS doc"))
    assert result.columns == [*odd_documents.columns, "lost", "doc", "lines"]
    rows = result.collect()
    assert len(rows) == odd_documents.count()
    assert {(r.doc_id, r.text) for r in rows if r.lines.n_dropped} == {(7, "")}  # the second "same text here again"
    twice = [(1, "a line that is long"), (1, "a line that is long"), (None, "a line that is long"), (2, "A line that is long\nx")]
    df = spark.createDataFrame(twice, "doc_id bigint, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_shared_lines(df).collect())
    assert kept == [(0, twice[0][1]), (1, twice[0][1]), (1, twice[0][1]), (2, "x")]
    assert line_dedup.drop_shared_lines(df.limit(0)).isEmpty()


def test_perfect_hash_numbers_without_gaps():
    rng = np.random.default_rng(1)
    lines = np.zeros(50_000, line_dedup.LINE)
    lines["hash"] = rng.integers(0, 1000, len(lines))  # names that differ in their second half only
    lines["mark"] = np.arange(len(lines))
    number = line_dedup.PerfectHash.of(lines)
    assert sorted(number(lines)) == list(range(len(lines)))
    assert sum(map(len, number.levels)) * 8 < 5 * len(lines)
