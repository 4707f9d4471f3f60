"""Source mixes: targets against a plain loop, and how near the taken words come."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import table, words

from tally.llm import mixing


def _targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share out by weight; fix what is above its limit and share the rest again."""
    fixed = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_taken_words_come_near_the_targets(spark):
    # One source has most of the words, one is far too small for its weight.
    source = lambda i: None if i % 50 == 3 else "tiny" if i % 100 == 7 else f"s{min(3, i % 9)}"
    d = table(spark, [" ".join(words(i, 5 + i * 7 % 90)) for i in range(900)], source)
    weights = mixing.cycled_weights(d)
    rows = mixing.mix(d.withColumn("rank", F.lit("old")), weights).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3 and r["size"] == len(r.text.split())
    want = _targets(sizes, {r.source: r.weight for r in weights.collect()})
    assert {r.source: r.target for r in rows} == pytest.approx(want)
    for s, target in want.items():
        assert abs(taken[s] - target) <= 5
    again = mixing.mix(d.repartition(7), weights).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}


def test_favoured_documents_are_taken_more_often(spark):
    d = table(spark, ["one two three"] * 2000, lambda i: "ab"[i % 4 == 0])
    rows = mixing.mix(d, mixing.cycled_weights(d), favor=F.when(F.col("doc_id") < 1000, 4.0).otherwise(1.0)).where("source = 'a'").collect()
    taken = Counter(r.doc_id < 1000 for r in rows if r.copies)
    assert taken[True] > 1.3 * taken[False] > 0


def test_long_texts_are_favoured_and_targets_kept(spark):
    d = table(spark, ["word " * (4 if i % 2 else 100) for i in range(4000)], lambda i: "ab"[i % 8 > 5])
    d = d.selectExpr("*", "1 AS rank", "2 AS gap", "3 AS size", "4 AS end_id")
    rows = mixing.mix(d, mixing.cycled_weights(d), favor=mixing.long_texts()).collect()
    assert {(r.rank, r.gap, r.end_id) for r in rows} == {(1, 2, 4)} and {r["size"] for r in rows} == {4, 100}
    taken = Counter((r["size"], r.copies > 0) for r in rows if r.source == "a")
    assert taken[100, True] / taken[100, False] > 2 * taken[4, True] / taken[4, False]
    for source in "ab":
        of = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in of) - of[0].target) <= 100


def test_sources_without_weight_get_nothing(spark):
    d = table(spark, ["one two three"] * 30)
    weights = spark.createDataFrame([("s0", 0), ("s1", 1), ("s2", 2)], "source string, weight int")
    rows = mixing.mix(d, weights).collect()
    assert {r.source: round(r.target) for r in rows} == {"s0": 0, "s1": 30, "s2": 60}
    assert not any(r.copies for r in mixing.mix(d, weights.withColumn("weight", F.lit(0))).collect())


def test_odd_rows(spark, odd_documents):
    rows = mixing.mix(odd_documents, mixing.cycled_weights(odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    assert {r["size"] for r in rows if not (r.text or "").strip()} == {0}
    assert mixing.mix(odd_documents.limit(0), mixing.cycled_weights(odd_documents.limit(0))).count() == 0
