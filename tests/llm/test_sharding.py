"""Shards of a shuffled corpus."""

from collections import defaultdict

from pyspark.sql import functions as F

from tally.llm.sharding import assign_shards, permuted


def test_places_are_a_permutation(spark):
    for rows in (1, 2, 3, 10, 97, 1000):
        places = [r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, 5)).collect()]
        assert sorted(places) == list(range(rows))
    # With billions of rows, a few are moved to one of thousands of spare cells first.
    many = 3_000_000_019
    sample = spark.range(0, many, many // 20_000).select(permuted(F.col("id"), many, 5).alias("place"))
    assert sample.distinct().count() == sample.where(f"place BETWEEN 0 AND {many - 1}").count() == sample.count()
    assert sum(i == p for i, p in enumerate(places)) < 20  # of 1000: hardly any row stays in place


def test_shards_are_even_and_slots_have_no_gaps(spark, odd_documents):
    d = odd_documents.select("doc_id", "text", F.lit("old").alias("slot"))
    placed = assign_shards(d, ["doc_id", "text"], 4)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rerun = assign_shards(d.repartition(5), ["doc_id", "text"], 4)
    key = lambda r: (r.doc_id or -1, r.shard, r.slot)
    assert sorted(map(key, rerun.collect())) == sorted(map(key, placed.collect()))
    assert assign_shards(d.limit(0), ["doc_id"], 4).count() == 0
