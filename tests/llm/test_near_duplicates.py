"""Near-duplicate groups against a comparison of all pairs."""

import random

from tests.llm.conftest import table, words

from tally.llm.components import _toward_minimum, connected_components
from tally.llm.near_duplicates import _bucket_members, near_duplicate_groups


def _shingles(text, n):
    found = (text or "").lower().split()
    return {tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def _groups(texts, n):
    """Smallest reachable id by comparing all pairs."""
    sets, group = [_shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng, texts = random.Random(2), []
    for k in range(12):
        base = words(k, 100)
        for _ in range(12):  # edits near the threshold, and chains of edits
            i = rng.randrange(90)
            base = base[:i] + words(rng.random(), rng.randint(0, 4)) + base[i + rng.randint(0, 4) :]
            texts.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in base))
    texts += [texts[3]] * 40 + ["two words", "Two  words", "", None, None]
    rng.shuffle(texts)
    rows = near_duplicate_groups(table(spark, texts)).collect()
    want = _groups(texts, 5)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(want))
    assert all(r.kept == (r.component_id == r.doc_id) and r.n_shingles == len(_shingles(texts[r.doc_id], 5)) for r in rows)


def test_odd_rows(spark, odd_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    of = {r.doc_id: (r.component_id, r.kept) for r in rows}
    assert of[7] == (6, False) and of[0] == (0, True) and of[4] == (4, True) and of[None] == (None, True)
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000, i) for i in range(100, 160)]
    links = spark.createDataFrame(chain + star + chain[:5] + [(7, 7), (500, 500)], "x bigint, y bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys([*range(101, 160), 1000], 100)}


def test_tables_that_grow_are_not_broadcast(spark):
    # A small table here, as the files of a large one with few different values would be.
    sets = spark.range(4).selectExpr("id AS doc_id", "array_repeat(CAST(id AS SMALLINT), 128) AS registers")
    links = spark.range(4).selectExpr("id AS a", "id + 1 AS b")
    for rows in (_bucket_members(sets), _toward_minimum(links)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
