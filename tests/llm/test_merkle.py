"""The manifest against a plain tree built with hashlib."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tally.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root of some leaves, and each leaf's siblings on the way up."""
    levels, siblings = [nodes], [[] for _ in nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        for leaf in range(len(nodes)):
            at = leaf // 3 ** (len(levels) - 1)
            run = range(at // 3 * 3, min(at // 3 * 3 + 3, len(below)))
            siblings[leaf] += [below[i] for i in run if i != at]
        levels.append([sha(*below[i : i + 3]) for i in range(0, len(below), 3)])
    return levels[-1][0], siblings


def plain_manifest(rows):
    """{(id, leaf): (subroot, root, proof)} of (group, id, leaf) rows."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((i is not None, i or 0, leaf) for of, i, leaf in rows if of == g) for g in groups}
    trees = {g: climb([leaf for *_, leaf in members[g]]) for g in groups}
    root, upper = climb([trees[g][0] for g in groups])
    return {
        (i if known else None, leaf): (trees[g][0], root, inner + outer)
        for g, outer in zip(groups, upper)
        for (known, i, leaf), inner in zip(members[g], trees[g][1])
    }


def check(spark, rows):
    changed = [(g, i, leaf, sha("changed", leaf) if (i or 0) % 3 == 0 else leaf) for g, i, leaf in rows]
    df = spark.createDataFrame(changed, "source string, doc_id bigint, leaf string, now string")
    want = plain_manifest(rows)
    got = merkle.manifest(df, "source", "doc_id", replacement="now").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.proof) == want[r.doc_id, r.leaf]
        assert (r.folded_root == r.root) == ((r.doc_id or 0) % 3 != 0)
    return got


def test_manifest_equals_plain_tree(spark, monkeypatch):
    rows = [(s, i * 7, sha(str(i))) for i in range(400) for s in [None, "a", "é", "B"][i % 7 % 4 : i % 7 % 4 + 1]]
    check(spark, rows + [("lone", 5, sha("x")), ("", 1, sha("y"))])
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)  # trees of several blocks, and blocks of blocks
    monkeypatch.setattr(merkle, "CHUNK_ROWS", 20)
    check(spark, rows)


def test_odd_rows(spark):
    leaf = sha("same")
    got = check(spark, [("a", 1, leaf), ("a", 1, leaf), ("a", None, sha("z")), ("a", 1, sha("other"))])
    assert len({r.root for r in got}) == 1
    [only] = check(spark, [("a", 1, leaf)])
    assert only.root == only.subroot == leaf and only.proof == []
    assert merkle.manifest(spark.createDataFrame([], "source string, doc_id bigint, leaf string"), "source", "doc_id").isEmpty()


def test_folded_root_of_a_change(spark):
    rows = [("a", i, sha(str(i))) for i in range(5)]
    df = spark.createDataFrame(rows, "source string, doc_id bigint, leaf string")
    found = F.when(F.col("doc_id") == 4, F.lit(sha("new"))).otherwise(F.col("leaf"))
    [folded] = [r.folded_root for r in merkle.manifest(df.withColumn("now", found), "source", "doc_id", replacement="now").collect() if r.doc_id == 4]
    assert folded == climb([leaf for *_, leaf in rows[:4]] + [sha("new")])[0]


def test_row_digest_and_block_function(spark):
    df = spark.createDataFrame([(1, "é\n", None)], "a bigint, b string, c string")
    assert df.select(merkle.row_digest("a", "b", "c")).first()[0] == sha("1:1", "3:é\n", "-")
    empty = merkle.sha256_block(merkle._START[None], merkle._LAST[:1])
    assert empty.astype(">u4").tobytes() == hashlib.sha256(b"").digest() and empty.dtype == np.uint32
