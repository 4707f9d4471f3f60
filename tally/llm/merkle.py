"""A manifest of a dataset: one hash that stands for all rows, and a proof for each of them.

Rows are the leaves of hash trees, one tree per group with three children to a node; the
roots of these trees, in order of their groups, are the leaves of one more.  A node's hash
covers its children's digests as 64 characters of hexadecimal text each, which is exactly
one block of SHA-256.  A parent can thus keep the state of its hash before each child: to
replace a child, hashing resumes there, and reads the replacement and the siblings to its
right only.

A tree is cut into blocks of ``3**BLOCK_LEVELS`` neighbouring leaves.  Each block is hashed
within one task, its root is a leaf of the next, far smaller tree, and so on up.  On the way
down each block gets the path from its root to the top, so that no task holds more than a
few blocks, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.ordering import global_row_number
from tally.sinks.staging import saved

FANOUT = 3
BLOCK_LEVELS = 8
#: Leaves that a task hashes at once; whole blocks are added until there are as many.
CHUNK_ROWS = 8192

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, isqrt(p) + 1))]


def _cube_root(n: int) -> int:
    low, high = 0, 1 << (n.bit_length() // 3 + 2)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if middle**3 <= n else (low, middle)
    return low


# SHA-256 starts from the fractions of the square roots of the first 8 primes, and adds those of
# the cube roots of the first 64 in its rounds.
_START = np.array([isqrt(p << 64) % 2**32 for p in _PRIMES[:8]], np.uint32)
_ROUNDS = np.array([_cube_root(p << 96) % 2**32 for p in _PRIMES], np.uint32)
_HEX = np.array([list(b"%02x" % i) for i in range(256)], np.uint8)
# The last block of a message of 0, 1, 2 or 3 whole blocks: a one bit, then the length in bits.
_LAST = np.zeros((FANOUT + 1, 16), np.uint32)
_LAST[:, 0], _LAST[:, 15] = 1 << 31, np.arange(FANOUT + 1) * 512

#: A node as its parent sees it: the state of the parent's hash before the node, the digests of
#: the other children from left to right, the node's place and the number of children.
#: ``children`` is 0 where there is no parent.
STEP = np.dtype([("state", "<u4", 8), ("siblings", "<u4", (FANOUT - 1, 8)), ("slot", "u1"), ("children", "u1")])


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x >> np.uint32(bits)) | (x << np.uint32(32 - bits))


def sha256_block(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The SHA-256 states (n x 8 words) after each has read one more block (n x 16 words)."""
    w = np.empty((64, len(blocks)), np.uint32)
    w[:16] = blocks.T
    for t in range(16, 64):
        low, high = w[t - 15], w[t - 2]
        w[t] = w[t - 16] + (_turned(low, 7) ^ _turned(low, 18) ^ (low >> np.uint32(3)))
        w[t] += w[t - 7] + (_turned(high, 17) ^ _turned(high, 19) ^ (high >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states.T
    for t in range(64):
        one = h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ (e & (f ^ g))) + _ROUNDS[t] + w[t]
        two = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def _as_text(digests: np.ndarray) -> np.ndarray:
    """Digests (n x 8 words) as hexadecimal text (n x 64 bytes)."""
    return _HEX[digests.astype(">u4").view(np.uint8)].reshape(len(digests), 64)


def _read(states: np.ndarray, digests: np.ndarray, present: np.ndarray) -> np.ndarray:
    """The states after each has read a digest as text, where one is present."""
    states = states.copy()
    blocks = _as_text(digests[present]).view(">u4").astype(np.uint32)
    states[present] = sha256_block(states[present], blocks)
    return states


def climb(digests: np.ndarray, groups: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the nodes of each group up to its root.

    ``groups`` numbers the group of each node from 0 in ascending order; ``levels`` says how
    high each group's tree is.  Returns a root per group, and for each node its steps up.
    """
    steps = np.zeros((len(digests), int(levels.max(initial=0))), STEP)
    at = np.arange(len(digests))
    for level in range(steps.shape[1]):
        rising = levels[groups] > level
        place = np.arange(len(groups)) - np.searchsorted(groups, groups)
        slot = np.where(rising, place % FANOUT, 0)
        parent = np.cumsum(slot == 0) - 1
        children = np.bincount(parent)
        family = np.zeros((len(children), FANOUT, 8), np.uint32)
        family[parent, slot] = digests
        above = np.zeros((len(children), FANOUT, 8), np.uint32)
        state = np.tile(_START, (len(children), 1))
        hashed = rising[slot == 0]
        for i in range(FANOUT):
            above[:, i] = state
            state = _read(state, family[:, i], hashed & (children > i))
        node = np.zeros(len(digests), STEP)
        node["state"] = above[parent, slot]
        for i in range(FANOUT - 1):
            node["siblings"][:, i] = family[parent, i + (i >= slot)]
        node["slot"], node["children"] = slot, np.where(rising, children[parent], 0)
        steps[:, level] = node[at]
        at = parent[at]
        digests = family[:, 0]
        digests[hashed] = sha256_block(state[hashed], _LAST[children[hashed]])
        groups = groups[slot == 0]
    return digests, steps


def fold(replacements: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The roots that would result if each row's digest were replaced: n x 8 words, n rows of steps."""
    current = replacements
    for level in range(steps.shape[1]):
        step = steps[:, level]
        rising = step["children"] > 0
        state = _read(step["state"], current, rising)
        for i in range(FANOUT - 1):
            state = _read(state, step["siblings"][:, i], (i >= step["slot"]) & (i + 1 < step["children"]))
        current = current.copy()
        current[rising] = sha256_block(state[rising], _LAST[step["children"][rising]])
    return current


def proofs(steps: np.ndarray) -> pa.Array:
    """Each row's siblings on the way up, left to right, as a list of hexadecimal digests."""
    siblings = steps["siblings"].reshape(len(steps), -1, 8)
    present = (np.arange(FANOUT - 1) + 1 < steps["children"][:, :, None]).reshape(len(steps), siblings.shape[1])
    ends = np.concatenate([[0], np.cumsum(present.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _text_array(siblings[present]))


def _text_array(digests: np.ndarray) -> pa.Array:
    offsets = np.arange(len(digests) + 1, dtype=np.int32) * 64
    text = np.ascontiguousarray(_as_text(digests))
    return pa.StringArray.from_buffers(len(digests), pa.py_buffer(offsets), pa.py_buffer(text))


def _binary_array(digests: np.ndarray) -> pa.Array:
    return pa.array([d.tobytes() for d in digests.astype(">u4")], pa.binary())


def _words(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), ">u4").astype(np.uint32).reshape(-1, 8)


# ---------------------------------------------------------------- trees over tables


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes brought together by block, each block in the order of its nodes."""
    keys = ["tree", "block"]
    return nodes.repartition(*keys).sortWithinPartitions(*keys, "place")


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks with each row's block numbered from 0, from batches that cut blocks anywhere."""
    waiting: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        tree, block = (table[c].to_numpy() for c in ("tree", "block"))
        return np.cumsum(np.concatenate([[0], (tree[1:] != tree[:-1]) | (block[1:] != block[:-1])]))

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(waiting)
        blocks = numbered(table)
        whole = int(np.searchsorted(blocks, blocks[-1]))
        if whole:
            yield table.slice(0, whole), blocks[:whole]
            waiting = table.slice(whole).to_batches()
    if sum(b.num_rows for b in waiting):
        table = pa.Table.from_batches(waiting)
        yield table, numbered(table)


def _levels(sizes: np.ndarray) -> np.ndarray:
    """Levels that a block of trees of these sizes has."""
    levels = np.zeros(len(sizes), np.int64)
    for _ in range(BLOCK_LEVELS):
        levels += sizes > 1
        sizes = -(-sizes // FANOUT)
    return levels


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, blocks in _whole_blocks(batches):
        first = np.flatnonzero(np.diff(blocks, prepend=-1))
        sizes = table["size"].to_numpy()[first]
        roots, _ = climb(_words(table["digest"]), blocks, _levels(sizes))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(table["tree"].to_numpy()[first]),
                pa.array(table["block"].to_numpy()[first]),
                pa.array(-(-sizes // FANOUT**BLOCK_LEVELS)),
                _binary_array(roots),
            ],
            names=["tree", "place", "size", "digest"],
        )


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place DIV {FANOUT**BLOCK_LEVELS}"))


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of some trees, then the roots of their blocks, and so on up to one root per tree."""
    stages = [nodes]
    while True:
        blocks = _blocks(_with_block(stages[-1]).select("tree", "block", "place", "size", "digest"))
        stages.append(saved(blocks.mapInArrow(_hash_blocks, "tree bigint, place bigint, size bigint, digest binary"), "merkle"))
        if stages[-1].where("size > 1").isEmpty():
            return stages


def _walk_down(
    answer: Callable[[pa.Table, np.ndarray], list[pa.Array]], names: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compute ``answer`` from nodes and their steps to the top.

    Each block starts with a row that holds the path of its root.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, blocks in _whole_blocks(batches):
            is_node = table["place"].to_numpy() >= 0
            paths = [np.frombuffer(p, STEP) for p in table["path"].filter(pa.array(~is_node)).to_pylist()]
            nodes, blocks = table.filter(pa.array(is_node)), blocks[is_node]
            first = np.flatnonzero(np.diff(blocks, prepend=-1))
            levels = _levels(nodes["size"].to_numpy()[first])
            _, inner = climb(_words(nodes["digest"]), blocks, levels)
            steps = np.zeros((len(blocks), max(n + len(p) for n, p in zip(levels, paths))), STEP)
            steps[:, : inner.shape[1]] = inner
            for start, end, level, path in zip(first, [*first[1:], len(blocks)], levels, paths):
                steps[start:end, level : level + len(path)] = path
            yield from pa.table(answer(nodes, steps), names=names).combine_chunks().to_batches()

    return run


def _node_paths(table: pa.Table, steps: np.ndarray) -> list[pa.Array]:
    paths = [row[row["children"] > 0].tobytes() for row in steps]
    return [table["tree"], table["place"], pa.array(paths, pa.binary())]


def _under(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes by block, with the path of each block's root ahead of them."""
    heads = paths.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "path")
    return _blocks(_with_block(nodes).unionByName(heads, allowMissingColumns=True))


def _paths(stages: list[DataFrame], top: DataFrame) -> DataFrame:
    """The paths of the roots of the lowest blocks, given those of the trees' roots."""
    for nodes in reversed(stages[1:-1]):
        run = _walk_down(_node_paths, ["tree", "place", "path"])
        top = saved(_under(nodes, top).mapInArrow(run, "tree bigint, place bigint, path binary"), "merkle")
    return top


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's columns, each written as its length in UTF-8 bytes, ``:`` and its text; null is ``-``."""
    texts = (F.col(c).cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", replacement: str | None = None) -> DataFrame:
    """Prove each row's place in the dataset, and see what a changed row does to the root.

    ``leaf`` holds the rows' digests as hexadecimal text (see ``row_digest``), ``replacement``
    those of the rows as they are found now; without it, the leaves themselves are folded.
    Returns the columns ``order`` and ``leaf`` with

    * ``subroot`` and ``root``: the hashes of the row's group and of the dataset,
    * ``proof``: the siblings of the row on its way up, which with the leaf give the root,
    * ``folded_root``: the root that results with the replacement.  It equals ``root``
      where, and only where, the row is unchanged.

    Rows of a group are in ascending order, null first; those equal in ``order`` follow by
    leaf.  A null group comes first, and groups ascend by their text.  A row that occurs twice
    is two leaves.  A table without rows has no root, and gives no rows.
    """
    leaves = rows.select(
        F.col(group).cast("string").alias("of"), F.col(order).alias("key"),
        F.unhex(leaf).alias("digest"), F.unhex(replacement or leaf).alias("found"),
    )
    ranked = saved(global_row_number(leaves, ["of", "key", "digest", "found"], "rank"), "leaves")
    groups = ranked.groupBy("of").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = saved(global_row_number(groups, ["first"], "tree"), "groups").withColumnRenamed("of", "group")
    leaves = ranked.join(groups, F.col("of").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("rank") - F.col("first")).alias("place"), "size", "key", "digest", "found"
    )
    trees = _stages(leaves)
    roots = trees[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest")
    top = _stages(roots.withColumn("size", F.lit(groups.count()).cast("long")))
    root = next((r.digest.hex() for r in top[-1].collect()), None)
    none = top[-1].select("tree", "place", F.lit(b"").alias("path"))
    of_groups = _walk_down(_node_paths, ["tree", "place", "path"])
    down = _under(top[0], _paths(top, none)).mapInArrow(of_groups, "tree bigint, place bigint, path binary")
    down = saved(down.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), "path"), "merkle")

    def answer(table: pa.Table, steps: np.ndarray) -> list[pa.Array]:
        folded = _text_array(fold(_words(table["found"]), steps))
        return [table["tree"], table["key"], table["digest"], proofs(steps), folded]

    names = ["tree", "key", "digest", "proof", "folded_root"]
    key = leaves.schema["key"].dataType.simpleString()
    schema = f"tree bigint, key {key}, digest binary, proof array<string>, folded_root string"
    proven = _under(leaves, _paths(trees, down)).mapInArrow(_walk_down(answer, names), schema)
    subroots = trees[-1].select("tree", F.lower(F.hex("digest")).alias("subroot"))
    return proven.join(subroots, "tree").select(
        F.col("key").alias(order), F.lower(F.hex("digest")).alias(leaf), "subroot",
        F.lit(root).cast("string").alias("root"), "proof", "folded_root",
    )
