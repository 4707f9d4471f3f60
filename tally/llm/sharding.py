"""A reproducible shuffle of a corpus into shards, with places that can be computed.

Rows are numbered in the order of their key.  A Feistel permutation of the numbers gives
each row its place in the shuffled corpus, and the place gives shard and slot.  The
permutation works on a grid slightly larger than the corpus; a number that lands outside
the corpus is permuted again until it lands inside (cycle walking).  So shard sizes differ
by one row at most, slots have no gaps, and anyone who knows a row's number, the row count
and the seed can work out where the row is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.ordering import global_row_number

ROUNDS = 6


def grid(rows: int) -> tuple[int, int]:
    """Width and height of a near-square grid with at least ``rows`` cells and few to spare."""
    root = max(1, isqrt(rows))
    return min(((w, -(-rows // w)) for w in range(root, root + 200)), key=lambda g: g[0] * g[1])


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Where the row with this number (0 to ``rows`` - 1) stands after the shuffle."""
    width, height = grid(rows)

    def step(cell: Column, i: Column) -> Column:
        x, y = cell["x"], cell["y"]
        moved_x = F.pmod(x + F.pmod(F.xxhash64(y, i, F.lit(seed)), F.lit(width)), F.lit(width))
        moved_y = F.pmod(y + F.pmod(F.xxhash64(x, i, F.lit(seed)), F.lit(height)), F.lit(height))
        even = i % 2 == 0
        return F.struct(F.when(even, moved_x).otherwise(x).alias("x"), F.when(even, y).otherwise(moved_y).alias("y"))

    def once(n: Column) -> Column:
        start = F.struct((n % width).alias("x"), F.floor(n / width).alias("y"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda cell: cell["y"] * width + cell["x"])

    spare = width * height - rows
    if not spare:
        return once(number)

    def walk(place: Column, steps: int) -> Column:
        """Repeat up to ``steps`` times for the numbers outside; the others take no step."""
        todo = F.when(place < rows, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.lit(steps)))
        return F.aggregate(todo, place, lambda n, i: F.when(n < rows, n).otherwise(once(n)))

    # Each number outside the corpus is met once at most, so ``spare`` repeats are always enough,
    # and nearly always the first few.
    few = _bound(once(number), lambda n: walk(n, min(spare, 4)))
    return _bound(few, lambda n: walk(n, spare))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def assign_shards(df: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to every row.

    ``order`` names the columns that number the rows; rows equal in all of them are
    interchangeable.  Null keys come first.  All columns of ``df`` are moved once, so give a
    wide table's keys alone where their places are enough.
    """
    rows = df.count()
    numbered = global_row_number(df.drop("shard", "slot"), order, "__number")
    placed = numbered.withColumn("__place", permuted(F.col("__number") - 1, max(1, rows), seed))
    return placed.select(
        *[c for c in df.columns if c not in ("shard", "slot")],
        (F.col("__place") % shards).cast("int").alias("shard"),
        F.floor(F.col("__place") / shards).alias("slot"),
    )
