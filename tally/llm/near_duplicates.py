"""Near-duplicate documents: compressed minimum-hash registers, bands, and exact checks.

A document is the set of its word shingles.  Its signature has one register per
bucket: the count of leading zeros of the bucket's smallest hash and the first bits
after them, 16 bits in all.  Documents that agree in a whole band of registers are
compared, first by the share of equal registers, corrected for registers that agree
by chance, and then on their full shingle sets.  Only pairs that pass the full check
are linked, and linked documents form groups.

Equal sets are merged before any comparison.  In each band bucket all members are
compared with the smallest one, the bucket's head.  After that, members of one head that
are still in different groups are compared with each other, in blocks of bounded size that
return only the links found.  So a large group of copies costs one row per copy, and no
pair that shares a bucket stays undecided.

Tables that grow with the documents are joined by sorting (the ``merge`` hints).  Spark
guesses their size from that of their files, where ids and repeated values take little
room, and would collect millions of rows in its driver to broadcast them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import text_function, utf8
from tally.llm.components import connected_components
from tally.llm.shingles import WindowHasher, join_words
from tally.llm.signatures import BucketMinimum
from tally.sinks.staging import saved

#: 128 registers in 32 bands of 4: a pair at similarity 0.8 shares no band once in 20 million.
REGISTER_BITS, BAND = 7, 4
BANDS = (1 << REGISTER_BITS) // BAND
#: Bits kept after the leading zeros.
MANTISSA = 10
#: A pair is checked in full from this far below the threshold: five standard errors of the estimate.
MARGIN = 0.18
#: Shingles in a block of members that are compared with each other.
BLOCK_SHINGLES = 250_000
#: The filter that finds wanted documents before their texts are moved: bitmaps of 4 KB, 8 MB in all.
BITMAPS, BITMAP_BITS = 2_048, 32_768


def shingle_set(hasher: WindowHasher, text: bytes, words: int) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted; ASCII capitals count as small letters."""
    return np.unique(hasher.windows(join_words(text.lower()), words))


def compress(minima: np.ndarray) -> np.ndarray:
    """Leading-zero count and first mantissa bits of 64-bit minima, packed into 16 bits.

    A double holds just these two fields at its top: the exponent and the mantissa.
    """
    fields = minima.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    return (fields & np.uint64(0xFFFF)).astype(np.uint16).view(np.int16)


def signatures(texts: Column, words: int) -> Column:
    """For each text: ``n`` shingles, a ``digest`` of the set, and its ``registers`` (null without words)."""

    def start():
        hasher, minimum = WindowHasher(), BucketMinimum(REGISTER_BITS)

        def work(batch: pa.Array) -> pa.Array:
            sets = [shingle_set(hasher, t, words) for t in utf8(batch)]
            return pa.StructArray.from_arrays(
                [
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([compress(minimum(s)) if len(s) else None for s in sets], pa.list_(pa.int16())),
                ],
                ["n", "digest", "registers"],
            )

        return work

    return text_function(start, "struct<n: bigint, digest: binary, registers: array<smallint>>")(texts)


def full_sets(texts: Column, words: int) -> Column:
    """The shingle set of each text as an array of hashes."""

    def start():
        hasher = WindowHasher()

        def work(batch: pa.Array) -> pa.Array:
            return pa.array([shingle_set(hasher, t, words).view(np.int64) for t in utf8(batch)], pa.list_(pa.int64()))

        return work

    return text_function(start, "array<bigint>")(texts)


def estimate(registers_a: Column, registers_b: Column, n_a: Column, n_b: Column) -> Column:
    """Jaccard similarity from the share of equal registers.

    Registers of different hashes agree by chance when both fall into one cell of the
    compressed scale; for minima of ``n_a`` and ``n_b`` hashes that has the chance below.
    """
    equal = F.aggregate(
        F.zip_with(registers_a, registers_b, lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, e: total + e
    ) / (1 << REGISTER_BITS)
    chance = 0.7213 / 2**MANTISSA * n_a * n_b / ((n_a + n_b) * (n_a + n_b))
    return (equal - chance) / (1 - chance)


def _heads_linked(pairs: DataFrame, sets: DataFrame, documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    a, b = (sets.select(*(F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "n", "registers"))) for x in "ab")
    likely = pairs.hint("merge").join(a, F.col("a") == a.doc_id_a).hint("merge").join(b, F.col("b") == b.doc_id_b)
    similar = estimate(*map(F.col, ("registers_a", "registers_b", "n_a", "n_b"))) >= threshold - MARGIN
    likely = saved(likely.where(similar).select("a", "b", "n_a", "n_b"), "likely")
    full = _hashes(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")), documents, words)
    a, b = (full.select(F.col("doc_id").alias(x), F.col("hashes").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    passed = 100 * both >= round(100 * threshold) * (F.col("n_a") + F.col("n_b") - both)
    return likely.hint("merge").join(a, "a").hint("merge").join(b, "b").where(passed).select("a", "b")


def _nearly_only(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents named in ``wanted`` and a few others, found without moving any text.

    The hashed ids of ``wanted`` set bits in bitmaps of fixed total size, which every task gets.
    The more ids there are, the more other documents pass.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAPS * BITMAP_BITS))
    number, place = F.floor(cell / BITMAP_BITS), cell % BITMAP_BITS
    # Ids are moved to their bitmap's task, as unfinished bitmaps would be larger.
    cells = wanted.select(number.alias("__number"), place.alias("place")).repartition("__number")
    bitmaps = cells.groupBy("__number").agg(F.bitmap_construct_agg("place").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    found = documents.join(F.broadcast(bitmaps), number == F.col("__number"))
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("__number", "__bits")


def _hashes(wanted: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``hashes``: the full shingle sets of the documents named in ``wanted``."""
    wanted = wanted.distinct()
    # An inner join: Spark would run a semi join first, and move all texts.
    found = _nearly_only(documents, wanted).join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"])
    return saved(found.select("doc_id", full_sets(F.col("text"), words).alias("hashes")), "sets")


def _near_groups(links: DataFrame) -> DataFrame:
    """``a``, ``component``: a small document that each linked one reaches over one or two links.

    Documents with one component are in one group; those of a group may still have several.
    """
    first = links.groupBy("a").agg(F.min("b").alias("near"))
    second = first.select(F.col("a").alias("near"), F.col("near").alias("far"))
    return first.join(second.hint("merge"), "near", "left").select("a", F.coalesce("far", "near").alias("component"))


def _in_blocks(members: DataFrame, value: str) -> DataFrame:
    """Gather each head's members in blocks, and each pair of a head's blocks in one row.

    ``members`` has ``head``, ``a``, ``component``, its set size ``n`` and ``value``.
    A block holds about ``BLOCK_SHINGLES`` shingles, so no row grows with its group.
    """
    blocks = members.groupBy("head").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("a"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = members.join(blocks.hint("merge"), "head").select("*", own.alias("own"), other.alias("other"))
    return dealt.groupBy("head", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("a", "component", value)).alias("members")
    )


def _compare_blocks(similar) -> Column:
    """Run ``similar(ids, components, values, starts)`` on the members of each row from ``_in_blocks``."""

    def start():
        def work(batch: pa.Array) -> pa.Array:
            found = []
            for row in batch:
                ids, components, values = row.values.flatten()
                starts = values.offsets.to_numpy()
                flat = values.values.to_numpy()[starts[0] : starts[-1]]
                found.append(similar(ids.to_numpy(), components.to_numpy(), flat, starts - starts[0]))
            return pa.array(found, pa.list_(pa.list_(pa.int64())))

        return work

    return text_function(start, "array<array<bigint>>")("members")


def _members_linked(members: DataFrame, sets: DataFrame, documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links between members of one head that are in different groups: one for each member and other group."""
    size, percent, least = 1 << REGISTER_BITS, round(100 * threshold), threshold - MARGIN

    def alike(ids, components, registers, starts):
        """Members that may be linked to one of another group, by their registers."""
        registers = registers.reshape(-1, size)
        found = np.zeros(len(ids), bool)
        for i in np.flatnonzero(components != _commonest(components)):
            other = ((registers == registers[i]).mean(axis=1) >= least) & (components != components[i])
            found |= other
            found[i] |= other.any()
        return [[i] for i in ids[found]]

    def linked(ids, components, hashes, starts):
        """For each member, a member of each other group to which its full set links it."""
        names, where = np.unique(hashes, return_inverse=True)
        sizes, found = np.diff(starts), []
        for i in np.flatnonzero(components != _commonest(components)):
            own = np.zeros(len(names), np.int64)
            own[where[starts[i] : starts[i + 1]]] = 1
            both = np.add.reduceat(own[where], starts[:-1])
            passed = (100 * both >= percent * (sizes + sizes[i] - both)) & (components != components[i])
            partners = np.flatnonzero(passed)
            _, first = np.unique(components[partners], return_index=True)
            found += [[ids[i], ids[k]] for k in partners[first]]
        return found

    registers = members.hint("merge").join(sets.withColumnRenamed("doc_id", "a"), "a")
    close = _in_blocks(registers, "registers").select("head", F.explode(_compare_blocks(alike)).alias("found"))
    close = saved(close.select("head", F.col("found")[0].alias("a")).distinct(), "close")
    full = _hashes(close.select(F.col("a").alias("doc_id")), documents, words).withColumnRenamed("doc_id", "a")
    full = close.hint("merge").join(members, ["head", "a"]).hint("merge").join(full, "a").withColumn("n", F.size("hashes"))
    found = _in_blocks(full, "hashes").select(F.explode(_compare_blocks(linked)).alias("found"))
    return found.select(F.col("found")[0].alias("a"), F.col("found")[1].alias("b"))


def _commonest(components: np.ndarray) -> int:
    values, counts = np.unique(components, return_counts=True)
    return values[counts.argmax()]


def _bucket_members(sets: DataFrame) -> DataFrame:
    """``head``, ``a``: every document that shares a band bucket with a smaller one, and the bucket's smallest."""
    band = lambda i: F.xxhash64(i, F.slice("registers", i * BAND + 1, F.lit(BAND)))
    bands = sets.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    heads = bands.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.count("doc_id").alias("members"))
    members = bands.join(heads.where("members > 1").hint("merge"), "bucket").select("head", F.col("doc_id").alias("a"))
    return members.where("a != head").distinct()


def near_duplicate_groups(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``documents``.

    ``component_id`` is the smallest doc_id that is reached over links, and the
    document of that id is ``kept``.  A text with fewer than ``words`` words is one
    shingle.  A text that is null or has no word has no shingles and links to
    nothing; a row without doc_id can't be linked, has no component and is kept.
    Rows repeated under one doc_id get equal results.
    """
    documents = documents.select("doc_id", "text")
    signed = documents.select("doc_id", signatures(F.col("text"), words).alias("s")).select("doc_id", "s.*")
    signed = saved(signed, "signatures")
    usable = signed.where("n > 0 AND doc_id IS NOT NULL")
    # One document stands for all of equal sets: the one with the smallest id.
    first = F.min_by(F.struct("doc_id", "n", "registers"), "doc_id").alias("first")
    sets = saved(usable.groupBy("digest").agg(first).select("digest", "first.*"), "distinct")
    firsts = sets.select("digest", F.col("doc_id").alias("first"))
    copies = usable.select("doc_id", "digest").join(firsts.hint("merge"), "digest")
    copies, sets = copies.where("doc_id != first").select("doc_id", "first"), sets.drop("digest")

    members = saved(_bucket_members(sets), "members")
    pairs = members.select("a", F.col("head").alias("b"))
    links = saved(_heads_linked(pairs, sets, documents, words, threshold), "links")

    grouped = members.join(_near_groups(links).hint("merge"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    grouped = saved(grouped.select("head", "a", "component"), "grouped")
    mixed = grouped.groupBy("head").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_ = grouped.join(mixed.where("low != high").select("head").hint("merge"), "head", "left_semi")
    more = _members_linked(open_, sets, documents, words, threshold)
    links = reduce(DataFrame.union, [links, more, copies])
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(groups.hint("merge"), "doc_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
