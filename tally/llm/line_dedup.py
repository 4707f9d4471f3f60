"""Removal of lines that several documents share, such as menus, licences and signatures.

Lines are never joined with lines.  The distinct hashes of the lines that several documents
have are cut into shards.  In each, a minimal perfect hash function numbers them without
gaps, and plain arrays hold, at that number, a fingerprint of the line, how many documents
have it, and the first of these.  Documents look their lines up there: the function gives
the place, and another fingerprint shows that no other document has the line.

Lines travel as packed arrays with one entry for each distinct line of a pack of documents.
All documents of a pack but the first that has a line lose it in any case; only whether that
one keeps it is looked up.  So a line that a third of all documents share adds one entry a
pack to its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.batches import text_function
from tally.sinks.staging import saved

WHITE = b" \t\n\x0b\x0c\r"
#: Lines that a task packs at a time, and distinct lines of the packs that a shard gets on average.
PACK_LINES = 1 << 19
SHARD_LINES = 1 << 17
#: A distinct line: 128 bits that name it, the number of documents that have it, and the first one.
LINE = np.dtype([("hash", "<u8"), ("mark", "<u8"), ("count", "<i8"), ("first", "<i8")])
#: A line that a document loses.
LOSS = np.dtype([("doc", "<i8"), ("mark", "<u8")])


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """128 bits that name a line whatever white space surrounds it and whether its A-Z are capitals.

    None if it has less than ``min_chars`` characters.
    """
    key = line.strip(WHITE)
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.blake2b(key.lower(), digest_size=16).digest()


class PerfectHash:
    """Numbers distinct lines 0, 1, ... in about 4 bits each.

    Each line sets a bit of the first level's array.  Where several meet, the bit is cleared and
    they go on to the next level.  A line's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[bytes]) -> None:
        self.levels = levels
        self._bytes = np.frombuffer(b"".join(levels), np.uint8).astype(np.uint16)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._bytes), dtype=np.int64)])

    @staticmethod
    def _spread(lines: np.ndarray, level: int, size: int) -> np.ndarray:
        x = lines["hash"] + lines["mark"] * np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, lines: np.ndarray) -> PerfectHash:
        levels = []
        while len(lines):
            size = -(-2 * len(lines) // 8) * 8
            at = cls._spread(lines, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            lines = lines[~alone[at]]
        return cls(levels)

    def __call__(self, lines: np.ndarray) -> np.ndarray:
        """The numbers of some lines; those of lines that weren't numbered are any number, or -1."""
        found, left, start = np.full(len(lines), -1, np.int64), np.arange(len(lines)), 0
        for level, packed in enumerate(self.levels):
            at = start + self._spread(lines[left], level, 8 * len(packed))
            # The bits up to this one in its byte, this one last.
            bits = self._bytes[at >> 3] >> (7 - (at & 7)).astype(np.uint16)
            hit = bits & 1 == 1
            found[left[hit]] = (self._before[at >> 3] + np.bitwise_count(bits) - 1)[hit]
            left, start = left[~hit], start + 8 * len(packed)
        return found


# ---------------------------------------------------------------- steps inside tasks


def _grouped(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines in order of their names and then documents, and where each distinct one starts."""
    lines = lines[np.lexsort((lines["first"], lines["mark"], lines["hash"]))]
    new = np.ones(len(lines), bool)
    new[1:] = (lines["hash"][1:] != lines["hash"][:-1]) | (lines["mark"][1:] != lines["mark"][:-1])
    return lines, new


def _summed(lines: np.ndarray, new: np.ndarray) -> np.ndarray:
    """One entry for each distinct line of grouped ones."""
    out = lines[new]
    if len(out):
        out["count"] = np.add.reduceat(lines["count"], np.flatnonzero(new))
    return out


def _losses(docs: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """One row per document with the marks of the lines that it loses."""
    order = np.argsort(docs, kind="stable")
    docs, marks = docs[order], marks[order]
    starts = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    parts = [m.tobytes() for m in np.split(marks, starts[1:])] if len(docs) else []
    return pa.record_batch({"doc": pa.array(docs[starts], pa.int64()), "marks": pa.array(parts, pa.binary())})


def _pack(min_chars: int):
    """Documents to packs: their distinct lines, and what all but the first document of each lose."""

    def packed(digests: list[bytes], docs: list[int]) -> pa.RecordBatch:
        lines = np.ones(len(docs), LINE)
        names = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
        lines["hash"], lines["mark"], lines["first"] = names[:, 0], names[:, 1], docs
        lines, new = _grouped(lines)
        distinct = _summed(lines, new)
        later = lines["first"] != np.repeat(distinct["first"], np.diff([*np.flatnonzero(new), len(lines)]))
        lost = np.empty(int(later.sum()), LOSS)
        lost["doc"], lost["mark"] = lines["first"][later], lines["mark"][later]
        columns = {"lines": distinct.tobytes(), "lost": lost.tobytes()}
        return pa.record_batch({"n": pa.array([len(distinct)]), **{k: pa.array([v], pa.binary()) for k, v in columns.items()}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, docs = [], []
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                found = {line_digest(line, min_chars) for line in text.split(b"\n")} - {None}
                digests += found
                docs += [doc] * len(found)
                if len(docs) >= PACK_LINES:
                    yield packed(digests, docs)
                    digests, docs = [], []
        if docs:
            yield packed(digests, docs)

    return run


def _send(shards: int):
    """The lines of each pack to one row per shard; shards are equal ranges of hashes."""
    width = -(-(2**64) // shards)
    bounds = np.array([width * i for i in range(1, shards)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["lines"].to_pylist():
                lines = np.frombuffer(packed, LINE)
                parts = np.split(lines, np.searchsorted(lines["hash"], bounds))
                rows = [(i, part.tobytes()) for i, part in enumerate(parts) if len(part)]
                yield pa.record_batch(
                    {"shard": pa.array([i for i, _ in rows], pa.int64()), "lines": pa.array([p for _, p in rows], pa.binary())}
                )

    return run


def _arrays(shard: int, parts: list[bytes]) -> pa.RecordBatch:
    lines = _summed(*_grouped(np.frombuffer(b"".join(parts), LINE)))
    shared = lines[lines["count"] > 1]
    number = PerfectHash.of(shared)
    placed = np.empty(len(shared), LINE)
    placed[number(shared)] = shared
    columns = {"marks": "mark", "counts": "count", "firsts": "first"}
    return pa.record_batch(
        {
            "shard": pa.array([shard]),
            "levels": pa.array([number.levels], pa.list_(pa.binary())),
            **{name: pa.array([placed[field].tobytes()], pa.binary()) for name, field in columns.items()},
        }
    )


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packs' lines, sorted by shard, to the arrays of each shard."""
    current, parts = None, []
    for batch in batches:
        for shard, lines in zip(batch["shard"].to_pylist(), batch["lines"].to_pylist()):
            if parts and shard != current:
                yield _arrays(current, parts)
                parts = []
            current = shard
            parts.append(lines)
    if parts:
        yield _arrays(current, parts)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's arrays, followed by lines to look up, to the lines that documents lose."""
    number = marks = firsts = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["levels"] is not None:
                number = PerfectHash(row["levels"])
                marks, firsts = np.frombuffer(row["marks"], "<u8"), np.frombuffer(row["firsts"], "<i8")
            elif len(marks):
                lines = np.frombuffer(row["lines"], LINE)
                at = number(lines)
                lost = (at >= 0) & (marks[at] == lines["mark"]) & (firsts[at] != lines["first"])
                yield _losses(lines["first"][lost], lines["mark"][lost])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch["lost"].to_pylist():
            lost = np.frombuffer(packed, LOSS)
            yield _losses(lost["doc"], lost["mark"])


def _without(min_chars: int):
    """Texts and the marks of the lines that they lose to what is left of them."""

    def start():
        def work(batch: pa.Array) -> pa.Array:
            out = []
            for text, lost in zip(batch.field("text").cast(pa.binary()).to_pylist(), batch.field("lost").to_pylist()):
                lines = (text or b"").split(b"\n")
                kept = lines
                if lost:
                    marks = {b"".join(lost)[i : i + 8] for i in range(0, sum(map(len, lost)), 8)}
                    kept = [line for line in lines if (line_digest(line, min_chars) or b"")[8:] not in marks]
                left = None if text is None else b"\n".join(kept).decode("utf-8", "replace")
                out.append({"text": left, "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
            return pa.array(out, pa.struct({"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}))

        return work

    return start


# ---------------------------------------------------------------- over tables


def _packs(documents: DataFrame, min_chars: int) -> DataFrame:
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return saved(texts.mapInArrow(_pack(min_chars), "n bigint, lines binary, lost binary"), "line_packs")


def _sharded(packs: DataFrame) -> DataFrame:
    shards = 1 + (packs.agg(F.sum("n")).first()[0] or 0) // SHARD_LINES
    return packs.select("lines").mapInArrow(_send(shards), "shard bigint, lines binary")


def _index(sharded: DataFrame) -> DataFrame:
    together = sharded.repartition("shard").sortWithinPartitions("shard")
    schema = "shard bigint, levels array<binary>, marks binary, counts binary, firsts binary"
    return saved(together.mapInArrow(_build, schema), "line_index")


def drop_shared_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Take lines that several documents have out of all of them but the one with the smallest doc_id.

    Lines are compared without ASCII white space around them and with A-Z in lower case; those
    with less than ``min_chars`` characters then always stay.  A line that one document repeats
    stays, or goes, each time.  Returns all columns of ``documents``, with ``text`` as it is
    afterwards and the column ``lines`` (replaced if there is one) with the fields ``n_lines``,
    the number of lines before, and ``n_dropped``.

    Null texts stay null and count as one empty line.  Rows without doc_id lose nothing and
    take nothing from others.  Rows with the same doc_id are parts of one document: a line that
    they share with each other only stays in each.
    """
    packs = _packs(documents, min_chars)
    sharded = _sharded(packs)
    rows = sharded.unionByName(_index(sharded).drop("counts"), allowMissingColumns=True)
    rows = rows.repartition("shard").sortWithinPartitions("shard", F.col("levels").isNull())
    losses = rows.mapInArrow(_look_up, "doc bigint, marks binary")
    losses = losses.union(packs.select("lost").mapInArrow(_unpack, "doc bigint, marks binary"))
    losses = losses.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list("marks").alias("__lost"))
    losses = saved(losses, "line_losses")
    left = text_function(_without(min_chars), "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    found = documents.withColumn("lines", F.lit(None)).join(losses, F.col("doc_id") == F.col("__doc"), "left")
    found = found.withColumn("lines", left(F.struct("text", F.col("__lost").alias("lost"))))
    columns = {c: F.col(c) for c in documents.columns if c != "lines"} | {"text": F.col("lines.text")}
    return found.select(*(c.alias(n) for n, c in columns.items()), F.struct("lines.n_lines", "lines.n_dropped").alias("lines"))
