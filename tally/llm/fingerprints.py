"""Document fingerprints from Lempel-Ziv phrases.

A text is read once and cut into phrases, each the shortest run of characters that has not
been a phrase before, as a dictionary compressor does.  Texts that would help compress each
other share many phrases.  The phrase set is reduced to a minimum-hash signature, and the
share of equal places in two signatures estimates the overlap of their sets.

An empty or null text has no phrases and the fingerprint "".  Two empty fingerprints are
alike at 1, an empty and another one at 0.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.batches import text_function
from tally.llm.shingles import mix
from tally.llm.signatures import BucketMinimum

#: 128 places of 16 bits, each written as four hexadecimal digits.
SIGNATURE_BITS = 7
_PLACE = 4
_FACTOR, _MASK = 1_000_003, (1 << 61) - 1


def phrases(text: str, known: set[int] = frozenset(), begun: int = 0) -> tuple[set[int], int]:
    """The hashes of a text's phrases, and that of the phrase that its end leaves unfinished.

    To go on with more text, pass both on; ``known`` itself is not changed.
    """
    found, phrase = set(known), begun
    add = found.add
    for sign in np.frombuffer(text.encode("utf-32-le"), np.uint32).tolist():
        phrase = (phrase * _FACTOR + sign + 1) & _MASK
        if phrase not in found:
            add(phrase)
            phrase = 0
    return found, phrase


def signature(minimum: BucketMinimum, found: set[int]) -> str:
    """The fingerprint of a phrase set."""
    if not found:
        return ""
    hashes = np.sort(mix(np.fromiter(found, np.uint64, len(found))))
    return mix(minimum(hashes)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of equal places in two fingerprints."""
    if not a or not b:
        return float(a == b)
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint16) for s in (a, b))
    return float((x == y).mean())


def fingerprint(texts: Column) -> Column:
    """The fingerprint of each whole text."""

    def start():
        minimum = BucketMinimum(SIGNATURE_BITS)
        return lambda batch: pa.array([signature(minimum, phrases(t or "")[0]) for t in batch.to_pylist()], pa.string())

    return text_function(start, "string")(texts)


def with_next(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Rows in runs of ascending doc_id: ``run``, ``borrowed``, ``doc_id``, ``text``.

    A run is a range of ids and ends with a borrowed row, the first document of the next
    run (of the first run, after the last), so that each document is followed by its
    successor.  Runs are whole within a partition, sorted.  Rows without doc_id come first.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    n = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(documents.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n))
    in_run = text_function(lambda: lambda keys: pa.array(np.searchsorted(bounds, keys.to_numpy(), "right"), pa.int32()), "int")
    rows = rows.withColumn("run", in_run("key"))
    # One row per run, so this order over all of them is short, and so is the table sent to all tasks.
    firsts = rows.groupBy("run").agg(F.min("key").alias("key"))
    last = F.max("run").over(Window.partitionBy())
    firsts = firsts.select("key", F.coalesce(F.lag("run").over(Window.orderBy("run")), last).alias("to"))
    borrowed = rows.drop("run").join(F.broadcast(firsts), "key").select("doc_id", "text", "key", F.col("to").alias("run"))
    both = rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
    return both.repartition("run").sortWithinPartitions("run", "borrowed", "key").select("run", "borrowed", "doc_id", "text")


def edited(text: str, following: str) -> str:
    """A text whose last quarter is replaced by the start of the text that follows it."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited form and its successor, and compare them.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  The successor is the next document by ascending doc_id,
    and the first one after the last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minimum = BucketMinimum(SIGNATURE_BITS)
        held = None  # the row that waits for its successor: run, doc_id, text, phrases of its uncut part, fingerprint
        for batch in batches:
            out = []
            for run, borrowed, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                if borrowed and (held is None or held[0] != run):
                    continue  # rows repeated under the id of a run's first document
                text = text or ""
                kept = len(text) - len(text) // 4
                start = phrases(text[:kept])
                own = signature(minimum, phrases(text[kept:], *start)[0])
                if held:
                    _, before_id, before, before_start, before_own = held
                    changed = edited(before, text)
                    other = signature(minimum, phrases(text[: len(before) // 4], *before_start)[0])
                    digest = hashlib.sha256(changed.encode()).hexdigest()
                    out.append((before_id, len(before), digest, before_own, other, likeness(before_own, other), likeness(before_own, own)))
                held = None if borrowed else (run, doc_id, text, start, own)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    text_columns = [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *text_columns, ("near_edited", pa.float64()), ("near_next", pa.float64())])
    returns = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(documents).mapInArrow(run, returns)
