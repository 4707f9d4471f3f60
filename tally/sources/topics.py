"""Message topics.

A topic record has the broker's columns ``key, value, topic, partition,
offset, timestamp``.  ``(topic, partition, offset)`` names a message; records
landed twice are exact copies and count once.  The same reader serves a batch
table of landed records and a stream: a Kafka subscription on a cluster, or a
folder of landed Parquet files read incrementally.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tally.tables import read_table

if TYPE_CHECKING:
    import pandas as pd

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)


#: Offsets whose messages one task deduplicates; a partition's blocks are independent of each other.
OFFSETS_PER_BLOCK = 1 << 20
#: Landed files that a micro-batch takes at most, in bytes; a larger file is a batch of its own.
BATCH_BYTES = 1 << 33


def messages(records: DataFrame, topic: str) -> DataFrame:
    """One topic's records, each message once (batch).

    Copies are equal in all columns.  With the payload among the columns compared, Spark drops
    them by hashing instead of sorting; the key is only read where it is used.
    """
    compared = [c for c in RECORD_SCHEMA.fieldNames() if c != "key"]
    return records.filter(F.col("topic") == F.lit(topic)).dropDuplicates(compared)


def merge_offsets(seen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted intervals (first and last offset) after some new offsets have come in."""
    starts, ends = np.concatenate([seen[:, 0], offsets]), np.concatenate([seen[:, 1], offsets])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return np.stack([starts[np.append(True, apart)], ends[np.append(apart, True)]], axis=1)


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of a block of offsets that have not come before."""
    seen = np.frombuffer(state.get[0], "<i8").reshape(-1, 2) if state.exists else np.empty((0, 2), "<i8")
    for batch in batches:
        offsets, first = np.unique(batch["offset"].to_numpy("<i8"), return_index=True)
        if not len(offsets):
            continue
        at = np.searchsorted(seen[:, 0], offsets, side="right")
        new = offsets > np.concatenate([[-1], seen[:, 1]])[at]
        yield batch.iloc[np.sort(first[new])]
        if new.any():
            seen = merge_offsets(seen, offsets[new])
    state.update((seen.astype("<i8").tobytes(),))


def stream_messages(records: DataFrame, topic: str) -> DataFrame:
    """One topic's records from a stream, each message once, however late it or its copies come.

    The offsets seen so far are kept as intervals.  Without gaps, a block of a partition's
    offsets is a single interval, so the state grows with the gaps and not with the messages.
    """
    numbered = records.filter(F.col("topic") == F.lit(topic)).select(
        *(F.unix_micros("timestamp").alias(c) if c == "timestamp" else c for c in RECORD_SCHEMA.fieldNames()),
        F.expr(f"offset DIV {OFFSETS_PER_BLOCK}").alias("block"),
    )
    unseen = numbered.groupBy("topic", "partition", "block").applyInPandasWithState(
        _unseen, numbered.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
    return unseen.withColumn("timestamp", F.timestamp_micros("timestamp")).drop("block")


def read_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """A topic's messages from the landed ``topic_messages`` table of a data folder."""
    return messages(read_table(spark, folder, "topic_messages"), topic)


def topic_stream(
    spark: SparkSession,
    source: str,
    topics: str | list[str],
    starting: str = "earliest",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    max_messages_per_trigger: int = 50_000_000,
) -> DataFrame:
    """A stream of broker records: Kafka when ``kafka_servers`` is given, else landed Parquet files in ``source``.

    With Kafka, ``starting`` picks the earliest or latest offsets on first
    start; afterwards the checkpoint decides.  A file stream always starts at
    the files not yet seen by its checkpoint.  Micro-batches are bounded: by
    messages with Kafka, else by the number of files, if given, or their bytes.
    """
    names = [topics] if isinstance(topics, str) else list(topics)
    if kafka_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", ",".join(names))
            .option("startingOffsets", starting)
            .option("maxOffsetsPerTrigger", max_messages_per_trigger)
            .load()
            .select(*RECORD_SCHEMA.fieldNames())
        )
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source).filter(F.col("topic").isin(names))
