"""Publishing messages to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tally.sinks.tables import TableStore


def publish_messages(records: DataFrame, store: TableStore | None = None, kafka_servers: str | None = None) -> None:
    """Publish ``topic``, ``key`` and ``value`` rows, each message once.

    They go to Kafka when servers are given, else to a table that stands for the topics.  A
    publication can be repeated after a failure: the table only takes messages that it lacks.
    Kafka may then hold a message twice, with equal values.
    """
    if kafka_servers is None:
        store.append_new(records.select("topic", "key", "value"), ["topic", "value"])
        return
    once = records.select("topic", "key", "value").dropDuplicates(["topic", "value"])
    once.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
