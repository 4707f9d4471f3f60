"""Input that is rare but real: line breaks in text, extreme times, and messages that arrive late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.functions.dates import parse_event_time
from tally.plans import messages
from tally.sinks.warehouse import Warehouse
from tally.sources.topics import RECORD_SCHEMA, topic_stream
from tally.streaming.orders import orders_to_warehouse
from tally.tables import read_table


def test_running_totals_equal_a_plain_window(spark):
    """Enough rows that the ranges of the arrival order are sampled, and all columns written out."""
    tx = spark.range(300_000).select(
        F.timestamp_seconds(F.col("id") % 9_973).alias("timestamp"), (F.col("id") % 3).cast("int").alias("partition"),
        F.col("id").alias("offset"), F.concat(F.lit("u"), F.col("id") % 5).alias("user_id"), F.lit("p").alias("product_id"),
        (F.col("id") % 100).cast("double").alias("amount"), F.lit("").alias("event_timestamp"),
    )
    got = messages.high_value_users(tx, threshold=0)
    so_far = Window.partitionBy("user_id").orderBy("timestamp", "partition", "offset")
    want = tx.select("offset", F.sum("amount").over(so_far).alias("sum"), F.row_number().over(so_far).alias("n"))
    same = got.join(want, "offset").where("spending = sum AND transactions = n")
    assert same.count() == 300_000


def test_epochs_out_of_range_give_the_default(spark):
    d = spark.createDataFrame([("1700000000",), ("1700000000000000",), ("soon",), (None,)], "t string")
    default = F.lit(dt.datetime(2000, 1, 1))
    got = [r[0].year for r in d.select(parse_event_time("t", "seconds", default)).collect()]
    assert got == [2023, 2000, 2000, 2000]


def test_a_huge_schema_id_is_counted_as_unknown(spark):
    value = bytes([0, 255, 255, 255, 255, 1])
    d = spark.createDataFrame([(bytearray(value), "users-topic", 0, 0)], "value binary, topic string, partition int, offset bigint")
    rows = messages.schema_evolution_audit(d).collect()
    assert rows and {(r.schema_id, r.verdict, r.messages) for r in rows} == {(None, "incompatible", 1)}


def test_messages_that_arrive_late_are_stored(spark, sf0001, scratch):
    """Days of the order topic, newest first, one file per micro-batch."""
    records = read_table(spark, sf0001, "topic_messages").where("topic = 'order_topic'").select(*RECORD_SCHEMA.fieldNames())
    days = sorted((r[0] for r in records.select(F.to_date("timestamp")).distinct().collect()), reverse=True)
    for day in days:
        records.where(F.to_date("timestamp") == day).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
    stream = topic_stream(spark, f"{scratch}/landed", "order_topic", max_files_per_trigger=1)
    warehouse = Warehouse.default(spark, "late_orders")
    orders_to_warehouse(stream, warehouse, "orders", f"{scratch}/checkpoint", "available")
    want, _ = messages.decode_orders(records.dropDuplicates(["topic", "partition", "offset"]))
    assert warehouse.table("orders").count() == want.count() > 0
