"""Order stream: decode headerless Avro orders and feed the warehouse and the order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans import messages
from tally.sinks.warehouse import Warehouse
from tally.sources.topics import stream_messages
from tally.streaming.runner import run, with_trigger

ORDER_TABLE_COLUMNS = [n for n, _ in messages.ORDER_COLUMNS]


def decoded_orders(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid orders (typed, with partition and offset) and rejects from a stream of broker records."""
    return messages.decode_orders(stream_messages(records, "order_topic"))


def judged_orders_to_warehouse(
    records: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append every order message to a warehouse table, decoded, with the reason where it is not valid.

    Valid orders and rejects share one table, as its file log is what keeps a
    restarted stream from storing a message twice or not at all.
    """
    judged = messages.judged_orders(stream_messages(records, "order_topic")).drop("arrived_at")
    return _append(judged, warehouse, table, checkpoint, trigger)


def orders_to_warehouse(
    records: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append every valid order to a warehouse table.

    The table sink commits files per micro-batch in its own log, so a
    restart or a replayed batch never writes a batch twice, and the checkpoint
    resumes at the next offsets.
    """
    rows, _ = decoded_orders(records)
    return _append(rows.select(*ORDER_TABLE_COLUMNS), warehouse, table, checkpoint, trigger)


def _append(rows: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    warehouse.ensure()
    writer = rows.writeStream.format("parquet").outputMode("append")
    query = with_trigger(writer.option("checkpointLocation", checkpoint), trigger).toTable(f"{warehouse.database}.{table}")
    if trigger in (None, "available"):
        query.awaitTermination()
    return query


def windowed_revenue_stream(records: DataFrame, size: str = "30 seconds", delay: str = "10 minutes") -> DataFrame:
    """Revenue per tumbling event-time window of the order topic; orders older than the watermark are dropped as late."""
    orders, _ = decoded_orders(records)
    return (
        orders.withWatermark("occurred_at", delay)
        .groupBy(F.window("occurred_at", size).alias("w"))
        .agg(F.sum("total_amt_usd").alias("total_revenue"))
        .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "total_revenue")
    )


def average_order_value_stream(orders: DataFrame) -> DataFrame:
    """Running mean order value over the whole stream (complete output mode)."""
    return orders.agg(F.avg("total_amt_usd").alias("average_order_value"))


def high_value_order_stream(orders: DataFrame, threshold: float = 2000) -> DataFrame:
    return messages.high_value_order_alerts(orders, threshold)


def batch_reports(orders: DataFrame, batch_id: int, high_value: float = 2000) -> dict[str, DataFrame]:
    """The per-micro-batch order reports, each tagged with the batch id (not cumulative)."""
    tag = F.lit(batch_id).cast("long").alias("batch_id")
    return {
        "batch_orders": orders.select(tag, *ORDER_TABLE_COLUMNS),
        "batch_summary": orders.agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amt_usd").alias("total_revenue"),
            F.avg("total_amt_usd").alias("avg_order_value"),
        ).where("orders > 0").select(tag, "*"),
        "batch_account_counts": orders.groupBy("account_id").agg(F.count(F.lit(1)).alias("count")).select(tag, "*"),
        "batch_high_value_orders": messages.high_value_order_alerts(orders, high_value).select(tag, "*"),
    }


def order_batch_reports(
    records: DataFrame, warehouse: Warehouse, checkpoint: str, trigger: str | None = None, high_value: float = 2000
) -> StreamingQuery:
    """Write the four per-batch reports for every non-empty micro-batch.

    Each report table is partitioned by batch id and a batch replaces only
    its own partition, so a replayed batch rewrites the same rows.  A stream
    that has brought no order leaves the tables empty.
    """
    rows, _ = decoded_orders(records)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            empty = batch.isEmpty()
            for name, report in batch_reports(batch, batch_id, high_value).items():
                if empty and warehouse.exists(name):
                    continue
                # The other columns spread the batch's one folder over several tasks.
                spread = [c for c in ("id", "account_id") if c in report.columns]
                warehouse.replace_partitions(report, name, ["batch_id"], spread)
        finally:
            batch.unpersist()

    warehouse.ensure()
    return run(rows.writeStream.foreachBatch(write_batch), checkpoint, trigger)
