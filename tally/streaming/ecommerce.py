"""E-commerce transaction stream: per-product totals, running totals and high-value users.

Running totals after every transaction go on from one micro-batch to the next: the totals per
key are kept in a ``StreamState``, and each batch's rows are summed on top of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans import messages
from tally.sinks.staging import saved
from tally.sinks.warehouse import Warehouse
from tally.sources.topics import stream_messages
from tally.streaming.runner import run
from tally.streaming.state import StreamState


def _running_totals(
    records: DataFrame,
    state: StreamState,
    measures: dict[str, str],
    report: Callable[[DataFrame, DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    """Append ``report`` of each batch, given the transactions and the totals before them, to ``table``.

    A batch owns the partition of the table with its number, so running it again changes nothing.
    A stream that has brought no transaction leaves the table empty.
    """
    [key] = state.key

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tx = saved(messages.counted_transactions(messages.transactions(batch)), "transactions")
        if tx.isEmpty() and state.warehouse.exists(table):
            return
        before = state.touched(batch_id, tx)
        rows = report(tx, before).withColumn("batch_id", F.lit(batch_id).cast("long"))
        state.warehouse.replace_partitions(rows, table, ["batch_id"], ["partition", "offset"])
        added = tx.select(key, *(F.expr(m).alias(n) for n, m in measures.items()))
        after = before.unionByName(added).groupBy(key).agg(*(F.sum(n).alias(n) for n in measures))
        state.write(batch_id, after)

    state.warehouse.ensure()
    return run(stream_messages(records, "ecommerce_transactions").writeStream.foreachBatch(write_batch), checkpoint, trigger)


def running_product_revenue(
    records: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """After every transaction, its product's running revenue."""
    state = StreamState(warehouse, f"{table}_state", "product_id string, total_revenue double", ["product_id"])
    report = messages.running_product_revenue
    return _running_totals(records, state, messages.REVENUE_MEASURES, report, table, checkpoint, trigger)


def high_value_users(
    records: DataFrame,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
    threshold: float = 1_000_000,
    trigger: str | None = None,
) -> StreamingQuery:
    """Every transaction that leaves its user's spend at or above ``threshold``, with spend, count and last transaction."""
    state = StreamState(warehouse, f"{table}_state", "user_id string, spending double, transactions bigint", ["user_id"])

    def report(tx: DataFrame, before: DataFrame) -> DataFrame:
        return messages.high_value_users(tx, threshold, before)

    return _running_totals(records, state, messages.SPENDING_MEASURES, report, table, checkpoint, trigger)


def product_revenue_stream(records: DataFrame) -> DataFrame:
    """Unbounded revenue and count per product; emit with complete output mode."""
    return messages.product_revenue(messages.transactions(stream_messages(records, "ecommerce_transactions")))


def user_totals_stream(records: DataFrame) -> DataFrame:
    """Running spend per user (complete mode); ``user_spend_summary`` counts over its output."""
    tx = messages.transactions(stream_messages(records, "ecommerce_transactions"))
    return tx.filter("user_id IS NOT NULL AND amount IS NOT NULL").groupBy("user_id").agg({"amount": "sum"}).withColumnRenamed(
        "sum(amount)", "spend"
    )
