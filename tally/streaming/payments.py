"""Payment stream: the ledger of transactions, per-minute reports, and runs in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans import messages
from tally.sinks.staging import saved
from tally.sinks.warehouse import Warehouse
from tally.sources.topics import stream_messages
from tally.streaming.runner import run
from tally.streaming.state import StreamState

_COUNTS = "amount double, success bigint, failed bigint, pending bigint"
OPEN_RUN = f"partition int, run bigint, minute timestamp, payment_method string, {_COUNTS}"
MINUTE_METHOD = f"minute timestamp, payment_method string, {_COUNTS}"
LEDGER = (
    "transaction_id string, amount double, payment_method string, status string, event_time timestamp, "
    "messages bigint, first_seen timestamp, arrived struct<timestamp: timestamp, partition: int, offset: bigint>"
)


def payment_stream(records: DataFrame) -> DataFrame:
    """Payments that count in the reports."""
    return messages.payments_for_reports(stream_messages(records, "payment_events"))


# ---------------------------------------------------------------- minutes


def minute_method_stream(records: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per (event-time minute, method): amount and status counts, given up once the watermark passes the minute."""
    return (
        payment_stream(records)
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 minute").alias("w"), "payment_method")
        .agg(F.sum("amount").alias("amount"), *messages.status_counts())
        .select(F.col("w.start").alias("minute"), "payment_method", "amount", "success", "failed", "pending")
    )


def minute_state(warehouse: Warehouse, table: str) -> StreamState:
    return StreamState(warehouse, table, MINUTE_METHOD, ["minute"])


def minutes_to_warehouse(
    records: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, delay: str = "10 minutes", trigger: str | None = None
) -> StreamingQuery:
    """Keep a table of the minutes' totals up to date; read it with ``minute_report``.

    The stream forgets a minute once payments for it are too late, the table does not.  So
    minutes that are still open when the stream stops are in the table too.
    """
    state = minute_state(warehouse, table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = saved(batch, "minutes")
        if changed.isEmpty():
            return
        kept = _replaced(state.touched(batch_id, changed), changed)
        state.write(batch_id, kept)

    warehouse.ensure()
    stream = minute_method_stream(records, delay).writeStream.outputMode("update")
    return run(stream.foreachBatch(write_batch), checkpoint, trigger)


def _replaced(before: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows by minute and method, the changed ones in place of the earlier."""
    key = ["minute", "payment_method"]
    return before.join(changed.select(*key), key, "left_anti").unionByName(changed)


def minute_report(warehouse: Warehouse, table: str) -> DataFrame:
    """Per minute: total amount, amount per method and status counts."""
    return messages.roll_up_minutes(minute_state(warehouse, table).read())


# ---------------------------------------------------------------- runs


def _continued(runs: DataFrame, opened: DataFrame) -> DataFrame:
    """A batch's runs (``payment_run_methods``) joined on to the runs that were open before it.

    A partition's first run goes on with the open one if their minutes are equal.
    """
    head = opened.groupBy("partition").agg(F.first("run").alias("open_run"), F.first("minute").alias("open_minute"))
    first = runs.where("run = 1").groupBy("partition").agg(F.first("minute").alias("first_minute"))
    before = F.col("open_run") - F.when(F.col("open_minute") == F.col("first_minute"), 1).otherwise(0)
    shift = first.join(head, "partition", "left").select("partition", F.coalesce(before, F.lit(0)).alias("shift"))
    moved = runs.join(shift, "partition").withColumn("run", F.col("run") + F.col("shift"))
    columns = opened.columns
    together = moved.select(*columns).unionByName(opened).groupBy("partition", "run", "minute", "payment_method").agg(
        *(F.sum(c).alias(c) for c in ("amount", "success", "failed", "pending"))
    )
    last = together.groupBy("partition").agg(F.max("run").alias("last_run"))
    return together.join(last, "partition")


def _open_runs(warehouse: Warehouse, table: str) -> StreamState:
    return StreamState(warehouse, f"{table}_open", OPEN_RUN, ["partition"])


def runs_to_warehouse(
    records: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Store each closed run of a broker partition; the open ones wait for the next payment.

    Read both with ``run_report``.
    """
    state = _open_runs(warehouse, table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        runs = saved(messages.payment_run_methods(batch), "runs")
        if runs.isEmpty():
            return
        runs = saved(_continued(runs, state.touched(batch_id, runs)), "runs")
        closed = messages.payment_run_reports(runs.where("run < last_run")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        warehouse.replace_partitions(closed, table, ["batch_id"], ["partition", "run"])
        state.write(batch_id, runs.where("run = last_run"))

    warehouse.ensure()
    return run(payment_stream(records).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def run_report(warehouse: Warehouse, table: str) -> DataFrame:
    """All runs so far; a partition's open run only if its total is positive."""
    opened = messages.payment_run_reports(_open_runs(warehouse, table).read().withColumn("last_run", F.col("run")))
    if not warehouse.exists(table):
        return opened
    return warehouse.table(table).drop("batch_id").unionByName(opened)


# ---------------------------------------------------------------- ledger


def _ledger(warehouse: Warehouse, table: str) -> StreamState:
    return StreamState(warehouse, table, LEDGER, ["transaction_id"])


def ledger_to_warehouse(
    records: DataFrame, warehouse: Warehouse, table: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep one row per transaction: the content of its last message, however often it was sent.

    Read it with ``ledger``.
    """
    state = _ledger(warehouse, table)
    content = ["amount", "payment_method", "status", "event_time"]

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("transaction_id").agg(
            F.max_by(F.struct(*content), "arrived").alias("last"),
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("arrived").alias("arrived"),
        ).select("transaction_id", "last.*", "messages", "first_seen", "arrived")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sent = batch.where("transaction_id IS NOT NULL").select(
            "transaction_id", *content, F.lit(1).cast("long").alias("messages"), F.col("timestamp").alias("first_seen"),
            F.struct("timestamp", "partition", "offset").alias("arrived"),
        )
        changes = saved(summed(sent), "ledger")
        if not changes.isEmpty():
            state.write(batch_id, summed(state.touched(batch_id, changes).unionByName(changes)))

    warehouse.ensure()
    return run(payment_stream(records).writeStream.foreachBatch(write_batch), checkpoint, trigger)


def ledger(warehouse: Warehouse, table: str) -> DataFrame:
    """The current state of every transaction."""
    return _ledger(warehouse, table).read().drop("arrived")
