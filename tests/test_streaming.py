"""Streams really run (available-now triggers over landed files) and must equal their batch forms."""

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.functions import avro
from tally.plans import messages as m
from tally.sinks.warehouse import Warehouse
from tally.sources.topics import messages as topic_messages
from tally.sources.topics import RECORD_SCHEMA, merge_offsets, stream_messages, topic_stream
from tally.streaming import ecommerce, orders, payments
from tests.oracle import assert_rows_match, rows_of


@pytest.fixture(scope="module")
def parts(spark, data_root, tmp_path_factory):
    """The sf0.01 broker records cut into three files by arrival time."""
    src = spark.read.parquet(f"{data_root}/sf0.01/topic_messages.parquet")
    base = tmp_path_factory.mktemp("parts")
    t = F.unix_micros("timestamp")
    q = src.select(F.percentile_approx(t, [0.33, 0.66], 10000)).first()[0]
    pieces = [src.filter(t < q[0]), src.filter((t >= q[0]) & (t < q[1])), src.filter(t >= q[1])]
    files = []
    for i, p in enumerate(pieces):
        p.coalesce(1).write.parquet(f"{base}/part{i}")
        [f] = [x for x in os.listdir(f"{base}/part{i}") if x.endswith(".parquet")]
        files.append(f"{base}/part{i}/{f}")
    return files, src


@pytest.fixture()
def landed(parts, tmp_path):
    """A landing folder holding the first two files; the third is released later."""
    files, src = parts
    base = tmp_path / "landing"
    base.mkdir()
    for i in range(2):
        shutil.copy(files[i], base / f"batch{i}.parquet")
    return str(base), files[2], src


def _release(landed):
    base, third, _ = landed
    if not os.path.exists(f"{base}/batch2.parquet"):
        shutil.copy(third, f"{base}/batch2.parquet")


def _forget_commit(ck, batch):
    """Remove a batch's commit record (and its checksum), as if the run had died before committing it."""
    os.remove(f"{ck}/commits/{batch}")
    if os.path.exists(f"{ck}/commits/.{batch}.crc"):
        os.remove(f"{ck}/commits/.{batch}.crc")


def _stream(spark, folder, topic):
    return topic_stream(spark, folder, topic, glob="batch*.parquet", max_files_per_trigger=1)


def _run_to_parquet(df, out, ck):
    q = df.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
    q.awaitTermination()


def test_orders_to_warehouse_survives_restart_and_replay(spark, landed, scratch):
    base, held, src = landed
    wh = Warehouse(spark, "stream_test_wh", f"{scratch}/wh").ensure()
    ck = f"{scratch}/ck"
    orders.orders_to_warehouse(_stream(spark, base, "order_topic"), wh, "orders", ck)
    first = wh.table("orders").count()
    _release(landed)
    # replay: forget the last commit, so the restarted query re-runs that batch
    last = max(int(x) for x in os.listdir(f"{ck}/commits") if x.isdigit())
    _forget_commit(ck, last)
    orders.orders_to_warehouse(_stream(spark, base, "order_topic"), wh, "orders", ck)
    want = m.decode_orders(topic_messages(src, "order_topic"))[0].drop("partition", "offset", "arrived_at")
    got = wh.table("orders")
    assert got.count() == want.count() > first > 0
    assert got.exceptAll(want).count() == 0


def _run_twice(landed, checkpoint, start):
    """Run a stream over the first files, then restart it over all of them; its last batch before the stop runs again."""
    start()
    last = max(int(x) for x in os.listdir(f"{checkpoint}/commits") if x.isdigit())
    _forget_commit(checkpoint, last)
    _release(landed)
    start()


def test_running_totals_equal_batch_across_restart(spark, landed, scratch):
    base, _, src = landed
    wh = Warehouse(spark, "running_totals_test", f"{scratch}/wh")
    records = lambda: _stream(spark, base, "ecommerce_transactions")
    _run_twice(landed, f"{scratch}/ck1", lambda: ecommerce.running_product_revenue(records(), wh, "running", f"{scratch}/ck1"))
    _run_twice(landed, f"{scratch}/ck2", lambda: ecommerce.high_value_users(records(), wh, "high", f"{scratch}/ck2", 3_000_000))
    batch_tx = m.transactions(topic_messages(src, "ecommerce_transactions"))
    assert_rows_match(rows_of(wh.table("running").drop("batch_id")), rows_of(m.running_product_revenue(batch_tx)))
    assert_rows_match(rows_of(wh.table("high").drop("batch_id")), rows_of(m.high_value_users(batch_tx, 3_000_000)))


def test_payment_runs_equal_batch_across_restart(spark, landed, scratch):
    base, _, src = landed
    wh = Warehouse(spark, "payment_runs_test", f"{scratch}/wh")
    start = lambda: payments.runs_to_warehouse(_stream(spark, base, "payment_events"), wh, "runs", f"{scratch}/ck")
    _run_twice(landed, f"{scratch}/ck", start)
    batch = m.payment_arrival_runs(m.payments_for_reports(topic_messages(src, "payment_events")))
    assert_rows_match(rows_of(payments.run_report(wh, "runs")), rows_of(batch))


def test_payment_ledger_keeps_the_last_message(spark, landed, scratch):
    base, _, src = landed
    wh = Warehouse(spark, "payment_ledger_test", f"{scratch}/wh")
    start = lambda: payments.ledger_to_warehouse(_stream(spark, base, "payment_events"), wh, "ledger", f"{scratch}/ck")
    _run_twice(landed, f"{scratch}/ck", start)
    sent = {}
    for r in m.payments_for_reports(topic_messages(src, "payment_events")).orderBy("timestamp", "partition", "offset").collect():
        if r.transaction_id is not None:
            _, count, first = sent.get(r.transaction_id, (None, 0, r.timestamp))
            sent[r.transaction_id] = ((r.amount, r.payment_method, r.status, r.event_time), count + 1, first)
    got = payments.ledger(wh, "ledger").collect()
    assert len(got) == len(sent) and max(r.messages for r in got) > 1
    for r in got:
        assert ((r.amount, r.payment_method, r.status, r.event_time), r.messages, r.first_seen) == sent[r.transaction_id]


def test_payment_minutes_keep_on_time_payments(spark, landed, scratch):
    base, _, src = landed
    wh = Warehouse(spark, "payment_minutes_test", f"{scratch}/wh")
    start = lambda: payments.minutes_to_warehouse(_stream(spark, base, "payment_events"), wh, "minutes", f"{scratch}/ck")
    _run_twice(landed, f"{scratch}/ck", start)
    got = {r.minute: r for r in payments.minute_report(wh, "minutes").collect()}
    on_time, late, newest = {}, {}, dt.datetime.min
    for r in m.payments_for_reports(topic_messages(src, "payment_events")).orderBy("timestamp", "partition", "offset").collect():
        kind = on_time if newest == dt.datetime.min or r.event_time >= newest - dt.timedelta(minutes=10) else late
        kind.setdefault(r.minute, []).append(r.amount)
        newest = max(newest, r.event_time)
    assert late and on_time.keys() <= got.keys() <= on_time.keys() | late.keys()
    for minute, r in got.items():
        least, most = len(on_time.get(minute, [])), len(on_time.get(minute, [])) + len(late.get(minute, []))
        assert least <= r.success + r.failed + r.pending <= most
        assert abs(sum(r.by_method.values()) - r.total_amount) < 1e-3
        assert sum(on_time.get(minute, [])) - 1e-3 <= r.total_amount
        if minute not in late:
            assert abs(r.total_amount - sum(on_time[minute])) < 1e-3


def test_late_copies_and_late_messages(spark, scratch):
    # Made-up payments: the second file repeats a message and brings one that is a month late.
    start = dt.datetime(2024, 6, 3)
    files = [[(0, start), (1, start), (5, start)], [(1, start), (3, start - dt.timedelta(days=30)), (2, start)], [(5, start), (2**40, start)]]
    for i, rows in enumerate(files):
        records = [(None, b"x%d" % offset, "payment_events", 0, offset, time) for offset, time in rows]
        spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/late")
        once = stream_messages(topic_stream(spark, f"{scratch}/late", "payment_events"), "payment_events")
        _run_to_parquet(once, f"{scratch}/once", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/once").orderBy("offset").collect()
    assert [r.offset for r in got] == [0, 1, 2, 3, 5, 2**40]
    assert got[3].timestamp == start - dt.timedelta(days=30) and bytes(got[3].value) == b"x3"


def test_offsets_are_kept_as_intervals():
    seen = np.empty((0, 2), np.int64)
    for offsets in ([3, 4, 9], [5], [0, 8], [1, 2, 6, 7]):
        seen = merge_offsets(seen, np.array(offsets))
    assert seen.tolist() == [[0, 9]]


def test_windowed_revenue_within_bounds(spark, landed, scratch):
    _release(landed)
    base, _, src = landed
    q = orders.windowed_revenue_stream(_stream(spark, base, "order_topic")).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/win")
    q.awaitTermination()
    got = {r.start: r.total_revenue for r in spark.read.parquet(f"{scratch}/win").collect()}
    decoded = m.decode_orders(topic_messages(src, "order_topic"))[0]
    upper = {r.start: r.total_revenue for r in m.windowed_revenue(decoded).collect()}
    lower = {r.start: r.total_revenue for r in m.windowed_revenue(m.on_time_orders(decoded)).collect()}
    assert got
    for start, total in got.items():
        assert lower.get(start, 0.0) - 1e-6 <= total <= upper[start] + 1e-6


def test_complete_mode_totals_equal_batch(spark, landed, scratch):
    _release(landed)
    base, _, src = landed
    q = ecommerce.product_revenue_stream(_stream(spark, base, "ecommerce_transactions")).writeStream.outputMode(
        "complete").format("memory").queryName("product_totals").option("checkpointLocation", f"{scratch}/ck1").trigger(
        availableNow=True).start()
    q.awaitTermination()
    want = m.product_revenue(m.transactions(topic_messages(src, "ecommerce_transactions")))
    assert_rows_match(rows_of(spark.table("product_totals")), rows_of(want))

    decoded_stream, _ = orders.decoded_orders(_stream(spark, base, "order_topic"))
    q = orders.average_order_value_stream(decoded_stream).writeStream.outputMode("complete").format("memory").queryName(
        "avg_value").option("checkpointLocation", f"{scratch}/ck2").trigger(availableNow=True).start()
    q.awaitTermination()
    want = m.order_stream_avg_value(m.decode_orders(topic_messages(src, "order_topic"))[0])
    assert_rows_match(rows_of(spark.table("avg_value")), rows_of(want))


def test_minute_report_stream_rolls_up_to_batch(spark, landed, scratch):
    _release(landed)
    base, _, src = landed
    per_method = payments.minute_method_stream(_stream(spark, base, "payment_events"), "100 days")
    q = per_method.writeStream.outputMode("update").format("memory").queryName("minute_methods").option(
        "checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    latest = spark.table("minute_methods")
    got = m.roll_up_minutes(latest)
    want = m.payment_minute_report(m.payments_for_reports(topic_messages(src, "payment_events")))
    assert_rows_match(rows_of(got), rows_of(want))


def test_late_order_is_dropped_by_the_watermark(spark, scratch):
    # Made-up orders, one file per micro-batch; the third is more than ten minutes late.
    base = f"{scratch}/late"
    times = ["2024-06-03T10:20:00", "2024-06-03T10:20:01", "2024-06-03T10:00:05"]
    for i, t in enumerate(times):
        value = avro.encode_record(m.ORDER_RECORD, [300000 + i, 1, t, 1, 1, 1, 3, 1.0, 1.0, 1.0, 10.0 * (i + 1)])
        arrived = dt.datetime(2024, 6, 3, 10, 21, i)
        spark.createDataFrame([(None, value, "order_topic", 0, i, arrived)], RECORD_SCHEMA).coalesce(1).write.parquet(
            f"{base}/tmp{i}")
        [f] = [x for x in os.listdir(f"{base}/tmp{i}") if x.endswith(".parquet")]
        shutil.copy(f"{base}/tmp{i}/{f}", f"{base}/batch{i}.parquet")
    q = orders.windowed_revenue_stream(_stream(spark, base, "order_topic")).writeStream.outputMode("update").format(
        "memory").queryName("late_windows").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    got = {r.start.strftime("%H:%M:%S"): r.total_revenue for r in spark.table("late_windows").collect()}
    assert got == {"10:20:00": 30.0}


def test_batch_reports_one_row_per_batch_and_replay_safe(spark, landed, scratch):
    base, _, src = landed
    _release(landed)
    wh = Warehouse(spark, "batch_reports_test", f"{scratch}/wh").ensure()
    ck = f"{scratch}/ck"
    orders.order_batch_reports(_stream(spark, base, "order_topic"), wh, ck)
    last = max(int(x) for x in os.listdir(f"{ck}/commits") if x.isdigit())
    _forget_commit(ck, last)
    orders.order_batch_reports(_stream(spark, base, "order_topic"), wh, ck)
    summary = wh.table("batch_summary").collect()
    assert sorted(r.batch_id for r in summary) == [0, 1, 2]
    decoded = m.decode_orders(topic_messages(src, "order_topic"))[0]
    assert sum(r.orders for r in summary) == decoded.count()
    assert wh.table("batch_orders").count() == decoded.count()
    hv = wh.table("batch_high_value_orders").count()
    assert hv == m.high_value_order_alerts(decoded).count()


def test_decoded_order_stream_keeps_rejects_and_resumes(spark, scratch, sf0001):
    # Made-up split of the topic: the second half lands after the stream has stopped once.
    topic = spark.read.parquet(f"{sf0001}/topic_messages.parquet").where("topic = 'order_topic'")
    landing, wh = f"{scratch}/decode_landing", Warehouse.default(spark, "decode_test")
    for part in (0, 1):
        topic.where(f"offset % 2 = {part}").write.mode("append").parquet(landing)
        records = spark.readStream.schema(topic.schema).parquet(landing)
        orders.judged_orders_to_warehouse(records, wh, "judged", f"{scratch}/decode_checkpoint")
    rows, rejects = m.decode_orders(topic_messages(topic, "order_topic"))
    stored = wh.table("judged")
    same = lambda a, b: a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert same(stored.where("reason IS NULL").drop("reason"), rows.drop("arrived_at"))
    assert same(stored.where("reason IS NOT NULL").select("partition", "offset", "reason"), rejects)


@pytest.fixture(scope="module")
def topic_folder(spark, sf0001, tmp_path_factory):
    """A data folder whose topic table is a folder of two files."""
    base = str(tmp_path_factory.mktemp("folder"))
    spark.read.parquet(f"{sf0001}/topic_messages.parquet").repartition(2).write.parquet(f"{base}/topic_messages.parquet")
    return base


@pytest.fixture(scope="module")
def silent_folder(spark, sf0001, tmp_path_factory):
    """A data folder whose topic table holds user requests only."""
    base = str(tmp_path_factory.mktemp("silent"))
    records = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    records.where("topic = 'users-topic'").write.parquet(f"{base}/topic_messages.parquet")
    return base


def test_running_totals_go_on_after_a_batch_without_transactions(spark, sf0001, silent_folder, scratch):
    wh = Warehouse(spark, "late_totals_test", f"{scratch}/wh")
    source = f"{scratch}/landing"
    for folder in (silent_folder, sf0001):
        spark.read.parquet(f"{folder}/topic_messages.parquet").write.mode("append").parquet(source)
        records = topic_stream(spark, source, "ecommerce_transactions")
        ecommerce.running_product_revenue(records, wh, "running", f"{scratch}/ck")
    want = m.running_product_revenue(m.transactions(topic_messages(spark.read.parquet(source), "ecommerce_transactions")))
    assert_rows_match(rows_of(wh.table("running").drop("batch_id")), rows_of(want))
