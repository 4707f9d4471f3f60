import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tally.functions import avro
from tally.plans import messages as m
from tally.sources.topics import RECORD_SCHEMA
from tests.oracle import assert_matches_sql

CASES = [
    (m.product_revenue_stream_job, m.PRODUCT_REVENUE_STREAM_SQL),
    (m.user_spend_summary_job, m.USER_SPEND_SUMMARY_SQL),
    (m.running_product_revenue_job, m.RUNNING_PRODUCT_REVENUE_SQL),
    (m.high_value_users_job, m.HIGH_VALUE_USERS_SQL),
    (m.payment_message_parse_job, m.PAYMENT_MESSAGE_PARSE_SQL),
    (m.payment_minute_report_job, m.PAYMENT_MINUTE_REPORT_SQL),
    (m.payment_arrival_runs_job, m.PAYMENT_ARRIVAL_RUNS_SQL),
    (m.temperature_alerts_job, m.TEMPERATURE_ALERTS_SQL),
    (m.sensor_readings_alerts_job, m.SENSOR_READINGS_ALERTS_SQL),
    (m.format_payment_amounts_job, m.FORMAT_PAYMENT_AMOUNTS_SQL),
    (m.clickstream_event_counts_job, m.CLICKSTREAM_EVENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_topic_query_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_matches_sql(job(spark, folder), folder, sql)


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


T = dt.datetime(2024, 6, 3, 10, 0, 0)


def _pay(spark, items):
    rows = []
    for i, (minute, amount, status) in enumerate(items):
        doc = {"transaction_id": f"t{i}", "timestamp": f"2024-06-03T10:{minute:02d}:05", "amount": amount,
               "payment_method": "CARD", "status": status}
        rows.append((None, json.dumps(doc).encode(), "payment_events", 0, i, T + dt.timedelta(minutes=i)))
    return m.payments_for_reports(_records(spark, rows))


def test_minutes_versus_arrival_runs(spark):
    p = _pay(spark, [(0, 5.0, "SUCCESS"), (1, 7.0, "FAILED"), (0, 3.0, "weird")])
    minutes = {r.minute.minute: (r.total_amount, r.pending) for r in m.payment_minute_report(p).collect()}
    assert minutes == {0: (8.0, 1), 1: (7.0, 0)}
    runs = [(r.run, r.total_amount) for r in m.payment_arrival_runs(p, block_size=2).orderBy("run").collect()]
    assert runs == [(1, 5.0), (2, 7.0), (3, 3.0)]


def test_last_run_needs_positive_total(spark):
    p = _pay(spark, [(0, 5.0, "SUCCESS"), (1, 0.0, "SUCCESS")])
    assert [r.run for r in m.payment_arrival_runs(p).collect()] == [1]


def test_high_value_users_repeat_after_crossing(spark):
    rows = []
    for i, amount in enumerate([600_000.0, 400_000.0, 1.0]):
        doc = {"user_id": "u", "product_id": "p", "amount": amount, "timestamp": None}
        rows.append((None, json.dumps(doc).encode(), "ecommerce_transactions", 0, i, T + dt.timedelta(hours=i)))
    out = m.high_value_users(m.transactions(_records(spark, rows))).orderBy("offset").collect()
    assert [(r.offset, r.spending, r.transactions) for r in out] == [(1, 1_000_000.0, 2), (2, 1_000_001.0, 3)]
    assert out[0].last_transaction == "2024-06-03T11:00:00.000000"


def test_sensor_alert_bounds_are_strict(spark):
    base = {"sensor_id": "S", "timestamp": "2024-06-03 10:00:00"}
    at_bounds = dict(base, temperature=28, humidity=55, pressure=990, vibration=8, battery_level=30)
    past = dict(base, temperature=28.01, humidity=55.01, pressure=989.99, vibration=8.01, battery_level=29.99)
    rows = [(None, json.dumps(d).encode(), "sensor_data", 0, i, T) for i, d in enumerate([at_bounds, past])]
    out = m.sensor_readings_alerts(_records(spark, rows)).collect()
    assert sorted((r.offset, r.alert_order) for r in out) == [(1, k) for k in range(1, 6)]


def test_order_decode_rejects(spark):
    # Made-up orders, some deliberately cut short, padded or with a bad time, for the test.
    good = avro.encode_record(m.ORDER_RECORD, [300001, 5, "2024-06-03T10:00:00.5", 1, 2, 3, 6, 0.5, 1.5, 3.0, 5.0])
    bad_time = avro.encode_record(m.ORDER_RECORD, [300002, 5, "not a time", 1, 2, 3, 6, 0.5, 1.5, 3.0, 5.0])
    rows = [
        (None, good, "order_topic", 0, 0, T),
        (None, good[:-2], "order_topic", 0, 1, T),
        (None, good + b"\x00", "order_topic", 0, 2, T),
        (None, None, "order_topic", 0, 3, T),
        (None, bad_time, "order_topic", 0, 4, T),
        (None, good, "order_topic", 0, 0, T),  # the same message landed twice
    ]
    from tally.sources.topics import messages
    ok, rejects = m.decode_orders(messages(_records(spark, rows), "order_topic"))
    (r,) = ok.collect()
    assert (r.id, r.occurred_at, r.total_amt_usd) == (300001, dt.datetime(2024, 6, 3, 10, 0, 0, 500000), 5.0)
    assert sorted(x.offset for x in rejects.collect()) == [1, 2, 3, 4]


def test_order_encoding_matches_spec_bytes(spark):
    orders = spark.createDataFrame(
        [(300000, 1001, dt.datetime(2024, 1, 1), 2, 4, 1, 7, 1.0, 3.0, 1.0, 5.0),
         (300001, None, dt.datetime(2024, 1, 1), 2, 4, 1, 7, 1.0, 3.0, 1.0, 5.0),
         (2**31, 1, dt.datetime(2024, 1, 1), 2, 4, 1, 7, 1.0, 3.0, 1.0, 5.0)],
        "id long, account_id long, occurred_at timestamp, standard_qty int, gloss_qty int, poster_qty int, total int, "
        "standard_amt_usd double, gloss_amt_usd double, poster_amt_usd double, total_amt_usd double",
    )
    rows, rejects = m.encode_orders(orders)
    (r,) = rows.collect()
    assert bytes(r.value).hex() == (
        "c0cf24d20f26323032342d30312d30315430303a30303a3030"
        "0408020e0000803f000040400000803f0000a040"
    )
    assert sorted(x.id for x in rejects.collect()) == [300001, 2**31]


def test_user_messages_round_trip(spark):
    # Made-up users; two framed messages are deliberately malformed (wrong magic byte, unknown schema id).
    users = spark.createDataFrame(
        [(1, "A", None, None), (-1, "", "a", dt.datetime(1970, 1, 1, 0, 0, 0, 64000))],
        "id long, name string, email string, created_at timestamp",
    )
    published = {r.key: bytes(r.value) for r in m.publish_users_versioned(users, 1).collect()}
    assert published["1"].hex() == "00000000010202410000"
    assert published["-1"].hex() == "0000000001010002026180 01".replace(" ", "")
    framed = spark.createDataFrame(
        [(k.encode(), v, "users-topic", 0, i, T) for i, (k, v) in enumerate(published.items())]
        + [(b"x", b"\x01\x00\x00\x00\x01\x02", "users-topic", 0, 9, T), (b"y", b"\x00\x00\x00\x00\x07\x02", "users-topic", 0, 10, T)],
        RECORD_SCHEMA,
    )
    rows, rejects = m.read_versioned_users(framed)
    got = sorted((r.id, r.name, r.email, r.age) for r in rows.collect())
    assert got == [(-1, "", "a", 0), (1, "A", None, 0)]
    assert sorted(r.offset for r in rejects.collect()) == [9, 10]


def test_schema_audit_verdicts(spark, sf001):
    out = {(r.schema_id, r.field): r.verdict for r in m.schema_evolution_audit_job(spark, sf001).collect()}
    assert out[(1, "id")] == "incompatible" and out[(1, "age")] == "ok" and out[(2, "age")] == "ok"


def test_running_totals_split_a_hot_instant(spark):
    # Made-up transactions: a third share one product and one arrival instant.
    rows = []
    for i in range(300):
        hot = i % 3 == 0
        ts = T if hot else T + dt.timedelta(seconds=i)
        doc = {"user_id": f"u{i % 7}", "product_id": "hot" if hot else f"p{i % 5}", "amount": float(i % 11 + 1),
               "timestamp": None}
        rows.append((None, json.dumps(doc).encode(), "ecommerce_transactions", i % 2, i, ts))
    tx = m.transactions(_records(spark, rows))
    got = {(r.partition, r.offset): r.total_revenue
           for r in m.running_totals(m.counted_transactions(tx), "product_id",
                                     {"total_revenue": "amount"}, buckets=5).collect()}
    totals, want = {}, {}
    for _, value, _, part, off, ts in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        doc = json.loads(value)
        totals[doc["product_id"]] = totals.get(doc["product_id"], 0.0) + doc["amount"]
        want[(part, off)] = totals[doc["product_id"]]
    assert got == want
