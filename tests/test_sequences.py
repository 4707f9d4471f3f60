"""Jobs that look at what came before a row, with one key holding half of all rows and many small ranges."""

import datetime as dt
import json
import random

import pytest
from tally.plans import messages as m
from tally.plans import orders as o
from tally.plans import quality as q
from tally.sources.topics import RECORD_SCHEMA
from tests.oracle import assert_matches_sql

START = dt.datetime(2024, 6, 3)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (m.sensor_alert_episodes_job, m.SENSOR_ALERT_EPISODES_SQL),
        (m.clickstream_sessions_job, m.CLICKSTREAM_SESSIONS_SQL),
        (m.clickstream_funnel_job, m.CLICKSTREAM_FUNNEL_SQL),
        (o.account_cohort_retention_job, o.ACCOUNT_COHORT_RETENTION_SQL),
        (o.order_channel_attribution_job, o.ORDER_CHANNEL_ATTRIBUTION_SQL),
        (o.order_account_monthly_revenue_job, o.ORDER_ACCOUNT_MONTHLY_REVENUE_SQL),
        (q.order_integrity_checks_job, q.ORDER_INTEGRITY_CHECKS_SQL),
    ],
)
def test_jobs_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, path), path, sql)


def _records(spark, topic, documents):
    rows = [(None, json.dumps(d).encode(), topic, 0, i, START) for i, d in enumerate(documents)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_text_in_one_sensor_field_leaves_the_other_alerts(spark):
    # Made-up readings; the second one's battery level is text, the fourth one's temperature is missing.
    reading = lambda i, **values: {"sensor_id": "S", "timestamp": f"2024-06-03 00:00:0{i}", **values}
    documents = [reading(1, temperature=99), reading(2, temperature=99, battery_level="low"), reading(3, temperature=30),
                 reading(4, battery_level=1), reading(5, temperature=31, battery_level=2)]
    msgs = _records(spark, "sensor_data", documents)
    assert m.sensor_readings_alerts(msgs).where("alert_order = 1").count() == 4
    episodes = m.sensor_alert_episodes(msgs, ranges=4).orderBy("alert_order", "episode").collect()
    assert [(r.alert_order, r.episode, r.readings, r.started.second) for r in episodes] == [(1, 1, 3, 1), (1, 2, 1, 5), (5, 1, 2, 4)]


def test_visits_end_after_exactly_the_gap(spark):
    # Made-up clicks of one user, out of order.
    seconds = [5400, 0, 1799, 3599, 5399]
    documents = [{"user_id": 1, "event_type": "view", "timestamp": s} for s in seconds]
    visits = m.clickstream_sessions(_records(spark, "clickstream-topic", documents), ranges=3).orderBy("started").collect()
    assert [(r.events, r.views, (r.ended - r.started).seconds) for r in visits] == [(2, 2, 1799), (1, 1, 0), (2, 2, 1)]


def test_funnel_steps_follow_each_other(spark):
    # Made-up clicks: (user, event, epoch seconds), out of order and one of them sent twice.
    steps = [
        (1, "purchase", 30), (1, "click", 20), (1, "view", 10), (1, "view", 10),
        (2, "click", 5), (2, "view", 10), (2, "purchase", 40),
        (3, "view", 10), (3, "click", 10), (3, "purchase", 10),
        (4, "view", 86_400), (4, "purchase", 86_401), (4, "click", 86_402),
        (5, "click", 1), (None, "view", 1),
    ]
    found = m.clickstream_funnel(_records(spark, "clickstream-topic", [{"user_id": u, "event_type": e, "timestamp": t} for u, e, t in steps]))
    assert [tuple(r)[1:] for r in found.orderBy("day").collect()] == [(3, 2, 2), (1, 1, 0)]
