"""Decoding and analysing the message topics as tables.

Each transform takes one topic's messages (``tally.sources.topics.messages``)
and works the same on a batch of landed records and on a stream's
micro-batches.  Payloads are parsed with declared schemas; anything that does
not parse goes to a rejects output instead of failing the job.

Running totals "in arrival order" (per product, per user, per broker
partition) are prefix sums.  They are computed in two levels so no key's
whole history lands in one task: the arrival order is cut into balanced
range buckets (or offset blocks), each bucket's total comes from an
aggregate, totals of earlier buckets are summed over the bucket rows, and
only one bucket's rows are ordered inside a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tally.functions import avro
from tally.functions.dates import iso_local_to_utc, parse_event_time
from tally.functions.json import json_ok, parse_json_payload
from tally.functions.numbers import format_amount
from tally.operators.ordering import range_buckets
from tally.operators.sequences import RANGE, in_ranges, last_before, running_sum
from tally.sinks.staging import saved
from tally.sinks.warehouse import Warehouse
from tally.sources.topics import read_topic
from tally.tables import read_table

PAYMENT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("amount", DoubleType()),
        StructField("payment_method", StringType()),
        StructField("status", StringType()),
    ]
)
TRANSACTION_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("product_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("timestamp", StringType()),
    ]
)
FLAT_SENSOR_SCHEMA = StructType(
    [StructField("sensor_id", StringType()), StructField("timestamp", StringType())]
    + [StructField(c, DoubleType()) for c in ["temperature", "humidity", "pressure", "vibration", "battery_level"]]
)
NESTED_SENSOR_SCHEMA = StructType(
    [
        StructField("message_id", StringType()),
        StructField("sensor_id", IntegerType()),
        StructField(
            "message",
            StructType([StructField(c, DoubleType()) for c in ["temperature", "pressure", "vibration"]]),
        ),
        StructField("timestamp", StringType()),
    ]
)

CLICK_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("timestamp", LongType()),
        StructField("datetime", StringType()),
    ]
)

# Avro order record: (field, Avro type, nullable), in field order.
ORDER_RECORD = [
    ("id", "int", False),
    ("account_id", "int", False),
    ("occurred_at", "string", False),
    ("standard_qty", "int", False),
    ("gloss_qty", "int", False),
    ("poster_qty", "int", False),
    ("total", "int", False),
    ("standard_amt_usd", "float", False),
    ("gloss_amt_usd", "float", False),
    ("poster_amt_usd", "float", False),
    ("total_amt_usd", "float", False),
]
# User record versions in the schema registry, by schema id.
USER_RECORDS = {
    1: [("id", "long", False), ("name", "string", False), ("email", "string", True), ("created_at", "long", False)],
    2: [
        ("id", "long", False),
        ("name", "string", False),
        ("email", "string", True),
        ("created_at", "long", False),
        ("age", "int", False),
    ],
}
# Proposed reader schema for users: (field, Avro type, has default).
PROPOSED_USER_READER = [
    ("id", "string", False),
    ("name", "string", False),
    ("email", "union_null_string", True),
    ("created_at", "long", True),
    ("age", "int", True),
]

ORDER_COLUMNS = [
    ("id", "bigint"), ("account_id", "bigint"), ("occurred_at", "timestamp"), ("standard_qty", "int"),
    ("gloss_qty", "int"), ("poster_qty", "int"), ("total", "int"), ("standard_amt_usd", "double"),
    ("gloss_amt_usd", "double"), ("poster_amt_usd", "double"), ("total_amt_usd", "double"),
]

SENSOR_ALERTS = [
    # (column, comparison, bound, alert text), in the order alerts are raised
    ("temperature", ">", 28.0, "⚠️ High temperature alert!"),
    ("humidity", ">", 55.0, "⚠️ High humidity alert!"),
    ("pressure", "<", 990.0, "⚠️ Low pressure alert!"),
    ("vibration", ">", 8.0, "⚠️ High vibration alert!"),
    ("battery_level", "<", 30.0, "⚠️ Low battery alert!"),
]
HIGH_TEMPERATURE_ALERT = "High temperature detected"


def _arrival() -> list[Column]:
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


# ---------------------------------------------------------------- JSON topics


def parse_json_messages(msgs: DataFrame, schema: StructType) -> DataFrame:
    """Messages with the payload parsed into ``j``; ``ok`` marks JSON objects of the declared shape."""
    parsed = msgs.withColumn("j", parse_json_payload("value", schema))
    return parsed.withColumn("ok", json_ok(F.col("j")))


def split_json_messages(msgs: DataFrame, schema: StructType, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Typed payload rows and rejects: a message is valid when its value is a JSON object of the declared
    shape with every ``required`` field present.  Rows keep partition and offset; rejects keep the raw value."""
    p = parse_json_messages(msgs, schema)
    valid = F.col("ok")
    for field in required:
        valid = valid & F.col(f"j.{field}").isNotNull()
    p = p.withColumn("valid", F.coalesce(valid, F.lit(False)))
    rows = p.filter("valid").select("partition", "offset", *[F.col(f"j.{f.name}").alias(f.name) for f in schema.fields])
    return rows, p.filter(~F.col("valid")).select("partition", "offset", "value")


def payment_message_parse(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed payments and rejects (partition, offset, raw value)."""
    rows, rejects = split_json_messages(msgs, PAYMENT_SCHEMA, ["transaction_id", "amount", "payment_method", "status"])
    rows = rows.select(
        "partition", "offset", "transaction_id", iso_local_to_utc(F.col("timestamp")).alias("event_time"),
        "amount", "payment_method", "status",
    )
    return rows, rejects


def payments_for_reports(msgs: DataFrame) -> DataFrame:
    """Payments that count in the reports: JSON with amount, method and status; event time falls back to arrival."""
    p = parse_json_messages(msgs, PAYMENT_SCHEMA).filter(
        F.col("ok") & F.col("j.amount").isNotNull() & F.col("j.payment_method").isNotNull() & F.col("j.status").isNotNull()
    )
    return p.select(
        "partition", "offset", "timestamp",
        F.coalesce(iso_local_to_utc(F.col("j.timestamp")), F.col("timestamp")).alias("event_time"),
        F.col("j.transaction_id").alias("transaction_id"),
        F.col("j.amount").alias("amount"),
        F.col("j.payment_method").alias("payment_method"),
        F.col("j.status").alias("status"),
    ).withColumn("minute", F.date_trunc("minute", "event_time"))


def status_counts() -> list[Column]:
    return [
        F.count_if(F.col("status") == "SUCCESS").alias("success"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(~F.col("status").isin("SUCCESS", "FAILED")).alias("pending"),
    ]


def _roll_up_methods(per_method: DataFrame, keys: list[str]) -> DataFrame:
    """Per-(keys, method) partial totals rolled up to one row per key with a method → amount map."""
    return per_method.groupBy(*keys).agg(
        F.sum("amount").alias("total_amount"),
        F.map_from_entries(F.collect_list(F.struct("payment_method", "amount"))).alias("by_method"),
        F.sum("success").cast("long").alias("success"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("pending").cast("long").alias("pending"),
    )


def payment_minute_report(payments: DataFrame) -> DataFrame:
    """Per event-time minute: total amount (all statuses), amount per method and status counts.

    Two aggregates: by (minute, method) first, then by minute, so the method
    map is built from a handful of partial rows per minute.
    """
    return roll_up_minutes(
        payments.groupBy("minute", "payment_method").agg(F.sum("amount").alias("amount"), *status_counts())
    )


def roll_up_minutes(per_method: DataFrame) -> DataFrame:
    """Totals per minute and payment method rolled up to one row per minute."""
    return _roll_up_methods(per_method, ["minute"]).select(
        "minute", "total_amount", "by_method", "success", "failed", "pending"
    )


def payment_run_methods(payments: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Amount and status counts of each run and payment method, with the number of the partition's last run.

    Within each broker partition, messages in offset order form runs of equal
    event minutes.  Offsets are cut into blocks of ``block_size``; one window
    pass per block finds run starts inside the block and counts them.  A
    per-block summary (first and last minute, starts inside) is small, so a
    window over block rows decides whether each block's first message starts
    a run and how many runs started in earlier blocks.
    """
    in_block = Window.partitionBy("partition", "block").orderBy("offset")
    p = payments.withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
    prev = F.lag("minute").over(in_block)
    p = p.withColumn("inner_start", F.when(prev.isNotNull() & (prev != F.col("minute")), 1).otherwise(0))
    p = p.withColumn("inner_starts", F.sum("inner_start").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))

    by_block = Window.partitionBy("partition").orderBy("block")
    blocks = p.groupBy("partition", "block").agg(
        F.min_by("minute", "offset").alias("first_minute"),
        F.max_by("minute", "offset").alias("last_minute"),
        F.sum("inner_start").alias("inner"),
    )
    prev_last = F.lag("last_minute").over(by_block)
    blocks = blocks.withColumn(
        "first_start", F.when(prev_last.isNull() | (prev_last != F.col("first_minute")), 1).otherwise(0)
    ).withColumn("block_starts", F.col("first_start") + F.col("inner"))
    blocks = blocks.withColumn(
        "starts_before",
        F.coalesce(F.sum("block_starts").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # the partition's last run number rides along with every block row (a window over block rows)
    blocks = blocks.withColumn(
        "last_run", F.max(F.col("starts_before") + F.col("block_starts")).over(Window.partitionBy("partition"))
    )

    runs = p.join(
        blocks.select("partition", "block", "first_start", "starts_before", "last_run"), ["partition", "block"]
    ).withColumn("run", (F.col("starts_before") + F.col("first_start") + F.col("inner_starts")).cast("long"))
    return runs.groupBy("partition", "run", "minute", "last_run", "payment_method").agg(
        F.sum("amount").alias("amount"), *status_counts()
    )


def payment_run_reports(per_method: DataFrame) -> DataFrame:
    """Runs with their totals; a partition's last run only if its total is positive."""
    out = _roll_up_methods(per_method, ["partition", "run", "minute", "last_run"])
    return out.filter((F.col("run") < F.col("last_run")) | (F.col("total_amount") > 0)).select(
        "partition", "run", "minute", "total_amount", "by_method", "success", "failed", "pending"
    )


def payment_arrival_runs(payments: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Payment reports in arrival order: a report closes when the next payment's minute differs."""
    return payment_run_reports(payment_run_methods(payments, block_size))


# Currency shown after payment amounts.
PAYMENT_CURRENCY = "VNĐ"


def format_payment_amounts(payments: DataFrame, suffix: str = PAYMENT_CURRENCY) -> DataFrame:
    """Amount as text: rounded to cents (halves away from zero), comma thousands separators, then the currency."""
    return payments.select(
        "partition", "offset", "amount", format_amount("amount", 2, " " + suffix).alias("amount_text")
    )


def transactions(msgs: DataFrame) -> DataFrame:
    """E-commerce transactions that parsed as JSON objects (null or non-JSON values skipped)."""
    p = parse_json_messages(msgs, TRANSACTION_SCHEMA).filter("ok")
    return p.select(
        "partition", "offset", "timestamp",
        F.col("j.user_id").alias("user_id"), F.col("j.product_id").alias("product_id"),
        F.col("j.amount").alias("amount"), F.col("j.timestamp").alias("event_timestamp"),
    )


def product_revenue(tx: DataFrame) -> DataFrame:
    """Unbounded revenue and transaction count per product (null product is its own group)."""
    return tx.groupBy("product_id").agg(
        F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("transaction_count")
    )


def arrival_buckets(df: DataFrame, order: list[str], buckets: int | None = None) -> DataFrame:
    """Cut rows into ``buckets`` consecutive ranges of the arrival order; ``__bucket`` numbers them.

    The range key is unique per message, so even one instant holding a
    third of all messages is split across buckets, and every bucket stays
    about ``rows / buckets`` rows.
    """
    return range_buckets(df, order, "__bucket", buckets)


def running_totals(
    df: DataFrame, key: str, measures: dict[str, str], buckets: int | None = None, start: DataFrame | None = None
) -> DataFrame:
    """Per-``key`` running totals in arrival order (timestamp, partition, offset), up to and including each row.

    Totals go on from those in ``start`` (one row per key, with a column per measure), if given.

    Two levels: per (key, arrival bucket) totals are summed over earlier
    buckets (a window over at most one row per bucket and key), then a
    running sum orders only one bucket's rows of one key.
    """
    d = arrival_buckets(df, ["timestamp", "partition", "offset"], buckets)
    for name, m in measures.items():
        d = d.withColumn(f"__m_{name}", F.expr(m))
    per_bucket = d.groupBy(key, "__bucket").agg(*[F.sum(f"__m_{n}").alias(f"__b_{n}") for n in measures])
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        F.col(key).alias("__key"), F.col("__bucket").alias("__pb"),
        *[F.coalesce(F.sum(f"__b_{n}").over(earlier), F.lit(0)).alias(f"__before_{n}") for n in measures],
    )
    if start is not None:
        start = start.select(F.col(key).alias("__start"), *[F.col(n).alias(f"__s_{n}") for n in measures])
        per_bucket = per_bucket.join(start, F.col("__key") == F.col("__start"), "left").select(
            "__key", "__pb",
            *[(F.col(f"__before_{n}") + F.coalesce(f"__s_{n}", F.lit(0))).alias(f"__before_{n}") for n in measures],
        )
    within = Window.partitionBy(key, "__bucket").orderBy(*_arrival()).rowsBetween(Window.unboundedPreceding, 0)
    d = d.join(per_bucket, d[key].eqNullSafe(F.col("__key")) & (F.col("__bucket") == F.col("__pb")))
    for n in measures:
        d = d.withColumn(n, F.col(f"__before_{n}") + F.sum(f"__m_{n}").over(within))
    return d.drop(*[c for c in d.columns if c.startswith("__")])


def counted_transactions(tx: DataFrame) -> DataFrame:
    return tx.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("amount").isNotNull())


# Running measures of a transaction and what each adds, in SQL.
REVENUE_MEASURES = {"total_revenue": "amount"}
SPENDING_MEASURES = {"spending": "amount", "transactions": "1L"}


def running_product_revenue(tx: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """The product's running revenue after every counted transaction, in arrival order."""
    out = running_totals(counted_transactions(tx), "product_id", REVENUE_MEASURES, start=start)
    return out.select("partition", "offset", "product_id", "total_revenue")


def high_value_users(tx: DataFrame, threshold: float = 1_000_000, start: DataFrame | None = None) -> DataFrame:
    """Each counted transaction that leaves its user's spend at or above ``threshold`` (repeats after crossing kept)."""
    out = running_totals(counted_transactions(tx), "user_id", SPENDING_MEASURES, start=start)
    last = F.coalesce(F.col("event_timestamp"), F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return out.filter(F.col("spending") >= F.lit(threshold)).select(
        "partition", "offset", "user_id", "spending", F.col("transactions").cast("long").alias("transactions"),
        last.alias("last_transaction"),
    )


def user_spend_summary(tx: DataFrame, threshold: float = 1_000_000) -> DataFrame:
    """Users with counted transactions, and those whose total spend reaches ``threshold``."""
    per_user = tx.filter(F.col("user_id").isNotNull() & F.col("amount").isNotNull()).groupBy("user_id").agg(
        F.sum("amount").alias("spend")
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("spend") >= F.lit(threshold)).alias("high_value_users")
    )


def sensor_readings(msgs: DataFrame, rules=SENSOR_ALERTS) -> DataFrame:
    """Flat sensor readings with ``raised``: for each alert, in order, whether the reading raises it.

    Fields are read one by one: text in place of a number raises no alert, and leaves the others alone.
    """
    p = parse_json_messages(msgs, FLAT_SENSOR_SCHEMA)
    raised = []
    for col, op, bound, _ in rules:
        v = F.col(f"j.{col}")
        raised.append(F.coalesce(v > F.lit(bound) if op == ">" else v < F.lit(bound), F.lit(False)))
    return p.select(
        "partition", "offset", F.col("timestamp").alias("arrived_at"), F.col("j.sensor_id").alias("sensor_id"),
        F.try_to_timestamp(F.col("j.timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("timestamp"),
        F.array(*raised).alias("raised"),
    )


def _alert_text(number: Column, rules=SENSOR_ALERTS) -> Column:
    return F.element_at(F.array(*(F.lit(text) for *_, text in rules)), number)


def sensor_readings_alerts(msgs: DataFrame, rules=SENSOR_ALERTS) -> DataFrame:
    """Zero to five alerts per flat sensor reading, one row per (message, alert)."""
    each = sensor_readings(msgs, rules).select("*", F.posexplode("raised").alias("at", "hit")).where("hit")
    number = (F.col("at") + 1).cast("int")
    return each.select(
        "partition", "offset", "sensor_id", "timestamp", _alert_text(number, rules).alias("alert"), number.alias("alert_order")
    )


def sensor_alert_episodes(msgs: DataFrame, rules=SENSOR_ALERTS, ranges: int | None = None) -> DataFrame:
    """Unbroken runs of a sensor's readings that all raise the same alert, one row per run.

    Readings are in the order of their own time, equal ones in order of arrival.  Those
    without sensor or readable time are left out.
    """
    readings = sensor_readings(msgs, rules).where("sensor_id IS NOT NULL AND timestamp IS NOT NULL")
    order = ["timestamp", "arrived_at", "partition", "offset"]
    readings = last_before(in_ranges(readings, ["sensor_id"], order, ranges), ["sensor_id"], order, F.col("raised"), "before")
    alerts = readings.select(
        RANGE, "sensor_id", *order, F.posexplode(F.arrays_zip("raised", F.coalesce("before", F.array()).alias("before"))).alias("at", "now")
    ).where("now.raised")
    key = ["sensor_id", "at"]
    starts = ~F.coalesce("now.before", F.lit(False))
    numbered = running_sum(alerts, key, order, starts, "episode")
    number = (F.col("at") + 1).cast("int")
    return numbered.groupBy("sensor_id", number.alias("alert_order"), "episode").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("readings")
    ).select("sensor_id", "alert_order", "episode", _alert_text(F.col("alert_order"), rules).alias("alert"), "started", "ended", "readings")


def nested_sensor_messages(msgs: DataFrame) -> DataFrame:
    p = parse_json_messages(msgs, NESTED_SENSOR_SCHEMA).filter("ok")
    return p.select("partition", "offset", F.col("timestamp").alias("arrived_at"), "j.*").drop("_corrupt")


def temperature_alerts(sensor: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Nested sensor messages whose temperature is strictly above ``threshold``, with a fixed alert text."""
    return sensor.filter(F.col("message.temperature") > F.lit(threshold)).select(
        "message_id", "sensor_id", F.col("message.temperature").alias("temperature"),
        F.lit(HIGH_TEMPERATURE_ALERT).alias("alert"), "timestamp",
    )


def sensor_rows_to_store(sensor: DataFrame) -> DataFrame:
    """Rows to store per message: message JSON as text (null when absent), time parsed with its offset."""
    return sensor.filter(F.col("message_id").isNotNull()).select(
        "message_id", "sensor_id",
        F.when(F.col("message").isNotNull(), F.to_json("message")).alias("message"),
        F.try_to_timestamp(F.col("timestamp")).alias("timestamp"),
        "arrived_at", "partition", "offset",
    )


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first-arriving row per key, as an aggregate (partial per task, so a hot key stays cheap)."""
    cols = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*cols), F.struct(*order)).alias("__first")
    return df.groupBy(key).agg(first).select(key, "__first.*")


def stored_sensor_temperatures(stored: DataFrame) -> DataFrame:
    return stored.select(
        "message_id", "sensor_id", F.get_json_object("message", "$.temperature").try_cast("double").alias("temperature")
    )


def clickstream_event_counts(msgs: DataFrame) -> DataFrame:
    """Per event-time minute (epoch seconds, else arrival) and event type: events and distinct users."""
    p = parse_json_messages(msgs, CLICK_SCHEMA).filter("ok")
    event_time = parse_event_time("j.timestamp", "seconds", default=F.col("timestamp"))
    return (
        p.select(F.date_trunc("minute", event_time).alias("minute"), F.col("j.event_type").alias("event_type"),
                 F.col("j.user_id").alias("user_id"))
        .groupBy("minute", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def clickstream_sessions(msgs: DataFrame, gap: str = "30 minutes", ranges: int | None = None) -> DataFrame:
    """Visits: a user's events with less than ``gap`` between them, and how many were views, clicks and purchases.

    An event happens at its own time, or at its arrival if that is missing or unreadable.
    Events count however late they arrive.
    """
    p = parse_json_messages(msgs, CLICK_SCHEMA)
    event_time = parse_event_time("j.timestamp", "seconds", default=F.col("timestamp"))
    events = p.select(
        F.col("j.user_id").alias("user_id"), F.col("j.event_type").alias("event_type"), event_time.alias("at"), "partition", "offset"
    ).where("user_id IS NOT NULL")
    key, order = ["user_id"], ["at", "partition", "offset"]
    events = last_before(in_ranges(events, key, order, ranges), key, order, F.col("at"), "before")
    starts = F.coalesce(F.col("at") >= F.col("before") + F.expr(f"INTERVAL {gap}"), F.lit(True))
    visits = running_sum(events, key, order, starts, "visit").groupBy("user_id", "visit").agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("events"),
        *(F.count_if(F.col("event_type") == kind).alias(f"{kind}s") for kind in ("view", "click", "purchase")),
    )
    return visits.drop("visit")


def clickstream_funnel(records: DataFrame) -> DataFrame:
    """Per day, the users who first viewed on it, and those of them who went on to click and then to purchase.

    A step counts at the time of the step before it or any time later.  Only first and last
    times matter, so records may hold copies and come in any order.
    """
    p = parse_json_messages(records, CLICK_SCHEMA)
    event_time = parse_event_time("j.timestamp", "seconds", default=F.col("timestamp"))
    events = p.select(F.col("j.user_id").alias("user_id"), F.col("j.event_type").alias("kind"), event_time.alias("at"))
    ends = events.where("user_id IS NOT NULL AND kind IN ('view', 'purchase')").groupBy("user_id").agg(
        F.min(F.when(F.col("kind") == "view", F.col("at"))).alias("viewed"),
        F.max(F.when(F.col("kind") == "purchase", F.col("at"))).alias("purchased"),
    )
    clicks = events.where("user_id IS NOT NULL AND kind = 'click'").select("user_id", "at")
    users = ends.where("viewed IS NOT NULL").join(clicks, "user_id", "left").groupBy("user_id", "viewed", "purchased").agg(
        F.min(F.when(F.col("at") >= F.col("viewed"), F.col("at"))).alias("clicked")
    )
    return users.groupBy(F.to_date("viewed").alias("day")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count("clicked").alias("clicked"),
        F.count_if(F.col("purchased") >= F.col("clicked")).alias("purchased"),
    )


# ---------------------------------------------------------------- Avro topics


def _decode(df: DataFrame, fields, skip: int = 0) -> DataFrame:
    out = StructType(
        [f for f in df.schema.fields if f.name != "value"]
        + [StructField(n, _spark_type(t)) for n, t, _ in fields]
        + [StructField("error", StringType())]
    )
    return df.mapInArrow(lambda it: avro.decode_batches(it, fields, "value", skip), out)


def _spark_type(kind: str):
    return {"int": IntegerType(), "long": LongType(), "float": FloatType(), "double": DoubleType(), "string": StringType()}[kind]


def judged_orders(msgs: DataFrame) -> DataFrame:
    """Headerless Avro orders as typed columns, with partition, offset, arrival and the ``reason`` why one is not valid.

    Only ``value`` and the message coordinates enter the Python decoder.
    """
    raw = msgs.select("partition", "offset", "timestamp", "value")
    decoded = _decode(raw, ORDER_RECORD)
    decoded = decoded.withColumn("occurred_ts", iso_local_to_utc(F.col("occurred_at")))
    decoded = decoded.withColumn(
        "reason", F.coalesce(F.col("error"), F.when(F.col("occurred_ts").isNull(), F.lit("occurred_at does not parse")))
    )
    return decoded.select(
        *[
            (F.col("occurred_ts") if n == "occurred_at" else F.col(n)).cast(t).alias(n)
            for n, t in ORDER_COLUMNS
        ],
        "partition", "offset", F.col("timestamp").alias("arrived_at"), "reason",
    )


def decode_orders(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid orders (typed, with partition, offset and arrival) and rejects (partition, offset, reason)."""
    return _judged(judged_orders(msgs))


def high_value_order_alerts(orders: DataFrame, threshold: float = 2000) -> DataFrame:
    return orders.filter(F.col("total_amt_usd") > F.lit(threshold)).select("id", "account_id", "occurred_at", "total_amt_usd")


def order_stream_avg_value(orders: DataFrame) -> DataFrame:
    return orders.agg(F.avg("total_amt_usd").alias("average_order_value"))


def on_time_orders(orders: DataFrame, delay_seconds: int = 600, buckets: int | None = None) -> DataFrame:
    """Orders not more than ``delay_seconds`` older than the largest occurred_at among orders that arrived before.

    The running maximum in arrival order is computed in two levels over
    arrival buckets: maxima of earlier buckets (a window over one row per
    bucket), then a running maximum within the order's own bucket.
    """
    d = arrival_buckets(orders, ["arrived_at", "partition", "offset"], buckets)
    per_bucket = d.groupBy("__bucket").agg(F.max("occurred_at").alias("__bmax"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("__bucket", F.max("__bmax").over(earlier).alias("__before"))
    within = Window.partitionBy("__bucket").orderBy("arrived_at", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    d = d.join(per_bucket, "__bucket").withColumn(
        "__seen", F.greatest(F.col("__before"), F.max("occurred_at").over(within))
    )
    late = F.col("occurred_at") < F.col("__seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    return d.filter(F.col("__seen").isNull() | ~late).drop("__bucket", "__before", "__seen")


def windowed_revenue(orders: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Total revenue per tumbling event-time window aligned to the epoch."""
    return orders.groupBy(F.window("occurred_at", size).alias("w")).agg(F.sum("total_amt_usd").alias("total_revenue")).select(
        F.col("w.start").alias("start"), F.col("w.end").alias("end"), "total_revenue"
    )


INT_RANGE = (-(2**31), 2**31 - 1)


def encodable(fields, cols: dict[str, Column]) -> Column:
    """True when every non-nullable field is present and every ``int`` fits in 32 bits."""
    cond = F.lit(True)
    for name, kind, nullable in fields:
        c = cols[name]
        if not nullable:
            cond = cond & c.isNotNull()
        if kind == "int":
            cond = cond & (c.isNull() | c.between(*INT_RANGE))
    return cond


def encode_records(df: DataFrame, fields, cols: dict[str, Column], keep: list[str], name: str = "value") -> DataFrame:
    """Add the Avro binary of each row's record as ``name`` (rows must be encodable).

    Only the record's fields and the ``keep`` columns enter the vectorised
    encoder, which runs over Arrow batches.
    """
    prepared = df.select(*[F.col(k) for k in keep], *[cols[n].alias(n) for n, _, _ in fields])
    out = StructType([f for f in prepared.schema.fields if f.name in keep] + [StructField(name, BinaryType())])
    return prepared.mapInArrow(lambda it: avro.encode_batches(it, fields, keep, name), out)


def encode_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each order as a headerless Avro order record; rows with a null or out-of-range field are rejects."""
    micros = F.pmod(F.unix_micros("occurred_at"), F.lit(1_000_000))
    occurred = F.concat(
        F.date_format("occurred_at", "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
    cols = {n: (occurred if n == "occurred_at" else F.col(n)) for n, _, _ in ORDER_RECORD}
    cols.update({n: F.col(n).cast("float") for n, kind, _ in ORDER_RECORD if kind == "float"})
    checked = orders.withColumn("ok", encodable(ORDER_RECORD, cols))
    keyed = checked.filter("ok").withColumn("order_id", F.col("id"))
    rows = encode_records(keyed, ORDER_RECORD, cols, ["order_id"]).select(F.col("order_id").alias("id"), "value")
    rejects = checked.filter(~F.col("ok")).select("id", F.lit("null or out-of-range field").alias("reason"))
    return rows, rejects


def registry_prefix(schema_id: int) -> Column:
    """A zero byte, then the schema id as four big-endian bytes."""
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def publish_users_versioned(users: DataFrame, schema_id: int = 1) -> DataFrame:
    """Users as registry-framed Avro messages keyed by id (decimal text); created_at as epoch ms, 0 when null."""
    fields = USER_RECORDS[schema_id]
    cols = {
        "id": F.col("id"),
        "name": F.col("name"),
        "email": F.col("email"),
        "created_at": F.coalesce(F.unix_millis("created_at"), F.lit(0).cast("long")),
        "age": F.coalesce(F.col("age"), F.lit(0)) if "age" in users.columns else F.lit(0),
    }
    keyed = users.withColumn("key", F.col("id").cast("string"))
    encoded = encode_records(keyed, fields, cols, ["key"], "body")
    return encoded.select("key", F.concat(registry_prefix(schema_id), F.col("body")).alias("value"))


def framed(msgs: DataFrame) -> DataFrame:
    """Registry framing: magic byte and schema id; ``well_framed`` when the first byte is 0 and the header is whole."""
    v = F.col("value")
    return msgs.select(
        "*",
        (v.isNotNull() & (F.length(v) >= 5) & (F.substring(v, 1, 1) == F.unhex(F.lit("00")))).alias("well_framed"),
        F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long").alias("schema_id"),
    )


def judged_users(msgs: DataFrame) -> DataFrame:
    """Each user message decoded with its writer schema, all versions aligned, and the ``reason`` why one is not valid."""
    f = framed(msgs.select("partition", "offset", "value"))
    known = F.when(F.coalesce("well_framed", F.lit(False)) & F.col("schema_id").isin(list(USER_RECORDS)), F.col("schema_id"))
    versioned = f.select("partition", "offset", "well_framed", known.alias("version"), "value")
    kinds = {name: kind for fields in USER_RECORDS.values() for name, kind, _ in fields}
    schema = StructType(
        [f for f in versioned.schema.fields if f.name != "value"]
        + [StructField(n, _spark_type(kind)) for n, kind in kinds.items()]
        + [StructField("error", StringType())]
    )
    decoded = versioned.mapInArrow(lambda it: avro.decode_versioned(it, USER_RECORDS, "version", skip=5), schema)
    created = parse_event_time("created_at", "millis")
    reason = (
        F.when(~F.coalesce("well_framed", F.lit(False)), "bad framing")
        .when(F.col("version").isNull(), "unknown schema id")
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(created.isNull(), "created_at out of range")
    )
    return decoded.select(
        "partition", "offset", F.col("version").cast("int").alias("schema_id"), "id", "name", "email",
        created.alias("created_at"), F.coalesce("age", F.lit(0)).cast("int").alias("age"), reason.alias("reason"),
    )


def read_versioned_users(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode each user message with its writer schema and align all versions (age 0 when absent)."""
    return _judged(judged_users(msgs))


def _judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and rejects (partition, offset, reason)."""
    rejects = judged.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    return judged.filter(F.col("reason").isNull()).drop("reason"), rejects


# Avro type promotions a reader may apply to a writer's value (writer type -> reader types).
PROMOTIONS = {
    "int": {"int", "long", "float", "double"},
    "long": {"long", "float", "double"},
    "float": {"float", "double"},
    "double": {"double"},
    "string": {"string", "bytes"},
    "bytes": {"bytes", "string"},
    "union_null_string": {"union_null_string"},
}


def _writer_type(kind: str, nullable: bool) -> str:
    return f"union_null_{kind}" if nullable else kind


def schema_evolution_audit(msgs: DataFrame, reader=PROPOSED_USER_READER) -> DataFrame:
    """Per stored schema id and proposed reader field: can the reader read the writer's data, and how many messages."""
    counts = framed(msgs).filter("well_framed").groupBy(F.col("schema_id").try_cast("int").alias("schema_id")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    verdict_rows = []
    for sid, fields in USER_RECORDS.items():
        writer = {n: _writer_type(t, nl) for n, t, nl in fields}
        for name, rtype, has_default in reader:
            if name in writer:
                ok = rtype in PROMOTIONS.get(writer[name], {writer[name]}) or rtype == writer[name]
            else:
                ok = has_default
            verdict_rows.append(F.struct(F.lit(sid).alias("sid"), F.lit(name).alias("field"),
                                         F.lit("ok" if ok else "incompatible").alias("verdict")))
    per_field = F.filter(F.array(*verdict_rows), lambda r: r["sid"] == F.col("schema_id"))
    fallback = F.array(*[F.struct(F.lit(None).cast("int").alias("sid"), F.lit(n).alias("field"),
                                  F.lit("incompatible").alias("verdict")) for n, _, _ in reader])
    chosen = F.when(F.size(per_field) > 0, per_field).otherwise(fallback)
    return counts.select("schema_id", "messages", F.explode(chosen).alias("v")).select(
        "schema_id", F.col("v.field").alias("field"), F.col("v.verdict").alias("verdict"), "messages"
    )


# ---------------------------------------------------------------- jobs over a data folder


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return payments_for_reports(read_topic(spark, folder, "payment_events"))


def _storing_rejects(result: tuple[DataFrame, DataFrame], table: str) -> DataFrame:
    """The valid rows of a result; its rejects go to a table of the ``rejects`` database."""
    rows, rejects = result
    Warehouse.default(rows.sparkSession, "rejects").write(rejects, table)
    return rows


def payment_message_parse_job(spark: SparkSession, folder: str) -> DataFrame:
    return _storing_rejects(payment_message_parse(read_topic(spark, folder, "payment_events")), "payment_messages")


def payment_minute_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_minute_report(_payments(spark, folder))


def payment_arrival_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_arrival_runs(_payments(spark, folder))


def format_payment_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return format_payment_amounts(payment_message_parse(read_topic(spark, folder, "payment_events"))[0])


def _transactions(spark: SparkSession, folder: str) -> DataFrame:
    return transactions(read_topic(spark, folder, "ecommerce_transactions"))


def product_revenue_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_revenue(_transactions(spark, folder))


def running_product_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_product_revenue(_transactions(spark, folder))


def high_value_users_job(spark: SparkSession, folder: str, threshold: float = 1_000_000) -> DataFrame:
    return high_value_users(_transactions(spark, folder), threshold)


def user_spend_summary_job(spark: SparkSession, folder: str, threshold: float = 1_000_000) -> DataFrame:
    return user_spend_summary(_transactions(spark, folder), threshold)


def sensor_readings_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_readings_alerts(read_topic(spark, folder, "sensor_data"))


def sensor_alert_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_alert_episodes(read_topic(spark, folder, "sensor_data"))


def clickstream_sessions_job(spark: SparkSession, folder: str, gap: str = "30 minutes") -> DataFrame:
    return clickstream_sessions(read_topic(spark, folder, "clickstream-topic"), gap)


def clickstream_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    return clickstream_funnel(read_table(spark, folder, "topic_messages").where("topic = 'clickstream-topic'"))


def temperature_alerts_job(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    return temperature_alerts(nested_sensor_messages(read_topic(spark, folder, "sensors")), threshold)


def clickstream_event_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return clickstream_event_counts(read_topic(spark, folder, "clickstream-topic"))


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return decode_orders(read_topic(spark, folder, "order_topic"))[0]


def high_value_order_alerts_job(spark: SparkSession, folder: str, threshold: float = 2000) -> DataFrame:
    return high_value_order_alerts(_orders(spark, folder), threshold)


def order_stream_avg_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_stream_avg_value(_orders(spark, folder))


def order_stream_windowed_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_revenue(on_time_orders(_orders(spark, folder)))


def orders_with_streamed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch-loaded orders plus the orders decoded from the order stream, as one bag."""
    batch = read_table(spark, folder, "paper_orders").select(*[F.col(n).cast(t) for n, t in ORDER_COLUMNS])
    streamed = _orders(spark, folder).select(*[n for n, _ in ORDER_COLUMNS])
    return batch.unionByName(streamed)


def encode_orders_avro_job(spark: SparkSession, folder: str) -> DataFrame:
    return _storing_rejects(encode_orders(read_table(spark, folder, "paper_orders")), "unencodable_orders")


def publish_users_versioned_job(spark: SparkSession, folder: str, schema_id: int = 1) -> DataFrame:
    return publish_users_versioned(read_table(spark, folder, "app_users"), schema_id)


def read_versioned_users_job(spark: SparkSession, folder: str) -> DataFrame:
    judged = saved(judged_users(read_topic(spark, folder, "users-topic")), "user_messages")
    return _storing_rejects(_judged(judged), "user_messages")


def schema_evolution_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return schema_evolution_audit(read_topic(spark, folder, "users-topic"))


# ---------------------------------------------------------------- oracle SQL (DuckDB JSON functions)


def _json_topic(topic: str, numeric: tuple[str, ...] = ()) -> str:
    checks = "".join(
        f" AND coalesce(json_type(json(decode(value)), '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), true)"
        for f in numeric
    )
    return (
        "(SELECT partition, \"offset\", timestamp, json(decode(value)) AS j FROM "
        f"(SELECT DISTINCT topic, partition, \"offset\", timestamp, value FROM topic_messages WHERE topic = '{topic}') "
        "WHERE coalesce(json_valid(try(decode(value))), false) AND json_type(json(decode(value))) = 'OBJECT'"
        f"{checks})"
    )


_TX = (
    f"(SELECT partition, \"offset\", timestamp, j->>'user_id' AS user_id, j->>'product_id' AS product_id, "
    f"CAST(j->>'amount' AS DOUBLE) AS amount, j->>'timestamp' AS ts_text FROM {_json_topic('ecommerce_transactions', ('amount',))})"
)
_PAY = (
    f"(SELECT partition, \"offset\", timestamp, j->>'transaction_id' AS transaction_id, j->>'timestamp' AS ts_text, "
    f"CAST(j->>'amount' AS DOUBLE) AS amount, j->>'payment_method' AS payment_method, j->>'status' AS status "
    f"FROM {_json_topic('payment_events', ('amount',))})"
)
_PAY_REPORT = (
    "(SELECT *, date_trunc('minute', coalesce(try_strptime(replace(ts_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', "
    "'%Y-%m-%d %H:%M:%S']), timestamp AT TIME ZONE 'UTC')) AS minute "
    f"FROM {_PAY} WHERE amount IS NOT NULL AND payment_method IS NOT NULL AND status IS NOT NULL)"
)

PRODUCT_REVENUE_STREAM_SQL = f"""
SELECT product_id, SUM(amount) AS total_revenue, COUNT(*) AS transaction_count FROM {_TX} GROUP BY product_id
"""

USER_SPEND_SUMMARY_SQL = f"""
WITH u AS (SELECT user_id, SUM(amount) AS spend FROM {_TX} WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY user_id)
SELECT COUNT(*) AS total_users, COUNT(*) FILTER (WHERE spend >= 1000000) AS high_value_users FROM u
"""

RUNNING_PRODUCT_REVENUE_SQL = f"""
SELECT partition, "offset", product_id,
       SUM(amount) OVER (PARTITION BY product_id ORDER BY timestamp, partition, "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_revenue
FROM {_TX} WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
"""

HIGH_VALUE_USERS_SQL = f"""
WITH r AS (
  SELECT partition, "offset", user_id, timestamp, ts_text,
         SUM(amount) OVER w AS spending, COUNT(*) OVER w AS transactions
  FROM {_TX} WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT partition, "offset", user_id, spending, transactions,
       coalesce(ts_text, strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS last_transaction
FROM r WHERE spending >= 1000000
"""

PAYMENT_MESSAGE_PARSE_SQL = f"""
SELECT partition, "offset", transaction_id,
       try_strptime(replace(ts_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS event_time,
       amount, payment_method, status
FROM {_PAY} WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND payment_method IS NOT NULL AND status IS NOT NULL
"""

PAYMENT_MINUTE_REPORT_SQL = f"""
WITH pm AS (SELECT minute, payment_method, SUM(amount) AS amount,
                   COUNT(*) FILTER (WHERE status = 'SUCCESS') AS s, COUNT(*) FILTER (WHERE status = 'FAILED') AS f,
                   COUNT(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILED')) AS p
            FROM {_PAY_REPORT} GROUP BY 1, 2)
SELECT minute, SUM(amount) AS total_amount, map_from_entries(list(struct_pack(k := payment_method, v := amount))) AS by_method,
       CAST(SUM(s) AS BIGINT) AS success, CAST(SUM(f) AS BIGINT) AS failed, CAST(SUM(p) AS BIGINT) AS pending
FROM pm GROUP BY minute
"""

PAYMENT_ARRIVAL_RUNS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN lag(minute) OVER (PARTITION BY partition ORDER BY "offset") IS DISTINCT FROM minute
                          THEN 1 ELSE 0 END AS start FROM {_PAY_REPORT}),
     r AS (SELECT *, SUM(start) OVER (PARTITION BY partition ORDER BY "offset") AS run FROM p),
     pm AS (SELECT partition, run, minute, payment_method, SUM(amount) AS amount,
                   COUNT(*) FILTER (WHERE status = 'SUCCESS') AS s, COUNT(*) FILTER (WHERE status = 'FAILED') AS f,
                   COUNT(*) FILTER (WHERE status NOT IN ('SUCCESS', 'FAILED')) AS pe
            FROM r GROUP BY 1, 2, 3, 4),
     runs AS (SELECT partition, CAST(run AS BIGINT) AS run, minute, SUM(amount) AS total_amount,
                     map_from_entries(list(struct_pack(k := payment_method, v := amount))) AS by_method,
                     CAST(SUM(s) AS BIGINT) AS success, CAST(SUM(f) AS BIGINT) AS failed, CAST(SUM(pe) AS BIGINT) AS pending
              FROM pm GROUP BY 1, 2, 3)
SELECT * FROM runs WHERE run < (SELECT MAX(run) FROM runs r2 WHERE r2.partition = runs.partition) OR total_amount > 0
"""

TEMPERATURE_ALERTS_SQL = f"""
SELECT j->>'message_id' AS message_id, CAST(j->>'sensor_id' AS INTEGER) AS sensor_id,
       CAST(j->'message'->>'temperature' AS DOUBLE) AS temperature, 'High temperature detected' AS alert,
       j->>'timestamp' AS timestamp
FROM {_json_topic('sensors')} WHERE CAST(j->'message'->>'temperature' AS DOUBLE) > 30.0
"""

SENSOR_READINGS_ALERTS_SQL = f"""
WITH s AS (SELECT partition, "offset", j->>'sensor_id' AS sensor_id,
                  try_strptime(j->>'timestamp', '%Y-%m-%d %H:%M:%S') AS ts,
                  CAST(j->>'temperature' AS DOUBLE) AS t, CAST(j->>'humidity' AS DOUBLE) AS h,
                  CAST(j->>'pressure' AS DOUBLE) AS p, CAST(j->>'vibration' AS DOUBLE) AS v,
                  CAST(j->>'battery_level' AS DOUBLE) AS b
           FROM {_json_topic('sensor_data', ('temperature', 'humidity', 'pressure', 'vibration', 'battery_level'))})
SELECT partition, "offset", sensor_id, ts AS timestamp, '⚠️ High temperature alert!' AS alert, 1 AS alert_order FROM s WHERE t > 28
UNION ALL SELECT partition, "offset", sensor_id, ts, '⚠️ High humidity alert!', 2 FROM s WHERE h > 55
UNION ALL SELECT partition, "offset", sensor_id, ts, '⚠️ Low pressure alert!', 3 FROM s WHERE p < 990
UNION ALL SELECT partition, "offset", sensor_id, ts, '⚠️ High vibration alert!', 4 FROM s WHERE v > 8
UNION ALL SELECT partition, "offset", sensor_id, ts, '⚠️ Low battery alert!', 5 FROM s WHERE b < 30
"""

FORMAT_PAYMENT_AMOUNTS_SQL = f"""
SELECT partition, "offset", amount, format('{{:,.2f}}', round(CAST(amount AS DECIMAL(38,10)), 2)) || ' VNĐ' AS amount_text
FROM {_PAY} WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND payment_method IS NOT NULL AND status IS NOT NULL
"""

CLICKSTREAM_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('minute', coalesce(make_timestamp(CAST(j->>'timestamp' AS BIGINT) * 1000000),
                                      timestamp AT TIME ZONE 'UTC')) AS minute,
       j->>'event_type' AS event_type, COUNT(*) AS events, COUNT(DISTINCT CAST(j->>'user_id' AS BIGINT)) AS users
FROM {_json_topic('clickstream-topic', ('user_id', 'timestamp'))}
GROUP BY 1, 2
"""

SENSOR_ALERT_EPISODES_SQL = f"""
WITH s AS (SELECT j->>'sensor_id' AS sensor_id, try_strptime(j->>'timestamp', '%Y-%m-%d %H:%M:%S') AS ts,
                  timestamp AS arrived, partition, "offset",
                  [try_cast(j->>'temperature' AS DOUBLE) > 28, try_cast(j->>'humidity' AS DOUBLE) > 55,
                   try_cast(j->>'pressure' AS DOUBLE) < 990, try_cast(j->>'vibration' AS DOUBLE) > 8,
                   try_cast(j->>'battery_level' AS DOUBLE) < 30] AS raised
           FROM {_json_topic('sensor_data')}),
a AS (SELECT sensor_id, ts, arrived, partition, "offset", unnest(range(1, 6)) AS n, coalesce(unnest(raised), false) AS hit
      FROM s WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, hit AND NOT coalesce(lag(hit) OVER w, false) AS starts FROM a WINDOW w AS (PARTITION BY sensor_id, n ORDER BY ts, arrived, partition, "offset")),
c AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id, n ORDER BY ts, arrived, partition, "offset") AS episode FROM b)
SELECT sensor_id, CAST(n AS INTEGER) AS alert_order, CAST(episode AS BIGINT) AS episode,
       ['⚠️ High temperature alert!', '⚠️ High humidity alert!', '⚠️ Low pressure alert!', '⚠️ High vibration alert!', '⚠️ Low battery alert!'][n] AS alert,
       min(ts) AS started, max(ts) AS ended, COUNT(*) AS readings
FROM c WHERE hit GROUP BY sensor_id, n, episode
"""

CLICKSTREAM_FUNNEL_SQL = f"""
WITH e AS (SELECT try_cast(j->>'user_id' AS BIGINT) AS user_id, j->>'event_type' AS kind,
                  coalesce(make_timestamp(try_cast(j->>'timestamp' AS BIGINT) * 1000000), timestamp AT TIME ZONE 'UTC') AS happened
           FROM {_json_topic('clickstream-topic', ('user_id', 'timestamp'))}),
v AS (SELECT user_id, min(happened) AS happened FROM e WHERE kind = 'view' AND user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT v.user_id, min(e.happened) AS happened FROM v JOIN e ON e.user_id = v.user_id AND e.kind = 'click' AND e.happened >= v.happened GROUP BY 1),
p AS (SELECT DISTINCT c.user_id FROM c JOIN e ON e.user_id = c.user_id AND e.kind = 'purchase' AND e.happened >= c.happened)
SELECT CAST(v.happened AS DATE) AS day, COUNT(*) AS viewed, COUNT(c.user_id) AS clicked, COUNT(p.user_id) AS purchased
FROM v LEFT JOIN c ON c.user_id = v.user_id LEFT JOIN p ON p.user_id = v.user_id GROUP BY 1
"""

CLICKSTREAM_SESSIONS_SQL = f"""
WITH e AS (SELECT try_cast(j->>'user_id' AS BIGINT) AS user_id, j->>'event_type' AS kind, partition, "offset",
                  coalesce(make_timestamp(try_cast(j->>'timestamp' AS BIGINT) * 1000000), timestamp AT TIME ZONE 'UTC') AS happened
           FROM {_json_topic('clickstream-topic', ('user_id', 'timestamp'))}),
s AS (SELECT *, coalesce(happened - lag(happened) OVER w >= INTERVAL 30 MINUTE, true)::INT AS starts FROM e WHERE user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY happened, partition, "offset")),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY happened, partition, "offset") AS visit FROM s)
SELECT user_id, min(happened) AS started, max(happened) AS ended, COUNT(*) AS events, COUNT(*) FILTER (WHERE kind = 'view') AS views,
       COUNT(*) FILTER (WHERE kind = 'click') AS clicks, COUNT(*) FILTER (WHERE kind = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""
