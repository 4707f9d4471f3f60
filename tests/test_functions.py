import datetime as dt

from tally.functions.dates import date_parts, parse_event_time, parse_us_date
from tally.functions.json import extract_json_number, to_json_records
from tally.functions.numbers import cast_numbers, format_amount
from tally.functions.text import parse_flag, rstrip_all, truncate_strings
from tally.operators.filters import filter_compare, filter_date_range, filter_in, filter_like, filter_recent
from tally.operators.relational import distinct_rows, union_all


def test_amount_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (1234567.8,), (-0.005,), (None,)], "a double")
    got = [r.t for r in df.select(format_amount("a", 2, " VNĐ").alias("t")).collect()]
    assert got == ["2.68 VNĐ", "1,234,567.80 VNĐ", "-0.01 VNĐ", None]


def test_casts_and_text(spark):
    df = spark.createDataFrame([("12", "x ", "TRUE"), ("1.5", " y\t", "true"), ("x7", None, None)], "n string, s string, f string")
    got = cast_numbers(df, {"n": "bigint"}).select("n").collect()
    assert [r.n for r in got] == [12, None, None]
    assert [r.s for r in rstrip_all(df).collect()] == ["x", " y", None]
    assert [r.f for r in df.select(parse_flag("f").alias("f")).collect()] == [True, True, False]
    assert [r.s for r in truncate_strings(df, ["s", "missing"], 1).collect()] == ["x", " ", None]


def test_dates_and_times(spark):
    df = spark.createDataFrame([("7/4/2016", "1717373586", "2024-06-03T00:13:19.173167+00:00")], "d string, e string, i string")
    r = df.select(
        parse_us_date("d").alias("d"), parse_event_time("e", "seconds").alias("e"),
        parse_event_time("i").alias("i"), *[v.alias(k) for k, v in date_parts(parse_us_date("d")).items()],
    ).first()
    assert r.d == dt.date(2016, 7, 4) and (r.year, r.month, r.day, r.month_start) == (2016, 7, 4, dt.date(2016, 7, 1))
    assert r.e == dt.datetime(2024, 6, 3, 0, 13, 6) and r.i == dt.datetime(2024, 6, 3, 0, 13, 19, 173167)


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"temperature": 31.5}',), ('{"temperature": "hot"}',), (None,)], "m string")
    assert [r.t for r in df.select(extract_json_number("m", "$.temperature").alias("t")).collect()] == [31.5, None, None]
    rows = spark.createDataFrame([(1, None)], "a int, b string")
    assert rows.select(to_json_records(rows).alias("j")).first().j == '{"a":1,"b":null}'


def test_filters_and_sets(spark):
    df = spark.createDataFrame([(1, "Cole", 10.0), (2, "cole", None), (3, "Nicole", 1000.0), (3, "Nicole", 1000.0)],
                               "id int, name string, amt double")
    assert [r.id for r in filter_like(df, "name", "C%").collect()] == [1]
    assert sorted(r.id for r in filter_like(df, "name", "%ole", negate=True).collect()) == []
    assert filter_compare(df, "amt", ">=", 1000).count() == 2
    assert filter_compare(df, "amt", "<", 500).count() == 1
    assert filter_in(df, "name", ["cole", "Nicole"]).count() == 3
    assert filter_in(df, "name", df.select("name").filter("id = 1")).count() == 1
    assert distinct_rows(df).count() == 3 and distinct_rows(df, ["name"]).count() == 3
    assert union_all(df, df).count() == 8
    dates = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 15, 31)], "d date")
    assert filter_date_range(dates, "d", dt.date(2024, 1, 15)).count() == 2
    assert filter_date_range(dates, "d", None, dt.date(2024, 1, 15)).count() == 2
    assert filter_recent(dates, "d", dt.date(2024, 1, 31), 16).count() == 2
