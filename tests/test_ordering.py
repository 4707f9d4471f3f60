from pyspark.sql import functions as F

from tally.operators.ordering import global_row_number, range_buckets, ranges_for


def test_global_numbering_splits_a_hot_value(spark):
    # Made-up rows: a third share one time value; (t, k) is unique.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(600)]
    df = spark.createDataFrame(rows, "t long, k long")
    got = {r.k: r.n for r in global_row_number(df, ["t", "k"], "n", buckets=7).collect()}
    want = {k: n for n, (t, k) in enumerate(sorted(rows), start=1)}
    assert got == want


def test_global_numbering_of_empty_input(spark):
    df = spark.createDataFrame([], "t long, k long")
    assert global_row_number(df, ["t", "k"]).count() == 0
    assert "row_number" in global_row_number(df.withColumn("x", F.lit(1)), ["t", "k"]).columns


def test_rows_already_in_ranges_are_numbered_alike(spark):
    df = range_buckets(spark.range(500).selectExpr("id * 7 % 500 AS k"), ["k"], "part", buckets=7)
    got = global_row_number(df, ["k"], "n", ranges="part")
    assert got.columns == ["k", "n"] and got.where("n != k + 1").isEmpty() and got.count() == 500


def test_number_of_ranges_follows_the_rows(spark):
    assert [ranges_for(spark.range(n)) for n in (0, 9_999, 25_000)] == [1, 1, 3]
    assert ranges_for(spark.range(10**7)) == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
