from tally.__main__ import  main


def test_run_a_job_to_files(spark, sf0001, scratch):
    out = f"{scratch}/top2"
    assert main(["top_products_by_region", sf0001, "--param", "n=2", "--out", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert rows and max(int(r.rank) for r in rows) == 2
