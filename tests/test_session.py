from tally.session import shared_dir, use_utc, work_path


def test_session_is_pinned_to_utc(spark):
    assert use_utc(spark).conf.get("spark.sql.session.timeZone") == "UTC"


def test_work_paths_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = work_path(spark, "exports", "x", fresh=True), work_path(spark, "exports", "x", fresh=True)
    assert a.startswith(base) and b.startswith(base) and a != b
    assert work_path(spark, "warehouse", "db") == f"{base}/tally/warehouse/db"
