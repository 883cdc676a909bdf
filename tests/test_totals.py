"""Daily totals restated load by load; all rows are made up for the test."""

from __future__ import annotations

from encore.plans.loads import run_silver
from encore.session import new_workspace
from encore.streaming.totals import restate_daily_totals

COLUMNS = ("msno string, date string, num_25 int, num_50 string, num_75 int, num_985 int, num_100 int, num_unq int, "
           "total_secs double")


def test_only_changed_days_are_restated(spark):
    root = new_workspace(spark, "t-totals")
    loads = {
        "2017-01": [("a", "20170101", 1, 5), ("b", "20170101", 1, None), ("a", "20170102", 1, None), ("a", None, 1, 2)],
        "2017-02": [("a", "20170101", 1, 5), ("a", "20170102", 0, 9), (None, "20170102", 1, 9)],  # a repeat and two that lose
        "2017-03": [("b", "20170101", 2, 7), ("c", None, 1, 3), ("a", "20170103", 1, 1)],
    }
    for month, rows in loads.items():
        landed = spark.createDataFrame([(m, day, n, "1", 0, 0, songs, 1, 1.0) for m, day, n, songs in rows], COLUMNS)
        landed.write.mode("append").parquet(f"{root}/landing")
        for _ in range(2):  # the second run finds nothing new
            run_silver(spark, {"user_logs_silver": f"{root}/landing"}, f"{root}/store")
            totals = restate_daily_totals(spark, f"{root}/store/user_logs_silver", f"{root}/totals", month)
    assert {tuple(r) for r in totals.collect()} == {
        ("2017-01", "20170101", 2, 5, None, None), ("2017-01", "20170102", 1, None, None, None), ("2017-01", None, 1, 2, None, None),
        ("2017-03", "20170101", 2, 12, 2, 5), ("2017-03", None, 2, 5, 1, 2), ("2017-03", "20170103", 1, 1, None, None)}
