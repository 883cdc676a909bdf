"""General operators on small hand-made rows, including odd values."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from encore.functions import month_text, parse_day, strict_int, year_prefix
from encore.operators.dedup import latest_by_key
from encore.operators.joins import lookup_key
from encore.operators.layout import files_for
from encore.operators.ranking import with_row_index
from tests.helpers import rows_of


def test_parse_day_accepts_only_real_eight_digit_days(spark):
    texts = ["20090715", "20150715", "20160229", "20170230", "20210101", None, "2016-07-15",
             "0", "", "201703", "20170101\n", " 20170101"]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [date(2009, 7, 15), date(2015, 7, 15), date(2016, 2, 29), None, date(2021, 1, 1),
                   None, None, None, None, None, None, None]
    months = [r[0] for r in df.select(month_text(parse_day("s"))).collect()]
    assert months[:3] == ["2009-07", "2015-07", "2016-02"]
    prefixes = [r[0] for r in df.select(year_prefix("s")).collect()]
    assert prefixes[5:9] == [None, "2016", "0", ""]


def test_strict_int(spark):
    texts = ["12.5", "3.5", "0.5", "7.0", " 4", "2 ", "", "99999999999999999999", None, "+5", "-7",
             "2147483647", "2147483648", "1e3", "4\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    got = [r[0] for r in df.select(strict_int("s")).collect()]
    assert got == [None, None, None, None, 4, 2, None, None, None, 5, -7, 2147483647, None, None, None]


def test_latest_by_key_null_loses_and_ties(spark):
    # made-up rows: NULL keys group together; NULL loses; exact ties are identical rows
    rows = [("a", 1, None), ("a", 1, "x"), ("a", None, "z"), (None, 2, "p"), (None, 3, None),
            ("b", 5, "q"), ("b", 5, "q")]
    df = spark.createDataFrame(rows, "k STRING, v INT, w STRING")
    got = Counter(rows_of(latest_by_key(df, ["k"], ["v", "w"])))
    assert got == Counter([("a", 1, "x"), (None, 3, None), ("b", 5, "q")])


def test_lookup_of_a_hot_key_is_split(spark):
    # made-up rows: one key holds nearly all fact rows
    fact = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).otherwise("hot").alias("k"),
        F.sha2(F.col("id").cast("string"), 256).alias("v"))
    dim = spark.createDataFrame([("hot", 7), ("100", 8), (None, 9)], "k STRING, sk BIGINT")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup_key(fact, dim, "k", "k", "sk", "fk")
        counts = {r["fk"]: r["n"] for r in joined.groupBy("fk").agg(F.count("v").alias("n")).collect()}
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert counts == {7: 198_000, 8: 1, 0: 1_999}
    assert "skew=true" in plan


def test_file_count_leaves_no_small_files():
    assert [files_for(size, 32) for size in (0, 31, 40, 63, 64, 100)] == [1, 1, 1, 1, 2, 3]


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("x"))
    out = with_row_index(df, "i", 1, order=[F.col("x").desc()]).collect()
    assert [r["i"] for r in out] == list(range(1, 1001))
    assert [r["x"] for r in out] == sorted((r["x"] for r in out), reverse=True)
