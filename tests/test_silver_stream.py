"""Silver tables after interrupted and repeated batches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from encore.plans.silver import FEEDS
from encore.sources.tables import load
from encore.streaming.silver import FOLDERS, KIND, WRITE, process_batch, read_changes, read_rule_counts, read_silver
from tests.helpers import rows_of


def _state(spark, store, feed):
    return (Counter(rows_of(read_silver(spark, store, feed).drop("etl_timestamp"))),
            Counter(rows_of(read_changes(spark, store, feed))), Counter(rows_of(read_rule_counts(spark, store))))


def test_replay_after_a_batch_cut_short(spark, sf0001, tmp_path):
    feed, members = FEEDS["members_silver"], load(spark, sf0001, "subscribers")
    first, second = members.where("city = 1"), members.where("city != 1")
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    for store in (whole, broken):
        process_batch(spark, feed, store, first, 0)
    process_batch(spark, feed, whole, second, 1)
    # made up: a few rows of batch 1 that a lost writer left, under an id that sorts first
    part = spark.read.parquet(f"{whole}/rows").where((F.col("_batch_id") == 1) & (F.col(KIND) == "row")).limit(3)
    part.withColumn(WRITE, F.lit("0")).write.mode("append").partitionBy(*FOLDERS).parquet(f"{broken}/rows")
    assert _state(spark, broken, feed)[0] == Counter(
        rows_of(read_silver(spark, whole, feed, before_batch=1).drop("etl_timestamp")))
    for _ in range(2):  # the replay, and one more
        process_batch(spark, feed, broken, second, 1)
        assert _state(spark, broken, feed) == _state(spark, whole, feed)


def test_a_load_reads_only_the_months_it_touches(spark, sf0001, tmp_path):
    feed, store = FEEDS["user_logs_silver"], str(tmp_path / "store")
    logs = load(spark, sf0001, "listening_logs")
    process_batch(spark, feed, store, logs, 0)
    late = logs.where("date LIKE '201702%'")
    found = read_silver(spark, store, feed, keys=late.select(*feed.keys))
    names = {path.split("/rows/")[1].rsplit("/", 1)[0] for (path,) in
             spark.read.parquet(f"{store}/rows").select(F.input_file_name()).distinct().collect()}
    (part,) = late.select(feed.part()).distinct().first()
    assert f"_kind=row/_part={part}" in names and len(names) > 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert f" = {part})" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    expected = feed.reduce(feed.clean(logs)).where("date LIKE '201702%'")
    assert Counter(rows_of(found.drop("etl_timestamp"))) == Counter(rows_of(expected))


def test_each_row_is_stored_once_with_the_change_it_makes(spark, tmp_path):
    feed, store = FEEDS["user_logs_silver"], str(tmp_path / "store")

    def log(*rows):
        return spark.createDataFrame(
            [(member, date, n, "1", 1, 1, 1, 1, 1.0) for member, date, n in rows],
            "msno string, date string, num_25 int, num_50 string, num_75 int, num_985 int, num_100 int, num_unq int, total_secs double")

    process_batch(spark, feed, store, log(("a", "20170201", 3), ("a", "20170201", 1), ("a", None, 2), ("b", "20170301", 5)), 0)
    assert spark.read.parquet(f"{store}/rows").count() == 3
    process_batch(spark, feed, store, log(("a", "20170201", 4), ("a", None, 2), ("b", "20170301", None), ("c", None, None)), 1)
    changes = read_changes(spark, store, feed).where("_batch_id = 1").select("msno", "date", "num_25", "_change_type")
    assert Counter(map(tuple, changes.collect())) == Counter([
        ("a", "20170201", 3, "update_preimage"), ("a", "20170201", 4, "update_postimage"), ("c", None, None, "insert")])
    assert spark.read.parquet(f"{store}/rows").where("_batch_id = 1").count() == 5
    assert Counter(map(tuple, read_silver(spark, store, feed).select("msno", "date", "num_25").collect())) == Counter([
        ("a", "20170201", 4), ("a", None, 2), ("b", "20170301", 5), ("c", None, None)])


def test_more_rows_bring_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("encore.operators.dedup.ROWS_PER_TASK", 50)
    feed, store = FEEDS["user_logs_silver"], str(tmp_path / "store")
    logs = spark.range(1000).select(
        F.concat(F.lit("m"), F.col("id")).alias("msno"), F.lit("20170201").alias("date"), F.lit("1").alias("num_50"),
        *[F.lit(1).alias(c) for c in ("num_25", "num_75", "num_985", "num_100", "num_unq")], F.lit(1.0).alias("total_secs"))
    process_batch(spark, feed, store, logs, 0)
    stored = spark.read.parquet(f"{store}/rows").groupBy(F.input_file_name()).count().agg(F.count("*"), F.max("count")).first()
    assert stored[0] == 20 and stored[1] < 100
    table = read_silver(spark, store, feed)
    assert table.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 100 and table.count() == 1000
