"""File layout, column profiles and schema handling on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.operators import layout


def test_column_stats(spark):
    rows = [("b", 10), ("a", 9), ("a", None), (None, 9)]
    found = {r["column_name"]: tuple(r)[2:] for r in
             layout.column_stats({"t": spark.createDataFrame(rows, "k string, n int")}).collect()}
    assert found == {"k": (4, 1, 2, "a", "b"), "n": (4, 1, 2, "9", "10")}


def test_column_stats_keep_parts_of_a_second(spark):
    times = spark.sql("SELECT TIMESTAMP '2017-01-01 00:00:00.5Z' AS t UNION ALL SELECT TIMESTAMP '2017-01-02 00:00:00Z'")
    found = layout.column_stats({"t": times}).first()
    assert (found["min_value"], found["max_value"]) == ("2017-01-01 00:00:00.5", "2017-01-02 00:00:00")


def test_small_files_become_files_of_the_target_size(spark, tmp_path):
    rows = spark.range(60_000).select("id", F.xxhash64("id").alias("h"), (F.col("id") % 7).alias("few"))
    rows.repartition(50).write.parquet(f"{tmp_path}/small")
    target = 100_000
    out = layout.compact(spark, f"{tmp_path}/small", f"{tmp_path}/large", target)
    sizes = sorted(file.stat().st_size for file in (tmp_path / "large").glob("*.parquet"))
    assert len(sizes) > 3 and all(target <= size < 1.15 * target for size in sizes[1:])
    assert out.count() == 60_000 and out.exceptAll(rows).isEmpty()


def test_a_table_below_the_target_becomes_one_file(spark, tmp_path):
    spark.range(100).repartition(5).write.parquet(f"{tmp_path}/small")
    assert layout.compact(spark, f"{tmp_path}/small", f"{tmp_path}/large").count() == 100
    assert layout.file_count(spark, f"{tmp_path}/large") == 1


def test_clustered_files_hold_separate_ranges(spark, tmp_path):
    rows = spark.range(2_000).select((F.col("id") * 7 % 1_000).alias("k"), "id")
    layout.cluster_by(rows, ["k", "id"], f"{tmp_path}/out", 4)
    stored = spark.read.parquet(f"{tmp_path}/out")
    ranges = sorted(tuple(r) for r in stored.groupBy(F.input_file_name().alias("f"))
                    .agg(F.min("k").alias("a"), F.max("k").alias("b")).select("a", "b").collect())
    assert len(ranges) == 4 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:], strict=False))
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 2_000


def test_a_filter_on_any_column_skips_most_files(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, "hot").otherwise(F.sha1(F.col("id").cast("string"))).alias("k"),
        F.when(F.col("id") % 97 > 0, F.col("id") % 97).alias("day"))
    stored = layout.cluster_evenly(spark, rows, ["day", "k"], f"{tmp_path}/out", 64)
    assert stored.count() == 20_000 and stored.exceptAll(rows).isEmpty()
    files = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("day", "k")]).collect()
    assert len(files) == 64
    for column, value in (("day", 50), ("k", "hot"), ("k", "5")):
        assert sum(f[f"min_{column}"] <= value <= f[f"max_{column}"] for f in files) <= 16


def test_a_key_with_most_rows_spans_files(spark, tmp_path):
    rows = spark.range(2_000).select(F.when(F.col("id") < 1_800, "hot").otherwise(F.col("id").cast("string")).alias("k"),
                                     F.col("id").alias("day"))
    layout.cluster_by(rows, ["k", "day"], f"{tmp_path}/out", 4)
    hot = spark.read.parquet(f"{tmp_path}/out").where("k = 'hot'")
    assert hot.select(F.input_file_name()).distinct().count() >= 3
