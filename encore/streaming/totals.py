"""Daily listening totals kept current from the changes that each load makes to the cleaned logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.changes import sign
from encore.operators.dedup import latest_by_key
from encore.plans.silver import USER_LOGS
from encore.streaming.silver import BATCH, read_changes, read_rule_counts

HISTORY = ("load_month STRING, date STRING, listeners BIGINT, songs_completed BIGINT, previous_listeners BIGINT, "
           f"previous_songs BIGINT, counted BIGINT, {BATCH} BIGINT")


def restate_daily_totals(spark: SparkSession, store: str, path: str, load_month: str) -> DataFrame:
    """Bring the daily totals at ``path`` up to date with the cleaned logs at ``store``.

    The totals are stored as their history: one row for each load and date whose totals it made or
    changed, so the latest row of a date holds its totals now. A load reads its own change rows and
    those totals, never the logs. Loads already in the history are left alone, and one that was cut
    short has left no row, as a load's rows are written in one file.
    """
    history = _history(spark, path)
    done = history.agg(F.max(BATCH)).first()[0]
    for (batch,) in read_rule_counts(spark, store).select(BATCH).distinct().orderBy(BATCH).collect():
        if done is None or batch > done:
            changes = read_changes(spark, store, USER_LOGS).where(F.col(BATCH) == batch)
            rows = _restated(_history(spark, path), changes).select(
                F.lit(load_month).alias("load_month"), "*", F.lit(batch).cast("bigint").alias(BATCH))
            rows.coalesce(1).write.mode("append").parquet(path)
    return _history(spark, path).drop("counted", BATCH)


def _history(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(HISTORY).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], HISTORY)


def _restated(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals before and after some change rows, for the dates where they differ."""
    now = latest_by_key(history, ["date"], [BATCH]).select(
        "date", F.lit(True).alias("known"), "listeners", "songs_completed", "counted",
        *[F.lit(0).cast("bigint").alias(c) for c in ("more", "more_songs", "more_counted")])
    moved = changes.groupBy("date").agg(
        F.sum(sign()).alias("more"), F.coalesce(F.sum(sign() * F.col("num_100")), F.lit(0)).alias("more_songs"),
        F.sum(F.when(F.col("num_100").isNotNull(), sign()).otherwise(0)).alias("more_counted"))
    both = now.unionByName(moved, allowMissingColumns=True).groupBy("date").agg(
        F.max("known").alias("known"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in (
            "listeners", "songs_completed", "counted", "more", "more_songs", "more_counted")])
    counted, old = F.col("counted") + F.col("more_counted"), F.col("known").isNotNull()
    totals = both.select(
        "date", (F.col("listeners") + F.col("more")).alias("listeners"),
        F.when(counted > 0, F.col("songs_completed") + F.col("more_songs")).alias("songs_completed"),
        F.when(old, F.col("listeners")).alias("previous_listeners"),
        F.when(old & (F.col("counted") > 0), F.col("songs_completed")).alias("previous_songs"), counted.alias("counted"))
    same = F.col("listeners").eqNullSafe(F.col("previous_listeners")) & F.col("songs_completed").eqNullSafe(F.col("previous_songs"))
    return totals.where(~same)
