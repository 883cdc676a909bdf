"""Table maintenance jobs over the feeds: copies, clustering, profiles and caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import layout as L
from encore.session import new_workspace
from encore.sources.files import file_inventory
from encore.sources.tables import load, register_table

FEED_TABLES = {"subscribers": "members", "member_transactions": "transactions",
               "listening_logs": "user_logs", "churn_labels": "churn"}


def copy_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the listening table twice to the same name: the second copy replaces the first."""
    root = new_workspace(spark, "copies")
    L.copy_table(spark, load(spark, tables_dir, "listening_logs"), "listening_logs_copy", root)
    return L.copy_table(spark, load(spark, tables_dir, "listening_logs"), "listening_logs_copy", root)


def cluster_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite transactions clustered by member key, then transaction date."""
    dest = f"{new_workspace(spark, 'clustered')}/member_transactions"
    src = f"{tables_dir.rstrip('/')}/member_transactions.parquet"
    n = max(8, L.files_for(L.stored_bytes(spark, src)))
    L.cluster_by(spark.read.parquet(src), ["msno", "transaction_date"], dest, n)
    return spark.read.parquet(dest)


def cluster_by_day_and_member_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the listening table for filters on the day or the member; ``file`` names each row's file."""
    source = f"{tables_dir.rstrip('/')}/listening_logs.parquet"
    dest = f"{new_workspace(spark, 'clustered')}/listening_logs"
    files = max(100, L.files_for(L.stored_bytes(spark, source)))
    stored = L.cluster_evenly(spark, spark.read.parquet(source), ["date", "msno"], dest, files)
    return stored.select("*", F.col("_metadata.file_name").alias("file"))


def column_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile every column of the four feeds; catalog statistics are stored per table."""
    tables = {t: load(spark, tables_dir, t) for t in FEED_TABLES}
    for t in tables:
        register_table(spark, f"feed_{t}", f"{tables_dir.rstrip('/')}/{t}.parquet",
                       comment=f"{t} as landed")
    L.analyze(spark, [f"feed_{t}" for t in tables])
    return L.column_stats(tables)


def warm_cache_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = []
    for t, short in FEED_TABLES.items():
        register_table(spark, f"analyst_{short}", f"{tables_dir.rstrip('/')}/{t}.parquet",
                       comment=f"{short} for analysts")
        names.append(f"analyst_{short}")
    return L.warm_cache(spark, names)


def file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_inventory(spark, f"{tables_dir.rstrip('/')}/listening_logs.parquet")
