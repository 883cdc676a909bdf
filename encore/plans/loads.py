"""Load flows: preparing the analyst tables and building the star schema from the
silver streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import strict_int
from encore.operators import layout as L
from encore.operators.changes import CHANGE_TYPE
from encore.plans import star as ST
from encore.plans.silver import FEEDS
from encore.sources.files import load_new_files, text_schema
from encore.sources.tables import register_table
from encore.streaming.silver import read_changes, read_rule_counts, read_silver, run_silver_stream


def copy_churn_labels(spark: SparkSession, landing: str, dest: str, checkpoint: str) -> int:
    """Copy label files not loaded before, projecting msno as text and is_churn as INT."""
    return load_new_files(spark, landing, dest, checkpoint, text_schema(["msno", "is_churn"]),
                          select=[F.col("msno"), strict_int("is_churn").alias("is_churn")])


def prepare_analyst_tables(spark: SparkSession, churn_landing: str, tables: dict[str, str],
                           root: str, runs: int = 2) -> DataFrame:
    """Copy the label files into the churn table (run ``runs`` times; later runs add
    nothing), register the churn, members, transactions and user-log tables, rewrite each
    clustered by msno and then day, gather statistics and cache them. Returns the churn table."""
    churn_path = f"{root}/churn"
    for _ in range(runs):
        copy_churn_labels(spark, churn_landing, churn_path, f"{root}/_checkpoints/churn")
    sources = {"churn": churn_path, **tables}
    names = []
    for name, path in sources.items():
        clustered = f"{root}/clustered/{name}"
        df = spark.read.parquet(path)
        if "landed_at" in df.columns:
            df = df.drop("landed_at")
        days = [c for c in ("transaction_date", "date") if c in df.columns]  # a member with many rows spans files
        L.cluster_by(df, ["msno", *days], clustered, L.files_for(L.stored_bytes(spark, path)))
        register_table(spark, f"analyst_{name}", clustered, comment=f"{name} for analysts, clustered by msno",
                       properties={"quality": "silver", "clustered_by": "msno"})
        names.append(f"analyst_{name}")
    L.analyze(spark, names)
    L.warm_cache(spark, names)
    return spark.table("analyst_churn")


def run_silver(spark: SparkSession, landing: dict[str, str], store_root: str) -> None:
    """One run of the three silver streams over their landing folders (resumable)."""
    for name, src in landing.items():
        feed = FEEDS[name]
        schema = spark.read.parquet(src).schema
        run_silver_stream(spark, feed, src, schema, f"{store_root}/{name}", f"{store_root}/_checkpoints/{name}")


def build_star(spark: SparkSession, store_root: str, dest_root: str) -> DataFrame:
    """Rebuild dim_date, dim_member and the two facts from the silver stores; returns
    (table_name, row_count, failed_rows) for the silver and star tables."""
    silver = {name: read_silver(spark, f"{store_root}/{name}", feed) for name, feed in FEEDS.items()}
    summary = []
    for name in FEEDS:
        rules = read_rule_counts(spark, f"{store_root}/{name}")
        dropped = rules.groupBy("_batch_id").agg(F.max("dropped_rows").alias("d")).agg(F.sum("d")).first()[0]
        inserts = read_changes(spark, f"{store_root}/{name}", FEEDS[name]).where(F.col(CHANGE_TYPE) == "insert")
        summary.append((name, inserts.count(), int(dropped or 0)))  # a silver row is inserted once and never deleted
    dim = ST.store_dim_member(spark, silver["members_silver"], dest_root)
    stored = {
        "dim_date": ST.store_table(spark, ST.dim_date(spark), dest_root, "dim_date"),
        "dim_member": dim,
        "fact_transactions": ST.store_table(spark, ST.fact_transactions(silver["transactions_silver"], dim),
                                            dest_root, "fact_transactions", ST.FACT_RULES),
        "fact_user_logs": ST.store_table(spark, ST.fact_user_logs(silver["user_logs_silver"], dim),
                                         dest_root, "fact_user_logs", ST.FACT_RULES),
    }
    failed = {row["dataset"]: row["failed"] for row in ST.read_rule_counts(spark, dest_root).collect()}
    summary += [(name, table.count(), failed.get(name, 0)) for name, table in stored.items()]
    for name in stored:
        register_table(spark, name, f"{dest_root}/{name}", comment=f"star schema {name}",
                       properties={"quality": "gold", "targetFileSize": "32mb"})
    return spark.createDataFrame(summary, "table_name STRING, row_count BIGINT, failed_rows BIGINT")
