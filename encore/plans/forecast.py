"""A backtest of the churn forecast: what it would have said at the start of each month."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import parse_day
from encore.plans.churn_risk import DAY_SECONDS, fit_risk, ordered_share
from encore.plans.memberships import GRACE_DAYS, monthly_churn_labels
from encore.plans.ml import saved
from encore.plans.silver import TRANSACTIONS, USER_LOGS
from encore.plans.star import member_versions
from encore.session import new_workspace
from encore.sources.tables import load

MONTHS = 6


def month_features(labels: DataFrame, transactions: DataFrame, logs: DataFrame, members: DataFrame) -> DataFrame:
    """The labels with what was known of each member when the month began.

    Payments, listening days and sign-up records of a member are put in order of time with the months
    asked about, and each month reads what lies before it. All feeds are reduced first, so a member
    brings at most a few rows per calendar day. What is unknown is -1.
    """
    asked = labels.select("msno", "label_month", "due_date", "is_churn",
                          F.to_date(F.concat("label_month", F.lit("-01"))).alias("day"), F.lit(0).alias("kind"))
    paid = TRANSACTIONS.reduce(TRANSACTIONS.clean(transactions)).select(
        "msno", F.col("transaction_date").alias("day"), F.lit(1).alias("kind"), F.unix_date("transaction_date").alias("paid_on"),
        F.unix_date("membership_expire_date").alias("expires"), "is_auto_renew", "is_cancel", "payment_plan_days",
        "actual_amount_paid", "payment_method_id")
    heard = USER_LOGS.reduce(USER_LOGS.clean(logs)).select(
        "msno", parse_day("date").alias("day"),
        F.lit(2).alias("kind"), "num_100", "num_unq",
        F.when(F.col("total_secs").between(0, DAY_SECONDS), F.col("total_secs")).alias("seconds")).where("day IS NOT NULL")
    known = member_versions(members).select(
        F.col("member_num_nk").alias("msno"), F.col("valid_from").alias("day"), F.lit(3).alias("kind"), "city_cd",
        "registered_via", F.unix_date("valid_from").alias("registered_on"))
    rows = asked
    for feed in (paid, heard, known):
        rows = rows.unionByName(feed, allowMissingColumns=True)
    before = Window.partitionBy("msno").orderBy("day", "kind", "expires").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.unix_date("day")
    latest = {c: F.last(c, ignorenulls=True).over(before) for c in (
        "is_auto_renew", "is_cancel", "payment_plan_days", "actual_amount_paid", "payment_method_id", "city_cd",
        "registered_via")}
    features = latest | {
        "payments": F.count("paid_on").over(before), "renewing": F.avg("is_auto_renew").over(before),
        "cancelling": F.avg("is_cancel").over(before), "days_since_paid": starts - F.max("paid_on").over(before),
        "days_registered": starts - F.min("registered_on").over(before), "listening_days": F.count("num_unq").over(before),
        "songs": F.avg("num_100").over(before), "distinct_songs": F.avg("num_unq").over(before),
        "seconds": F.avg("seconds").over(before)}
    return rows.select("msno", "label_month", "due_date", "is_churn", "day", "kind", *[
        F.coalesce(column.cast("double"), F.lit(-1.0)).alias(f"f_{name}") for name, column in features.items()]).where(
        "kind = 0").withColumn("f_days_to_due", F.datediff("due_date", "day").cast("double")).drop("kind")


def forecast_churn(spark: SparkSession, features: DataFrame, root: str, months: int = MONTHS) -> DataFrame:
    """Forecast the latest ``months``, each with a model of the labels whose outcome was known by then.

    Below ``root`` lie a ``model`` for each month, the ``scored`` rows and ``quality``, each month's share
    of pairs in the right order. Without earlier labels of both kinds, everybody gets one half.
    """
    features.write.parquet(f"{root}/features")
    rows = spark.read.parquet(f"{root}/features").withColumn("label", F.col("is_churn").cast("double"))
    inputs = [c for c in rows.columns if c.startswith("f_")]
    latest = rows.select("label_month", "day").distinct().orderBy(F.desc("day")).limit(months).collect()
    for month, day in latest:
        model = fit_risk(rows.where(F.date_add("due_date", GRACE_DAYS) < F.lit(day)).select("msno", "label", *inputs))
        due = rows.where(F.col("label_month") == month)
        if model is None:
            scored = due.withColumn("churn_probability", F.lit(0.5))
        else:
            scored = saved(model, f"{root}/model/{month}").transform(due).withColumn(
                "churn_probability", vector_to_array("probability")[1])
        scored.select("msno", "label_month", "is_churn", "label", "churn_probability").write.mode("append").parquet(f"{root}/scored")
    if not latest:
        return rows.select("msno", "label_month", "is_churn", F.lit(0.5).alias("churn_probability"))
    scored = spark.read.parquet(f"{root}/scored")
    shares = [(month, ordered_share(scored.where(F.col("label_month") == month))) for month, _ in latest]
    spark.createDataFrame(shares, "label_month STRING, ordered_share DOUBLE").write.parquet(f"{root}/quality")
    return scored.drop("label")


def forecast_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    transactions, logs, members = [load(spark, tables_dir, name) for name in (
        "member_transactions", "listening_logs", "subscribers")]
    return forecast_churn(spark, month_features(monthly_churn_labels(transactions), transactions, logs, members),
                          new_workspace(spark, "churn_forecast"))
