"""The churn backtest looks at nothing that came later."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.plans import forecast
from encore.plans.memberships import monthly_churn_labels
from encore.session import new_workspace
from encore.sources.tables import load


def test_later_records_change_no_forecast(spark, sf001):
    transactions, logs, members = (load(spark, sf001, name) for name in (
        "member_transactions", "listening_logs", "subscribers"))
    labels = monthly_churn_labels(transactions).where("label_month <= '2017-01'").checkpoint()
    features = forecast.month_features(labels, transactions, logs, members)
    known = forecast.month_features(labels, transactions.where("transaction_date < '20170101'"),
                                    logs.where("date < '20170101'"), members.where("registration_init_time < '20170101'"))
    assert features.count() == labels.count() and features.exceptAll(known).isEmpty()

    root = new_workspace(spark, "t-forecast")
    scored = forecast.forecast_churn(spark, features, root, months=1)
    assert scored.count() == labels.where("label_month = '2017-01'").count()
    assert scored.where("churn_probability IS NULL OR churn_probability NOT BETWEEN 0 AND 1").isEmpty()
    assert spark.read.parquet(f"{root}/quality").first()["ordered_share"] > 0.5


def test_without_earlier_outcomes_everybody_gets_one_half(spark, sf001):
    first = spark.createDataFrame([("a", "2016-02", 1), ("b", "2016-02", 0)], "msno string, label_month string, is_churn int")
    rows = first.select("*", F.lit("2016-02-10").cast("date").alias("due_date"), F.lit("2016-02-01").cast("date").alias("day"),
                        F.lit(1.0).alias("f_payments"))
    scored = forecast.forecast_churn(spark, rows, new_workspace(spark, "t-forecast"))
    assert {r["churn_probability"] for r in scored.collect()} == {0.5}
