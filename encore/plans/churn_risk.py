"""Churn risk of every paying member, judged on members that the model never saw."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import parse_day
from encore.plans.features import usage_summary
from encore.plans.ml import saved, split_by_member
from encore.plans.silver import MEMBERS, TRANSACTIONS, USER_LOGS
from encore.session import new_workspace
from encore.sources.tables import load

SEED = 42
DAY_SECONDS = 86_400


def payer_features(transactions: DataFrame, members: DataFrame, logs: DataFrame) -> DataFrame:
    """One row of numbers per member with a transaction: payments, sign-up record and listening.

    What a member lacks is -1. Every source is reduced to a row per member before the join.
    """
    tx = TRANSACTIONS.reduce(TRANSACTIONS.clean(transactions))
    last = F.max(F.struct("transaction_date", "membership_expire_date", "is_auto_renew", "is_cancel",
                          "payment_plan_days", "actual_amount_paid", "payment_method_id"))
    paid = tx.groupBy("msno").agg(
        last.alias("last"), F.count(F.lit(1)).alias("payments"), F.avg("is_auto_renew").alias("renewing"),
        F.avg("is_cancel").alias("cancelling"), F.avg("actual_amount_paid").alias("mean_paid"))
    paid = paid.select(
        "msno", "payments", "renewing", "cancelling", "mean_paid", F.unix_date("last.transaction_date").alias("last_paid_on"),
        F.unix_date("last.membership_expire_date").alias("expires_on"), "last.is_auto_renew", "last.is_cancel",
        "last.payment_plan_days", "last.actual_amount_paid", "last.payment_method_id")
    gender = F.lower(F.trim("gender"))
    known = MEMBERS.reduce(MEMBERS.clean(members)).select(
        "msno", "city", F.when(F.col("bd").between(10, 100), F.col("bd")).alias("age"), "registered_via",
        (gender == "male").cast("int").alias("male"),
        F.unix_date(parse_day("registration_init_time")).alias("registered_on"))
    heard = USER_LOGS.reduce(USER_LOGS.clean(logs)).withColumn(
        "total_secs", F.when(F.col("total_secs").between(0, DAY_SECONDS), F.col("total_secs")))
    rows = paid.join(known, "msno", "left").join(usage_summary(heard), "msno", "left")
    return rows.select("msno", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                 for c in rows.columns if c != "msno"])


def member_labels(labels: DataFrame) -> DataFrame:
    """One label per member whose labels agree; members with both labels have none."""
    return (labels.where("msno IS NOT NULL").groupBy("msno")
            .agg(F.min("is_churn").alias("label"), F.max("is_churn").alias("most"))
            .where("label = most").select("msno", F.col("label").cast("double").alias("label")))


def fit_risk(rows: DataFrame) -> PipelineModel | None:
    """A forest over all columns but key, side and label; none without members of both kinds.

    Rows are put in a fixed order first, as a forest draws its samples by their place. Each row keeps
    its place in every tree: the same forest grows, without walking down from the roots at every level.
    """
    if rows.select("label").distinct().count() < 2:
        return None
    features = [c for c in rows.columns if c not in ("msno", "split", "label")]
    forest = RandomForestClassifier(numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=SEED, cacheNodeIds=True)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), forest]).fit(
        rows.repartition("msno").sortWithinPartitions(*rows.columns))


def ordered_share(scored: DataFrame, score: str = "churn_probability", label: str = "label") -> float | None:
    """The share of pairs of one churned and one staying member in which the churned one scores higher.

    Ties count half. This is the area under the ROC curve, which follows from sorted scores
    without forming pairs. Without members of both kinds there is no pair and no share.
    """
    if scored.select(label).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC",
                                         numBins=0).evaluate(scored.select(score, label))


def score_members(spark: SparkSession, features: DataFrame, labels: DataFrame, root: str) -> DataFrame:
    """Fit on the labelled members of the train side and score everybody.

    Below ``root`` lie the ``model``, the ``scored`` members and ``quality``: the share of pairs of
    test members in the right order. A fifth of the members is on the test side, by their key alone.
    """
    split_by_member(features).write.parquet(f"{root}/features")
    rows = spark.read.parquet(f"{root}/features")
    labelled = rows.join(member_labels(labels), "msno")
    model = fit_risk(labelled.where("split = 'train'"))
    if model is None:
        scored = rows.withColumn("churn_probability", F.lit(0.5))
    else:
        scored = saved(model, f"{root}/model").transform(rows).withColumn(
            "churn_probability", vector_to_array("probability")[1])
    scored.select("msno", "split", "churn_probability").write.parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    unseen = scored.where("split = 'test'").join(member_labels(labels), "msno")
    spark.createDataFrame([(unseen.count(), ordered_share(unseen))], "test_members BIGINT, ordered_share DOUBLE").write.parquet(
        f"{root}/quality")
    return scored


def member_churn_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [load(spark, tables_dir, name) for name in ("member_transactions", "subscribers", "listening_logs")]
    return score_members(spark, payer_features(*tables), load(spark, tables_dir, "churn_labels"),
                         new_workspace(spark, "churn_risk"))
