"""Churn risk of members: the measure against all pairs, and the scored table."""

from __future__ import annotations

import random

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from encore.plans import churn_risk as R
from encore.session import new_workspace
from encore.sources.tables import load


def test_share_of_ordered_pairs(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(6) / 5, float(draw.random() < 0.3)) for _ in range(200)]  # many ties
    pairs = [(a, b) for a, churned in rows if churned for b, stays in rows if not stays]
    expected = sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)
    found = R.ordered_share(spark.createDataFrame(rows, "churn_probability double, label double"))
    assert abs(found - expected) < 1e-9
    assert R.ordered_share(spark.createDataFrame([(0.5, 1.0)], "churn_probability double, label double")) is None


def test_only_agreeing_labels_count(spark):
    rows = [("a", 1), ("a", 1), ("b", 0), ("b", 1), ("c", None), ("d", 0), ("d", None), (None, 1)]
    found = R.member_labels(spark.createDataFrame(rows, "msno string, is_churn int")).collect()
    assert {tuple(r) for r in found} == {("a", 1.0), ("d", 0.0)}


def test_every_payer_is_scored(spark, sf001):
    names = ("member_transactions", "subscribers", "listening_logs")
    features = R.payer_features(*[load(spark, sf001, name) for name in names])
    labels, root = load(spark, sf001, "churn_labels"), new_workspace(spark, "t-risk")
    scored = R.score_members(spark, features, labels, root)
    payers = load(spark, sf001, "member_transactions").where(
        "msno IS NOT NULL AND try_to_date(transaction_date, 'yyyyMMdd') IS NOT NULL AND length(transaction_date) = 8")
    assert scored.count() == payers.select("msno").distinct().count()
    assert scored.where("churn_probability IS NULL OR churn_probability NOT BETWEEN 0 AND 1").isEmpty()
    assert spark.read.parquet(f"{root}/quality").first()["ordered_share"] > 0.6

    # labels of the test side take no part in fitting
    tested = scored.where("split = 'test'").select("msno")
    turned = labels.join(tested, "msno").select("msno", (1 - F.col("is_churn")).alias("is_churn")).unionByName(
        labels.join(tested, "msno", "left_anti"))
    again = R.score_members(spark, features, turned, new_workspace(spark, "t-risk"))
    near = again.withColumnRenamed("churn_probability", "other").join(scored, ["msno", "split"])
    assert near.where("abs(other - churn_probability) > 1e-9").isEmpty() and near.count() == scored.count()


def test_labels_of_one_kind_give_a_constant(spark):
    features = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "msno string, payments double")
    labels = spark.createDataFrame([("a", 1), ("b", 1)], "msno string, is_churn int")
    scored = R.score_members(spark, features, labels, new_workspace(spark, "t-risk"))
    assert [r["churn_probability"] for r in scored.collect()] == [0.5, 0.5]


def test_forest_keeps_the_place_of_each_row(spark):
    """It is the forest that grows without that, and no level walks down from the roots again."""
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("msno"), (F.col("id") % 7).cast("double").alias("payments"),
        (F.col("id") % 5).cast("double").alias("songs"), (F.col("id") * 3 % 7 > 3).cast("double").alias("label"))
    assembler, forest = R.fit_risk(rows).stages
    assert forest.getCacheNodeIds()
    plain = RandomForestClassifier(numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=R.SEED).fit(
        assembler.transform(rows.repartition("msno").sortWithinPartitions(*rows.columns)))
    assert [tree.toDebugString.split("\n", 1)[1] for tree in forest.trees] == [
        tree.toDebugString.split("\n", 1)[1] for tree in plain.trees]
