"""Churn model: training beats the majority class, a reloaded model scores the same."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from encore.plans import ml as ML
from encore.plans.features import training_set_frame
from encore.session import new_workspace


def test_train_score_and_reload(spark, sf001):
    root = new_workspace(spark, "t-model")
    m = ML.train_churn_model(spark, sf001, root).first()
    assert m["test_rows"] > 0
    assert m["weighted_f1"] > m["majority_f1"], m
    rows = training_set_frame(spark, sf001).checkpoint()
    first = ML.score(root, rows, f"{root}/scored1")
    second = ML.score(root, rows, f"{root}/scored2")
    assert first.count() == rows.count()
    key = rows.columns
    diff = first.exceptAll(second).count() + second.exceptAll(first).count()
    assert diff == 0
    assert set(r[0] for r in first.select("prediction").distinct().collect()) <= {0.0, 1.0}
    labelled = first.where(F.col("is_churn").isNotNull())
    metrics = {r["label"]: r["f1"] for r in ML.class_metrics(labelled).collect()}
    top = labelled.groupBy("is_churn").count().orderBy(F.col("count").desc()).first()["is_churn"]
    base = {r["label"]: r["f1"] for r in ML.class_metrics(labelled.withColumn("prediction", F.lit(top))).collect()}
    assert metrics["weighted"] > base["weighted"]
    assert key == [c for c in first.columns if c != "prediction"]


def test_training_in_a_session_that_observes_rows(spark, sf001):
    """A session that has counted rows while writing them still scores with new models."""
    counted = Observation("rows")
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("n")).collect()
    assert counted.get == {"n": 3}
    found = ML.select_classifier(spark, sf001, new_workspace(spark, "t-search"), budget_seconds=0.0).collect()
    assert [r["chosen"] for r in found] == [True] and found[0]["weighted_f1"] > 0.5


def test_random_split_share(spark, sf001):
    rows = training_set_frame(spark, sf001)
    out = ML.random_split(rows).checkpoint()
    n = out.count()
    assert n == rows.count()
    share = out.where(F.col("split") == "test").count() / n
    assert n < 10000 or abs(share - 0.2) <= 0.01


def test_class_metrics_on_fixed_predictions(spark):
    # made-up labels and predictions with known metrics
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "is_churn INT, prediction INT")
    m = {r["label"]: r for r in ML.class_metrics(df).collect()}
    assert abs(m["1"]["f1"] - 0.5) < 1e-9
    assert abs(m["0"]["f1"] - 2 / 3) < 1e-9
    assert abs(m["weighted"]["f1"] - (0.5 * 2 + (2 / 3) * 3) / 5) < 1e-9
    assert m["weighted"]["support"] == 5


@pytest.fixture(scope="module")
def many_genders(spark):
    """Made-up training rows whose gender text has more labels than a tree tells apart."""
    return spark.range(600).select(
        (F.col("id") % 3 == 0).cast("int").alias("is_churn"), (F.col("id") % 3).cast("int").alias("is_cancel"),
        F.when(F.col("id") < 400, "NA").otherwise(F.concat(F.lit("broken line "), F.col("id") % 100)).alias("gender"),
        F.lit("20150301").alias("registration_init_time")).checkpoint()


def test_training_with_many_gender_labels(spark, many_genders):
    model = ML.build_pipeline(many_genders, ML.default_classifier()).fit(many_genders)
    assert ML.evaluate(ML.saved(model, new_workspace(spark, "t-labels")), many_genders)["weighted_f1"] == 1.0


@pytest.mark.parametrize("name", ["decision_tree", "gradient_boosted_trees"])
def test_every_tree_candidate_takes_many_gender_labels(many_genders, name):
    classifier = next(found for kind, _, found in ML.candidates() if kind == name)
    if name == "gradient_boosted_trees":
        classifier = classifier.copy().setMaxIter(2)
    model = ML.build_pipeline(many_genders, classifier).fit(many_genders)
    assert ML.evaluate(model, many_genders)["weighted_f1"] == 1.0


def test_scoring_keeps_rows_whatever_their_gender_label(spark, many_genders):
    root = new_workspace(spark, "t-unseen")
    ML.saved(ML.build_pipeline(many_genders, ML.default_classifier()).fit(many_genders), f"{root}/model")
    unseen = many_genders.withColumn("gender", F.concat("gender", F.lit(" unseen")))
    rows = many_genders.unionByName(unseen).unionByName(many_genders.withColumn("gender", F.lit(None).cast("string")))
    scored = ML.score(root, rows, f"{root}/scored")
    assert scored.count() == 1800 and scored.where("prediction IS NULL").isEmpty()
