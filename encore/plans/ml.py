"""Churn model: splits, training with a held-out evaluation, a bounded model search,
scoring with a reloaded model, and per-class metrics.

Everything runs in MLlib pipelines and DataFrame aggregates: text and NULL features
are handled by pipeline stages that are saved with the model, so a reloaded model
scores raw training rows. Metrics come from a confusion count (at most four rows).
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.features import churn_data_frame, training_set_frame
from encore.session import new_workspace

LABEL = "is_churn"
SEED = 42
#: Values of a category that a tree tells apart (its ``maxBins``).
CATEGORIES = 32


# ---------------------------------------------------------------- splits


def split_by_member(df: DataFrame, key: str = "msno", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' or 'train' from a hash of the member key alone, so a member's
    rows stay together and the split is the same on every run and cluster."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100000))
    return df.withColumn("split", F.when(bucket < int(test_share * 100000), F.lit("test"))
                         .otherwise(F.lit("train")))


def random_split(df: DataFrame, train_share: float = 0.8, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'train' with chance ``train_share``, else 'test' (seeded draw)."""
    return df.withColumn("split", F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test")))


def split_by_member_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_by_member(churn_data_frame(spark, tables_dir))


def random_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_split(training_set_frame(spark, tables_dir))


# ---------------------------------------------------------------- metrics


def class_metrics(df: DataFrame, label: str = LABEL, prediction: str = "prediction",
                  classes: tuple[int, int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, and their support-weighted means."""
    conf = df.groupBy(F.col(label).cast("double").alias("l"),
                      F.col(prediction).cast("double").alias("p")).agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for c in classes:
        aggs += [F.sum(F.when((F.col("l") == c) & (F.col("p") == c), F.col("n")).otherwise(0)).alias(f"tp{c}"),
                 F.sum(F.when(F.col("p") == c, F.col("n")).otherwise(0)).alias(f"pred{c}"),
                 F.sum(F.when(F.col("l") == c, F.col("n")).otherwise(0)).alias(f"sup{c}")]
    a = conf.agg(*aggs)
    rows = []
    for c in classes:
        prec = F.when(F.col(f"pred{c}") > 0, F.col(f"tp{c}") / F.col(f"pred{c}")).otherwise(0.0)
        rec = F.when(F.col(f"sup{c}") > 0, F.col(f"tp{c}") / F.col(f"sup{c}")).otherwise(0.0)
        rows.append(a.select(F.lit(str(c)).alias("label"), prec.cast("double").alias("precision"),
                             rec.cast("double").alias("recall"),
                             F.col(f"sup{c}").cast("bigint").alias("support")))
    per = rows[0].unionByName(rows[1])
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") /
                                      (F.col("precision") + F.col("recall"))).otherwise(0.0))
    tot = F.sum("support")
    weighted = per.agg(
        F.lit("weighted").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / tot).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / tot).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / tot).alias("f1"),
        tot.cast("bigint").alias("support"))
    return per.select("label", "precision", "recall", "f1", "support").unionByName(weighted)


def renewal_rule_predictions(churn: DataFrame) -> DataFrame:
    """Baseline predictions: churn when the plan does not renew itself."""
    return (churn.where(F.col(LABEL).isNotNull() & F.col("is_auto_renew").isNotNull())
            .withColumn("prediction", F.when(F.col("is_auto_renew") == 0, 1).otherwise(0)))


def weighted_f1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_metrics(renewal_rule_predictions(churn_data_frame(spark, tables_dir)))


WEIGHTED_F1_SQL = """
WITH cd AS (
  SELECT c.is_churn AS l, CASE WHEN t.is_auto_renew = 0 THEN 1 ELSE 0 END AS p
  FROM member_transactions t JOIN churn_labels c ON t.msno = c.msno JOIN subscribers m ON t.msno = m.msno
  WHERE c.is_churn IS NOT NULL AND t.is_auto_renew IS NOT NULL),
k AS (SELECT * FROM (VALUES (0), (1)) v(c)),
s AS (
  SELECT k.c, count(*) FILTER (WHERE l = k.c AND p = k.c) AS tp, count(*) FILTER (WHERE p = k.c) AS pr,
         count(*) FILTER (WHERE l = k.c) AS sup
  FROM k, cd GROUP BY k.c),
m AS (
  SELECT c::VARCHAR AS label,
         CASE WHEN pr > 0 THEN tp / pr ELSE 0 END::DOUBLE AS precision,
         CASE WHEN sup > 0 THEN tp / sup ELSE 0 END::DOUBLE AS recall, sup::BIGINT AS support FROM s),
f AS (SELECT label, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
             support FROM m)
SELECT * FROM f
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f
"""


# ---------------------------------------------------------------- model


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (LABEL, "split", "prediction")]


def build_pipeline(df: DataFrame, classifier) -> Pipeline:
    """Registration text becomes a day number, gender an index (unseen labels kept),
    NULL numbers are imputed, and everything is assembled into one vector.

    Gender is free text, so its labels grow with the table. The most frequent ones of ``df`` are
    categories of their own and all others share the one of unseen labels."""
    reg = SQLTransformer(statement=(
        "SELECT *, CAST(datediff(try_to_date(registration_init_time, 'yyyyMMdd'), DATE '1970-01-01') "
        "AS DOUBLE) AS reg_days FROM __THIS__"))
    frequent = (df.where("gender IS NOT NULL").groupBy("gender").count()
                .orderBy(F.desc("count"), "gender").limit(CATEGORIES - 1).collect())
    gender = StringIndexerModel.from_labels([label for label, _ in frequent], "gender", "gender_ix", handleInvalid="keep")
    numeric = [c for c, t in df.dtypes if c in feature_columns(df)
               and t in ("int", "bigint", "double", "float", "smallint")] + ["reg_days"]
    imputed = [f"{c}_imp" for c in numeric]
    imputer = Imputer(inputCols=numeric, outputCols=imputed, strategy="median")
    assembler = VectorAssembler(inputCols=imputed + ["gender_ix"], outputCol="features",
                                handleInvalid="keep")
    classifier = classifier.setFeaturesCol("features").setLabelCol("label")
    label = SQLTransformer(statement=f"SELECT *, CAST({LABEL} AS DOUBLE) AS label FROM __THIS__")
    return Pipeline(stages=[reg, gender, imputer, assembler, label, classifier])


def default_classifier():
    return RandomForestClassifier(numTrees=60, maxDepth=8, seed=SEED)


def _prepared_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = training_set_frame(spark, tables_dir).where(F.col(LABEL).isNotNull())
    # fix every row's side once, so train and test are disjoint whatever is recomputed
    return random_split(rows).checkpoint()


def saved(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted model and load it again.

    A freshly fitted forest holds on to its session, which tasks cannot carry; a loaded one does not.
    """
    model.write().save(path)
    return PipelineModel.load(path)


def _scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(*df.columns, "prediction")


def evaluate(model: PipelineModel, test: DataFrame) -> dict[str, float]:
    metrics = {r["label"]: r for r in class_metrics(_scores(model, test)).collect()}
    counts = test.groupBy(LABEL).count().orderBy(F.col("count").desc(), LABEL).collect()
    majority = counts[0][LABEL] if counts else 0
    base = {r["label"]: r for r in class_metrics(
        test.withColumn("prediction", F.lit(majority))).collect()}
    return {"test_rows": int(metrics["weighted"]["support"] or 0),
            "weighted_f1": float(metrics["weighted"]["f1"] or 0.0),
            "churn_f1": float(metrics["1"]["f1"] or 0.0),
            "majority_f1": float(base["weighted"]["f1"] or 0.0)}


def train_churn_model(spark: SparkSession, tables_dir: str, model_path: str,
                      classifier=None) -> DataFrame:
    """Fit on the train side, save the model, and report held-out F1 against the
    majority-class baseline. The metrics are stored next to the model."""
    split = _prepared_split(spark, tables_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = saved(build_pipeline(train, classifier or default_classifier()).fit(train), f"{model_path}/model")
    m = evaluate(model, test)
    out = spark.createDataFrame([(m["test_rows"], m["weighted_f1"], m["churn_f1"], m["majority_f1"])],
                                "test_rows BIGINT, weighted_f1 DOUBLE, churn_f1 DOUBLE, majority_f1 DOUBLE")
    out.write.mode("errorifexists").parquet(f"{model_path}/metrics")
    return spark.read.parquet(f"{model_path}/metrics")


def train_churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_churn_model(spark, tables_dir, new_workspace(spark, "churn_model"))


def candidates():
    """The searched classifier kinds and settings, cheapest first."""
    return [
        ("logistic_regression", {"regParam": 0.01}, LogisticRegression(maxIter=50, regParam=0.01)),
        ("decision_tree", {"maxDepth": 6}, DecisionTreeClassifier(maxDepth=6, seed=SEED)),
        ("random_forest", {"numTrees": 60, "maxDepth": 8}, RandomForestClassifier(numTrees=60, maxDepth=8, seed=SEED)),
        ("gradient_boosted_trees", {"maxIter": 30, "maxDepth": 5}, GBTClassifier(maxIter=30, maxDepth=5, seed=SEED)),
    ]


def select_classifier(spark: SparkSession, tables_dir: str, model_path: str,
                      budget_seconds: float = 600.0) -> DataFrame:
    """Try the candidates in turn until the time budget is spent; keep the best by
    held-out weighted F1 and save it. One row per candidate tried."""
    split = _prepared_split(spark, tables_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    began = time.monotonic()
    tried = []
    best = None
    for name, params, clf in candidates():
        if tried and time.monotonic() - began > budget_seconds:
            break
        t0 = time.monotonic()
        model = saved(build_pipeline(train, clf).fit(train), f"{model_path}/candidates/{name}")
        m = evaluate(model, test)
        tried.append((name, str(params), m["weighted_f1"], m["churn_f1"], time.monotonic() - t0))
        if best is None or m["weighted_f1"] > best[1]:
            best = (name, m["weighted_f1"], model)
    best[2].write().save(f"{model_path}/model")
    rows = [(n, p, f, c, s, n == best[0]) for n, p, f, c, s in tried]
    return spark.createDataFrame(rows, "candidate STRING, params STRING, weighted_f1 DOUBLE, "
                                       "churn_f1 DOUBLE, fit_seconds DOUBLE, chosen BOOLEAN")


def select_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_classifier(spark, tables_dir, new_workspace(spark, "churn_search"), budget_seconds=300)


def score(model_path: str, rows: DataFrame, out_path: str | None = None) -> DataFrame:
    """Score ``rows`` with the saved model (the label column is not a feature); optionally
    store the scored table."""
    model = PipelineModel.load(f"{model_path}/model")
    scored = _scores(model, rows)
    if out_path:
        scored.write.mode("errorifexists").parquet(out_path)
        return rows.sparkSession.read.parquet(out_path)
    return scored


def score_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model, reload it, and store predictions for every training row."""
    root = new_workspace(spark, "churn_scoring")
    train_churn_model(spark, tables_dir, root)
    return score(root, training_set_frame(spark, tables_dir), f"{root}/scored")
