"""How much of what members do is explained by who they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import parse_day
from encore.plans.silver import (
    MEMBERS,
    MEMBERS_SILVER_SQL,
    TRANSACTIONS,
    TRANSACTIONS_SILVER_SQL,
    USER_LOGS,
    USER_LOGS_SILVER_SQL,
)
from encore.sources.tables import load

FACTORS = ("city", "gender", "registration_year")


def _per_member(rows: DataFrame, measure: str, value: Column) -> DataFrame:
    """A member's number of values, their mean, and their squared distance from it."""
    return (rows.select("msno", value.cast("double").alias("value")).dropna().groupBy("msno")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread"))
            .select(F.lit(measure).alias("measure"), "msno", "n", "mean", (F.col("spread") * F.col("n")).alias("within")))


def attribute_impact(members: DataFrame, transactions: DataFrame, logs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every measure and factor, the share of the variation that lies between the factor's groups.

    Amounts paid, daily listening below 50,000 seconds and churn labels are paired with their member's
    city, gender and year of registration. Values are reduced to one row per member first, so a member
    with very many rows weighs as much as all of them but moves one. Distances are taken from means, not
    from sums of squares, which lose their digits.
    """
    seconds = F.when(F.col("total_secs") < 50_000, F.col("total_secs"))
    values = _per_member(TRANSACTIONS.reduce(TRANSACTIONS.clean(transactions)), "amount_paid", F.col("actual_amount_paid"))
    values = values.union(_per_member(USER_LOGS.reduce(USER_LOGS.clean(logs)), "listening_time", seconds.try_cast("int")))
    values = values.union(_per_member(labels.select("msno", "is_churn").distinct(), "is_churn", F.col("is_churn")))
    known = MEMBERS.reduce(MEMBERS.clean(members)).select("msno", *[F.struct(
        F.lit(factor).alias("factor"), column.cast("string").alias("is")).alias(factor) for factor, column in zip(
            FACTORS, (F.col("city"), F.col("gender"), F.year(parse_day("registration_init_time"))), strict=True)])
    paired = values.join(known, "msno").checkpoint()

    whole = paired.groupBy("measure").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("overall"))
    from_overall = F.col("n") * F.pow(F.col("mean") - F.col("overall"), F.lit(2))
    total = paired.join(whole, "measure").groupBy("measure", "overall").agg(F.sum(F.col("within") + from_overall).alias("total"))
    groups = (paired.select("measure", "n", "mean", F.inline(F.array(*FACTORS))).groupBy("measure", "factor", "is")
              .agg(F.sum("n").alias("size"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"))
              .join(total, "measure"))
    between = F.sum(F.col("size") * F.pow(F.col("mean") - F.col("overall"), F.lit(2)))
    found = groups.groupBy("measure", "factor").agg(
        F.sum("size").alias("rows"), F.count(F.lit(1)).alias("groups"),
        F.when(F.first("total") > 0, F.least(between / F.first("total"), F.lit(1.0))).alias("explained"))
    every = members.sparkSession.createDataFrame(
        [(m, f) for m in ("amount_paid", "listening_time", "is_churn") for f in FACTORS], "measure string, factor string")
    return every.join(found, ["measure", "factor"], "left").fillna(0, ["rows", "groups"])


def attribute_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribute_impact(*[load(spark, tables_dir, name) for name in (
        "subscribers", "member_transactions", "listening_logs", "churn_labels")])


ATTRIBUTE_IMPACT_SQL = f"""
WITH v AS (
  SELECT 'amount_paid' AS measure, msno, actual_amount_paid::DOUBLE AS x FROM ({TRANSACTIONS_SILVER_SQL})
  UNION ALL SELECT 'listening_time', msno, TRY_CAST(trunc(total_secs) AS INT) FROM ({USER_LOGS_SILVER_SQL}) WHERE total_secs < 50000
  UNION ALL SELECT DISTINCT 'is_churn', msno, is_churn FROM churn_labels),
m AS (
  SELECT msno, city::VARCHAR AS city, gender, CASE WHEN regexp_full_match(registration_init_time, '[0-9]{{8}}')
    THEN year(try_strptime(registration_init_time, '%Y%m%d')) END::VARCHAR AS registration_year FROM ({MEMBERS_SILVER_SQL})),
f AS (
  SELECT msno, 'city' AS factor, city AS g FROM m UNION ALL SELECT msno, 'gender', gender FROM m
  UNION ALL SELECT msno, 'registration_year', registration_year FROM m),
p AS (SELECT measure, factor, g, x, avg(x) OVER (PARTITION BY measure, factor) AS overall FROM v JOIN f USING (msno) WHERE x IS NOT NULL),
s AS (SELECT measure, factor, count(*) AS n, avg(x) AS mean, any_value(overall) AS overall, sum((x - overall) ** 2) AS total FROM p GROUP BY measure, factor, g)
SELECT measure, factor, sum(n)::BIGINT AS rows, count(*) AS groups, sum(n * (mean - overall) ** 2) / nullif(sum(total), 0) AS explained
FROM s GROUP BY 1, 2
"""
