"""Features, silver cores, star schema, views and metrics against reference SQL."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.plans import features as FE
from encore.plans import ml as ML
from encore.plans import silver as S
from encore.plans import star as ST
from encore.plans import views as V
from tests.helpers import compare_with_sql, duck, duck_rows, rows_of

CASES = [
    ("usage_summary", FE.usage_summary_job, FE.USAGE_SUMMARY_SQL),
    ("index_category", FE.index_category_job, FE.INDEX_CATEGORY_SQL),
    ("member_features", FE.member_features_job, FE.MEMBER_FEATURES_SQL),
    ("check_feature_key", FE.check_feature_key_job, FE.CHECK_FEATURE_KEY_SQL),
    ("churn_data", FE.churn_data_job, FE.CHURN_DATA_SQL),
    ("training_set", FE.training_set_job, FE.TRAINING_SET_SQL),
    ("point_in_time_features", FE.point_in_time_features_job, FE.POINT_IN_TIME_FEATURES_SQL),
    ("weighted_f1", ML.weighted_f1_job, ML.WEIGHTED_F1_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


SILVER = [
    ("members_silver", S.members_silver, "subscribers", S.MEMBERS_SILVER_SQL),
    ("user_logs_silver", S.user_logs_silver, "listening_logs", S.USER_LOGS_SILVER_SQL),
    ("transactions_silver", S.transactions_silver, "member_transactions", S.TRANSACTIONS_SILVER_SQL),
]


@pytest.mark.parametrize("name,fn,table,sql", SILVER, ids=[c[0] for c in SILVER])
def test_silver_cores(spark, sf001, odd_dir, name, fn, table, sql):
    for d in (sf001, odd_dir):
        df = fn(spark.read.parquet(f"{d}/{table}.parquet")).drop("etl_timestamp")
        compare_with_sql(df, d, sql)


def test_star(spark, sf001):
    dim = ST.dim_member_job(spark, sf001)
    rows = dim.collect()
    sks = [r["members_sk"] for r in rows]
    assert len(set(sks)) == len(sks) and min(sks) >= 1
    con = duck(sf001)
    expected = duck_rows(con, f"SELECT count(*) FROM ({S.MEMBERS_SILVER_SQL}) WHERE "
                              "regexp_full_match(registration_init_time, '[0-9]{8}') AND "
                              "try_strptime(registration_init_time, '%Y%m%d') IS NOT NULL")[0][0]
    assert len(rows) == expected
    cal = ST.dim_date(spark)
    assert cal.count() == 6210
    first = cal.orderBy("DateInt").first()
    assert (first["DateInt"], first["Month"], first["DayofWeek"], first["DayOfWeekNumber"]) == \
        (20040101, "January", "Thursday", 5)
    fact = ST.fact_transactions_job(spark, sf001)
    silver = S.transactions_silver(spark.read.parquet(f"{sf001}/member_transactions.parquet"))
    assert fact.count() == silver.count()
    assert fact.where(F.col("members_fk") == 0).count() > 0
    logs = ST.fact_user_logs_job(spark, sf001)
    assert logs.count() == S.user_logs_silver(spark.read.parquet(f"{sf001}/listening_logs.parquet")).count()


def test_star_aggregate_matches_facts(spark, sf001):
    s = ST.star_inputs(spark, sf001)
    dim = ST.dim_member(s["members_silver"]).checkpoint()
    fact = ST.fact_transactions(s["transactions_silver"], dim).checkpoint()
    agg = ST.star_aggregate(fact, dim, ST.dim_date(spark))
    tot = agg.agg(F.sum("transactions"), F.sum("cancellations")).first()
    assert tot[0] == fact.count()
    assert tot[1] == fact.where(F.col("is_cancel_flag")).count()
    # brute force for one group
    cal = ST.dim_date(spark).select(F.col("DateInt").alias("transaction_date_fk"), "YearMonthInt")
    joined = fact.join(cal, "transaction_date_fk", "left").join(
        dim.select(F.col("members_sk").alias("members_fk"), "city_cd"), "members_fk", "left")
    brute = joined.groupBy("YearMonthInt", "city_cd").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("actual_amount_paid").alias("paid_amount"),
        F.sum("plan_list_price").alias("list_amount"), F.sum("discount_applied").cast("bigint").alias("discount"),
        F.count_if("is_cancel_flag").alias("cancellations"), F.countDistinct("msno").alias("members"))
    assert Counter(rows_of(agg)) == Counter(rows_of(brute, agg.columns))


def test_quality_report(spark, sf001):
    rep = {(r["dataset"], r["rule"]): r for r in ST.quality_report_job(spark, sf001).collect()}
    assert len(rep) == 8
    subs = spark.read.parquet(f"{sf001}/subscribers.parquet")
    m = rep[("members", "msno_nullcheck")]
    assert m["passed"] + m["failed"] == subs.count()
    assert m["failed"] == subs.where(F.col("msno").isNull()).count()
    s = ST.star_inputs(spark, sf001)
    dim = ST.dim_member(s["members_silver"])
    for name, fact in (("fact_transactions", ST.fact_transactions(s["transactions_silver"], dim)),
                       ("fact_user_logs", ST.fact_user_logs(s["user_logs_silver"], dim))):
        known, rows = fact.agg(F.count_if(F.col("members_fk") > 0), F.count(F.lit(1))).first()
        found = rep[(name, "members_fk_isnull")]
        assert (found["passed"], found["failed"]) == (known, rows - known) and rows > known > 0


def test_views(spark, sf001):
    profile = FE.member_profile_job(spark, sf001)
    keys = [r["msno"] for r in profile.select("msno").collect()]
    assert len(keys) == len(set(keys)) > 0
    again = FE.member_profile_job(spark, sf001)
    assert Counter(rows_of(again)) == Counter(rows_of(profile))
    view = V.restricted_view_job(spark, sf001)
    assert view.columns == V.RESTRICTED_COLUMNS and view.count() == len(keys)
    masked = V.mask_columns_job(spark, sf001)
    assert masked.where(F.col("bd").isNotNull() | F.col("gender").isNotNull()).count() == 0
    assert masked.where(F.length("msno") != 64).count() == 0
    ent = V.filter_by_entitlement_job(spark, sf001)
    groups = spark.read.parquet(f"{sf001}/reader_groups.parquet").where(F.col("city").isNotNull())
    grants = {(r["reader"], r["city"]) for r in groups.collect()}
    vrows = view.collect()
    expected = Counter((rd, r["msno"]) for r in vrows for (rd, c) in grants if c == r["city"])
    got = Counter((r["reader"], r["msno"]) for r in ent.collect())
    assert got == expected


def test_entitlement_counts_a_city_once_per_reader(spark):
    # made-up rows: one hot city, a reader in two overlapping groups, a reader in no group
    rows = spark.createDataFrame([(f"m{i}", 1 if i % 3 else 2) for i in range(300)] + [("mx", None)],
                                 "msno STRING, city INT")
    ent = spark.createDataFrame([("a", "g1", 1), ("a", "g2", 1), ("b", "g3", 2), ("c", None, None)],
                                "reader STRING, group_name STRING, city INT")
    assert Counter(r["reader"] for r in V.filter_by_entitlement(rows, ent).collect()) == {"a": 200, "b": 100}


def test_member_profile_keeps_other_members(spark, sf0001, tmp_path):
    # made-up table: a member that the feeds don't know must survive the refresh
    source = FE.member_profile_frame(spark, sf0001).checkpoint()
    kept = source.limit(1).withColumn("msno", F.lit("made-up member"))
    name = f"member_profile_{uuid.uuid4().hex[:8]}"
    FE.refresh_profile(spark, name, kept, str(tmp_path))
    first = Counter(rows_of(FE.member_profile_job(spark, sf0001, name)))
    assert any("made-up member" in row for row in first)
    assert sum(first.values()) == source.count() + 1


def test_split_by_member(spark, sf001):
    churn = FE.churn_data_frame(spark, sf001)
    out = ML.split_by_member(churn)
    per = out.groupBy("msno").agg(F.countDistinct("split").alias("k"), F.first("split").alias("s"))
    assert per.where(F.col("k") > 1).count() == 0
    n = per.count()
    share = per.where(F.col("s") == "test").count() / n
    assert n < 1000 or abs(share - 0.2) <= 0.02
    again = ML.split_by_member(churn.repartition(3))
    assert Counter(rows_of(again)) == Counter(rows_of(out))


def test_later_listening_changes_no_features(spark, sf001):
    """Listening on or after the last transactions' days leaves every row as it was."""
    transactions, logs = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("member_transactions", "listening_logs"))
    day = "20170215"
    paid = transactions.where(F.col("transaction_date") <= day)
    before = FE.point_in_time_features(paid, logs)
    after = FE.point_in_time_features(paid, logs.where(F.col("date") < day))
    assert before.count() == after.count() > 0
    assert before.exceptAll(after).isEmpty()


def test_listening_before_a_transaction(spark):
    """All rows are made up for the test."""
    paid = spark.createDataFrame(
        [("a", "20170103", "20170203"), ("a", "20170103", None), ("a", "20170101", "20170103"), ("b", "20170103", None)],
        "msno string, transaction_date string, membership_expire_date string")
    paid = paid.select("*", *[F.lit(1).alias(c) for c in S.TRANSACTIONS.columns if c not in paid.columns])
    heard = [("a", "20170101", 1, None), ("a", "20170101", 2, 5.0), ("a", "20170102", 4, None), ("a", "20170103", 8, 9.0),
             ("a", "20170230", 16, 9.0), ("a", None, 32, 9.0)]
    heard = spark.createDataFrame(heard, "msno string, date string, num_25 int, total_secs double")
    heard = heard.select("*", F.lit("1").alias("num_50"), *[
        F.lit(None if c == "num_100" else 3).cast("int").alias(c) for c in ("num_75", "num_985", "num_100", "num_unq")])
    found = FE.point_in_time_features(paid, heard).collect()
    first, second = dt.date(2017, 1, 1), dt.date(2017, 1, 3)
    summary = (2, 6, None, 3.0, 5.0, dt.date(2017, 1, 2))
    assert {tuple(r) for r in found} == {
        ("a", second, dt.date(2017, 2, 3), *summary), ("a", second, None, *summary),
        ("a", first, second, 0, None, None, None, None, None), ("b", second, None, 0, None, None, None, None, None)}
