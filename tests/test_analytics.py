"""Analyst queries against DuckDB reference statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.plans import analytics as A
from tests.helpers import compare_with_sql, rows_of

CASES = [
    ("table_counts", A.table_counts_job, A.TABLE_COUNTS_SQL),
    ("paid_by_city", A.paid_by_city_job, A.PAID_BY_CITY_SQL),
    ("members_by_month", A.members_by_month_job, A.MEMBERS_BY_MONTH_SQL),
    ("monthly_growth", A.monthly_growth_job, A.MONTHLY_GROWTH_SQL),
    ("members_by_year", A.members_by_year_job, A.MEMBERS_BY_YEAR_SQL),
    ("new_vs_old", A.new_vs_old_job, A.NEW_VS_OLD_SQL),
    ("renewal_breakdown", A.renewal_breakdown_job, A.RENEWAL_BREAKDOWN_SQL),
    ("renewal_rates", A.renewal_rates_job, A.RENEWAL_RATES_SQL),
    ("payment_distribution", A.payment_distribution_job, A.PAYMENT_DISTRIBUTION_SQL),
    ("listening_distribution", A.listening_distribution_job, A.LISTENING_DISTRIBUTION_SQL),
    ("box_stats", A.box_stats_job, A.BOX_STATS_SQL),
    ("listening_histogram", A.listening_histogram_job, A.LISTENING_HISTOGRAM_SQL),
    ("tenure_vs_listening", A.tenure_vs_listening_job, A.TENURE_VS_LISTENING_SQL),
    ("listening_by_gender", A.listening_by_gender_job, A.LISTENING_BY_GENDER_SQL),
    ("churn_by_segment", A.churn_by_segment_job, A.CHURN_BY_SEGMENT_SQL),
    ("member_tenure_cohorts", A.member_tenure_cohorts_job, A.MEMBER_TENURE_COHORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    n = compare_with_sql(job(spark, sf001), sf001, sql)
    assert n > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


def test_sorted_outputs(spark, sf001):
    paid = [r[0] for r in rows_of(A.paid_by_city_job(spark, sf001), ["PaidAmount"])]
    assert paid == sorted(paid, key=lambda v: (v is None, -(v or 0)))
    months = [r[0] for r in rows_of(A.monthly_growth_job(spark, sf001), ["registration_month"])]
    assert months[0] is None or months == sorted(months)
    g = A.monthly_growth_job(spark, sf001).collect()
    assert g[0]["growth"] == 1.0


def test_box_stats_approx_ranks(spark, sf001):
    """Approximate quartiles are amounts whose rank is within 1% of n of the exact rank."""
    rows = A.payment_distribution_job(spark, sf001).where(F.col("amount_paid").isNotNull()).collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r["city"], []).append(r["amount_paid"])
    got = {r["city"]: r for r in A.box_stats_approx_job(spark, sf001).collect()}
    assert set(got) == set(by_city)
    for city, vals in by_city.items():
        vals.sort()
        n = len(vals)
        r = got[city]
        assert (r["n"], r["min_amount"], r["max_amount"]) == (n, vals[0], vals[-1])
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i for i, x in enumerate(vals) if x == v]
            # where no rank lies within 1% of n, it must be the nearest one
            nearest = abs(round(p * (n - 1)) - p * (n - 1))
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= max(0.01 * n, nearest) + 1e-9


def test_cohorts_on_known_rows(spark):
    """Members a, b and c signed up in January, d in March; all rows are made up for the test."""
    members = spark.createDataFrame([("a", "20160105"), ("b", "20160131"), ("c", "20160115"), ("d", "20160301"),
                                     ("e", "20160230")], "msno string, registration_init_time string")
    seen = spark.createDataFrame([("a", "20160101"), ("a", "20160201"), ("a", "20160229"), ("b", "20160228"), ("d", "20160305"),
                                  ("x", "20160501"), (None, "20160601"), ("a", "2016-07-01")], "msno string, transaction_date string")
    found = A.member_tenure_cohorts(seen, members).collect()
    assert {tuple(r) for r in found} == {
        ("2016-01", "2016-02", 3, 2, 2 / 3), ("2016-01", "2016-03", 3, 0, 0.0), ("2016-01", "2016-05", 3, 0, 0.0),
        ("2016-01", "2016-06", 3, 0, 0.0), ("2016-03", "2016-05", 1, 0, 0.0), ("2016-03", "2016-06", 1, 0, 0.0)}


def test_sample_rows_are_table_rows(spark, sf001):
    from collections import Counter
    df = A.sample_rows_job(spark, sf001)
    got = Counter(tuple(r) for r in df.collect())
    assert sum(got.values()) == 5
    table = Counter(tuple(r) for r in spark.read.parquet(f"{sf001}/member_transactions.parquet").collect())
    assert all(table[k] >= v for k, v in got.items())


def test_tenure_holds_the_listening_days_once_after_joining(spark):
    """Made-up rows of a member with two registrations and both cancel flags."""
    logs = spark.createDataFrame([("a", "20170103", 10.0), ("a", "20170103", 20.0), ("a", "20170102", 60.0)],
                                 "msno string, date string, total_secs double")
    members = spark.createDataFrame([("a", "20170101"), ("a", "20170102")], "msno string, registration_init_time string")
    paid = spark.createDataFrame([("a", 0), ("a", 1), ("a", 1)], "msno string, is_cancel int")
    found = A.tenure_vs_listening(logs, members, paid)
    assert {tuple(r) for r in found.collect()} == {
        ("a", flag, days, secs) for flag in (0, 1) for days, secs in ((0, 60.0), (1, 30.0), (2, 15.0))}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above_joins = plan[:plan.index("Join")]
    assert above_joins.count("Aggregate [") == 1 and plan.count("Aggregate [") == 3
