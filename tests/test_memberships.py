"""Membership periods and monthly counts, on rows made up for the tests and against day-by-day SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.plans import memberships as M
from encore.plans.impact import ATTRIBUTE_IMPACT_SQL, attribute_impact_job
from tests.helpers import compare_with_sql

CASES = [("membership_periods", M.membership_periods_job, M.MEMBERSHIP_PERIODS_SQL),
         ("active_members_by_month", M.active_members_by_month_job, M.ACTIVE_MEMBERS_BY_MONTH_SQL),
         ("monthly_churn_labels", M.monthly_churn_labels_job, M.MONTHLY_CHURN_LABELS_SQL),
         ("earned_revenue", M.earned_revenue_job, M.EARNED_REVENUE_SQL),
         ("attribute_impact", attribute_impact_job, ATTRIBUTE_IMPACT_SQL)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_day_by_day_sql(spark, sf001, odd_dir, name, job, sql):
    for tables in (sf001, odd_dir):
        assert compare_with_sql(job(spark, tables), tables, sql) > 0


def _transactions(spark, rows, plan_days=30, cancelled=()):
    """Transactions of (member, day, expiry), both as text."""
    return spark.createDataFrame([(m, 1, plan_days, 99, 99, 1, day, end, int(m in cancelled)) for m, day, end in rows],
                                 "msno string, payment_method_id int, payment_plan_days int, plan_list_price int, "
                                 "actual_amount_paid int, is_auto_renew int, transaction_date string, "
                                 "membership_expire_date string, is_cancel int")


def _periods(spark, rows):
    return sorted(tuple(r) for r in M.membership_periods(_transactions(spark, rows)).collect())


def test_renewals_join_and_cancellations_cut(spark):
    day = dt.date
    assert _periods(spark, [
        ("renews", "20160101", "20160131"), ("renews", "20160131", "20160229"), ("renews", "20160301", "20160315"),
        ("pauses", "20160101", "20160110"), ("pauses", "20160112", "20160120"),
        ("cancels", "20160101", "20160331"), ("cancels", "20160210", "20160201"),
        ("cut short", "20160101", "20160331"), ("cut short", "20160210", "20160215"),
        ("never", "20160105", "20160101"),
        ("twice a day", "20160101", "20160105"), ("twice a day", "20160101", "20160103"),
        (None, "20160101", "20160105"), ("no expiry", "20160101", None), ("no day", "20160230", "20160301"),
    ]) == [
        ("cancels", day(2016, 1, 1), day(2016, 2, 9)),
        ("cut short", day(2016, 1, 1), day(2016, 2, 15)),
        ("pauses", day(2016, 1, 1), day(2016, 1, 10)), ("pauses", day(2016, 1, 12), day(2016, 1, 20)),
        ("renews", day(2016, 1, 1), day(2016, 3, 15)),
        ("twice a day", day(2016, 1, 1), day(2016, 1, 5)),
    ]


def test_repeats_change_no_period(spark):
    rows = [("a", "20160101", "20160131"), ("a", "20160115", "20160301"), ("b", "20160201", "20160202")]
    assert _periods(spark, rows) == _periods(spark, rows[::-1] + rows)


def test_months_add_up(spark):
    transactions = _transactions(spark, [
        ("stays", "20160110", "20160420"), ("leaves", "20160105", "20160229"), ("within", "20160203", "20160210"),
        ("back", "20160101", "20160131"), ("back", "20160215", "20160331"), ("late", "20160430", "20160430")])
    found = M.active_members_by_month(M.membership_periods(transactions), transactions)
    assert [tuple(r) for r in found.collect()] == [
        ("2016-01", 3, 3, 0, None), ("2016-02", 3, 0, 0, 0.0), ("2016-03", 2, 0, 1, 1 / 3), ("2016-04", 1, 1, 2, 1.0)]


def test_no_transactions(spark):
    empty = _transactions(spark, []).limit(0)
    assert M.active_members_by_month(M.membership_periods(empty), empty).isEmpty()


def test_labels_of_members_due(spark):
    transactions = _transactions(spark, [
        ("renews late", "20160105", "20160210"), ("renews late", "20160311", "20160410"),
        ("too late", "20160105", "20160210"), ("too late", "20160312", "20160410"),
        ("early", "20160105", "20160210"), ("early", "20160131", "20160510"),
        ("gone", "20160105", "20160210"), ("gone", "20160215", "20160310"), ("latest", "20160430", "20160530")], cancelled=("gone",))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in M.monthly_churn_labels(transactions).collect()}
    day = dt.date(2016, 2, 10)
    assert found == {("renews late", "2016-02"): (day, 0), ("too late", "2016-02"): (day, 1), ("gone", "2016-02"): (day, 1),
                     ("gone", "2016-03"): (dt.date(2016, 3, 10), 1)}


def test_revenue_is_spread_over_the_plan(spark):
    versions = spark.createDataFrame([("a", dt.date(2016, 1, 1), dt.date(2016, 1, 30), 5), ("a", dt.date(2016, 1, 31), None, 6)],
                                     "member_num_nk string, valid_from date, valid_to date, city_cd int")
    paid = _transactions(spark, [("a", "20160130", None), ("a", "20160131", None), ("b", "20160228", None)], plan_days=33)
    found = {(r["month"], r["city"]): round(r["earned"] / 3, 9) for r in M.earned_revenue(paid, versions).collect()}
    assert found == {("2016-01", 5): 2.0, ("2016-02", 5): 29.0, (None, 5): 2.0, ("2016-01", 6): 1.0, ("2016-02", 6): 29.0,
                     (None, 6): 3.0, ("2016-02", None): 2.0, (None, None): 31.0}
