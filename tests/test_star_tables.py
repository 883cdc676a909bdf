"""Star tables as they are stored: values, rule counts and file sizes."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators.layout import file_count
from encore.plans import star
from encore.session import new_workspace
from tests.helpers import compare_with_sql

MEMBERS = "msno string, city int, bd int, gender string, registered_via int, registration_init_time string"
TRANSACTIONS = ("msno string, payment_method_id int, payment_plan_days int, plan_list_price int, actual_amount_paid int, "
                "is_auto_renew int, transaction_date date, membership_expire_date date, is_cancel int")


def test_facts_keep_unknown_members_and_count_them(spark):
    root = new_workspace(spark, "test-star")
    members = spark.createDataFrame(
        [("a", 1, 30, None, 7, "20160102"), ("b", 2, 0, "male", 9, "20170230"), ("c", 3, 0, "female", 9, None)], MEMBERS)
    dim = star.store_dim_member(spark, members, root)
    assert [tuple(r) for r in dim.collect()] == [(1, "a", 1, 30, "", 7, dt.date(2016, 1, 2))]

    day, end = dt.date(2017, 1, 31), dt.date(2017, 3, 2)
    paid = spark.createDataFrame([("a", 41, 30, 149, 100, 1, day, end, 0), ("b", 41, 30, 99, 99, 0, day, end, 1),
                                  (None, 41, 30, 99, 0, 0, day, end, 0)], TRANSACTIONS)
    fact = star.store_table(spark, star.fact_transactions(paid, dim), root, "fact_transactions", star.FACT_RULES)
    found = fact.select("transaction_date_fk", "membership_expire_date_fk", "members_fk", "msno", "discount_applied",
                        "is_auto_renew_flag", "is_cancel_count").collect()
    assert {tuple(r) for r in found} == {
        (20170131, 20170302, 1, "a", 49, True, 0), (20170131, 20170302, 0, "b", 0, False, 1),
        (20170131, 20170302, 0, None, 99, False, 0)}
    counts = {tuple(r) for r in star.read_rule_counts(spark, root).collect()}
    assert counts == {("dim_member", "registration_date_nullcheck", 1, 2), ("fact_transactions", "members_fk_isnull", 1, 2)}


def test_files_follow_the_stored_size(spark):
    root = new_workspace(spark, "test-star")
    stored = star.store_table(spark, star.dim_date(spark), root, "dim_date", target_bytes=10_000)
    assert stored.count() == star.dim_date(spark).count()
    assert file_count(spark, f"{root}/dim_date") > 2
    ranges = stored.groupBy(F.input_file_name()).agg(F.min("DateInt").alias("a"), F.max("DateInt").alias("b")).orderBy("a").collect()
    assert all(x["b"] < y["a"] for x, y in zip(ranges, ranges[1:], strict=False))


def test_member_history_matches_sql(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        found = star.dim_member_history_job(spark, tables)
        assert found.select("members_sk").distinct().count() == found.count() == found.where("members_sk > 0").count()
        compare_with_sql(found.drop("members_sk"), tables, star.MEMBER_VERSIONS_SQL)


def test_versions_of_a_member_follow_each_other(spark):
    rows = [("a", 1, 30, None, 7, "20160101"), ("a", 1, 30, "", 3, "20160101"), ("a", 2, 30, "male", 7, "20160301"),
            ("a", 2, 30, "male", 7, "20160301"), ("b", None, 0, "x", 9, "20160230"), (None, 1, 1, "x", 9, "20160101")]
    found = star.member_versions(spark.createDataFrame(rows, MEMBERS)).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, 30, "", 3, dt.date(2016, 1, 1), dt.date(2016, 2, 29), False),
        ("a", 2, 30, "male", 7, dt.date(2016, 3, 1), None, True)]
