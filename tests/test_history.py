"""Table changes, stored versions and change-log history."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from encore.operators import changes as C
from encore.plans import history as H
from encore.session import new_workspace
from encore.sources.tables import PROFILE_COLUMNS
from encore.sources.versions import read_changes, read_version, store_version
from tests.helpers import assert_same_bag, compare_with_sql, rows_of

CASES = [
    ("as_of_version", H.as_of_version_job, H.AS_OF_VERSION_SQL),
    ("as_of_timestamp", H.as_of_timestamp_job, H.AS_OF_TIMESTAMP_SQL),
    ("snapshot_diff", H.snapshot_diff_job, H.SNAPSHOT_DIFF_SQL),
    ("restore_version", H.restore_version_job, H.RESTORE_VERSION_SQL),
    ("compact_history", H.compact_history_job, H.COMPACT_HISTORY_SQL),
    ("changes_since", H.changes_since_job, H.CHANGES_SINCE_SQL),
    ("history_summary", H.history_summary_job, H.HISTORY_SUMMARY_SQL),
    ("refresh_aggregate", H.refresh_aggregate_job, H.REFRESH_AGGREGATE_SQL),
    ("members_gold", H.members_gold_job, H.MEMBERS_GOLD_SQL),
    ("delete_where", H.delete_where_job, H.DELETE_WHERE_SQL),
    ("update_where", H.update_where_job, H.UPDATE_WHERE_SQL),
    ("latest_by_key", H.latest_by_key_job, H.LATEST_BY_KEY_SQL),
    ("upsert", H.upsert_job, H.UPSERT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert compare_with_sql(job(spark, sf001), sf001, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


def test_diff_replays_to_new_state(spark, sf001):
    log = spark.read.parquet(f"{sf001}/profile_changes.parquet")
    cols = ["msno", "city", "bd", "gender", "registered_via", "registration_init_time"]
    old = Counter(rows_of(C.as_of_version(log, 20, cols)))
    new = Counter(rows_of(C.as_of_version(log, 40, cols)))
    diff = H.snapshot_diff_job(spark, sf001).collect()
    ins = Counter(tuple(r[c] for c in cols) for r in diff if r["_change_type"] == "insert")
    dels = Counter(tuple(r[c] for c in cols) for r in diff if r["_change_type"] == "delete")
    assert old - dels + ins == new and not (dels - old)


def test_refresh_equals_recompute(spark, sf001):
    log = spark.read.parquet(f"{sf001}/profile_changes.parquet")
    cols = ["msno", "city", "bd", "gender", "registered_via", "registration_init_time"]
    full = C.as_of_version(log, 40, cols).groupBy("city").agg(F.count(F.lit(1)).alias("members"))
    assert_same_bag(rows_of(H.refresh_aggregate_job(spark, sf001)), rows_of(full))


def test_year_counts_lifecycle(spark, sf001):
    members = spark.read.parquet(f"{sf001}/subscribers.parquet")
    root = new_workspace(spark, "t-years")
    v11 = H.year_counts_lifecycle(spark, members, root)
    v9, v10 = read_version(spark, root, 9), read_version(spark, root, 10)
    assert v9.columns == ["years", "count"] and v11.columns == ["years", "count"]
    assert v10.columns == ["years", "count", "usage"]
    assert Counter(rows_of(v11)) == Counter(rows_of(v9))
    assert v10.count() == 2 * v9.count()
    assert v10.where(F.col("usage").isNull()).count() == v9.count()
    assert v11.where((F.col("years") == "2004") & (F.col("count") == 450000)).count() == 6
    assert not v9.where(F.col("years") == "2009").where(F.col("count") != 50000).count()
    log = read_changes(spark, root)
    for version in range(12):  # the change rows alone give every version's rows
        rows = read_version(spark, root, version)
        assert Counter(rows_of(C.as_of_version(log, version, rows.columns))) == Counter(rows_of(rows))
    summary = C.history_summary(log).collect()
    assert [r["_commit_version"] for r in summary] == list(range(12))
    assert summary[7]["rows_deleted"] >= 0 and summary[1]["rows_inserted"] == 1


def test_upsert_edge_cases(spark):
    schema = "k STRING, v INT"
    # made-up rows: duplicate target keys, NULL keys, a NULL source value
    target = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], schema)
    source = spark.createDataFrame([("a", None), ("c", 5), (None, 6)], schema)
    merged, changes = C.upsert(target, source, ["k"])
    assert Counter(rows_of(merged)) == Counter([("a", None), ("a", None), (None, 3), ("b", 4),
                                                ("c", 5), (None, 6)])
    kinds = Counter(r["_change_type"] for r in changes.collect())
    assert kinds == Counter({"insert": 2, "update_preimage": 2, "update_postimage": 2})
    again, changes2 = C.upsert(merged.where(F.col("k").isNotNull()), source.where(F.col("k").isNotNull()), ["k"])
    assert Counter(rows_of(again)) == Counter(rows_of(merged.where(F.col("k").isNotNull())))
    assert changes2.count() == 0
    with pytest.raises(ValueError):
        C.upsert(target, spark.createDataFrame([("a", 1), ("a", 2)], schema), ["k"])
    empty, ch = C.upsert(target, spark.createDataFrame([], schema), ["k"])
    assert Counter(rows_of(empty)) == Counter(rows_of(target)) and ch.count() == 0


def test_assign_ids(spark, sf001):
    out = H.assign_ids_job(spark, sf001)
    members = spark.read.parquet(f"{sf001}/subscribers.parquet")
    rows = out.collect()
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids)) == members.count() and min(ids) >= 1
    cutoff = H.utc_instant(H.LAST_YEAR_START)
    first = out.where(F.col("landed_at") < cutoff).agg(F.max("id")).first()[0]
    second = out.where(F.col("landed_at") >= cutoff).agg(F.min("id")).first()[0]
    assert second > first
    assert Counter(rows_of(out.drop("id"))) == Counter(rows_of(members))


def test_append_evolving(spark, sf001):
    out = H.append_evolving_job(spark, sf001)
    gold = H.members_gold(spark.read.parquet(f"{sf001}/subscribers.parquet"))
    n = gold.count()
    assert out.count() == 2 * n and out.where(F.col("usage").isNull()).count() == n
    bad = out.where(F.col("usage").isNotNull() & ((F.col("usage") < 0) |
                    ((F.col("usage") >= F.col("count") * 10) & (F.col("count") > 0))))
    assert bad.count() == 0


def test_stored_versions(spark):
    # made-up rows: a NULL condition must keep the row
    df = spark.createDataFrame([("2009",), (None,), ("2010",)], "y STRING")
    root, time = new_workspace(spark, "t-del"), datetime(2020, 1, 1, tzinfo=timezone.utc)
    store_version(df, C.with_change(df, "insert"), root, 0, time)
    kept, removed = C.delete_where(df, F.col("y") == "2009")
    stored = store_version(kept, C.with_change(removed, "delete"), root, 1, time)
    with pytest.raises(AnalysisException):  # a version is stored once
        store_version(df, C.with_change(df, "insert"), root, 1, time)
    assert Counter(rows_of(stored)) == Counter([(None,), ("2010",)])
    assert Counter(rows_of(read_version(spark, root, 0))) == Counter([("2009",), (None,), ("2010",)])
    assert read_changes(spark, root).count() == 4


def test_restoring_the_current_version_changes_nothing(spark, sf0001):
    latest = spark.read.parquet(f"{sf0001}/profile_changes.parquet").agg(F.max("_commit_version")).first()[0]
    same = H.restore_version_job(spark, sf0001, int(latest))
    assert same.count() == 0
    older = H.restore_version_job(spark, sf0001)
    assert dict(older.dtypes)["_commit_version"] == "bigint" and older.schema == same.schema


def test_folded_history_reads_the_same(spark, sf001, odd_dir):
    for tables in (sf001, odd_dir):
        log = spark.read.parquet(f"{tables}/profile_changes.parquet")
        folded = C.fold_history(log, 20, PROFILE_COLUMNS).checkpoint()
        assert folded.count() < log.count()
        for version in (20, 21, 33, 40):
            old, new = (C.as_of_version(h, version, PROFILE_COLUMNS) for h in (log, folded))
            assert old.count() == new.count() and old.exceptAll(new).isEmpty()
        again = C.fold_history(folded, 20, PROFILE_COLUMNS)
        assert again.count() == folded.count() and folded.exceptAll(again).isEmpty()


def test_rows_repeat_in_blocks(spark):
    rows = spark.createDataFrame([("a", 25_001), ("b", 10_000), ("c", 1), ("d", 0), ("e", -2)], "k string, n bigint")
    assert {tuple(r) for r in C.repeat_rows(rows, "n").groupBy("k").count().collect()} == {
        ("a", 25_001), ("b", 10_000), ("c", 1)}
