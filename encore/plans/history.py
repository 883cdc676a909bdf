"""Member-table changes, the year-count table's life, and profile history jobs.

The member profile table's history is its change log (``profile_changes``): the six
profile columns plus ``_change_type``, ``_commit_version`` and ``_commit_timestamp``.
States, differences, restores and audits are computed from that log alone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import utc_instant, year_prefix
from encore.operators import changes as C
from encore.operators.dedup import latest_by_key
from encore.operators.ids import append_with_ids
from encore.session import new_workspace
from encore.sources.tables import PROFILE_COLUMNS, load, register_table
from encore.sources.versions import read_version, store_version

MEMBER_ORDER = ["registration_init_time", "city", "bd", "gender", "registered_via"]
LAST_YEAR_START = "2017-01-01T00:00:00"

# ---------------------------------------------------------------- member table changes


def latest_member_rows(members: DataFrame) -> DataFrame:
    """One row per member: the most recently landed, ties by the profile columns (NULL losing)."""
    return latest_by_key(members, ["msno"], ["landed_at", *MEMBER_ORDER])


def latest_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_member_rows(load(spark, tables_dir, "subscribers"))


def _store_members(spark: SparkSession, rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Store the member table after a change, with the rows that changed."""
    return store_version(rows, changed, new_workspace(spark, "members"), 1, datetime.now(timezone.utc))


def delete_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete members registered in 2009; store and output the table afterwards."""
    kept, removed = C.delete_where(load(spark, tables_dir, "subscribers"),
                                   year_prefix("registration_init_time") == "2009")
    return _store_members(spark, kept, C.with_change(removed, "delete"))


def update_where_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset implausible ages (below 0 or above 100) to 0 with gender NULL; store and output the table."""
    bd = F.col("bd")
    rows, old, new = C.update_where(load(spark, tables_dir, "subscribers"), (bd < 0) | (bd > 100),
                                    {"bd": F.lit(0).cast("int"), "gender": F.lit(None).cast("string")})
    return _store_members(spark, rows, C.update_images(old, new))


def split_by_landing(members: DataFrame, cutoff: str = LAST_YEAR_START) -> tuple[DataFrame, DataFrame]:
    """Rows landed before ``cutoff`` (UTC) and the rest."""
    before = F.col("landed_at") < utc_instant(cutoff)
    return members.where(before), members.where(~before)


def upsert_source(rows: DataFrame) -> DataFrame:
    """One row per non-NULL member (latest landed, ties by profile columns); NULL-key rows all stay."""
    keyed = latest_member_rows(rows.where(F.col("msno").isNotNull()))
    return keyed.unionByName(rows.where(F.col("msno").isNull()))


def upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this year's member records into the older member table on msno."""
    target, later = split_by_landing(load(spark, tables_dir, "subscribers"))
    return _store_members(spark, *C.upsert(target, upsert_source(later), ["msno"]))


def assign_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number member rows in two batches (before 2017 and after), storing each batch."""
    first, second = split_by_landing(load(spark, tables_dir, "subscribers"))
    path = f"{new_workspace(spark, 'member_ids')}/ids"
    append_with_ids(spark, first, path)
    return append_with_ids(spark, second, path)


# ---------------------------------------------------------------- year counts


def members_gold(members: DataFrame) -> DataFrame:
    """Member rows per registration year, the year being the first four characters."""
    return members.groupBy(year_prefix("registration_init_time").alias("years")) \
        .agg(F.count(F.lit(1)).alias("count"))


MEMBERS_GOLD_SQL = """
SELECT substr(registration_init_time, 1, 4) AS years, count(*)::BIGINT AS count
FROM subscribers GROUP BY 1
"""


def members_gold_job(spark: SparkSession, tables_dir: str, table_name: str = "members_gold") -> DataFrame:
    """Store the year counts as a table, register it by name and read it back."""
    path = f"{new_workspace(spark, 'members_gold')}/members_gold"
    members_gold(load(spark, tables_dir, "subscribers")).write.parquet(path)
    register_table(spark, table_name, path, comment="member rows per registration year",
                   properties={"quality": "gold"})
    return spark.table(table_name)


def with_usage(rows: DataFrame, seed: int = 10) -> DataFrame:
    """A copy of each (years, count) row with ``usage``: a uniform draw times 10 times count."""
    return rows.withColumn("usage", F.rand(seed) * F.lit(10) * F.col("count"))


def append_evolving_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append usage-carrying copies to the stored year counts; older rows read NULL usage."""
    path = f"{new_workspace(spark, 'members_gold')}/members_gold"
    gold = members_gold(load(spark, tables_dir, "subscribers"))
    gold.write.parquet(path)
    with_usage(spark.read.parquet(path)).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select("years", "count", "usage")


YEAR_ROW = ("2004", 450000)
UPSERT_ROWS = [("2009", 50000), ("2021", 250000), ("2012", 35000)]


def year_counts_lifecycle(spark: SparkSession, members: DataFrame, root: str,
                          start: datetime = datetime(2017, 4, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Replay the year-count table's life below ``root``, one version a minute from ``start``:
    0 create, 1-6 insert (2004, 450000), 7 delete 2009, 8 set 2010 to 50000,
    9 upsert three years, 10 append copies with usage, 11 restore version 9.
    Returns the last version's rows."""
    schema = "years STRING, count BIGINT"

    def store(version: int, rows: DataFrame, changed: DataFrame) -> DataFrame:
        return store_version(rows, changed, root, version, start + timedelta(minutes=version))

    first = members_gold(members)
    rows = store(0, first, C.with_change(first, "insert"))
    for version in range(1, 7):
        new = spark.createDataFrame([YEAR_ROW], schema)
        rows = store(version, rows.unionByName(new), C.with_change(new, "insert"))
    kept, removed = C.delete_where(rows, F.col("years") == "2009")
    rows = store(7, kept, C.with_change(removed, "delete"))
    rows, old, new = C.update_where(rows, F.col("years") == "2010", {"count": F.lit(50000).cast("bigint")})
    rows = store(8, rows, C.update_images(old, new))
    rows = store(9, *C.upsert(rows, spark.createDataFrame(UPSERT_ROWS, schema), ["years"]))
    copies = with_usage(rows).checkpoint()  # drawn once, for the rows and the changes
    wide = store(10, C.append_evolving(rows, copies), C.with_change(copies, "insert"))
    restored = read_version(spark, root, 9)
    back = C.bag_diff(wide, restored.withColumn("usage", F.lit(None).cast("double")), wide.columns)
    return store(11, restored, back)


def year_counts_lifecycle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_counts_lifecycle(spark, load(spark, tables_dir, "subscribers"), new_workspace(spark, "year_counts"))


# ---------------------------------------------------------------- profile history


def _profile_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "profile_changes")


def as_of_version_job(spark: SparkSession, tables_dir: str, version: int = 20) -> DataFrame:
    return C.as_of_version(_profile_log(spark, tables_dir), version, PROFILE_COLUMNS)


def as_of_timestamp_job(spark: SparkSession, tables_dir: str,
                        instant: str = "2017-04-06T03:00:00") -> DataFrame:
    return C.as_of_timestamp(_profile_log(spark, tables_dir), utc_instant(instant), PROFILE_COLUMNS)


def snapshot_diff_job(spark: SparkSession, tables_dir: str, old: int = 20, new: int = 40) -> DataFrame:
    return C.snapshot_diff(_profile_log(spark, tables_dir), old, new, PROFILE_COLUMNS)


def changes_since_job(spark: SparkSession, tables_dir: str, version: int = 30) -> DataFrame:
    return C.changes_since(_profile_log(spark, tables_dir), version)


def history_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.history_summary(_profile_log(spark, tables_dir))


def restore_version_job(spark: SparkSession, tables_dir: str, version: int = 20) -> DataFrame:
    """Change rows that make ``version`` current again, appended to the history as the next
    version (the appended part is stored beside the log, which is read-only here)."""
    log = _profile_log(spark, tables_dir)
    current = int(log.agg(F.max(C.VERSION)).first()[0])
    rows = C.restore(log, version, current, PROFILE_COLUMNS)
    path = f"{new_workspace(spark, 'profile_history')}/appended"
    rows.withColumn(C.TIMESTAMP, F.current_timestamp()).write.partitionBy(C.VERSION).parquet(path)
    # declared, since the version is a folder name and equal states leave no file to infer from
    return spark.read.schema(log.select(*PROFILE_COLUMNS, C.CHANGE_TYPE, C.VERSION).schema).parquet(path)


def compact_history_job(spark: SparkSession, tables_dir: str, version: int = 20) -> DataFrame:
    """Store the profile history with the changes up to ``version`` folded into a snapshot.

    Rows lie in one folder per version, so reading the snapshot opens no later change."""
    log = _profile_log(spark, tables_dir)
    path = f"{new_workspace(spark, 'profile_history')}/folded"
    folded = C.fold_history(log, version, PROFILE_COLUMNS)
    folded.repartition(C.VERSION, F.pmod(F.xxhash64(*PROFILE_COLUMNS), F.lit(64))).write.partitionBy(C.VERSION).parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(*log.columns)


def refresh_aggregate_job(spark: SparkSession, tables_dir: str, start: int = 20, end: int = 40) -> DataFrame:
    """Profile counts per city at ``start``, brought to ``end`` from change rows alone."""
    log = _profile_log(spark, tables_dir)
    start_counts = C.as_of_version(log, start, PROFILE_COLUMNS).groupBy("city") \
        .agg(F.count(F.lit(1)).alias("members"))
    changes = log.where((F.col(C.VERSION) > start) & (F.col(C.VERSION) <= end))
    return C.refresh_aggregate(start_counts, changes, ["city"], "members")


# ---------------------------------------------------------------- reference SQL

_PROFILE_COLS_SQL = "msno, city, bd, gender, registered_via, registration_init_time"
_SIGN_SQL = ("CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1 "
             "WHEN _change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END")


def _as_of_sql(version_expr: str) -> str:
    return f"""
SELECT {_PROFILE_COLS_SQL} FROM (
  SELECT {_PROFILE_COLS_SQL}, sum({_SIGN_SQL}) AS n FROM profile_changes
  WHERE _commit_version <= {version_expr} GROUP BY ALL) s,
  range(1, CAST(greatest(n, 0) AS BIGINT) + 1)
"""


AS_OF_VERSION_SQL = _as_of_sql("20")
AS_OF_TIMESTAMP_SQL = _as_of_sql(
    "(SELECT max(_commit_version) FROM profile_changes "
    "WHERE _commit_timestamp <= TIMESTAMPTZ '2017-04-06 03:00:00+00')")


def _diff_sql(old: int, new: int, extra: str = "") -> str:
    return f"""
WITH c AS (
  SELECT {_PROFILE_COLS_SQL},
         greatest(sum(CASE WHEN _commit_version <= {new} THEN {_SIGN_SQL} ELSE 0 END), 0)
       - greatest(sum(CASE WHEN _commit_version <= {old} THEN {_SIGN_SQL} ELSE 0 END), 0) AS d
  FROM profile_changes GROUP BY ALL)
SELECT {_PROFILE_COLS_SQL}, CASE WHEN d > 0 THEN 'insert' ELSE 'delete' END AS _change_type{extra}
FROM c, range(1, CAST(abs(d) AS BIGINT) + 1) WHERE d <> 0
"""


COMPACT_HISTORY_SQL = f"""
WITH net AS (
  SELECT {_PROFILE_COLS_SQL}, sum({_SIGN_SQL}) AS c FROM profile_changes
  WHERE _commit_version <= 20 GROUP BY ALL)
SELECT {_PROFILE_COLS_SQL}, CASE WHEN c > 0 THEN 'insert' ELSE 'delete' END AS _change_type, 20::BIGINT AS _commit_version,
       (SELECT max(_commit_timestamp) FROM profile_changes WHERE _commit_version <= 20) AS _commit_timestamp
FROM net, range(1, abs(c)::BIGINT + 1)
UNION ALL
SELECT {_PROFILE_COLS_SQL}, _change_type, _commit_version, _commit_timestamp
FROM profile_changes WHERE _commit_version > 20
"""
SNAPSHOT_DIFF_SQL = _diff_sql(20, 40)
RESTORE_VERSION_SQL = _diff_sql(40, 20, ", 41::BIGINT AS _commit_version")

CHANGES_SINCE_SQL = f"""
SELECT {_PROFILE_COLS_SQL}, _change_type, _commit_version, _commit_timestamp
FROM profile_changes WHERE _commit_version >= 30
"""

HISTORY_SUMMARY_SQL = """
SELECT _commit_version, max(_commit_timestamp) AS _commit_timestamp,
       count(*) FILTER (WHERE _change_type = 'insert') AS rows_inserted,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS rows_updated,
       count(*) FILTER (WHERE _change_type = 'delete') AS rows_deleted
FROM profile_changes GROUP BY 1 ORDER BY 1
"""

REFRESH_AGGREGATE_SQL = f"""
SELECT city, sum(n)::BIGINT AS members FROM (
  SELECT city, count(*) AS n FROM ({_as_of_sql("20")}) GROUP BY city
  UNION ALL
  SELECT city, sum({_SIGN_SQL}) AS n FROM profile_changes
  WHERE _commit_version > 20 AND _commit_version <= 40 GROUP BY city)
GROUP BY city HAVING sum(n) > 0
"""

DELETE_WHERE_SQL = """
SELECT * FROM subscribers WHERE NOT coalesce(substr(registration_init_time, 1, 4) = '2009', false)
"""

UPDATE_WHERE_SQL = """
SELECT msno, city,
       CASE WHEN coalesce(bd < 0 OR bd > 100, false) THEN 0 ELSE bd END AS bd,
       CASE WHEN coalesce(bd < 0 OR bd > 100, false) THEN NULL ELSE gender END AS gender,
       registered_via, registration_init_time, landed_at
FROM subscribers
"""

LATEST_BY_KEY_SQL = """
SELECT msno, city, bd, gender, registered_via, registration_init_time, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY landed_at DESC NULLS LAST,
      registration_init_time DESC NULLS LAST, city DESC NULLS LAST, bd DESC NULLS LAST,
      gender DESC NULLS LAST, registered_via DESC NULLS LAST) AS rn
  FROM subscribers) WHERE rn = 1
"""

UPSERT_SQL = """
WITH t AS (SELECT * FROM subscribers WHERE landed_at < TIMESTAMPTZ '2017-01-01 00:00:00+00'),
l AS (SELECT * FROM subscribers WHERE NOT (landed_at < TIMESTAMPTZ '2017-01-01 00:00:00+00')),
s AS (
  SELECT msno, city, bd, gender, registered_via, registration_init_time, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY msno ORDER BY landed_at DESC NULLS LAST,
        registration_init_time DESC NULLS LAST, city DESC NULLS LAST, bd DESC NULLS LAST,
        gender DESC NULLS LAST, registered_via DESC NULLS LAST) AS rn
    FROM l WHERE msno IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * FROM l WHERE msno IS NULL)
SELECT * FROM t WHERE msno IS NULL OR msno NOT IN (SELECT msno FROM s WHERE msno IS NOT NULL)
UNION ALL
SELECT s.* FROM t JOIN s ON t.msno = s.msno
UNION ALL
SELECT * FROM s WHERE msno IS NULL OR msno NOT IN (SELECT msno FROM t WHERE msno IS NOT NULL)
"""
