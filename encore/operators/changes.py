"""Row-level table changes and history over ordinary DataFrames.

A table's history is a DataFrame of change rows: the data columns plus
``_change_type`` ('insert', 'delete', 'update_preimage', 'update_postimage'),
``_commit_version`` and ``_commit_timestamp``. Tables are bags: identical rows may
repeat, so a state is rebuilt by counting, per distinct row, the rows that add it
(+1: insert, post-image) minus the rows that remove it (-1: delete, pre-image), NULL
equal to NULL, and repeating each row that many times. That is one aggregation with
map-side combining; no step gathers a key or a group of copies into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
META = [CHANGE_TYPE, VERSION, TIMESTAMP]

ADDS = ("insert", "update_postimage")
REMOVES = ("delete", "update_preimage")


def _and(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def sign() -> Column:
    """+1 for rows that add a row to the state, -1 for rows that remove one."""
    t = F.col(CHANGE_TYPE)
    return F.when(t.isin(*ADDS), F.lit(1)).when(t.isin(*REMOVES), F.lit(-1)).otherwise(F.lit(0))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish).

    Repeats come in blocks, so that no long list is held for a row that occurs very often."""
    n, block = F.col(count_col).cast("bigint"), F.lit(10_000).cast("bigint")
    return (df.where(F.col(count_col) > 0)
            .withColumn("_done", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, block)))
            .withColumn("_rep", F.explode(F.sequence(F.col("_done") + 1, F.least(n, F.col("_done") + block))))
            .drop("_done", "_rep", count_col))


def with_change(df: DataFrame, change_type: str, version: int | None = None,
                timestamp: Column | None = None) -> DataFrame:
    out = df.withColumn(CHANGE_TYPE, F.lit(change_type))
    if version is not None:
        out = out.withColumn(VERSION, F.lit(version).cast("bigint"))
    if timestamp is not None:
        out = out.withColumn(TIMESTAMP, timestamp)
    return out


# ---------------------------------------------------------------- writes


def delete_where(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Rows kept (condition false or NULL) and rows removed (condition true)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.where(~hit), df.where(hit)


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign ``values`` on rows where ``cond`` is true, all from the old values.

    Returns (new table, pre-images, post-images); the images cover the changed rows.
    """
    hit = F.coalesce(cond, F.lit(False))
    new_cols = [F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                for c in df.columns]
    pre = df.where(hit)
    post = pre.select(*[values[c].alias(c) if c in values else F.col(c) for c in df.columns])
    return df.select(*new_cols), pre, post


def update_images(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change rows of an update from its pre- and post-images."""
    return with_change(old, "update_preimage").unionByName(with_change(new, "update_postimage"))


def check_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise when a non-NULL key occurs on more than one row."""
    present = _and([F.col(k).isNotNull() for k in keys])
    dup = df.where(present).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"source repeats key {[dup[0][k] for k in keys]}; one row per key is required")


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """MERGE ``source`` into ``target`` on ``keys``: every target row whose key equals a
    source key is replaced by that source row (k matching rows give k copies); target
    rows without a match stay; source rows without a match are inserted. NULL keys never
    match. Source columns are cast to the target's types. Returns (new table, change rows
    without version); replacing a row by an identical row records no change.

    One full outer join on the keys, stored so that both results read it; rows with a NULL
    key go around it. The source must not repeat a non-NULL key.
    """
    check_unique_keys(source, keys)
    cols = target.columns
    source = source.select(*[F.col(c).cast(kind).alias(c) for c, kind in target.dtypes])
    keyed = _and([F.col(k).isNotNull() for k in keys])
    s = source.where(keyed).select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_s_in"))
    t = target.where(keyed).withColumn("_t_in", F.lit(True))
    j = t.join(s, _and([F.col(k) == F.col(f"_s_{k}") for k in keys]), "full_outer").checkpoint()
    s_in, t_in = F.col("_s_in").isNotNull(), F.col("_t_in").isNotNull()
    new = [F.col(f"_s_{c}").alias(c) for c in cols]
    merged = (j.select(*[F.when(s_in, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
              .unionByName(target.where(~keyed)).unionByName(source.where(~keyed)))
    changed = j.where(s_in & t_in & ~_and([F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cols]))
    changes = (with_change(j.where(~t_in).select(*new).unionByName(source.where(~keyed)), "insert")
               .unionByName(update_images(changed.select(*cols), changed.select(*new))))
    return merged, changes


def append_evolving(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that may bring new columns; missing columns read NULL."""
    return target.unionByName(rows, allowMissingColumns=True)


# ---------------------------------------------------------------- reading history


def row_counts(history: DataFrame, columns: list[str], until_version: int | Column | None = None) -> DataFrame:
    """Net count per distinct row of ``columns`` over the history up to a version."""
    h = history if until_version is None else history.where(F.col(VERSION) <= until_version)
    return h.groupBy(*columns).agg(F.sum(sign()).alias("_count"))


def as_of_version(history: DataFrame, version: int | Column, columns: list[str]) -> DataFrame:
    """The table as it stood at ``version``: rows with a positive net count, repeated."""
    return repeat_rows(row_counts(history, columns, version), "_count")


def version_at(history: DataFrame, ts: Column) -> DataFrame:
    """One-row frame: the greatest version committed at or before ``ts`` (NULL if none)."""
    return history.where(F.col(TIMESTAMP) <= ts).agg(F.max(VERSION).alias("_v"))


def as_of_timestamp(history: DataFrame, ts: Column, columns: list[str]) -> DataFrame:
    """The table as it stood at instant ``ts``; empty if no version is that early."""
    v = version_at(history, ts).scalar()
    return repeat_rows(row_counts(history.where(F.col(VERSION) <= v), columns), "_count")


def changes_since(history: DataFrame, version: int) -> DataFrame:
    """Change rows from ``version`` on, inclusive."""
    return history.where(F.col(VERSION) >= version)


def bag_diff(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Change rows turning bag ``old`` into bag ``new``: per distinct row with a copies
    in old and b in new, b - a inserts or a - b deletes. Rows compare with NULL = NULL."""
    counts = (old.select(*columns, F.lit(-1).alias("_d"))
              .unionByName(new.select(*columns, F.lit(1).alias("_d")))
              .groupBy(*columns).agg(F.sum("_d").alias("_d")))
    ins = repeat_rows(counts.where(F.col("_d") > 0).withColumnRenamed("_d", "_n"), "_n")
    dels = repeat_rows(counts.where(F.col("_d") < 0).withColumn("_n", -F.col("_d")).drop("_d"), "_n")
    return with_change(ins, "insert").unionByName(with_change(dels, "delete"))


def snapshot_diff(history: DataFrame, from_version: int, to_version: int, columns: list[str]) -> DataFrame:
    """Change rows turning the state at ``from_version`` into the state at ``to_version``.

    Both states come out of one aggregation over the history: per distinct row, the net
    count up to each version, clamped at 0 as in :func:`as_of_version`."""
    v = F.col(VERSION)
    counts = (history.where(v <= max(from_version, to_version)).groupBy(*columns)
              .agg(F.sum(F.when(v <= from_version, sign()).otherwise(0)).alias("_a"),
                   F.sum(F.when(v <= to_version, sign()).otherwise(0)).alias("_b"))
              .select(*columns, (F.greatest("_b", F.lit(0)) - F.greatest("_a", F.lit(0))).alias("_d")))
    ins = repeat_rows(counts.where(F.col("_d") > 0).withColumnRenamed("_d", "_n"), "_n")
    dels = repeat_rows(counts.where(F.col("_d") < 0).withColumn("_n", -F.col("_d")).drop("_d"), "_n")
    return with_change(ins, "insert").unionByName(with_change(dels, "delete"))


def restore(history: DataFrame, to_version: int, current_version: int, columns: list[str],
            timestamp: Column | None = None) -> DataFrame:
    """Change rows, as version ``current_version + 1``, that make ``to_version`` current."""
    rows = snapshot_diff(history, current_version, to_version, columns) \
        .withColumn(VERSION, F.lit(current_version + 1).cast("bigint"))
    return rows if timestamp is None else rows.withColumn(TIMESTAMP, timestamp)


def fold_history(history: DataFrame, version: int, columns: list[str]) -> DataFrame:
    """The history with everything up to ``version`` replaced by its net effect.

    Each distinct row that was added more often than removed becomes that many inserts, and one
    removed more often that many deletes, all committed at ``version`` at its latest time. Later
    change rows stay as they are. ``version`` and later ones read the same as before, and folding
    again changes nothing.
    """
    old = history.where(F.col(VERSION) <= version)
    net = row_counts(old, columns).select(
        *columns, F.when(F.col("_count") > 0, "insert").otherwise("delete").alias(CHANGE_TYPE),
        F.lit(version).cast("bigint").alias(VERSION), old.agg(F.max(TIMESTAMP)).scalar().alias(TIMESTAMP),
        F.abs("_count").alias("_count"))
    return repeat_rows(net, "_count").select(*history.columns).unionByName(history.where(F.col(VERSION) > version))


def history_summary(history: DataFrame) -> DataFrame:
    """One row per version: its time and rows inserted, updated and deleted."""
    t = F.col(CHANGE_TYPE)
    return (history.groupBy(VERSION)
            .agg(F.max(TIMESTAMP).alias(TIMESTAMP),
                 F.count_if(t == "insert").alias("rows_inserted"),
                 F.count_if(t == "update_postimage").alias("rows_updated"),
                 F.count_if(t == "delete").alias("rows_deleted"))
            .orderBy(VERSION))


def refresh_aggregate(start: DataFrame, changes: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Bring a per-key row count up to date from change rows alone: add +1 / -1 per
    change row on its key, drop keys whose count reaches 0."""
    delta = changes.groupBy(*keys).agg(F.sum(sign()).cast("bigint").alias(count_col))
    return (start.select(*keys, F.col(count_col).cast("bigint"))
            .unionByName(delta)
            .groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
            .where(F.col(count_col) > 0))
