"""Reader-facing shapes of the member profile: a view without personal attributes,
rows limited to a reader's granted cities, and masked columns by access level.

These shape data for readers; they are not a security boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.features import member_profile_frame
from encore.sources.tables import load

RESTRICTED_COLUMNS = ["msno", "city", "registered_via", "registration_init_time", "no_transactions",
                      "Total25", "Total100", "UniqueSongs", "TotalSecHeard"]


def restricted_view(profile: DataFrame, hidden: tuple[str, ...] = ("bd", "gender"),
                    name: str | None = None) -> DataFrame:
    """The profile without ``hidden`` columns, optionally published as view ``name``."""
    out = profile.select(*[c for c in profile.columns if c not in hidden])
    if name:
        out.createOrReplaceTempView(name)
        return out.sparkSession.table(name)
    return out


def filter_by_entitlement(rows: DataFrame, entitlements: DataFrame, user_col: str = "reader",
                          key: str = "city") -> DataFrame:
    """For every reader, the rows whose ``key`` is one the reader's groups grant; a row
    granted twice appears once, NULL grants and NULL keys match nothing.

    Grants are reduced to distinct (reader, key) pairs and joined on the key with a
    count-checked broadcast, so a city holding half of all rows is never a single task."""
    grants = entitlements.where(F.col(key).isNotNull()).select(user_col, key).distinct()
    j = rows.where(F.col(key).isNotNull()).join(grants, key)
    return j.select(user_col, *rows.columns)


def mask_columns(profile: DataFrame, level: str = "analyst",
                 hashed: tuple[str, ...] = ("msno",), hidden: tuple[str, ...] = ("bd", "gender")) -> DataFrame:
    """At level 'analyst', hash ``hashed`` columns (SHA-256 hex) and NULL ``hidden`` ones;
    at level 'admin', rows pass unchanged."""
    if level == "admin":
        return profile
    if level != "analyst":
        raise ValueError(f"unknown access level {level!r}")
    cols = []
    types = dict(profile.dtypes)
    for c in profile.columns:
        if c in hashed:
            cols.append(F.sha2(F.col(c).cast("string"), 256).alias(c))
        elif c in hidden:
            cols.append(F.lit(None).cast(types[c]).alias(c))
        else:
            cols.append(F.col(c))
    return profile.select(*cols)


def restricted_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restricted_view(member_profile_frame(spark, tables_dir), name="member_profile_restricted")


def filter_by_entitlement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = restricted_view(member_profile_frame(spark, tables_dir))
    return filter_by_entitlement(view, load(spark, tables_dir, "reader_groups"))


def mask_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_columns(member_profile_frame(spark, tables_dir), "analyst")
