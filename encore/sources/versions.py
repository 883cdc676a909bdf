"""Tables kept as one plain Parquet folder per version, with the rows each version changed.

The caller gives version numbers and times. Storing a version that exists already fails and
leaves it as it is; other versions are never touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.changes import TIMESTAMP, VERSION


def store_version(rows: DataFrame, changed: DataFrame, root: str, version: int, time: datetime) -> DataFrame:
    """Store a version's ``changed`` rows (data columns and ``_change_type``), then all its ``rows``.

    Returns the stored rows.
    """
    changed.withColumn(TIMESTAMP, F.lit(time)).write.parquet(f"{root}/changes/{VERSION}={version}")
    rows.write.parquet(f"{root}/rows/{version}")
    return read_version(rows.sparkSession, root, version)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The table's rows at a version, in that version's columns."""
    return spark.read.parquet(f"{root}/rows/{version}")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The change rows of all versions; columns that a version lacks read NULL."""
    changes = spark.read.option("mergeSchema", "true").parquet(f"{root}/changes")
    return changes.withColumn(VERSION, F.col(VERSION).cast("bigint"))
