"""Unique, stable 64-bit ids for rows, appended batch by batch.

A new batch is numbered with :func:`encore.operators.ranking.with_row_index` starting
above the largest id already stored, and the numbered rows are stored at once, so an
id never moves once written. Numbering is distributed: each partition is counted and
offset; no task sees more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ranking import with_row_index


def assign_ids(rows: DataFrame, id_col: str = "id", existing: DataFrame | None = None) -> DataFrame:
    """Number ``rows`` with distinct BIGINT ids above every id in ``existing`` (from 1)."""
    start = F.lit(1).cast("bigint")
    if existing is not None:
        start = F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0)).cast("bigint") + F.lit(1)
    out = with_row_index(rows, id_col, start)
    return out.select(id_col, *[c for c in rows.columns])


def append_with_ids(spark: SparkSession, rows: DataFrame, path: str, id_col: str = "id") -> DataFrame:
    """Number ``rows`` above the ids stored at ``path`` and append them there.
    Returns the stored table read back."""
    try:
        existing = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        existing = None
    numbered = assign_ids(rows, id_col, existing)
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)
