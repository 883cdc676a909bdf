"""Global row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are materialised once (a checkpoint in the shared folder, which also fixes their
order for any retry), each partition is counted, the counts are turned into start
offsets (one row per partition), and each row adds its position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_row_index(df: DataFrame, name: str = "row_index", start: int | Column = 0,
                   order: list[str | Column] | None = None) -> DataFrame:
    """Add a dense BIGINT ``name`` numbering the rows ``start``, ``start + 1``, ...

    With ``order`` the numbering follows that global sort order (a range-partitioned
    sort); otherwise it follows the stored order of ``df``.
    """
    src = df.orderBy(*order) if order else df
    out = _numbered(_tagged(src).checkpoint(eager=True), name, start)
    return out.orderBy(name) if order else out


def with_stored_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Number the rows of a stored table from 0 as they lie in its files, without another copy.

    For plain table scans only, which read the same rows in the same partitions every time.
    """
    return _numbered(_tagged(df), name, 0)


def _tagged(df: DataFrame) -> DataFrame:
    return df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))


def _numbered(tagged: DataFrame, name: str, start: int | Column) -> DataFrame:
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: bounded by the partition count, safe to broadcast
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POS_BITS)
    return tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (start_col + F.col("_off") + pos).cast("bigint")).drop("_pid", "_mid", "_off")
