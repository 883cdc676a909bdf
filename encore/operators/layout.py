"""Table layout and statistics: compaction, clustering, column profiles, caching and
full copies.

Rewrites always go to a new folder (and a table name is re-pointed to it), so readers
switch atomically and the job never deletes files it did not make.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ranking import with_stored_index
from encore.sources.files import file_inventory
from encore.sources.tables import register_table

TARGET_FILE_BYTES = 32 * 1024 * 1024
SAMPLED_ROWS = 100_000


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (listing only)."""
    inv = file_inventory(spark, path).where(~F.col("name").startswith("_") & ~F.col("name").startswith("."))
    return int(inv.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])


def file_count(spark: SparkSession, path: str) -> int:
    inv = file_inventory(spark, path).where(F.col("name").endswith(".parquet"))
    return inv.count()


def files_for(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files hold the data so that none is smaller than the target, unless all fit in one."""
    return max(1, total_bytes // target_bytes)


def compact(spark: SparkSession, source: str, dest: str, target_bytes: int = TARGET_FILE_BYTES,
            columns: list[str] | None = None) -> DataFrame:
    """Rewrite the Parquet table at ``source`` into files of about ``target_bytes`` at ``dest``.

    Rows keep their order, and every file but the last gets the same number of them. Many small
    files take more room than a few large ones with the same rows, so that number is measured: up
    to three files are first written to ``<dest>_sample1``, and again with the number found. It
    is set a little high, so that files reach the target. ``columns`` keeps only those columns
    (such as dropping folder partition columns).
    """
    df = spark.read.parquet(source)
    rows = with_stored_index(df.select(*columns) if columns else df, "_row")
    total, stored = df.count(), stored_bytes(spark, source)
    per_file = max(1, total * target_bytes // max(stored, 1))
    for sample in (f"{dest}_sample1", f"{dest}_sample2") if stored > target_bytes else ():
        whole = total // per_file
        _write_evenly(rows, per_file, sorted({0, whole // 2, max(0, whole - 1)}), sample)
        sampled = spark.read.parquet(sample).count()
        per_file = max(1, int(1.03 * sampled * target_bytes / stored_bytes(spark, sample)))
    _write_evenly(rows, per_file, range(max(1, -(-total // per_file))), dest)
    return spark.read.parquet(dest)


def _write_evenly(rows: DataFrame, per_file: int, files: Sequence[int], dest: str) -> None:
    """Write the numbered rows of some ``files``, each holding the next ``per_file`` rows."""
    file = F.floor(F.col("_row") / per_file).cast("int")
    if not isinstance(files, range):
        rows, file = rows.where(file.isin(files)), F.array_position(F.array(*map(F.lit, files)), file) - 1
    (rows.repartitionById(len(files), file.cast("int")).sortWithinPartitions("_row").drop("_row")
     .write.mode("errorifexists").parquet(dest))


def cluster_by(df: DataFrame, cols: list[str | Column], dest: str, files: int) -> None:
    """Write ``df`` so rows close in ``cols`` (compared in order) share files: a sampled
    range partitioning into ``files`` ranges, each sorted. Parquet min/max statistics
    then let equality and range filters on the leading column skip most files."""
    order = [F.col(c) if isinstance(c, str) else c for c in cols]
    (df.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.mode("errorifexists").parquet(dest))


def cluster_evenly(spark: SparkSession, df: DataFrame, cols: list[str], dest: str, files: int) -> DataFrame:
    """Write ``df`` so that a filter on any one of ``cols`` skips most files.

    Every column's values are cut into equally many ranges that hold about as many rows each, and a
    file takes the rows of one range of each column. A value lies in one range, so with two columns a
    filter opens about the square root of all files. Sorting by one column after the other would help
    the first one only. The ranges come from a sample of about ``SAMPLED_ROWS`` rows, as in a range
    partitioning; they decide where rows lie, not which are kept. Returns the stored rows.
    """
    ranges = math.ceil(round(files ** (1 / len(cols)), 6))
    rows = df.count()
    sample = df.select(*cols).sample(min(1.0, SAMPLED_ROWS / max(rows, 1)), seed=42).toPandas()
    cell = F.lit(0)
    for c in cols:
        values = sample[c].dropna().sort_values().tolist()
        cuts = sorted({values[len(values) * i // ranges] for i in range(1, ranges)}) if values else []
        cell = cell * ranges + (_range_of(F.col(c), cuts) if cuts else F.lit(0))
    df.repartitionById(ranges ** len(cols), cell.cast("int")).sortWithinPartitions(*cols).write.parquet(dest)
    return spark.read.parquet(dest)


def _range_of(value: Column, cuts: list) -> Column:
    """How many of the ascending ``cuts`` are at or below a value, 0 for NULL, by way of every k-th cut."""
    step = math.isqrt(len(cuts)) + 1
    coarse = F.size(F.filter(F.array(*map(F.lit, cuts[::step])), lambda cut: cut <= value))
    near = F.slice(F.array(*map(F.lit, cuts)), F.greatest(coarse - 1, F.lit(0)) * step + 1, F.lit(step))
    return F.greatest(coarse - 1, F.lit(0)) * step + F.size(F.filter(near, lambda cut: cut <= value))


def column_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, distinct non-NULL values, and the smallest and
    largest value in the column's own order, as text (timestamps in UTC).

    Counts, minima and maxima come from one aggregation per table; distinct counts from
    one more, over (column, value) pairs combined map-side."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs += [F.count(c).alias(f"_nn{i}"), F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        a = df.agg(*aggs)
        types = dict(df.dtypes)

        def text(col: Column, t: str) -> Column:
            if t.startswith("timestamp"):
                return F.to_utc_timestamp(col, F.current_timezone()).cast("string")
            return col.cast("string")

        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                     (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                     text(F.col(f"_min{i}"), types[c]).alias("min_value"),
                     text(F.col(f"_max{i}"), types[c]).alias("max_value"))
            for i, c in enumerate(cols)])).alias("s")
        basic = a.select(stack).select("s.*")
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]))
            .alias("p")).select("p.*").where(F.col("v").isNotNull())
        distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        t = (basic.join(distinct, "column_name", "left")
             .select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count",
                     F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
                     "min_value", "max_value"))
        out = t if out is None else out.unionByName(t)
    return out


def analyze(spark: SparkSession, table_names: list[str]) -> None:
    """Gather table and column statistics in the catalog for the optimizer."""
    for t in table_names:
        spark.sql(f"ANALYZE TABLE {t} COMPUTE STATISTICS FOR ALL COLUMNS")


def warm_cache(spark: SparkSession, table_names: list[str]) -> DataFrame:
    """Cache tables (memory, spilling to disk) and scan them once so later reads hit the
    cache. Returns (table_name, row_count, cached)."""
    out = None
    for t in table_names:
        spark.catalog.cacheTable(t, StorageLevel.MEMORY_AND_DISK)
        n = spark.table(t).count()
        part = spark.createDataFrame([(t, n, spark.catalog.isCached(t))],
                                     "table_name STRING, row_count BIGINT, cached BOOLEAN")
        out = part if out is None else out.unionByName(part)
    return out


def copy_table(spark: SparkSession, source: DataFrame, name: str, root: str) -> DataFrame:
    """Independent full copy of ``source`` as table ``name``: written to a new folder below
    ``root`` and the name re-pointed, so an earlier copy is replaced wholly (never merged)
    and later source changes do not reach the copy."""
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    source.write.mode("errorifexists").parquet(path)
    register_table(spark, name, path, comment="full copy", properties={"copy_of": "source"})
    return spark.table(name)
