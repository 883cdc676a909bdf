"""Silver tables kept current from streams, whatever the batching or arrival order.

Each micro-batch is cleaned (rows breaking a not-NULL rule are dropped and counted),
reduced to one row per key by the feed's total order together with what earlier batches
stored, and written in one append, tagged with the batch id and a write id. Each reduced row
says which change it makes (an insert, an update's post-image, or none), so it is stored once;
only the rows that updates replace (their pre-images) are stored besides. The table is the keyed
reduction of all stored batch rows. Pre-images are stored apart, and payments and listening by month.
A batch reads only the parts that its keys lie in, so what a load of recent days reads does not grow
with the table; a load of members reads all stored members. Because the reduction is a maximum under a total order, neither arrival order nor a replayed batch changes the table. A write's rule counts are stored
last, in one file, and a write without them is ignored: a batch that was cut short counts for
nothing, and its replay takes its place. Of two whole writes of a batch, one is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.operators.changes import CHANGE_TYPE
from encore.operators.dedup import by_key
from encore.operators.quality import holds
from encore.plans.silver import KIND, Feed

BATCH = "_batch_id"
WRITE = "_write_id"
PART = "_part"
#: The columns that the stored rows are foldered by.
FOLDERS = [KIND, PART]


def _whole_writes(spark: SparkSession, store: str) -> DataFrame | None:
    """The batches stored in full, with the write to read of each."""
    try:
        rules = spark.read.parquet(f"{store}/rules")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return rules.groupBy(BATCH).agg(F.min(WRITE).alias(WRITE))


def _store_rows(spark: SparkSession, store: str) -> DataFrame | None:
    whole = _whole_writes(spark, store)
    return None if whole is None else spark.read.parquet(f"{store}/rows").join(whole, [BATCH, WRITE])


def read_silver(spark: SparkSession, store: str, feed: Feed, before_batch: int | None = None,
                keys: DataFrame | None = None) -> DataFrame | None:
    """The silver table: one row per key over every stored batch (or those before one),
    optionally only for the ``keys`` given (NULL key parts match NULL)."""
    rows = _store_rows(spark, store)
    if rows is None:
        return None
    rows = rows.where(F.col(KIND) == "row")
    if before_batch is not None:
        rows = rows.where(F.col(BATCH) < before_batch)
    if keys is not None:
        parts = [part for (part,) in keys.select(feed.part()).distinct().collect()]  # PARTS at most
        rows = rows.where(F.col(PART).isin(parts))
    stored = rows.count()
    if keys is not None:
        k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in feed.keys]).distinct()
        cond = None
        for c in feed.keys:
            e = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
            cond = e if cond is None else cond & e
        rows = rows.join(k, cond, "left_semi")
    cols = feed.columns + ["etl_timestamp"]
    # ties on the data columns go to the earliest load time
    ordered = rows.select(*cols, (-F.unix_micros("etl_timestamp")).alias("_first"))
    best = feed.reduce_with(by_key(ordered, feed.keys, stored), extra_order=["_first"])
    return best.select(*cols)


def _stored(spark: SparkSession, store: str, feed: Feed, batch_id: int, batch_rows: DataFrame) -> DataFrame | None:
    """The rows that earlier batches stored in the parts that a batch touches."""
    rows = _store_rows(spark, store)
    if rows is None:
        return None
    parts = [part for (part,) in batch_rows.select(feed.part()).distinct().collect()]  # PARTS at most
    return rows.where((F.col(KIND) == "row") & (F.col(BATCH) < batch_id) & F.col(PART).isin(parts)).select(*feed.columns)


def read_changes(spark: SparkSession, store: str, feed: Feed) -> DataFrame:
    """Change rows per batch: the data columns, ``_change_type`` and ``_batch_id``."""
    rows = _store_rows(spark, store)
    return rows.where(F.col(CHANGE_TYPE).isNotNull()).select(*feed.columns, CHANGE_TYPE, BATCH)


def read_rule_counts(spark: SparkSession, store: str) -> DataFrame:
    """Rows checked and failed per rule and batch."""
    return spark.read.parquet(f"{store}/rules").join(_whole_writes(spark, store), [BATCH, WRITE]).drop(WRITE)


def process_batch(spark: SparkSession, feed: Feed, store: str, batch: DataFrame, batch_id: int) -> None:
    """Clean one micro-batch, reduce it together with earlier ones and store it."""
    write_id = uuid.uuid4().hex
    prepared = feed.prepare(batch).persist()
    try:
        rules = [(name, holds(r)) for name, r in feed.rules.items()]
        failed_any = F.lit(False)
        for _, ok in rules:
            failed_any = failed_any | ~ok
        counts = prepared.agg(F.count(F.lit(1)).alias("_rows"),
                              F.count_if(failed_any).alias("_dropped"),
                              *[F.count_if(~ok).alias(f"_f_{name}") for name, ok in rules]).first()
        rule_rows = spark.createDataFrame(
            [(feed.name, name, counts["_rows"] - counts[f"_f_{name}"], counts[f"_f_{name}"], counts["_dropped"])
             for name, _ in rules],
            "dataset STRING, rule STRING, passed BIGINT, failed BIGINT, dropped_rows BIGINT")

        batch_rows = prepared.where(~failed_any).select(*feed.columns)
        # only keys of this batch can change, and they lie in its parts
        state = _stored(spark, store, feed, batch_id, batch_rows)
        rows = counts["_rows"] - counts["_dropped"] + (state.count() if state is not None else 0)
        out = (feed.merge(state, batch_rows, rows)
               .withColumn("etl_timestamp", F.when(F.col(KIND) == "row", F.current_timestamp()))
               .withColumn(BATCH, F.lit(batch_id).cast("bigint")).withColumn(WRITE, F.lit(write_id))
               .withColumn(PART, feed.part()))
        out.write.mode("append").partitionBy(*FOLDERS).parquet(f"{store}/rows")
        (rule_rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).withColumn(WRITE, F.lit(write_id))
         .coalesce(1).write.mode("append").parquet(f"{store}/rules"))
    finally:
        prepared.unpersist()


def run_silver_stream(spark: SparkSession, feed: Feed, source: str, schema: StructType, store: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Drain new files of the feed under ``source`` into the silver store and stop; the
    next run resumes from ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    q = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, feed, store, df, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
