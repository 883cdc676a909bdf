"""Exact deduplication by progressive refinement.

Rows are first grouped by text length, then by a hash of the text's beginning, and only
groups that still hold several rows are grouped by a digest of the whole text. Each step
moves a few numbers per row; the text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the beginning that the second step hashes.
PREFIX_CHARS = 256


def normalised(text: Column | str) -> Column:
    """The text in which A-Z are lower case; other letters stay. Null counts as empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                       upper, lower)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of two or more rows with equal normalised text.

    Returns ``text_sha256``, ``keep_id`` (the largest id) and ``group_size`` (rows). Null
    and empty texts form one group; rows that repeat an id count each. A table without
    copies, or without rows, gives no groups.
    """
    text = normalised(text_col)
    size, start = F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), start.alias("start"),
                       F.sha2(text, 256).alias("text_sha256"))
    shared_size = rows.groupBy("size").count().where("count > 1").select("size")
    shared_start = (rows.select("size", "start").join(shared_size, "size", "left_semi")
                    .groupBy("size", "start").count().where("count > 1").select("size", "start"))
    return (rows.join(shared_start, ["size", "start"], "left_semi")
            .groupBy("text_sha256")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays for it.

    Returns the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows that
    repeat both id and text are one document stored twice and are marked alike. A row with a
    null id is kept only when it has no copy with an id.
    """
    groups = copy_groups(docs, id_col, text_col)
    rows = docs.select(F.col(id_col), F.sha2(normalised(text_col), 256).alias("text_sha256"))
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col(id_col)).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        F.col(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col(id_col)).alias("kept"), "text_sha256")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A digest of a row's id and normalised text, as ids may repeat or be null."""
    return _key(F.col(id_col), F.sha2(normalised(text_col), 256))


def _key(doc_id: Column, digest: Column) -> Column:
    return F.sha2(F.concat(F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit("")), digest), 256)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, in their own columns; one row of those that repeat id and text."""
    copies = mark_copies(docs, id_col, text_col).where("group_size > 1").select(
        _key(F.col(id_col), F.col("text_sha256")).alias("key"), "kept")
    groups = copies.groupBy("key").agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n")).checkpoint()
    repeated = groups.where("kept AND n > 1").select("key")
    once = (_keyed(docs, id_col, text_col).join(repeated, "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))
    return without(docs, groups.where("NOT kept OR n > 1").select("key"), id_col, text_col).union(once)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows, whole in one column so that no name can clash, with their ``key``."""
    return docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not in the one column of ``dropped``."""
    gone = dropped.toDF("key").distinct()
    return _keyed(docs, id_col, text_col).join(gone, "key", "left_anti").select("row.*")
