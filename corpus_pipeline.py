"""From raw documents to training tokens.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns the documents that it keeps; the last one returns their tokens. Between
stages the documents are written and read again, so a stage never repeats an earlier one's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import byte_bpe, decontaminate, exact_dedup, language_id, simhash
from encore.session import new_workspace
from encore.sources.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that none of the corpus's languages explains, and texts without letters."""
    model = language_id.train(docs)
    rows = docs.select(exact_dedup.row_key().alias("key"), "text")
    return exact_dedup.without(docs, language_id.identify(rows, model, "key").where("rejected").select("key"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", exact_dedup.row_key().alias("key"))
    groups = simhash.near_duplicates(docs.select(place.alias("place"), "text"), "place", shingle_words=3, max_bits=2)
    return exact_dedup.without(docs, groups.where("place != component_id").select("place.key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, load(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents left, checked by decoding them."""
    path = "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = byte_bpe.read_ranks(spark, path)
    rows = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    decoded = byte_bpe.encode(rows, ranks, with_decoded=True)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each one's result is stored in the shared folder."""
    docs = load(spark, sf_dir, "documents")
    path = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
