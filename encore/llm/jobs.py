"""The text operators applied to stored tables.

Each function takes a session and the folder that holds the tables, and returns one row per
document, conversation or finding. Vocabulary files are read from ``tokenizer_dir``, by default
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    filter_audit,
    language_id,
    manifest,
    near_vectors,
    repeated_text,
    simhash,
    surrogates,
    token_files,
    toxicity,
)
from encore.session import new_workspace
from encore.sources.tables import load


def _vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return "file://" + os.path.abspath(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _remainder(divisor: int) -> Column:
    """A fixed share of the documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def store_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and read the files back: place, length and checksum."""
    name = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(name, encoding="utf-8") as file:
        tokenizer = file.read()
    path = token_files.write_tokens(load(spark, tables_dir, "documents"), new_workspace(spark, "tokens"), tokenizer)
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(load(spark, tables_dir, "documents"))


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = load(spark, tables_dir, "documents")
    held_out = _remainder(4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays."""
    return exact_dedup.mark_copies(load(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def encode_bytes(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = byte_bpe.read_ranks(spark, _vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, ranks, with_decoded=True).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymise(spark: SparkSession, tables_dir: str, key: str = "encore") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    return repeated_text.remove_repeats(load(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the labels of a fifth of them are held out from learning."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    known = labels.where(~held_out).select("doc_id", "toxic").where("toxic IS NOT NULL")
    model = toxicity.train_by_id(docs, known)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all documents against the manifest's root after a seventh of them were tampered with.

    Tampering adds one to the stored number of characters."""
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = manifest.row_digest(*[F.col(c) + 1 if c == "n_chars" else c for c in fields])
    leaf = manifest.row_digest(*fields)
    rows = load(spark, tables_dir, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(_remainder(7) == 0, changed).otherwise(leaf).alias("claim"))
    return manifest.prove(rows, "doc_id", "lang", "leaf", "claim")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every vector by cosine similarity."""
    return near_vectors.near_duplicates(load(spark, tables_dir, "embeddings"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in all their orders."""
    return filter_audit.audit(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
