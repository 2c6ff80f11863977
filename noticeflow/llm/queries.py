"""Ready-made jobs over a folder with the tables ``documents``, ``benchmark``, ``labels`` and
``embeddings``, one Parquet dataset each.  Every job covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noticeflow.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    licenses,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from noticeflow.session import work_root
from noticeflow.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    work_root(spark)
    return spark.read.parquet(table_path(root, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bucket(buckets: int) -> Column:
    """A document's fold, from the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def line_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as a byte-level model sees the whole document."""
    return token_counts.section_tokens(_table(spark, root, "documents"),
                                       _tokenizer("byte_bpe_50k.json", tokenizers))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the passages that an earlier document already has."""
    return line_dedup.dedup_lines(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The documents' tokens packed into sequences of 4096."""
    return packing.pack_documents(_table(spark, root, "documents"),
                                  _tokenizer("word_bpe_49k.json", tokenizers))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in the documents.  Each document is a repository, its source the owner."""
    docs = _table(spark, root, "documents")
    return secret_scan.secret_digest(secret_scan.scan_secrets(docs, F.col("doc_id"), F.col("source")))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text."""
    return decontamination.contamination_digest(decontamination.find_contamination(
        _table(spark, root, "documents"), _table(spark, root, "benchmark")))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents by fingerprint."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs = _table(spark, root, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, root, "labels"), _bucket(5) != 0)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_bucket(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of the documents, filed as source, then language, then document."""
    return licenses.scan_licenses(
        _table(spark, root, "documents"),
        F.concat_ws("/", F.coalesce("source", F.lit("-")), F.coalesce("lang", F.lit("-")),
                    F.col("doc_id").cast("string")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = _table(spark, root, "documents")
    model = language_id.train_language_id(docs, _bucket(4) != 2)
    return language_id.identify_language(docs, model).select(
        "doc_id", (_bucket(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings of each label."""
    return embedding_dedup.embedding_duplicates(_table(spark, root, "embeddings"))
