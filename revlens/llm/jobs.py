"""Runnable jobs job(spark, root) over the tables of a dataset root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.centroids import cluster_vectors
from revlens.llm.language import identify_languages
from revlens.llm.licenses import scan_licenses
from revlens.llm.mixture import mix_sources
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.quality import judge_documents
from revlens.llm.repeated_lines import drop_repeated_lines
from revlens.llm.shards import shard_documents
from revlens.llm.tokenizer import tokenize_documents
from revlens.llm.vector_search import nearest

SHARDS = 40
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def vocabulary_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that a document's whole text is, if any."""
    return scan_licenses(_documents(spark, root))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line statistics and the keep-or-reject verdict of every document."""
    return judge_documents(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_words"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return shard_documents(_documents(spark, root), SHARDS).withColumns({
        "law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")
    })


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(_documents(spark, root)).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return tokenize_documents(_documents(spark, root), vocabulary_path(), with_ids=False)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mix_sources(_documents(spark, root))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    cleaned = drop_repeated_lines(_documents(spark, root), min_documents=10, keep_first=False)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector, with the clusters' inertia."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
