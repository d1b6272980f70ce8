"""Preparing a text corpus for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame; all but the last
return documents. run() writes every stage's result as Parquet under
spark.checkpoint.dir and gives the next stage what was written, so that a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.jobs import vocabulary_path
from revlens.llm.language import keep_identified
from revlens.llm.mixture import mixed_documents
from revlens.llm.near_duplicates import drop_near_duplicates
from revlens.llm.quality import keep_clean
from revlens.llm.tokenizer import tokenize_documents
from revlens.session import fresh_work_path


def identify(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a recognisable language."""
    return keep_identified(docs)


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of good quality, without their bad lines."""
    return keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return tokenize_documents(docs, vocabulary_path())


STAGES = [
    ("identify", identify),
    ("clean", clean),
    ("deduplicate", deduplicate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under root."""
    work = fresh_work_path(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
