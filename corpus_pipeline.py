"""Prepares a folder's documents for language-model training.

Five stages, each written as Parquet and read again by the next: low-quality
texts go, one text of each group of near-duplicates stays, texts that leak
benchmark items go, personal data is replaced by pseudonyms, and what is left is
encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import decontaminate, near_duplicates, pieces, pseudonyms, quality_rules
from nightledger.llm.queries import TRIAL_KEY, table, vocabulary_file
from nightledger.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good_texts(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    out = pseudonyms.pseudonymise(docs, TRIAL_KEY)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their SentencePiece numbers in the column ``pieces``."""
    return pieces.encode_texts(docs.drop("pieces"), vocabulary_file(), seed=1)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
