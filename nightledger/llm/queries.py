"""The operators of this package on the tables of a folder.

Each function takes a session and the folder that holds ``<table>.parquet``,
reads whole tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import (
    decontaminate,
    html_text,
    near_duplicates,
    ngram_model,
    periodic_runs,
    pieces,
    pseudonyms,
    quality_model,
    quality_rules,
    repeated_passages,
    secret_scan,
    spelling,
    token_files,
)
from nightledger.session import new_work_dir

#: For trying out only. A real run takes a secret key from its own store.
TRIAL_KEY = "trial key"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A vocabulary in a folder of tokenizers, by default the SentencePiece model in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, with a new ledger under the checkpoint folder."""
    docs = table(spark, tables_dir, "documents")
    found = secret_scan.scan_versions(docs, f"{new_work_dir(spark, 'secrets')}/ledger", path="doc_id")
    base = [rule.name for rule in secret_scan.BASE_RULES]
    count = lambda name: F.size(F.filter("findings", lambda x: x["rule"] == name)).cast("long")
    return found.select(
        "doc_id", *(count(rule.name).alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES),
        F.sha2(secret_scan.spans_text(F.filter("findings", lambda x: x["rule"].isin(base))), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("findings")).alias("spans"), "blob_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and where."""
    found = decontaminate.mark_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "items", "spans")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    path = f"{new_work_dir(spark, 'quality')}/statistics"
    quality_model.text_statistics(table(spark, tables_dir, "documents")).write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    ensemble = quality_model.fit_rules(statistics.join(labels, "doc_id"))
    return quality_model.score_texts(statistics, ensemble).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    return quality_rules.judge_texts(table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as SentencePiece numbers with merge-dropout, checked to decode to its text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    out = pieces.encode_texts(docs, vocabulary_file(), seed=1, check="lossless")
    return out.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with personal data replaced by pseudonyms, and how many values of each kind were."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, TRIAL_KEY, counts="replaced").select("doc_id", "text", "replaced.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, and whether the document is the one that stands for it."""
    classes = near_duplicates.duplicate_classes(table(spark, tables_dir, "documents"))
    return classes.select("doc_id", F.col("class").alias("class_id"), (F.col("doc_id") == F.col("class")).alias("kept"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of word pairs, learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    return ngram_model.score_texts(docs, "trains").withColumn("held_out", held_out)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that repeat in others, with the cluster of each."""
    found = repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "start", "end", F.col("cluster.key").alias("cluster_doc_id"), F.col("cluster.start").alias("cluster_start"), "stays")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in binary token files, and their checksum, as read back from the files."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(table(spark, tables_dir, "documents"), folder, vocabulary_file(name="word_bpe_49k.json"), end_id=1)
    read = token_files.read_token_files(spark, folder)
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """How many runs of periodic words each document has, the longest of them, and checksums of all runs and of the text without repeats."""
    found = periodic_runs.mark_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda x: F.struct((-x["length"]).alias("less"), x["start"].alias("start"), x["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n")
    return found.select("doc_id", "runs", "collapsed", longest.alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.less")).alias("length"), "top.period",
        F.floor(-1000 * F.col("top.less") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def word_forms(docs: DataFrame) -> DataFrame:
    """Words of the documents with the more frequent spelling each seems to stand for."""
    return spelling.spelling_forms(docs)
