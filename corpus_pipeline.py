"""Prepare a document corpus for language-model training, stage by stage.

Each stage reads what the one before it wrote. Documents of low quality,
near-duplicates and documents with benchmark passages go; secrets are masked;
the rest is turned into token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import bpe, decontaminate, jobs, quality, secrets, simhash
from emberline.session import workspace
from emberline.sources.catalog import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4


def beside_text(docs: DataFrame) -> DataFrame:
    """The id and text that an operator needs; all other columns wait in ``row``, whatever their names."""
    return docs.select("doc_id", "text", F.struct(*(name for name in docs.columns if name != "text")).alias("row"))


def whole_rows(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return judged.select(*(F.col("text").cast("string").alias("text") if name == "text" else F.col(f"row.`{name}`")
                           for name in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose words read unlike trusted text or repeat themselves.

    Short ones stay: length alone says nothing about quality.
    """
    judged = quality.judge_quality(beside_text(docs), read_table(spark, sf_dir, "labels"), keep_text=True)
    good = F.col("ratio") >= quality.LEAST_RATIO
    return whole_rows(judged.where(good & (F.col("n_words") > 0) & (2 * F.col("n_repeat_words") <= F.col("n_words"))), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates.

    A document without an id goes by a hash of its text. Repeated rows count as copies.
    """
    key = F.coalesce("doc_id", F.xxhash64("text"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), SHINGLE_WORDS, MOST_BITS)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key", "hash"]).select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    marked = decontaminate.mark_benchmark_passages(
        beside_text(docs), read_table(spark, sf_dir, "benchmark"), keep_text=True)
    return whole_rows(marked.where("size(leaks) = 0"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all texts; every document stays."""
    masked = secrets.redact_secrets(docs, jobs.secret_model(spark, docs)).select(docs.columns)
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, with their number."""
    encoded = bpe.encode_texts(docs, jobs.tokenizer_file("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = workspace(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
