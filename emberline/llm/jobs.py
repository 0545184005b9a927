"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (bpe, decontaminate, host_trust, infilling, packing, quality, secrets, sharding,
                           simhash, spelling, vectors, wrappers)
from emberline.sources.catalog import read_table

SHARDS = 24
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_model(spark: SparkSession, documents: DataFrame) -> str:
    """Character models from generated random strings and a bounded sample of the documents' words."""
    return secrets.train_character_models(
        secrets.random_strings(spark).union(secrets.identifier_samples(documents)))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with their places."""
    documents = read_table(spark, folder, "documents")
    return secrets.secret_report(documents, secret_model(spark, documents))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(packing.encode_ranks(documents, tokenizer_file("byte_bpe_50k.tiktoken")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(documents, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge_quality(documents, read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_text(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold copies of benchmark items."""
    return decontaminate.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    return host_trust.judge_urls(read_table(spark, folder, "pages"), rules)


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The frequent words of all documents and the spellings that they vary."""
    return spelling.group_spellings(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for training on missing middles, with digests."""
    return infilling.infilling_digests(read_table(spark, folder, "documents"))
