"""Quality rules: word counts, repetition, and a likelihood ratio against trusted text.

Two multinomials over hashed byte n-grams are counted: one over trusted
documents, one over the whole corpus. A document's mean log-likelihood ratio per
n-gram says whether it reads like the trusted text, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows, slices
from emberline.llm.words import STEP, WHITE_SPACE, hashed_words, word_triples

GRAM = 4
BUCKET_BITS = 16
TRUSTED_DOCUMENTS = 20_000
LEAST_RATIO = -0.25
LEAST_WORDS = 50
SYMBOLS = b"#*$%&|<>"


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of all byte n-grams, from a megabyte of text at a time."""
    codes = np.frombuffer(text, np.uint8)
    for at in range(0, len(codes) - GRAM + 1, 1 << 20):
        part = codes[at:at + (1 << 20) + GRAM - 1]
        gram = np.zeros(len(part) - GRAM + 1, np.uint64)
        for k in range(GRAM):
            gram = (gram << np.uint64(8)) | part[k:len(part) - GRAM + 1 + k]
        yield (gram * np.uint64(STEP)) >> np.uint64(64 - BUCKET_BITS)


def gram_counts(documents: DataFrame) -> DataFrame:
    """Sums per bucket over all ``text``, and over the rows where ``trusted`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in slices(batches, "text"):
            for text, trusted in zip(batch.column("text").to_pylist(),
                                     batch.column("trusted").to_pylist(), strict=True):
                for buckets in gram_buckets(text or b""):
                    found = np.bincount(buckets.astype(np.int64), minlength=1 << BUCKET_BITS)
                    counts[0] += found
                    if trusted:
                        counts[1] += found
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
            names=["bucket", "corpus", "trusted"])

    parts = documents.mapInArrow(run, "bucket bigint, corpus bigint, trusted bigint")
    return parts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))


def fit_ratios(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log-likelihood ratio per bucket, trusted text against the whole corpus.

    Trusted are the documents that ``labels`` gives quality 1: all of them, or
    the ``TRUSTED_DOCUMENTS`` first by hash of their id. The corpus counts cover
    every document. Without trusted text all ratios are zero.
    """
    trusted = (labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
               .withColumn("trusted", F.lit(True)))
    marked = (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
              .join(F.broadcast(trusted), "doc_id", "left").select("text", "trusted"))
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for row in gram_counts(marked).toLocalIterator():
        counts[:, row.bucket] = row.corpus, row.trusted
    if not counts[1].any():
        return np.zeros(1 << BUCKET_BITS)
    smooth = (counts + 1) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    return np.log(smooth[1] / smooth[0])


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three that occurs at least twice in the text."""
    windows = word_triples(words)
    if len(windows) < 2:
        return 0
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = count[place] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k:len(repeated) + k] |= repeated
    return int(inside.sum())


def measures(text: bytes | None, ratios: np.ndarray) -> tuple[int, int, int, int, int, float]:
    text = text or b""
    words, _, _ = hashed_words(text)
    continued = int((np.frombuffer(text, np.uint8) & 0xC0 == 0x80).sum())
    dense = len(text.translate(None, WHITE_SPACE))
    lines = [line for line in text.split(b"\n") if line.strip()]
    total, grams = 0.0, 0
    for buckets in gram_buckets(text):
        total += float(ratios[buckets].sum())
        grams += len(buckets)
    return (len(words), dense - continued, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), total / grams if grams else 0.0)


def judge_quality(documents: DataFrame, labels: DataFrame, least: float = LEAST_RATIO,
                  keep_text: bool = False) -> DataFrame:
    """Measure every document and say whether to keep it.

    Returns every column (``text`` as binary, and only with ``keep_text``), with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``ratio``,
    ``base_failed`` (under 50 words, or over half of them in repeated windows)
    and ``kept`` (not failed, and a ratio of at least ``least`` nats per
    n-gram). A NULL text counts as empty and fails. Input columns with these
    names are replaced.
    """
    adds = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, ratio double")
    names = [part.split()[0] for part in adds.split(", ")]
    ratios = fit_ratios(documents, labels)
    measured = map_rows(documents.drop(*names).withColumn("text", F.col("text").cast("binary")), "text",
                        lambda texts: [measures(text, ratios) for text in texts], adds, keep=keep_text)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least))
