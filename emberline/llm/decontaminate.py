"""Find passages of test items in training documents, edited copies included.

Rare three-word seeds of the items lead to places in the documents, and a local
alignment (Smith-Waterman, over words) scores each place against the item. In
every three neighbouring n-grams of an item the one that the corpus holds least
often is a seed, so five unedited words in a row are always found, however often
an item was copied.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows, slices
from emberline.llm.words import hashed_words, word_triples

LEAST_WORDS = 3
WINDOW = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SIMILARITY = 0.6
# A part of an item counts by itself from this many copied words, each edit taking two of them back.
LEAST_PASSAGE = 13
PASSAGE_EDIT = 2
# Any such part shares at least this many n-grams with its item, wherever the edits are.
PASSAGE_GRAMS = LEAST_PASSAGE - 2
ITEM_BLOCK_BYTES = 16 << 20
FILTER_BITS = 20
TO_SPACE = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

# Letters of scripts that don't put spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("([\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff])")


def plain(text: str | None) -> bytes:
    """Lower case, with ASCII punctuation as white space; letters of unspaced scripts are words of their own."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.encode().translate(TO_SPACE)


class GramIndex:
    """A sorted set of n-grams with a small bitmap in front of the binary search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bitmap = np.zeros(1 << FILTER_BITS, bool)
        self.bitmap[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a key, and the number of that key."""
        at = np.flatnonzero(self.bitmap[values >> np.uint64(64 - FILTER_BITS)])
        key = np.searchsorted(self.keys, values[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == values[at]
        return at[same], key[same]


def corpus_counts(documents: DataFrame, index: GramIndex) -> np.ndarray:
    """How often each indexed n-gram occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.keys), np.int64)
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                _, found = index.find(word_triples(hashed_words(plain(text))[0]))
                if len(found):
                    np.add.at(counts, found, 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["key", "n"])

    out = np.zeros(len(index.keys), np.int64)
    found = documents.select("text").mapInArrow(run, "key bigint, n bigint")
    for row in found.groupBy("key").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row.key] = row.n
    return out


def align(item: np.ndarray, passage: np.ndarray, match: int = MATCH, mismatch: int = MISMATCH,
          gap: int = GAP) -> tuple[int, int, int]:
    """Best local alignment score of two word sequences, and where it ends in the passage and in the item."""
    steps = -gap * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end, item_end = 0, 0, 0
    for number, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + gap), 0)
        row = np.maximum.accumulate(row + steps) - steps
        row[0] = 0
        at = int(row.argmax())
        if row[at] > best:
            best, end, item_end = int(row[at]), at, number
    return best, end, item_end


def copied_parts(item: np.ndarray, passage: np.ndarray, at: int = 0) -> Iterator[tuple[int, int, int]]:
    """All long parts of an item that the passage holds: score, start and end in the passage.

    Edits cost so much that no alignment bridges words that aren't copied. What
    lies before and after the best part is searched in the same way, so further
    text around a copy never hides it.
    """
    left = [(passage, at)]
    while left:
        passage, at = left.pop()
        if len(passage) < LEAST_PASSAGE:
            continue
        costs = (1, -PASSAGE_EDIT, -PASSAGE_EDIT)
        score, end, item_end = align(item, passage, *costs)
        if score >= LEAST_PASSAGE:
            _, length, _ = align(item[item_end - 1::-1], passage[end - 1::-1], *costs)
            yield score, at + end - length, at + end
            left += [(passage[:end - length], at), (passage[end:], at + end)]


class Items:
    """Test items with their seeds, ready to be searched for in documents."""

    def __init__(self, rows: list[Row]):
        words = [(row.item_id, hashed_words(plain(row.text))[0]) for row in rows]
        self.items = [(name, item) for name, item in words if len(item) >= LEAST_WORDS]
        self.grams = [word_triples(item) for _, item in self.items]
        self.index = GramIndex(np.concatenate([*self.grams, np.zeros(0, np.uint64)]))

    def choose_seeds(self, counts: np.ndarray) -> None:
        """Keep the rarest n-gram of each window as a seed."""
        self.places = defaultdict(list)
        for number, values in enumerate(self.grams):
            often = counts[np.searchsorted(self.index.keys, values)]
            starts = range(max(1, len(values) - WINDOW + 1))
            for at in {start + int(often[start:start + WINDOW].argmin()) for start in starts}:
                self.places[int(values[at])].append((number, at))
        self.index = GramIndex(np.array(sorted(self.places), np.uint64))

    def matches(self, text: str | None, least: float) -> Iterator[tuple[int, float, list[str]]]:
        """For each item that the text holds, whole or in part: its id, the similarity and the passages."""
        clean = plain(text)
        words, starts, ends = hashed_words(clean)
        grams = word_triples(words)
        where = defaultdict(set)
        for at, key in zip(*self.index.find(grams), strict=True):
            for number, offset in self.places[int(self.index.keys[key])]:
                where[number].add(int(at) - offset)
        for number, begins in where.items():
            name, item = self.items[number]
            best, spans = 0.0, set()
            for first, last in stretches(sorted(begins), len(item)):
                start = max(0, first - len(item) // 2)
                stop = last + len(item) + len(item) // 2
                passage = words[start:stop]
                if np.isin(item, passage).mean() >= least:
                    score, end, item_end = align(item, passage)
                    if score >= least * MATCH * len(item):
                        _, length, _ = align(item[item_end - 1::-1], passage[end - 1::-1])
                        best = max(best, score / (MATCH * len(item)))
                        spans.add((start + end - length, start + end))
                        continue
                if np.isin(self.grams[number], grams[start:max(start, stop - 2)]).sum() >= PASSAGE_GRAMS:
                    for score, begin, end in copied_parts(item, passage, start):
                        best = max(best, score / len(item))
                        spans.add((begin, end))
            if spans:
                texts = (clean[starts[begin]:ends[end - 1]].split() for begin, end in sorted(spans))
                yield name, best, [b" ".join(found).decode("utf-8", "replace") for found in texts]


def stretches(begins: list[int], width: int) -> Iterator[tuple[int, int]]:
    """Join the places that lie within one item's length of each other."""
    first = last = begins[0]
    for begin in begins[1:]:
        if begin - last > width:
            yield first, last
            first = begin
        last = begin
    yield first, last


def mark_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            least: float = LEAST_SIMILARITY, keep_text: bool = False) -> DataFrame:
    """Replace ``text`` (or with ``keep_text``, accompany it) by ``leaks``, the test items of which the document holds a copy.

    A leak has ``item_id``, ``similarity`` (the best alignment score over that of an
    exact copy) and ``passages`` (the words found, in plain form and text order).
    The similarity is at least ``least``, or less where the document holds only
    parts of the item, of ``LEAST_PASSAGE`` words or more each.
    Case and ASCII punctuation don't count. In scripts without spaces each letter
    is a word. Items under three words are too short to tell and match nothing;
    NULL and empty texts hold nothing. The items are searched for in blocks of
    bounded size, each against all documents.
    """
    leak = f"array<struct<item_id:{dict(benchmark.dtypes)['item_id']},similarity:double,passages:array<string>>>"
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marked = documents.withColumn("leaks", F.array().cast(leak))
    for block in range(blocks := math.ceil(size / ITEM_BLOCK_BYTES)):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items(rows.select("item_id", "text").collect())
        if items.items:
            items.choose_seeds(corpus_counts(documents, items.index))
            marked = map_rows(marked, "text", leaks_in(items, least), f"_new {leak}", keep=True)
            marked = marked.withColumn("leaks", F.concat("leaks", "_new")).drop("_new")
    return marked if keep_text else marked.drop("text")


def leaks_in(items: Items, least: float):
    return lambda texts: [([dict(zip(("item_id", "similarity", "passages"), match, strict=True))
                            for match in items.matches(text, least)],) for text in texts]


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per document and test item of which the document holds a copy.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``passages``, as in
    ``mark_benchmark_passages``.
    """
    marked = mark_benchmark_passages(documents.select("doc_id", "text"), benchmark, least)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
