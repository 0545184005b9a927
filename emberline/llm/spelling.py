"""Spelling variants: frequent words that lie one edit apart, each led to its most frequent form.

Two words that differ by one edit agree in the first or the last half of the
shorter one, so each word goes to the sorted list of its first half and, read
backwards, to that of its last half. There, an edit matrix is filled along the
list: words that share a prefix share the rows for it, only three cells of a
row can hold less than two edits, and a whole range of words is skipped once
its prefix has none.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import slices
from emberline.llm.words import text_blocks
from emberline.session import checkpoint_root

RUN = re.compile("[A-Za-zÀ-ÿ]+")
ONE_IN = 199
LEAST_LENGTH = 6
LEAST_COUNT = 5
TIMES = 5
LIST_WORDS = 100_000
QUERIES = 10_000
HELD_WORDS = 200_000


def words_with_slips(doc_id: int | None, text: bytes) -> Counter:
    """Count a document's long words, one kind in ``ONE_IN`` with a letter left out.

    The omissions stand for typing errors at a known rate. They depend only on
    the document's id and the word.
    """
    found: Counter = Counter()
    for _, block in text_blocks(text.lower()):
        found.update(run for run in RUN.findall(block.decode(errors="replace")) if len(run) >= LEAST_LENGTH)
    start = zlib.crc32(b":" if doc_id is None else b"%d:" % doc_id)
    slips = {}
    for word in found:
        value = zlib.crc32(word.encode(), start)
        if not value % ONE_IN:
            slips[word] = value % len(word)
    for word, at in slips.items():
        slips[word] = (word[:at] + word[at + 1:], found.pop(word))
    for word, count in slips.values():
        if len(word) >= LEAST_LENGTH:
            found[word] += count
    return found


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all documents; words of ``LEAST_LENGTH`` letters or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in slices(batches, "text"):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.update(words_with_slips(doc_id, text or b""))
            if len(held) > HELD_WORDS:
                yield counted(held)
                held.clear()
        yield counted(held)

    def counted(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class SortedWords:
    """Words in ascending order within each list, with the prefix lengths that neighbours share."""

    def __init__(self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lists: np.ndarray):
        self.letters, self.starts, self.sizes = letters, starts, sizes
        shared = np.full(len(starts), -1)
        same = np.flatnonzero(lists[1:] == lists[:-1]) + 1
        depth = 0
        while len(same):
            shared[same] = depth
            same = same[np.minimum(sizes[same], sizes[same - 1]) > depth]
            same = same[letters[starts[same] + depth] == letters[starts[same - 1] + depth]]
            depth += 1
        order = np.argsort(shared, kind="stable")
        cuts = np.searchsorted(shared[order], np.arange(depth + 1))
        self.turns = [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def branches(self, low: np.ndarray, high: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
        """Split ranges that share ``depth`` letters by the next one: parent, start and end of each part."""
        turns = self.turns[depth] if depth < len(self.turns) else np.zeros(0, np.int64)
        first, last = np.searchsorted(turns, low, "right"), np.searchsorted(turns, high)
        counts = last - first + 1
        parent = np.repeat(np.arange(len(low)), counts)
        place = np.arange(len(parent)) - np.repeat(np.cumsum(counts) - counts, counts)
        padded = np.append(turns, 0)
        start = np.where(place == 0, low[parent], padded[first[parent] + place - 1])
        end = np.where(place == counts[parent] - 1, high[parent], padded[np.minimum(first[parent] + place, len(turns))])
        return parent, start, end


def one_edit_apart(words: SortedWords, query: np.ndarray, low: np.ndarray,
                   high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query word and a word of its range with an edit distance of exactly one.

    ``left``, ``mid`` and ``right`` are the edits between a range's prefix and the
    query's prefixes that are one letter shorter, equally long and one longer.
    """
    letters, starts, sizes = words.letters, words.starts, words.sizes
    left, mid, right = (np.full(len(query), edits, np.int8) for edits in (2, 0, 1))
    depth = 0
    while len(query):
        parent, low, high = words.branches(low, high, depth)
        query, left, mid, right = query[parent], left[parent], mid[parent], right[parent]
        ends = sizes[low] == depth
        beyond = sizes[query] - depth
        edits = np.where(beyond == 0, mid, np.where(beyond == 1, right, np.where(beyond == -1, left, 2)))
        hit = ends & (edits == 1)
        yield query[hit], low[hit]
        query, low, high, left, mid, right = (x[~ends] for x in (query, low, high, left, mid, right))
        letter = letters[starts[low] + depth]

        def differs(place: int) -> np.ndarray:
            inside = (place >= 0) & (place < sizes[query])
            return ~inside | (letters[starts[query] + np.where(inside, place, 0)] != letter)

        left = np.minimum(mid + 1, left + differs(depth - 1))
        mid = np.minimum(np.minimum(right, left) + 1, mid + differs(depth))
        right = np.minimum(mid + 1, right + differs(depth + 1))
        near = np.minimum(np.minimum(left, mid), right) < 2
        query, low, high, left, mid, right = (x[near] for x in (query, low, high, left, mid, right))
        depth += 1


def near_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole lists; the rows of one list follow each other in a partition, sorted by text."""

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        def same_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Whether words read backwards share their first half too, where they are found as well."""
            same = np.ones(len(a), bool)
            for place in range(int(shorter[a].max(initial=0)) // 2):
                inside = place < shorter[a] // 2
                ends = (letters[starts[x] + sizes[x] - 1 - np.where(inside, place, 0)] for x in (a, b))
                same &= ~inside | np.equal(*ends)
            return same

        texts = table["text"].combine_chunks()
        listed = table["listed"].to_numpy()
        backward = table["backward"].to_numpy()
        count = table["n"].to_numpy()
        names = table["list"].to_numpy()
        shorter = table["shorter"].to_numpy()
        letters = np.frombuffer("".join(texts.to_pylist()).encode("latin-1"), np.uint8)
        sizes = np.fromiter(map(len, texts.to_pylist()), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes
        kept = np.flatnonzero(listed)
        every = SortedWords(letters, np.append(starts[kept], starts), np.append(sizes[kept], sizes),
                            np.append(names[kept], np.arange(len(texts)) - len(texts)))
        low, high = np.searchsorted(names[kept], names), np.searchsorted(names[kept], names, "right")
        for at in range(0, len(texts), QUERIES):
            some = np.arange(at, min(at + QUERIES, len(texts)))
            some = some[low[some] < high[some]]
            for query, near in one_edit_apart(every, some + len(kept), low[some], high[some]):
                a, b = query - len(kept), kept[near]
                new = np.minimum(sizes[a], sizes[b]) == shorter[a]
                new[new] = ~(backward[a[new]] & same_ends(a[new], b[new]))
                if new.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(backward[a[new]]), texts.take(pa.array(a[new])), texts.take(pa.array(b[new])),
                         pa.array(count[b[new]])], names=["backward", "text", "near", "near_n"])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows > LIST_WORDS:
            table = pa.Table.from_batches(held)
            names = table["list"].to_numpy()
            cut = int(np.searchsorted(names, names[-1]))
            if cut:
                yield from pairs(table.slice(0, cut))
                held, rows = table.slice(cut).to_batches(), len(table) - cut
    if held:
        yield from pairs(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` at one edit, with the count ``near_n`` of the second.

    Lists are kept by the length of a pair's shorter word, so a word is in those
    for its own length and for one letter less.
    A list with more than ``LIST_WORDS`` words is dealt into several, and its
    words search each of them.
    """
    sides = words.select("n", F.explode(F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("text")))).alias("side")).select("n", "side.*")
    length = F.char_length("text")
    sides = sides.select("*", F.explode(F.array(length, length - 1)).alias("shorter")).select(
        "*", F.xxhash64("backward", "shorter", F.expr("left(text, shorter div 2)")).alias("half"))
    crowded = (sides.groupBy("half").count().where(F.col("count") > LIST_WORDS)
               .select("half", F.ceil(F.col("count") / LIST_WORDS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (sides.join(crowded, "half", "left")
             .select("n", "backward", "text", "shorter", "half", F.pmod(F.xxhash64("text"), parts).alias("own"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
             .select(F.xxhash64("half", "part").alias("list"), "backward", "text", "shorter", "n",
                     (F.col("own") == F.col("part")).alias("listed")))
    found = dealt.repartition("list").sortWithinPartitions("list", "text").mapInArrow(
        near_in_lists, "backward boolean, text string, near string, near_n bigint")
    return found.select(
        F.when(F.col("backward"), F.reverse("text")).otherwise(F.col("text")).alias("word"),
        F.when(F.col("backward"), F.reverse("near")).otherwise(F.col("near")).alias("near"), "near_n")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word on the way from ``word`` along ``form``.

    Each step leads to a more frequent word, so ways have an end. Every pass
    doubles how far the words see.
    """
    ways = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = ways.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = longer.checkpoint()
        if not longer.where("next is not null").head(1):
            return forms.join(ways, "word")
        ways = longer.drop("next")


def group_spellings(documents: DataFrame) -> DataFrame:
    """The frequent words of all documents, each with the more usual form that it varies.

    Returns ``word``, ``form`` (the most frequent word at one edit, if it occurs
    ``TIMES`` times as often; else NULL), ``root`` (where the forms lead, the
    word itself without any), and the counts ``n``, ``n_near`` (words at one
    edit) and ``form_n``. NULL texts hold no words; repeated rows count again; a
    NULL ``doc_id`` counts as an empty one.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents).where(F.col("n") >= LEAST_COUNT).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= TIMES * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = with_roots(judged.where("form is not null").select("word", "form")).select("word", "root")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
