"""Fill-in-the-middle examples: documents cut at token boundaries and put in another order.

A text's token boundaries are kept as a learned rank index: straight segments
predict a boundary's offset from its rank, and one stored byte per boundary
corrects the prediction. A cut is a look-up by rank, and the index of a long
text takes an eighth of the room that its offsets would.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows
from emberline.llm.words import TO_BLANK, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_ERROR = 127
LONGEST = 1 << 12
SEED = 42


class RankIndex:
    """Exact offsets by rank, from error-bounded straight segments and one-byte residuals."""

    def __init__(self):
        self.size = 0
        self.first = [np.zeros(0, np.int64)]
        self.start = [np.zeros(0, np.int64)]
        self.slope = [np.zeros(0)]
        self.residuals = [np.zeros(0, np.int8)]

    def add(self, offsets: np.ndarray) -> None:
        """Append increasing offsets.

        Segments begin ``LONGEST`` ranks long, with the line through their ends.
        One that misses an offset by more than ``MOST_ERROR`` is halved, down to
        a single rank, which its line always meets.
        """
        if not len(offsets):
            return
        first = np.arange(0, len(offsets), LONGEST)
        while True:
            last = np.append(first[1:], len(offsets)) - 1
            start = offsets[first]
            slope = (offsets[last] - start) / np.maximum(last - first, 1)
            sizes = last - first + 1
            ranks = np.arange(len(offsets)) - np.repeat(first, sizes)
            residuals = offsets - np.repeat(start, sizes) - (ranks * np.repeat(slope, sizes)).astype(np.int64)
            wide = np.maximum.reduceat(np.abs(residuals), first) > MOST_ERROR
            if not wide.any():
                break
            first = np.union1d(first, (first + sizes // 2)[wide])
        self.first.append(first + self.size)
        self.start.append(start)
        self.slope.append(slope)
        self.residuals.append(residuals.astype(np.int8))
        self.size += len(offsets)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets with the given ranks, counted from 0."""
        for name in ("first", "start", "slope", "residuals"):
            setattr(self, name, [np.concatenate(getattr(self, name))])
        first, start, slope, residuals = self.first[0], self.start[0], self.slope[0], self.residuals[0]
        segment = np.searchsorted(first, ranks, "right") - 1
        predicted = start[segment] + ((ranks - first[segment]) * slope[segment]).astype(np.int64)
        return predicted + residuals[ranks]


def token_boundaries(text: bytes) -> RankIndex:
    """Where the text starts and where each token ends: a word with the white space before it, or a blank end."""
    index = RankIndex()
    index.add(np.zeros(1, np.int64))
    end = 0
    for offset, block in text_blocks(text):
        blank = np.frombuffer(block.translate(TO_BLANK) + b" ", np.uint8) == 0x20
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1 + offset
        index.add(ends)
        end = int(ends[-1]) if len(ends) else end
    if end < len(text):
        index.add(np.array([len(text)]))
    return index


def code_points(text: bytes) -> int:
    """The number of code points of a UTF-8 text."""
    return len(text) - sum(int(np.count_nonzero((np.frombuffer(text[at:at + (1 << 20)], np.uint8) & 0xC0) == 0x80))
                           for at in range(0, len(text), 1 << 20))


def rearranged(doc_id: int | None, text: bytes, rate: int, suffix_first: int) -> tuple:
    """The token count, form, prefix and middle length, and output text of one document."""
    index = token_boundaries(text)
    n = index.size - 1
    name = "" if doc_id is None else str(doc_id)
    draws = hashlib.sha256(f"{SEED}:{name}".encode()).hexdigest()
    one, two, three, four = (int(draws[at:at + 8], 16) for at in range(0, 32, 8))
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not text or any(mark in text for mark in marks) or three % 100 >= rate:
        return n, "plain", None, None, text
    low, high = index.offsets(np.sort([one % (n + 1), two % (n + 1)])).tolist()
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    parts = {"psm": (marks[0], prefix, marks[1], suffix, marks[2], middle),
             "spm": (marks[1], suffix, marks[0], prefix, marks[2], middle)}
    form = "spm" if four % 100 < suffix_first else "psm"
    return n, form, code_points(prefix), code_points(middle), b"".join(parts[form])


def fill_in_middle(documents: DataFrame, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Replace ``text`` by its fill-in-the-middle form.

    Adds ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. ``rate`` per cent of the documents are cut at two random token
    boundaries; of these, ``suffix_first`` per cent have the suffix first
    ("spm"), the others the prefix ("psm"). The rest are "plain" and unchanged,
    as are empty texts and those that hold a marker. The draws depend on
    ``doc_id`` alone. A NULL text counts as empty, a NULL id as an empty one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    made = map_rows(texts.select(F.col("doc_id").alias("id"), "doc_id", "text"), "text", lambda texts, ids: [
        rearranged(doc_id, text, rate, suffix_first) for text, doc_id in zip(texts, ids, strict=True)],
        "n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary", also=("id",))
    return made.withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an output in the given form."""
    def after(mark: str) -> Column:
        return F.split_part(output, F.lit(mark), F.lit(2))

    def until(text: Column, mark: str) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(1))

    return (F.when(form == "psm", F.concat(until(after(PREFIX), SUFFIX), after(MIDDLE), until(after(SUFFIX), MIDDLE)))
            .when(form == "spm", F.concat(until(after(PREFIX), MIDDLE), after(MIDDLE), until(after(SUFFIX), PREFIX)))
            .otherwise(output))


def infilling_digests(documents: DataFrame) -> DataFrame:
    """Form and cut lengths of every document, with digests of its output and of the text read back from it."""
    made = fill_in_middle(documents)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
