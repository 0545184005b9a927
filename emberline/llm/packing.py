"""Pack tokenised documents into rows of equal length, as binary matrices of token ids.

Best-fit decreasing: the longest piece goes first, into the open row with the
least room that still holds it. A segment tree over the rooms finds that row in
logarithmic time. Documents longer than a row are split; no token is lost.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows, slices

ROW_TOKENS = 2048
PADDING = 50256
MATRIX_TOKENS = 8 << 20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer library gives up on much longer runs of white space.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
PACKED = ("token_ids binary, positions binary, segment_ends array<int>, doc_ids array<bigint>, "
          "doc_offsets array<bigint>")


@lru_cache(maxsize=4)
def rank_encoding(path: str, pattern: str = SPLIT):
    """The tokenizer of a file with one base-64 token and its rank per line."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_ids(text: str, path: str) -> bytes:
    """Token ids of a text of any kind and length, as little-endian unsigned 32-bit integers.

    A very long run of white space is encoded by itself. Its last character stays
    with the word that follows, as the split pattern wants it.
    """
    parts, start = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        parts += [rank_encoding(path).encode_ordinary(text[start:blank.start()]),
                  rank_encoding(path, r"\s+").encode_ordinary(text[blank.start():end])]
        start = end
    parts.append(rank_encoding(path).encode_ordinary(text[start:]))
    return b"".join(np.array(part, "<u4").tobytes() for part in parts)


def encode_ranks(documents: DataFrame, ranks: str) -> DataFrame:
    """Replace ``text`` by ``token_ids``, little-endian unsigned 32-bit integers; NULL counts as empty."""
    return map_rows(documents.drop("token_ids"), "text", lambda texts: [
        (encode_ids(text or "", ranks),) for text in texts],
        "token_ids binary")


class Rooms:
    """A segment tree that finds the smallest room of at least a given size among open rows."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = np.zeros(2 * self.leaves, np.int64).tolist()
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and row that fit best, if any row has room for ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.count[node] -= 1
            node //= 2
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], most: int) -> list[list[int]]:
    """Deal pieces of the given sizes into rows of at most ``most``; returns the pieces of each row."""
    rooms, rows = Rooms(most), []
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room, row = rooms.take(sizes[piece]) or (most, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            rooms.add(room - sizes[piece], row)
    return rows


def packed_rows(pieces: list[tuple], length: int, padding: int) -> Iterator[tuple]:
    for row in best_fit([len(ids) for _, _, ids in pieces], length):
        ids, positions = np.full(length, padding, "<u4"), np.zeros(length, "<u4")
        ends, at = [], 0
        for piece in row:
            part = pieces[piece][2]
            ids[at:at + len(part)] = part
            positions[at:at + len(part)] = np.arange(len(part))
            at += len(part)
            ends.append(at)
        yield (ids.tobytes(), positions.tobytes(), ends, [pieces[piece][0] for piece in row],
               [pieces[piece][1] for piece in row])


def pack_documents(tokens: DataFrame, length: int = ROW_TOKENS, padding: int = PADDING) -> DataFrame:
    """Pack ``doc_id``, ``token_ids`` rows into rows of ``length`` tokens; ids are whole numbers or NULL.

    Each result row holds ``token_ids`` and ``positions`` (both ``length``
    little-endian unsigned 32-bit integers; positions start again at 0 with each
    segment), ``segment_ends`` (cumulative lengths; what follows the last is
    ``padding``), and per segment the ``doc_ids`` and the place of its first
    token in the document (``doc_offsets``). Documents are packed with others of
    their partition, a bounded number of tokens at a time. Empty ones take no
    room and appear in no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces = 0, []
        for batch in slices(batches, "token_ids"):
            for doc_id, ids in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "token_ids")), strict=True):
                numbers = np.frombuffer(ids or b"", "<u4")
                for at in range(0, len(numbers), length):
                    pieces.append((doc_id, at, numbers[at:at + length]))
                    held += len(pieces[-1][2])
                    if held >= MATRIX_TOKENS:
                        yield from matrices(pieces)
                        held, pieces = 0, []
        yield from matrices(pieces)

    def matrices(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows = list(packed_rows(pieces, length, padding))
        for at in range(0, len(rows), 512):
            columns = zip(*rows[at:at + 512], strict=True)
            types = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)],
                names=["token_ids", "positions", "segment_ends", "doc_ids", "doc_offsets"])

    return tokens.select(F.col("doc_id").cast("bigint").alias("doc_id"), "token_ids").mapInArrow(run, PACKED)
