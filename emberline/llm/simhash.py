"""Near-duplicate texts by SimHash fingerprints and anchor points.

A text's fingerprint has 64 bits, by majority over the hashes of its word
shingles. To find all fingerprints that differ in at most four bits, the bits
are split into blocks, one of which then differs in few bits: one bit with three
blocks, two with two. In each block, the words of a Hamming code on its first
bits, with any value of the rest, are the anchors: every value lies within one
bit of an anchor. A fingerprint goes to each anchor within that bit and the
block's own (covering radius plus threshold), so two that are close meet at the
anchor nearest to either. Wider blocks have many more anchors, which keeps them
small where fingerprints are very many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows
from emberline.llm.components import connected_components
from emberline.llm.hot_keys import join_hot_keys
from emberline.llm.words import text_blocks
from emberline.session import checkpoint_root

SEED = 42
CELL = 20_000


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """Majority bits over the XXH64 values of all ``width``-word shingles, repeats included.

    ASCII letters count in lower case. A text with fewer words is one shingle;
    a text without words has fingerprint zero.
    """
    ones, total, last = np.zeros(64, np.int64), 0, []
    shifts = np.arange(64, dtype=np.uint64)
    for _, block in text_blocks((text or b"").lower()):
        words = last + block.split()
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        last = words[-(width - 1):] if width > 1 else []
    if not total and last:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED)
    return int(((ones * 2 > total).astype(np.uint64) << shifts).sum())


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, a signed 64-bit integer with the same bits."""
    bytes_only = documents.withColumn("text", F.col("text").cast("binary"))
    return map_rows(bytes_only, "text", lambda texts: [
        (int(np.uint64(fingerprint(text, width)).astype(np.int64)),) for text in texts],
        "fingerprint bigint")


class Layout(NamedTuple):
    """Blocks of a fingerprint as start and width, the length of the Hamming code and the bits to anchors."""

    blocks: tuple[tuple[int, int], ...]
    code_bits: int
    reach: int


NARROW = Layout(((0, 21), (21, 21), (42, 22)), 15, 2)
WIDE = Layout(((0, 32), (32, 32)), 31, 3)
# From about here, comparisons at the narrow blocks' anchors cost more than the wide blocks' copies.
MANY_PRINTS = 1 << 30


def syndrome(value: int, code_bits: int) -> int:
    """Zero for a word of the Hamming code, else the place of the one bit to flip."""
    out = 0
    for place in range(1, code_bits + 1):
        if value >> (place - 1) & 1:
            out ^= place
    return out


def anchor_flips(width: int, code_bits: int, reach: int) -> list[list[int]]:
    """Per syndrome, the flips of at most ``reach`` of ``width`` bits that lead to an anchor."""
    flips: list[list[int]] = [[] for _ in range(code_bits + 1)]
    for weight in range(reach + 1):
        for bits in combinations(range(width), weight):
            flip = sum(1 << bit for bit in bits)
            flips[syndrome(flip & ((1 << code_bits) - 1), code_bits)].append(flip)
    return flips


def with_anchors(prints: DataFrame, layout: Layout = NARROW) -> DataFrame:
    """One row per fingerprint and anchor in reach; ``anchor`` holds the block's number too."""
    reached = []
    for number, (start, width) in enumerate(layout.blocks):
        block = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
        parity = F.lit(0)
        for bit in range(layout.code_bits.bit_length()):
            mask = sum(1 << (place - 1) for place in range(1, layout.code_bits + 1) if place >> bit & 1)
            odd = F.bit_count(block.bitwiseAND(F.lit(mask))) % 2
            parity = parity + odd * (1 << bit)
        table = ";".join(",".join(map(str, flips)) for flips in anchor_flips(width, layout.code_bits, layout.reach))
        flips = F.split(F.split(F.lit(table), ";")[parity], ",").cast("array<bigint>")
        reached.append(prints.select("fingerprint", block.alias("block"), F.explode(flips).alias("flip"))
                       .select("fingerprint", (F.col("block").bitwiseXOR(F.col("flip"))
                                               + F.lit(number << width)).alias("anchor")))
    return reduce(DataFrame.union, reached)


def spread(reached: DataFrame) -> DataFrame:
    """Give crowded anchors several cells, so that any two of their rows share one.

    Rows of an anchor with more than ``CELL`` rows are dealt into groups by
    hash, and each pair of groups is a cell.
    """
    crowded = (reached.groupBy("anchor").count().where(F.col("count") > CELL)
               .select("anchor", F.ceil(F.col("count") / CELL).cast("int").alias("groups")))
    groups = F.coalesce("groups", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), groups).cast("int")
    cells = F.transform(F.sequence(F.lit(0), groups - 1),
                        lambda other: F.least(own, other) * groups + F.greatest(own, other))
    return (reached.join(crowded, "anchor", "left")
            .select("anchor", F.explode(cells).alias("cell"), "fingerprint"))


def near_links(values: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links that join the distinct ``values`` as all pairs within ``most`` bits would.

    Searches outward from a value and drops what it reaches, so a dense group
    gives as many links as it has members, not one for each pair.
    """
    left = values
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= most
            if near.any():
                found = left[near]
                left = left[~near]
                queue.extend(found)
                yield found, root


def links_in_cells(most: int):
    """Compare the rows of each cell; rows of one cell follow each other in a partition."""

    def small(key: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        sizes = np.diff(starts, append=len(key))
        for start, size in zip(starts[sizes > 64], sizes[sizes > 64], strict=True):
            for found, root in near_links(prints[start:start + size], most):
                yield found, np.full(len(found), root)
        keep = np.repeat(sizes <= 64, sizes)
        key, prints = key[keep], prints[keep]
        for step in range(1, 64):
            same = np.flatnonzero(key[step:] == key[:-step])
            if not len(same):
                break
            near = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= most]
            if len(near):
                yield prints[near], prints[near + step]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            key = (batch.column(0).to_numpy() << 28) | batch.column(1).to_numpy()
            held_key = np.concatenate([held_key, key])
            held = np.concatenate([held, batch.column(2).to_numpy().view(np.uint64)])
            cut = np.searchsorted(held_key, held_key[-1]) if held_key[0] != held_key[-1] else 0
            if cut:
                yield from frames(small(held_key[:cut], held[:cut]))
                held_key, held = held_key[cut:], held[cut:]
        if len(held):
            yield from frames(small(held_key, held))

    def frames(found) -> Iterator[pa.RecordBatch]:
        for a, b in found:
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["a", "b"])

    return run


def near_duplicates(documents: DataFrame, width: int = 4, most: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits), ``component_id``
    (the least ``doc_id`` reachable, the document's own included) and
    ``component_fingerprint``, which names the group also where all its ids are
    NULL. Equal texts share a fingerprint and are compared once. NULL and blank
    texts have fingerprint zero and link like any other. ``most`` is 4 at most,
    which is what the blocks cover.
    """
    if not 0 <= most <= 4:
        raise ValueError("at most 4 differing bits are supported")
    checkpoint_root(documents.sparkSession)
    rows = fingerprints(documents.select("doc_id", "text"), width).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("n")).checkpoint()
    total = prints.count()
    cells = spread(with_anchors(prints.select("fingerprint"), WIDE if total > MANY_PRINTS else NARROW))
    cells = cells.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
    links = cells.mapInArrow(links_in_cells(most), "a bigint, b bigint")
    groups = connected_components(links)
    named = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "least_id", "n", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"), F.count("*").alias("members"))
    named = join_hot_keys(named.select("fingerprint", "n", "component"), least, "component", "members", total)
    documents_in_all = prints.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return join_hot_keys(rows, named, "fingerprint", "n", documents_in_all).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        F.lower(F.lpad(F.hex("component"), 16, "0")).alias("component_fingerprint"))
