"""Fingerprints against a plain count of bits, and groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from emberline.llm import simhash
from emberline.llm.components import connected_components


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], most: int) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= most and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    return group


def test_documents(odd_documents):
    rows = [row for row in odd_documents.collect() if row.doc_id is not None]
    prints = [plain_fingerprint(row.text) for row in rows]
    groups = plain_groups(prints, 4)
    least = {g: min(row.doc_id for row, other in zip(rows, groups, strict=True) if other == g) for g in groups}
    want = sorted((row.doc_id, f"{p:016x}", least[g]) for row, p, g in zip(rows, prints, groups, strict=True))
    found = simhash.near_duplicates(odd_documents).collect()
    assert sorted(tuple(row)[:3] for row in found if row.doc_id is not None) == want
    assert len(found) == odd_documents.count()


def test_long_text_crosses_blocks():
    text = " ".join(str(n * n) for n in range(250_000))
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_empty(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("layout", [simhash.NARROW, simhash.WIDE])
@pytest.mark.parametrize("cell", [simhash.CELL, 10])
def test_every_close_pair_meets(spark, monkeypatch, cell, layout):
    """Pairs with up to four flipped bits are linked, also where an anchor is crowded."""
    monkeypatch.setattr(simhash, "CELL", cell)
    rng = random.Random(3)
    prints = []
    for _ in range(120):
        value = rng.getrandbits(64)
        prints += [value, value ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 5, 3])))]
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]
    signed = np.unique(np.array(prints, np.uint64)).astype(np.int64).tolist()
    frame = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    cells = simhash.spread(simhash.with_anchors(frame, layout)).repartition(3, "anchor", "cell")
    links = cells.sortWithinPartitions("anchor", "cell").mapInArrow(simhash.links_in_cells(4), "a bigint, b bigint")
    groups = {row.node: row.component for row in connected_components(links).collect()}
    found = [groups.get(value, value) for value in signed]
    want = plain_groups([value % (1 << 64) for value in signed], 4)
    assert len(set(found)) == len(set(want)) == len(set(zip(found, want, strict=True)))
