"""Packed rows give every token back; shards stay even and move few records."""

from __future__ import annotations

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emberline.llm import jobs, packing, sharding


def test_best_fit_matches_a_plain_search():
    rng = random.Random(1)
    sizes = [rng.randint(1, 64) for _ in range(400)]
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [room for room in rooms if room >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - size)
    rows = packing.best_fit(sizes, 64)
    assert sorted(64 - sum(sizes[k] for k in row) for row in rows) == sorted(rooms)
    assert sorted(k for row in rows for k in row) == list(range(400))


def test_tokens_round_trip(odd_documents, no_documents, monkeypatch):
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = packing.encode_ranks(odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks)
    want = {row.doc_id: row.token_ids for row in tokens.collect() if row.token_ids}
    pieces = defaultdict(dict)
    for row in packing.pack_documents(tokens, length=16).collect():
        ids, positions = np.frombuffer(row.token_ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == len(positions) == 16
        start = 0
        for doc_id, offset, end in zip(row.doc_ids, row.doc_offsets, row.segment_ends, strict=True):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces[doc_id][offset] = ids[start:end].tobytes()
            start = end
        assert (ids[start:] == packing.PADDING).all()
    assert {doc: b"".join(parts[at] for at in sorted(parts)) for doc, parts in pieces.items()} == want
    assert packing.pack_documents(packing.encode_ranks(no_documents, ranks)).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_long_blanks(spark, blank):
    """Runs that the tokenizer library alone can't take are packed and read back."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    text = "one two" + blank * 5_000_000 + "three" + blank * 100_000
    frame = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    rows = packing.pack_documents(packing.encode_ranks(frame, ranks)).collect()
    parts = {}
    for row in rows:
        ids, start = np.frombuffer(row.token_ids, "<u4"), 0
        for offset, end in zip(row.doc_offsets, row.segment_ends, strict=True):
            parts[offset] = ids[start:end]
            start = end
    ids = np.concatenate([parts[at] for at in sorted(parts)]).tolist()
    assert packing.rank_encoding(ranks).decode(ids) == text


def test_cut_blanks_give_the_same_ids(monkeypatch):
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    monkeypatch.setattr(packing, "LONG_BLANK", re.compile(r"\s{3,}"))
    for text in ("a   b", "   ", "a\n\n\n\nb  c   ", "  \n d\t\t\t\n e   \n", "   x     y"):
        want = packing.rank_encoding(ranks).encode_ordinary(text)
        assert np.frombuffer(packing.encode_ids(text, ranks), "<u4").tolist() == want


def plain_shard(doc_id: int, shards: int) -> int:
    """The shard with the least draw, by hashes computed without Spark."""
    draws = []
    for shard in range(shards):
        value = xxhash.xxh64_intdigest(struct.pack("<i", shard), xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42))
        draws.append(-math.log(((value >> 11) + 0.5) / (1 << 53)))
    return draws.index(min(draws))


def test_document_shards(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {row.doc_id: (row.text or "").encode() for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_shards(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    slots = defaultdict(set)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert (row.shard, row.grown_shard) == (plain_shard(row.doc_id, 24), plain_shard(row.doc_id, 25))
        slots[row.shard].add(row.slot)
    assert sum(map(len, slots.values())) == len(rows)
    assert all(found == set(range(len(found))) for found in slots.values())


def test_shards(spark, odd_documents, no_documents):
    records = spark.range(0, 24_000, 1, 7).withColumnRenamed("id", "doc_id")
    rows = sharding.assign_shards(records, "doc_id", [1.0, 1.0, 2.0, 0.0], extra_weight=1.0).collect()
    counts = Counter(row.shard for row in rows)
    assert counts[3] == 0 and abs(counts[0] - 6000) < 400 and abs(counts[2] - 12_000) < 500
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 4)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert abs(sum(row.grown_shard == 4 for row in rows) - 4800) < 400
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0, 1.0, 2.0, 0.0, 1.0])
    again = {row.doc_id: row.shard for row in records.withColumn("shard", grown).collect()}
    assert all(again[row.doc_id] == row.grown_shard for row in rows)
    assert sharding.assign_shards(odd_documents, "doc_id", [1.0] * 3).count() == odd_documents.count()
    assert sharding.assign_shards(no_documents, "doc_id", [1.0]).count() == 0
