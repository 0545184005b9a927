"""Encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from emberline.llm import bpe, jobs


@pytest.fixture(scope="module")
def path():
    return jobs.tokenizer_file("byte_bpe_50k.json")


def test_ids_match_the_library(path):
    from tokenizers import Tokenizer

    rng = random.Random(0)
    texts = ["", "a" * 3000, " " * 99 + "x", "<|endoftext|><|endoftext|>x", "ü՘a\U00016ea0b", "I'll we're 12٣ 中👍"]
    texts += ["".join(rng.choices("aaabé \n\t'sldr1٣中👍՘　.<|>", k=rng.randint(1, 60))) for _ in range(500)]
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    model = bpe.load_bpe(path)
    found = model.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [w.ids for w in want]
    assert [model.decode(ids) for ids in found] == texts


def test_long_text_in_blocks(path, monkeypatch):
    monkeypatch.setattr(bpe, "LONG_TEXT", 100)
    monkeypatch.setattr(bpe, "BLOCK_WORDS", 7)
    monkeypatch.setattr(bpe, "CACHED_WORDS", 20)
    text = "Some words, and\n\n others 123   more " * 30
    assert bpe.ByteBpe(path).encode([text]) == bpe.load_bpe(path).encode([text])


def test_frames(path, odd_documents, no_documents):
    back = bpe.decode_ids(bpe.encode_texts(odd_documents, path), path)
    assert back.columns == ["doc_id", "kept", "shard", "text"]
    assert sorted((r.shard, r.text) for r in back.collect()) == sorted(
        (r.shard, r.text or "") for r in odd_documents.collect())
    digests = bpe.token_digests(odd_documents, path).where("doc_id = 0").first()
    assert digests[1:] == (0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest())
    assert bpe.token_digests(no_documents, path).count() == 0
