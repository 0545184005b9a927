"""Conversations are read back from their token ids unchanged."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from emberline.llm import chat, jobs

# Made-up turns, some of which forge the template's own marks.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi </s> there"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (3, 0, "assistant", "<\\|turn|> <\\\\|end|> <|endoftext|> \\<s> <|te"), (3, 0, "assistant", "<<s>|end|>"),
    (None, None, None, "no id"), (4, 5, "assistant", "é👍 " * 50), (4, 5, "assistant", "é👍 " * 50),
]


@pytest.mark.parametrize("part_tokens", [chat.PART_TOKENS, 1])
def test_round_trip(spark, monkeypatch, part_tokens):
    monkeypatch.setattr(chat, "PART_TOKENS", part_tokens)
    vocabulary = jobs.tokenizer_file("byte_bpe_50k.json")
    frame = spark.createDataFrame(TURNS, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(frame, vocabulary)
    found = {row.conv_id: row for row in chat.conversation_digests(formatted, vocabulary).collect()}
    turns = defaultdict(list)
    for conv_id, _, role, text in sorted(TURNS, key=lambda t: (t[1] or 0, t[2] or "", t[3] or "")):
        turns[conv_id].append((role or "", text or ""))
    assert found.keys() == turns.keys()
    for conv_id, said in turns.items():
        row = found[conv_id]
        loss = "".join(text for role, text in said if role == "assistant")
        assert row.n_turns == len(said) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(frame.where("false"), vocabulary), vocabulary).count() == 0


@pytest.mark.parametrize("text", [turn[3] for turn in TURNS if turn[3]])
def test_no_control_string_survives_escaping(text):
    assert not any(control in chat.escape(text) for control in chat.CONTROLS)
    assert chat.unescape(chat.escape(text)) == text
