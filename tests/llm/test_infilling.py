"""Fill-in-the-middle outputs against a plain version, and the rank index against its offsets."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from emberline.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_output(doc_id: int, text: str) -> tuple:
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted(draw % (n + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if draws[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture
def texts() -> list[str]:
    shapes = ["", " ", "one", " one", "one ", "é ü\n中文 👍\t x", "a <P> b c", "a < b <", "<S <M P> >",
              "word " * 9, "x" * 3000 + " y" * 50 + " " * 2000 + "end", "\x00 \x0b\x0c null", "a b c"]
    return [shape for shape in shapes for _ in range(12)]


def test_outputs_and_round_trip(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    made = infilling.fill_in_middle(frame)
    made = made.withColumn("restored", infilling.restored_text(made.output, made.form))
    rows = {row.doc_id: row for row in made.collect()}
    assert {row.form for row in rows.values()} == {"plain", "psm", "spm"}
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert tuple(row)[1:6] == plain_output(doc_id, text)
        assert row.restored == text


def test_odd_rows(odd_documents, no_documents):
    rows = infilling.infilling_digests(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    empty = hashlib.sha256(b"").hexdigest()
    assert [(row.n, row.form, row.restored_sha256) for row in rows if row.doc_id == 0] == [(0, "plain", empty)]
    assert infilling.infilling_digests(no_documents).count() == 0


@pytest.mark.parametrize("steps", [[1], [1, 5000], [3, 3, 3, 90_000, 1], range(1, 300)])
def test_rank_index_is_exact(steps):
    """Even and very uneven gaps, added in one part and in several."""
    offsets = np.cumsum(np.resize(np.array(list(steps)), 20_000))
    for parts in (1, 7):
        index = infilling.RankIndex()
        for part in np.array_split(offsets, parts):
            index.add(part)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    regular = infilling.RankIndex()
    regular.add(np.arange(0, 100_000, 5))
    assert len(np.concatenate(regular.first)) == -(-20_000 // infilling.LONGEST)


def test_long_text_crosses_blocks():
    text = " ".join(str(n * n) for n in range(250_000)) + "  "
    ends = [match.end() for match in TOKEN.finditer(text)]
    index = infilling.token_boundaries(text.encode())
    assert index.offsets(np.arange(index.size)).tolist() == [0, *ends]
