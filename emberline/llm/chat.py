"""Format conversations as token ids with a mask of what the loss counts.

Role and text of a turn are encoded separately and joined by reserved ids that
lie beyond the vocabulary, so no text can ever produce one. Control strings that
occur in a text are escaped all the same, as the rendered form must be readable
back: a backslash goes after their first character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.llm.arrow import map_rows, slices
from emberline.llm.bpe import load_bpe

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|turn|>", "<|text|>", "<|end|>", "<|endoftext|>")
TURN, TEXT, END = 4, 5, 6
OPENING = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROLS))
TRAINED_ROLE = "assistant"
PART_TOKENS = 1 << 20
FORMATTED = "conv_id bigint, part int, token_ids binary, loss_mask binary"


def escape(text: str) -> str:
    """Put one more backslash after the first character of each control string."""
    return OPENING.sub(lambda match: match.group() + "\\", text)


def unescape(text: str) -> str:
    """Take away the backslash that ``escape`` put in."""
    return OPENING.sub(lambda match: match.group()[:-1] if match.group()[-1] == "\\" else match.group(), text)


def encode_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Encode role and text of every row by themselves; NULL counts as empty."""
    roles = map_rows(turns.select("conv_id", "role", "text"), "role", lambda values: [
        (value or "", ids) for value, ids in zip(values, load_bpe(vocabulary).encode(
            escape(value or "") for value in values), strict=True)], "role_name string, role_ids binary")
    return map_rows(roles, "text", lambda values: [(ids,) for ids in load_bpe(vocabulary).encode(
        escape(value or "") for value in values)], "text_ids binary")


def join_turns(turns: list[tuple[str, bytes, bytes]], first_control: int) -> tuple[bytes, bytes]:
    """Splice the reserved ids between the segments; the mask covers the trained role's texts."""
    control = [np.uint32(first_control + k).tobytes() for k in range(len(CONTROLS))]
    parts, lengths, counted = [], [], []
    for role, role_ids, text_ids in turns:
        parts += [control[TURN], role_ids, control[TEXT], text_ids, control[END]]
        lengths += [1, len(role_ids) // 4, 1, len(text_ids) // 4, 1]
        counted += [False, False, False, role == TRAINED_ROLE, False]
    ends = np.cumsum(lengths)
    change = np.zeros(int(ends[-1]) + 1, np.int8)
    at = np.flatnonzero(counted)
    np.add.at(change, ends[at] - np.array(lengths)[at], 1)
    np.add.at(change, ends[at], -1)
    return b"".join(parts), np.cumsum(change[:-1], dtype=np.int8).tobytes()


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role``, ``text`` rows as training examples.

    Returns ``conv_id``, ``part``, ``token_ids`` (little-endian unsigned 32-bit
    integers) and ``loss_mask`` (a byte of 0 or 1 per token), in order within a
    partition. A conversation is one row; a very long one continues in further
    parts after a million tokens, at the end of a turn. Turns go by number, then
    by role and text; repeated rows are kept. Rows without ``conv_id`` form one
    conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_control = load_bpe(vocabulary).size
        current, part, held, size = None, 0, [], 0
        rows: list[tuple] = []
        for batch in slices(batches, "text_ids"):
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "role_name", "role_ids", "text_ids")]
            for conv_id, role, role_ids, text_ids in zip(*columns, strict=True):
                if held and (conv_id != current or size >= PART_TOKENS):
                    rows.append((current, part, *join_turns(held, first_control)))
                    part, held, size = part + 1, [], 0
                if conv_id != current:
                    current, part = conv_id, 0
                held.append((role, role_ids, text_ids))
                size += len(text_ids) // 4
            yield from frame(rows)
            rows = []
        if held:
            yield from frame([(current, part, *join_turns(held, first_control))])

    def frame(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)],
                names=["conv_id", "part", "token_ids", "loss_mask"])

    return encode_turns(ordered, vocabulary).mapInArrow(run, FORMATTED)


def read_turns(token_ids: bytes, loss_mask: bytes, vocabulary: str) -> Iterator[tuple[str, str, str, int]]:
    """Read role, text, text under the loss mask, and rendered length of each turn from the ids."""
    bpe = load_bpe(vocabulary)
    ids, mask = np.frombuffer(token_ids, "<u4"), np.frombuffer(loss_mask, np.int8) == 1
    places = np.flatnonzero(ids >= bpe.size).tolist()
    for turn, text, end in zip(places[::3], places[1::3], places[2::3], strict=True):
        role = bpe.decode(ids[turn + 1:text].tobytes())
        body = ids[text + 1:end]
        shown = bpe.decode(body.tobytes())
        counted = bpe.decode(body[mask[text + 1:end]].tobytes())
        marks = sum(len(CONTROLS[ids[at] - bpe.size]) for at in (turn, text, end))
        yield unescape(role), unescape(shown), unescape(counted), len(role) + len(shown) + marks


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    Expects the rows of ``format_conversations`` in their order. Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of every turn, each
    with a line feed), ``loss_chars`` and ``loss_sha256`` (all text under the
    loss mask) and ``formatted_chars`` (length as rendered).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in slices(batches, "token_ids"):
            done = []
            for conv_id, part, ids, mask in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part == 0:
                    if current:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text, counted, length in read_turns(ids, mask, vocabulary):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                    current[3] += len(counted)
                    current[4].update(counted.encode())
                    current[5] += length
            yield from frame(done)
        if current:
            yield from frame([current])

    def frame(done: list[list]) -> Iterator[pa.RecordBatch]:
        if done:
            rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), length)
                    for c, n, turns, chars, loss, length in done]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                                    "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                     "loss_sha256 string, formatted_chars bigint")
