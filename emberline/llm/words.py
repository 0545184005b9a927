"""Words of UTF-8 texts and their hashes, in bounded memory for texts of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

TEXT_BLOCK = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
TO_BLANK = bytes(0x20 if c in WHITE_SPACE else c for c in range(256))
STEP = 0x9E3779B97F4A7C15
MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def text_blocks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut a text at white space into blocks of about a megabyte, each with its offset."""
    start = 0
    while start < len(text):
        end = start + TEXT_BLOCK
        while end < len(text) and text[end] not in WHITE_SPACE:
            end += 1
        yield start, text[start:end]
        start = end


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
UP = powers(STEP, 1 << 16)
DOWN = powers(pow(STEP, -1, 1 << 64), 1 << 16)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the words between ASCII white space, with start and end offsets.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    whole text, so that no step works on single words.
    """
    global UP, DOWN
    parts = []
    for offset, block in text_blocks(text):
        codes = np.frombuffer(b" " + block.translate(TO_BLANK) + b" ", np.uint8)
        if len(codes) > len(UP):
            UP = powers(STEP, 2 * len(codes))
            DOWN = powers(pow(STEP, -1, 1 << 64), 2 * len(codes))
        turns = np.flatnonzero(np.diff(codes == 0x20))
        starts, ends = turns[::2], turns[1::2]
        sums = np.cumsum(LETTERS[codes] * UP[:len(codes)])
        values = (sums[ends] - sums[starts]) * DOWN[starts]
        values = (values ^ (values >> np.uint64(32))) * MIX
        parts.append((values ^ (values >> np.uint64(29)), starts + offset, ends + offset))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def word_triples(words: np.ndarray) -> np.ndarray:
    """One hash for every three neighbouring words."""
    if len(words) < 3:
        return np.zeros(0, np.uint64)
    return (words[:-2] * np.uint64(STEP) + words[1:-1]) * MIX + words[2:]
