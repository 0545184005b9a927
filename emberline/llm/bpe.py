"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. A round looks up the rank of
every changed neighbour pair by binary search over the sorted pair keys, takes
each word's lowest rank, and merges all places that hold it. Words repeat, so a
worker keeps the ids of those it has seen in a cache of bounded size.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrow import map_rows

# The split pattern; {L} and {N} stand for letters and numbers, {S} for other symbols.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{S}+|\s+(?!\S)|\s+"

# Letters and numbers that Unicode gained after version 16. The published
# vocabularies' own splitter still treats them as other symbols.
LATER_UNICODE = """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d
    107bb-107bf 10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1
    1246f 12475-1247f 12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff
    18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6
    1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5
    1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
NEW = "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in LATER_UNICODE.split())


def split_pattern(letter: str, number: str, symbol: str) -> regex.Pattern:
    return regex.compile(WORDS.replace("{L}", letter).replace("{N}", number).replace("{S}", symbol))


LATER = regex.compile(f"[{NEW}]")
FAST = split_pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
EXACT = split_pattern(rf"(?:(?![{NEW}])\p{{L}})", rf"(?:(?![{NEW}])\p{{N}})",
                      rf"(?:[^\s\p{{L}}\p{{N}}]|[{NEW}])")

NO_RANK = np.iinfo(np.int64).max
CACHED_WORDS = 300_000
BLOCK_WORDS = 200_000
LONG_TEXT = 1 << 20


def beyond_latin(text: str) -> bool:
    """Whether a text has code points from U+0540 on, where the later letters begin."""
    return not text.isascii() and int(np.frombuffer(text.encode(), np.uint8).max()) >= 0xD5


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary with its merges, read from a tokenizer JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        to_byte = byte_symbols()
        self.special = {item["content"]: item["id"] for item in spec["added_tokens"]}
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, number in vocabulary.items():
            if token not in self.special:
                self.token_bytes[number] = bytes(map(to_byte.__getitem__, token))
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.first = np.array([vocabulary[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        left, right, made = (np.array(x) for x in zip(
            *((vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs), strict=True))
        born = np.full(self.size, -1)
        born[made] = np.arange(len(made))
        if len(np.unique(made)) < len(made) or (np.maximum(born[left], born[right])
                                                >= np.arange(len(made))).any():
            raise ValueError("each token must come from one merge of tokens made before it")
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys, self.made = keys[self.order], made
        self.cache = self.fresh_cache()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None

    def fresh_cache(self) -> dict[str, bytes]:
        return {token: np.uint32(number).tobytes() for token, number in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        done: list[bytes] = [b""] * len(words)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        names = np.arange(len(words))
        word = np.repeat(names, [len(w) for w in words])
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(starts, append=len(symbols))
            over = lowest == NO_RANK
            for start, size in zip(starts[over], sizes[over], strict=True):
                done[word[start]] = symbols[start:start + size].astype("<u4").tobytes()
            keep = np.repeat(~over, sizes)
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            if not len(symbols):
                break
            hit = rank == np.repeat(lowest[~over], sizes[~over])
            places = np.flatnonzero(hit)
            # In a run such as "aaaa" every other place is merged, from the left.
            opens = np.diff(places, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(opens, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = self.made[rank[places]]
            left = np.ones(len(symbols), bool)
            left[places + 1] = False
            moved = np.cumsum(left) - 1
            places = moved[places]
            symbols, word, rank = symbols[left], word[left], rank[left]
            changed = np.concatenate([places, places[places > 0] - 1])
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return done

    def blocks(self, text: str) -> Iterator[list[str]]:
        """The words of a text in lists of bounded length; special tokens stay whole."""
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                yield [part]
                continue
            pattern = EXACT if beyond_latin(part) and LATER.search(part) else FAST
            if len(part) <= LONG_TEXT:
                yield pattern.findall(part)
            else:
                found = (match.group() for match in pattern.finditer(part))
                while words := list(islice(found, BLOCK_WORDS)):
                    yield words

    def unseen(self, *lists: list[str]) -> list[str]:
        return [w for w in set().union(*lists) if w not in self.cache]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        texts = list(texts)
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def flush() -> None:
            new = self.unseen(*(words for _, words in waiting))
            if len(self.cache) + len(new) > CACHED_WORDS:
                self.cache = self.fresh_cache()
                new = self.unseen(*(words for _, words in waiting))
            if new:
                self.cache.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
            for at, words in waiting:
                out[at].append(b"".join(map(self.cache.__getitem__, words)))
            waiting.clear()

        held = 0
        for at, text in enumerate(texts):
            for words in self.blocks(text or ""):
                waiting.append((at, words))
                held += len(words)
                if held >= BLOCK_WORDS:
                    flush()
                    held = 0
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes) -> str:
        """The text of ids given as little-endian unsigned 32-bit integers.

        Bytes that form no valid UTF-8 become replacement characters.
        """
        numbers = np.frombuffer(ids, "<u4")
        parts = (b"".join(map(self.token_bytes.__getitem__, numbers[at:at + BLOCK_WORDS].tolist()))
                 for at in range(0, len(numbers), BLOCK_WORDS))
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(path: str) -> ByteBpe:
    """One vocabulary per worker process, so that its word cache lasts over tasks."""
    return ByteBpe(path)


def encode_texts(frame: DataFrame, vocabulary: str, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Replace ``text`` by its token ids, a binary column of little-endian unsigned 32-bit integers.

    NULL and empty texts get empty ids. Other columns pass through, and an
    existing column named ``ids`` is replaced.
    """
    frame = frame.drop(ids) if ids != text else frame
    return map_rows(frame, text, lambda texts: [(x,) for x in load_bpe(vocabulary).encode(texts)],
                    f"`{ids}` binary")


def decode_ids(frame: DataFrame, vocabulary: str, ids: str = "token_ids",
               text: str = "text") -> DataFrame:
    """Replace binary token ids by the text that they stand for; NULL ids give an empty text."""
    frame = frame.drop(text) if text != ids else frame
    return map_rows(frame, ids, lambda rows: [(load_bpe(vocabulary).decode(x or b""),) for x in rows],
                    f"`{text}` string")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the count and digests of both.

    One row per document with ``doc_id``, ``n_tokens``, ``ids_sha256`` (over the
    ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (over
    the decoded text in UTF-8).
    """

    def digests(texts: list[str | None]) -> list[tuple]:
        bpe = load_bpe(vocabulary)
        return [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                 hashlib.sha256(bpe.decode(ids).encode()).hexdigest()) for ids in bpe.encode(texts)]

    return map_rows(documents.select(F.col("doc_id"), F.col("text")), "text", digests,
                    "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
