"""Byte-level BPE encoding and decoding from a file of ranks.

A text is cut into words by the vocabulary's split pattern, and each distinct word is encoded
once per task: starting from its bytes, the adjacent pair whose joined bytes have the lowest
rank is merged until no pair has one. The fold runs over all new words of a batch together.
Decoding concatenates the pieces that the ids stand for.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATTERN = regex.compile(SPLIT_PATTERN)
NONE = np.iinfo(np.int64).max
LONG_WORD = 64
# Distinct words whose ids a task remembers, and words and characters it cuts up at a time.
REMEMBERED = 200_000
WORDS_AT_ONCE, CHARACTERS = 200_000, 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges that a rank table allows."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        joined = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(joined), np.int64)
        self.merged = np.array([joined[p] for p in self.pairs.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        out: list = [None] * len(words)
        by_length: dict[int, list[tuple[int, bytes]]] = {}
        for k, word in enumerate(words):
            raw = word.encode("utf-8", "replace")
            if raw in self.ranks:
                out[k] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONG_WORD:
                out[k] = self._fold_long(raw)
            else:
                by_length.setdefault(len(raw), []).append((k, raw))
        for length, rows in by_length.items():
            places = np.array([k for k, _ in rows])
            raw = np.frombuffer(b"".join([r for _, r in rows]), np.uint8).reshape(-1, length)
            for done, ids in self._fold(places, self.bytes[raw]):
                # Viewed as raw items, a row of ids turns into one bytes object.
                items = np.ascontiguousarray(ids, "<u4").view(f"V{4 * ids.shape[1]}").ravel()
                for place, item in zip(done.tolist(), items.tolist(), strict=True):
                    out[place] = item
        return out

    def _fold(self, places: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair in every row per step, so rows always have equal length; gives the
        places and ids of the rows that are done."""
        rank = self.rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            rows = np.arange(len(ids))
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(ids), int)
            low = rank[rows, at] if rank.shape[1] else np.full(len(ids), NONE)
            done = low == NONE
            if done.any():
                yield places[done], ids[done]
                places, ids, rank, at, low = (x[~done] for x in (places, ids, rank, at, low))
            if not len(ids):
                return
            rows, before = np.arange(len(ids)), np.arange(ids.shape[1] - 1) < at[:, None]
            ids = np.where(before, ids[:, :-1], ids[:, 1:])
            ids[rows, at] = low
            rank = np.where(before[:, :-1], rank[:, :-1], rank[:, 1:])
            has = at > 0
            rank[rows[has], at[has] - 1] = self.rank(ids[rows[has], at[has] - 1], ids[rows[has], at[has]])
            has = at < rank.shape[1]
            rank[rows[has], at[has]] = self.rank(ids[rows[has], at[has]], ids[rows[has], at[has] + 1])

    def _fold_long(self, raw: bytes) -> bytes:
        """The same merges with a heap, so that a word of any length takes n log n steps."""
        part = [raw[k : k + 1] for k in range(len(raw))]
        after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(part):
                pair = part[k] + part[after[k]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], k, pair))

        for k in range(len(part)):
            offer(k)
        while heap:
            _, k, pair = heapq.heappop(heap)
            # An entry is stale if either part has changed since.
            if not part[k] or after[k] >= len(part) or part[k] + part[after[k]] != pair:
                continue
            gone = after[k]
            part[k], part[gone], after[k] = pair, b"", after[gone]
            if after[k] < len(part):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return b"".join(self.ranks[p].to_bytes(4, "little") for p in part if p)


def split_chunk(chunk: str) -> Sequence[str]:
    """The matches of ``SPLIT_PATTERN`` in a chunk that is no plain word."""
    if chunk[-1:] in (".", ",") and is_word(chunk[:-1]):
        return chunk[:-1], chunk[-1]
    return PATTERN.findall(chunk)


def is_word(chunk: str) -> bool:
    """Whether a chunk is letters only, but for a space before them; then it is one match."""
    return chunk.isalpha() or (chunk[:1] == " " and chunk[1:].isalpha())


# A single space between other characters always starts a new word.
CUT, UNEVEN = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s | \s")
ASCII_UNEVEN = [pair for c in " \t\n\v\f\r\x1c\x1d\x1e\x1f" for pair in (f"{c} ", f" {c}")]


def _uneven(text: str) -> bool:
    """Whether some space stands at an end of the text or beside other white space."""
    if text[:1] == " " or text[-1:] == " ":
        return True
    return any(pair in text for pair in ASCII_UNEVEN) if text.isascii() else bool(UNEVEN.search(text))


def text_chunks(text: str) -> Iterator[list[str]]:
    """Chunks of a text that can be encoded apart: the first as it stands, the others without the
    space before them. A very long text comes in several lists."""
    at = 0
    while at is not None:
        cut = CUT.search(text, at + CHARACTERS) if len(text) - at > CHARACTERS else None
        piece = text[at : cut.start() if cut else None]
        at = cut.start() if cut else None
        yield CUT.split(piece) if _uneven(piece) else piece.split(" ")


class WordEncoder:
    """Encodes whole texts word by word and remembers words it has seen.

    ``encode`` gives the ids, as bytes, of each of a list of words.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """All ids of each text."""
        held: list[list[list[str]]] = []
        size = 0
        for text in texts:
            held.append([])
            for part in text_chunks(text):
                held[-1].append(part)
                size += len(part)
                if size > WORDS_AT_ONCE:
                    # A long text is encoded part by part, so that only its ids are kept whole.
                    *ready, last = self._encoded(held)
                    yield from ready
                    held, size = [[last]], 0
        yield from self._encoded(held)

    def _encoded(self, held: list[list[list[str] | bytes]]) -> list[bytes]:
        parts = [p for text in held for p in text if isinstance(p, list)]
        new = list(set().union(*(p[1:] for p in parts)) - self.chunks.keys())
        self.chunks.update(zip(new, self._chunks([f" {c}" for c in new]), strict=True))
        first = iter(self._chunks([p[0] for p in parts]))
        known = self.chunks.__getitem__
        out = [b"".join(p if isinstance(p, bytes) else next(first) + b"".join(map(known, p[1:])) for p in text) for text in held]
        self._forget(self.chunks, new)
        return out

    @staticmethod
    def _forget(known: dict[str, bytes], new: list[str]) -> None:
        """Past the limit, words seen early stay, as frequent ones are, and later ones go."""
        if len(known) > REMEMBERED:
            for word in new:
                del known[word]

    def _chunks(self, chunks: list[str]) -> list[bytes]:
        # Most chunks are one word and need no list of words.
        mixed = {c: split_chunk(c) for c in chunks if not is_word(c)}
        known = self.words
        new = list((set(chunks) - mixed.keys()).union(*mixed.values()) - known.keys())
        known.update(zip(new, self.encode(new), strict=True))
        out = [b"".join([known[w] for w in mixed[c]]) if c in mixed else known[c] for c in chunks]
        self._forget(known, new)
        return out


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """All columns of ``docs`` and ``tokens``, the ids of its whole ``text``.

    A null or empty text has no ids. An existing column ``tokens`` is replaced.
    """

    merges = Merges(ranks)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = WordEncoder(merges.encode)
        for texts in batches:
            yield pd.Series([np.frombuffer(ids, np.int32) for ids in of(texts)])

    return docs.withColumn("tokens", ids(F.coalesce("text", F.lit(""))))


def decoded(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of ids stands for; a null stays null, an unknown id adds nothing."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    # One folded literal: every id looks its piece up by position.
    known = F.split(F.lit(" ".join(pieces)), " ")
    return F.unhex(F.array_join(F.transform(tokens, lambda id_: F.get(known, id_)), ""))
