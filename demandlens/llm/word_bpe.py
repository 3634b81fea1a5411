"""Byte-pair encoding and decoding with a word-level vocabulary file.

A short word is merged in one contiguous array: its parts and the ranks of adjacent pairs.
The lowest rank is found by a scan, its boundary deleted and the two neighbouring ranks
refreshed, which beats a heap for the few parts a word has. Words longer than ``LONG_WORD``
take a heap with the same merge order, so one endless word stays cheap. Each distinct word
is merged once per Python worker and remembered.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Parts above which a word is merged with a heap.
LONG_WORD = 200
#: Words a worker remembers; it merges further ones without keeping them.
REMEMBERED = 250_000
_NO_RANK = 1 << 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    stands = {b: b for b in shown} | {b: 256 + k for k, b in enumerate(hidden)}
    return [chr(stands[b]) for b in range(256)]


class WordBpe(dict):
    """A vocabulary with merge ranks; as a dict, the ids (little-endian) of words met so far."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        ending = spec["model"]["end_of_word_suffix"] or ""
        self.size = 1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])])
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.ranks = {vocabulary[a] * self.size + vocabulary[b]: k for k, (a, b) in reversed([*enumerate(merges)])}
        signs = byte_characters()
        self.inner, self.final = [vocabulary[c] for c in signs], [vocabulary[c + ending] for c in signs]
        self.tokens = [""] * self.size
        for token, k in [*vocabulary.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.tokens[k] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __missing__(self, word: str) -> bytes:
        encoded = word.encode()
        parts = [*map(self.inner.__getitem__, encoded[:-1]), self.final[encoded[-1]]]
        parts = self.merge(parts) if len(parts) <= LONG_WORD else self.merge_long(parts)
        found = np.array(parts, "<i4").tobytes()
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def merge(self, parts: list[int]) -> list[int]:
        """Merge a short word's parts in the order of their pairs' ranks, leftmost first."""
        rank_of, size = self.ranks.get, self.size
        ranks = [rank_of(a * size + b, _NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < _NO_RANK:
            at = ranks.index(lowest)
            parts[at] = self.merged[lowest]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] * size + parts[at], _NO_RANK)
            if at < len(ranks):
                ranks[at] = rank_of(parts[at] * size + parts[at + 1], _NO_RANK)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, with pairs waiting in a heap."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        waiting: list[tuple[int, int]] = []

        def rank_at(at: int) -> int:
            return self.ranks.get(parts[at] * self.size + parts[after[at]], _NO_RANK) if after[at] >= 0 else _NO_RANK

        def offer(at: int) -> None:
            if (rank := rank_at(at)) < _NO_RANK:
                heapq.heappush(waiting, (rank, at))

        for at in range(len(parts)):
            offer(at)
        while waiting:
            rank, at = heapq.heappop(waiting)
            if parts[at] < 0 or rank_at(at) != rank:
                continue  # one side has merged meanwhile
            gone = after[at]
            parts[at], parts[gone], after[at] = self.merged[rank], -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(at)
            if before[at] >= 0:
                offer(before[at])
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a text; special tokens written in the text count as such."""
        if self.special_split and self.special_split.search(text):
            pieces = self.special_split.split(text)
            return b"".join(
                np.array([self.special[p]], "<i4").tobytes() if p in self.special else self.encode(p) for p in pieces
            )
        # Letters are lowered one by one: a final sigma stays the common one.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.words.findall(plain)))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def load_word_bpe(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once per process."""
    return WordBpe(path)


def encode_words(text: Column, vocabulary: str) -> Column:
    """Token ids (array<int>) of a text column; a null text has none.

    ``vocabulary`` is the path of a tokenizer file that every executor can open.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load_word_bpe(vocabulary)
        ids = [bpe.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decode_words(ids: Column, vocabulary: str) -> Column:
    """Text of an id column: its tokens, special ones too, joined by spaces."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        bpe = load_word_bpe(vocabulary)
        values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        return pa.array([bpe.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(ids)
