"""Byte-level BPE ids of whole texts, each distinct word encoded once per worker.

Byte-level pre-tokenisation never joins a word with the space behind it, so a text may be
cut before every single space and the pieces encoded alone. Pieces repeat, and the
tokenizers library only sees those that a worker has not met yet. Words of Latin letters
are always one pre-token, so they go straight to the library's BPE model.

Whole columns are cut in their UTF-8 bytes, wherever two neighbouring bytes show that no
pre-token reaches across. Each distinct piece of the column is then looked up once.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import cache
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces a worker remembers before it starts afresh, and the longest that it remembers.
REMEMBERED = 750_000
LONGEST = 40
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
_LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
_RUN = re.compile(f" ?(?:{_LATIN.pattern}|[0-9]+)")

#: Kinds of bytes. Next to an unclear one, which may belong to rare white space, nothing is cut;
#: a solid one is not white space, but may be a letter or a sign.
UNCLEAR, SOLID, LETTER, DIGIT, SIGN, BREAK, SPACE = range(7)
_CUTS = np.zeros((8, 8), bool)
_CUTS[SOLID : SIGN + 1, BREAK:7] = True
_CUTS[LETTER, [DIGIT, SIGN]] = _CUTS[DIGIT, [LETTER, SIGN]] = _CUTS[SIGN, [LETTER, DIGIT]] = True
#: First bytes of the characters among which white space beyond ASCII is found, and their length.
_RARE_SPACE = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}


def _as_bytes(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Remembered(dict):
    """Ids by piece. A piece that is not held yet is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= LONGEST and "\n" not in piece:
            self[piece] = ids
        return ids


class PieceEncoder:
    """Ids (little-endian unsigned 32-bit) of whole texts under one tokenizer file.

    ``words`` holds the ids of words with the space before them, ``openings`` those of
    pieces without one: the first of a text or line, and punctuation behind a word.
    ``pieces`` holds the ids of pieces of columns, with their space if they have one. The
    file must describe plain byte-level BPE without a normaliser.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        cut = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer or not isinstance(cut, ByteLevel) or cut.add_prefix_space or not cut.use_regex:
            raise ValueError(f"not a plain byte-level BPE file: {path}")
        self.model = self.tokenizer.model
        self.spelled = {k: cut.pre_tokenize_str(chr(k))[0][0] for k in range(0x250) if _LATIN.fullmatch(chr(k))}
        self.space = cut.pre_tokenize_str(" ")[0][0]
        self.words = _Remembered(lambda word: self._encode(" ", word))
        self.openings = _Remembered(lambda piece: self._encode("", piece))
        self.line_break = self._encode("", "\n")
        self.spelled[ord(" ")] = self.space
        self.pieces = _Remembered(self._encode_piece)
        self.kinds = np.full(256, UNCLEAR, np.uint8)
        self.kinds[0x80:] = SOLID
        for kind, signs in ((LETTER, ascii_letters), (DIGIT, digits), (SIGN, punctuation), (BREAK, "\n"), (SPACE, " ")):
            self.kinds[[*signs.encode()]] = kind
        self.kinds[ord("'")] = SOLID  # it may join with the letters behind it, as in "it's"
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        for sign in {x for x in special if x.isascii() and x not in ascii_letters}:  # special tokens stay whole
            self.kinds[ord(sign)] = UNCLEAR if sign.isspace() else SOLID

    def _encode(self, before: str, piece: str) -> bytes:
        """Ids of ``piece`` behind ``before``, a space or nothing.

        Letters never join with the punctuation behind them, nor a line with the single
        line break before it, so these are looked up apart.
        """
        if _LATIN.fullmatch(piece):
            spelled = piece if piece.isascii() else piece.translate(self.spelled)
            return _as_bytes([t.id for t in self.model.tokenize(self.space + spelled if before else spelled)])
        held = self.words if before else self.openings
        core = piece.rstrip(punctuation)
        if core != piece and core.isalpha():
            return held[core] + self.openings[piece[len(core) :]]
        first, *lines = _LINE_BREAK.split(piece)
        if lines:
            return self.line_break.join([held[first], *map(self.openings.__getitem__, lines)])
        return _as_bytes(self.tokenizer.encode(before + piece, add_special_tokens=False).ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        found = []
        for text in texts:
            first, words = _words_of(text or "")
            found.append(self.openings[first] + b"".join(map(self.words.__getitem__, words)))
        return found

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Pieces of all texts in order, and the number of pieces before each text and in all."""
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        kinds = self.kinds[data]
        for first, length in _RARE_SPACE.items():
            at = np.flatnonzero(data == first)
            for k in range(length):
                kinds[at + k] = UNCLEAR
        starts = np.zeros(data.size + 1, bool)
        starts[1:-1] = _CUTS.ravel()[(kinds[:-1] << 3) | kinds[1:]]
        alone = np.flatnonzero(starts[:-2] & (kinds[:-1] == BREAK) & (kinds[1:] >= SOLID) & (kinds[1:] < BREAK))
        starts[alone + 1] = True
        starts[bounds] = True
        cuts = np.flatnonzero(starts)
        pieces = pa.LargeStringArray.from_buffers(cuts.size - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        return pieces, np.searchsorted(cuts, bounds)

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a piece that may begin with a space; runs of letters or digits are one pre-token."""
        if _RUN.fullmatch(piece):
            return _as_bytes([t.id for t in self.model.tokenize(piece.translate(self.spelled))])
        core = piece.rstrip(punctuation)
        if core != piece and _RUN.fullmatch(core):
            return self.pieces[core] + self.pieces[piece[len(core) :]]
        return _as_bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def encode_column(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text of an Arrow column; a null text has none."""
        if not len(texts):
            return []
        pieces, before = self._cut(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(map(self.pieces.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[before].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]


def _words_of(text: str) -> tuple[str, list[str]]:
    """What stands before the first cut, and the words behind it without their space."""
    if "  " in text:
        first, *pieces = _WORD_START.split(text)
        return first, [piece[1:] for piece in pieces]
    first, *words = text.split(" ")
    return first, words


def pieces_of(text: str) -> list[str]:
    """The text cut before each space that stands alone between two words."""
    if "  " in text or "\0" in text:
        return _WORD_START.split(text)
    return text.replace(" ", "\0 ").removeprefix("\0").split("\0") if text else []


@cache
def load_piece_encoder(path: str) -> PieceEncoder:
    """The encoder of the tokenizer file at ``path``, one per process."""
    return PieceEncoder(path)
