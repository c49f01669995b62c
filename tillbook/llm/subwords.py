"""Byte-level BPE over whole columns of text.

The split pattern cuts a text into pieces that are encoded independently, and most pieces
occur again and again. So the cuts are found for many characters at once from the classes
of neighbouring characters, and each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken

from tillbook.llm.segments import mix, segment_hashes, text_slices

#: How a text is cut into pieces before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SUFFIXES = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

OTHER, LETTER, NUMBER, BLANK = range(4)
_SLOTS = 1 << 20


@functools.cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash value of every code point."""
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(points)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            kinds[codes[found.start() : found.end()]] = kind
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64))


def piece_starts(codes: np.ndarray, breaks: np.ndarray | None = None) -> np.ndarray:
    """Where the pieces of SPLIT_PATTERN start in a text given as code points.

    ``breaks``: ascending places where a new text starts, so that several can be cut at once.
    """
    if not len(codes):
        return np.zeros(0, np.int64)
    kinds = _character_tables()[0][codes]
    first = np.zeros(len(codes), bool)
    first[0] = True
    if breaks is not None:
        first[breaks[breaks < len(codes)]] = True
    begins = first.copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    blank = kinds == BLANK
    last = np.append(first[1:], True)
    followed = blank & ~last & np.append(~blank[1:], False)  # the last blank of a run, with a word after it
    begins |= followed
    joins = np.flatnonzero(followed & (codes == 32)) + 1
    begins[joins] = False  # one space belongs to the word after it
    for at in np.flatnonzero(begins & (codes == 39)):
        ahead = "".join(map(chr, codes[at : at + 3]))
        for suffix in _SUFFIXES:
            end = at + len(suffix)
            if ahead.startswith(suffix) and not first[at + 1 : end].any():
                begins[at + 1 : end] = False
                if end < len(codes) and not first[end]:
                    begins[end] = True
                break
    return np.flatnonzero(begins)


@functools.cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Encodes pieces by the ranks in ``path``, remembering those met lately.

    The memory is a table of fixed size in which a piece takes the slot its hash names; a
    newer piece of the same slot replaces it.
    """

    def __init__(self, path: str) -> None:
        self._encode = load_encoding(path).encode_ordinary
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(_SLOTS, np.uint64)
        self._rows = np.zeros(_SLOTS, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)
        self._count = 0

    def _learn(self, pieces: list[str]) -> None:
        """Append the ids of new pieces."""
        new = [self._encode(piece) for piece in pieces]
        ends = self._ends[self._count] + np.cumsum([len(ids) for ids in new])
        while ends[-1] > len(self._ids):
            self._ids = np.append(self._ids, np.zeros_like(self._ids))
        while self._count + len(new) >= len(self._ends):
            self._ends = np.append(self._ends, np.zeros_like(self._ends))
        self._ids[self._ends[self._count] : ends[-1]] = np.fromiter(chain.from_iterable(new), np.uint32)
        self._ends[self._count + 1 : self._count + 1 + len(new)] = ends
        self._count += len(new)

    def encode(self, text: str, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces of ``text`` in order, and how many ids each piece has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self._count > _SLOTS:
            self._forget()
        hashes = segment_hashes(_character_tables()[1][codes], starts)
        slots = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        rows = self._rows[slots]
        unknown = np.flatnonzero(self._hashes[slots] != hashes)
        if len(unknown):
            kind, distinct = pd.factorize(hashes[unknown])
            example = np.empty(len(distinct), np.int64)
            example[kind] = unknown
            ends = np.append(starts[1:], len(codes))
            added = self._count + np.arange(len(distinct))
            self._learn([text[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())])
            rows[unknown] = added[kind]
            self._hashes[slots[example]] = distinct
            self._rows[slots[example]] = added
        lengths = (self._ends[rows + 1] - self._ends[rows]).astype(np.int64)
        ahead = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(self._ends[rows] - ahead, lengths) + np.arange(lengths.sum())], lengths


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a rank file."""
    return PieceEncoder(path)


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several texts one after another, and how many ids each text has."""
    whole = "".join(texts)
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    starts = piece_starts(codes, bounds[:-1])
    ids, lengths = piece_encoder(path).encode(whole, codes, starts)
    before = np.concatenate([[0], np.cumsum(lengths)])
    return ids, np.diff(before[np.searchsorted(starts, bounds)])


def text_groups(texts: pa.Array, most: int = 1 << 19) -> Iterator[list[str]]:
    """The texts of a column in order, in lists of about ``most`` bytes; missing ones as empty."""
    for part in text_slices(texts, most):
        yield [text or "" for text in texts.slice(part.first, part.rows).to_pylist()]


def encode_column(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text in turn."""
    for group in text_groups(texts):
        ids, counts = encode_texts(group, path)
        yield from np.split(ids, np.cumsum(counts)[:-1])
