"""Word and line segments of many texts at once, as numpy arrays over their shared bytes.

A slice holds the texts of several rows end to end. Words are runs of bytes other than
the ASCII blanks 0x09-0x0D and 0x20, and never cross from one text into the next. Every
segment gets a 64-bit hash that depends on its content alone, so equal words, lines and
shingles have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_random = np.random.RandomState(20240229)
BYTE_VALUES = np.frombuffer(_random.bytes(8 * 256), np.uint64)
_NEAR = np.frombuffer(_random.bytes(8 << 16), np.uint64) | np.uint64(1)
_FAR = np.frombuffer(_random.bytes(8 << 16), np.uint64) | np.uint64(1)
_FAR[0] = 1  # so the first 65,536 symbols hash alike beside shorter and longer segments

_BLANK = np.zeros(256, bool)
_BLANK[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per segment; ``values`` holds 64-bit symbols, segment after segment, none empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    terms = values * _NEAR[place & 0xFFFF]
    if lengths.max() > 1 << 16:
        terms *= _FAR[(place >> 16) & 0xFFFF]
    return mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))


@dataclass(frozen=True)
class TextSlice:
    """The texts of rows ``first`` to ``first + rows - 1``; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions fall in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    @cached_property
    def solid(self) -> np.ndarray:
        return ~_BLANK[self.data]

    @cached_property
    def word_starts(self) -> np.ndarray:
        """Byte position of each word."""
        begins = self.solid.copy()
        begins[1:] &= ~self.solid[:-1]
        inner = self.offsets[self.offsets < len(self.data)]
        begins[inner] = self.solid[inner]
        return np.flatnonzero(begins)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return self.per_text(self.word_starts)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A hash per word; with ``lower``, A-Z count as a-z."""
        table = BYTE_VALUES[_LOWER] if lower else BYTE_VALUES
        return segment_hashes(table[self.data[self.solid]], self._solid_starts)

    @cached_property
    def _solid_starts(self) -> np.ndarray:
        begins = np.zeros(len(self.data), bool)
        begins[self.word_starts] = True
        return np.flatnonzero(begins[self.solid])

    @cached_property
    def word_last_bytes(self) -> np.ndarray:
        """The final byte of each word."""
        solid = self.data[self.solid]
        return solid[np.append(self._solid_starts[1:], len(solid)) - 1] if len(solid) else solid

    @cached_property
    def line_offsets(self) -> np.ndarray:
        """Byte bounds of all lines; a text of n line feeds has n + 1 lines, the first n ending in one."""
        feeds = np.flatnonzero(self.data == 10) + 1
        return np.concatenate([np.sort(np.concatenate([self.offsets[:-1], feeds])), self.offsets[-1:]])

    @cached_property
    def line_texts(self) -> np.ndarray:
        """Index, within the slice, of the text that each line belongs to."""
        return np.repeat(np.arange(self.rows), self.per_text(np.flatnonzero(self.data == 10)) + 1)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of texts into slices of about ``most`` bytes; a longer text gets a slice of its own.

    A missing text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_STEPS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and how many each text has.

    ``words`` holds the texts' word hashes one after another, ``counts`` how many words each
    text has. A text of fewer words has one shingle of all its words, or none without words.
    """
    ends = np.cumsum(counts)
    windows = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    totals = windows.copy()
    totals[short] = 1
    if not totals.sum():
        return np.zeros(0, np.uint64), totals
    place = np.repeat(ends - counts - (np.cumsum(totals) - totals), totals) + np.arange(totals.sum())
    out = np.zeros(len(place), np.uint64)
    for step in range(size):
        out += words[np.minimum(place + step, len(words) - 1)] * _STEPS[step]
    at = np.cumsum(totals) - totals
    for text in short:
        own = words[ends[text] - counts[text] : ends[text]]
        out[at[text]] = (own * _STEPS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), totals
