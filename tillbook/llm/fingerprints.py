"""Winnowed document fingerprints.

Every run of GRAM bytes gets a hash; from each window of WINDOW neighbouring hashes the
smallest is chosen, the rightmost of equal ones. Any passage of GRAM + WINDOW - 1 bytes that
two texts share therefore puts a common hash into both fingerprints, and the positions kept
with the hashes say where it lies.

Defined results: a missing text counts as an empty one, which has an empty fingerprint; a
text shorter than a run or a window still has one hash. Equal texts have equal fingerprints,
and two empty ones are alike in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from tillbook.llm.segments import BYTE_VALUES, mix, text_slices

GRAM = 12
WINDOW = 12

_BASE = 0x9E3779B97F4A7C15 | 1


def gram_hashes(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """32-bit hash of every run of ``size`` bytes; a shorter text has one, of all its bytes."""
    values = BYTE_VALUES[data]
    size = min(size, len(values))
    # Doubling: the hash of 2n bytes follows from those of its two halves.
    hashes, span, total, done = values, 1, None, 0
    rest = size
    while rest:
        if rest & 1:
            if total is None:
                total = hashes
            else:
                count = len(values) - done - span + 1
                total = total[:count] * np.uint64(pow(_BASE, span, 1 << 64)) + hashes[done : done + count]
            done += span
        rest >>= 1
        if rest:
            hashes = hashes[:-span] * np.uint64(pow(_BASE, span, 1 << 64)) + hashes[span:]
            span *= 2
    return mix(total) >> np.uint64(32)


def winnow(data: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes of a text and their byte positions, in order."""
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = gram_hashes(data, gram)
    # Of equal hashes the later position gives the smaller value, so the minimum is the rightmost.
    places = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    lowest = hashes << np.uint64(32) | places
    width, window = 1, min(window, len(lowest))
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    chosen = lowest[np.append(True, lowest[1:] != lowest[:-1])]
    return (chosen >> np.uint64(32)).astype(np.uint32), (0xFFFFFFFF - (chosen & np.uint64(0xFFFFFFFF))).astype(np.int64)


def winnow_column(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chosen hashes and positions of each text in turn; a missing one counts as empty."""
    for part in text_slices(texts):
        bounds = part.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield winnow(part.data[start:end])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of hashes that two fingerprints have in common (Dice's coefficient of the distinct hashes)."""
    one, other = np.unique(one), np.unique(other)
    if not len(one) and not len(other):
        return 1.0
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 2 * common / (len(one) + len(other))


def fingerprint(text: Column) -> Column:
    """Struct of a text's chosen ``hashes`` (big-endian 32-bit) and their ``positions`` (64-bit, little-endian)."""

    def winnowed(texts: pa.Array) -> pa.Array:
        hashes, positions = [], []
        for chosen, places in winnow_column(texts):
            hashes.append(chosen.astype(">u4").tobytes())
            positions.append(places.tobytes())
        return pa.StructArray.from_arrays([pa.array(hashes, pa.binary()), pa.array(positions, pa.binary())], ["hashes", "positions"])

    kind = StructType([StructField("hashes", BinaryType()), StructField("positions", BinaryType())])
    return F.arrow_udf(winnowed, kind).asNondeterministic()(text.cast("string"))


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, given their ``hashes``."""

    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        read = lambda hashes: np.frombuffer(hashes.as_py() or b"", ">u4")
        return pa.array([likeness(read(a), read(b)) for a, b in zip(ones, others)], pa.float64())

    return F.arrow_udf(compared, DoubleType()).asNondeterministic()(one, other)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, hashes and positions of every document."""
    marked = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("chosen"))
    return marked.select("doc_id", "chosen.*")
