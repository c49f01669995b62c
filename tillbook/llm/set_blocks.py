"""Exact overlaps of token sets inside groups of candidates, block by block.

Candidates for a similarity join come in groups that may be large. A group is cut into
blocks of bounded size and every two blocks are compared in a task of their own, so neither
a group nor its pairs are ever held in one place. Within two blocks the tokens are cut into
fragments, the overlap of every pair is counted in each fragment by a matrix product, and
the partial counts are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512
FRAGMENT = 2048
_FILTER_WORDS = 1 << 20


def member_filter(nodes: DataFrame) -> Broadcast:
    """A bitmap of fixed size (8 MB) that holds every ``node`` and few others, for a first selection."""
    word = F.expr(f"shiftrightunsigned(node, 6) & {_FILTER_WORDS - 1}")
    bits = nodes.groupBy(word.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(node & 63 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(_FILTER_WORDS, np.uint64)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return nodes.sparkSession.sparkContext.broadcast(bitmap)


def in_filter(bitmap: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Whether each node (as 64-bit unsigned) may be a member."""
    words = bitmap[((nodes >> np.uint64(6)) & np.uint64(_FILTER_WORDS - 1)).astype(np.int64)]
    return (words >> (nodes & np.uint64(63))) & np.uint64(1) == 1


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two of the sets share."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
    _, place, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[place]
    keep = shared[place]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), FRAGMENT):
        start, end = np.searchsorted(column, [first, first + FRAGMENT])
        fragment = np.zeros((len(sets), FRAGMENT), np.float32)
        fragment[owner[start:end], column[start:end] - first] = 1
        total += fragment @ fragment.T
    return total.astype(np.int64)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two sets have a Jaccard similarity of at least ``percent`` hundredths; none with itself."""
    common = overlaps(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    return linked


def compare_in_blocks(
    groups: DataFrame, members: DataFrame, percent: int, emit: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``emit`` to the members of every two blocks of a component and their similarity matrix.

    ``groups``: node and component; ``members``: component, node and tokens (64-bit, distinct), and columns that ``emit`` uses.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    spread = (
        members.join(sizes, "component", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("blocks", "own", "other")
    )
    keys = ["component", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(rows: pa.RecordBatch, last: bool) -> Iterator[pa.RecordBatch]:
            key = np.stack([rows.column(name).to_numpy() for name in keys])
            bounds = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                if end == rows.num_rows and not last:
                    held.append(rows.slice(start))
                elif end - start > 1:
                    group = rows.slice(start, end - start)
                    sets = [np.frombuffer(tokens.as_py(), np.uint64) for tokens in group.column("tokens")]
                    yield emit(group, similar(sets, percent))

        for batch in batches:
            if batch.num_rows:
                rows = pa.concat_batches([*held, batch])
                held.clear()
                yield from groups(rows, last=False)
        if held:
            yield from groups(held.pop(), last=True)

    return spread.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, schema)
