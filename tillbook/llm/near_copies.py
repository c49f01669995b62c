"""Groups of near-copies by the Jaccard similarity of their word shingles, without loss.

The shingles' global order, that of their hashes, is cut into fragments, so many more than two
similar sets can differ in that these agree completely on several. Documents meet by the
digests of their fragments, the most frequent ones left out, one task per range of digests.
Documents that meet, directly or through others, are compared exactly: overlaps are counted
fragment by fragment and summed for each pair. Equal sets are compared once, however many copies.

Defined results: documents link when 100 * intersection >= percent * union of their sets. A
text of fewer words than a shingle has one shingle of all its words; a missing text, or one
without words, has none and links with nothing. Repeated rows have equal texts and so the
same group; where one of them stays, all do. A document without id keeps a missing
component_id unless it links with one that has an id, and is never removed. An empty table
gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import free_name
from tillbook.llm.components import connected_components
from tillbook.llm.segments import mix, shingle_hashes, text_slices
from tillbook.llm.set_blocks import compare_in_blocks, in_filter, member_filter
from tillbook.session import checkpointed

_BUFFER = 1 << 20
_SPARED = 0x7FFF
_PLACE, _EMPTY = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    for part in text_slices(texts):
        shingles, totals = shingle_hashes(part.word_hashes(lower=True), part.word_counts, size)
        for own in np.split(shingles, np.cumsum(totals)[:-1]):
            own = np.sort(own)
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def set_node(tokens: np.ndarray) -> np.uint64:
    """One hash for a set, whatever its order."""
    with np.errstate(over="ignore"):
        return mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0]


@functools.cache
def size_classes(percent: int, most: int = 1 << 40) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Largest set size of each class, and its number of fragments and on how many similar sets agree beyond one.

    A set and a similar, larger one are in the same class or in neighbouring ones. In the
    smaller one's class they differ in fewer tokens than there are fragments, by ``spare`` and one.
    """
    tops, fragments = [], []
    low = 1
    while low < most:
        top = low * 100 // percent
        differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        more = spare = 2 + differ // 6
        for _ in range(3):
            count = differ + 1 + spare
            empty = count * exp(-low / count)
            spare = more + ceil(empty + 4 * sqrt(empty))
        tops.append(top)
        fragments.append((differ + 1 + spare if differ else 0, spare))
        low = top + 1
    return np.array(tops), fragments


def fragment_codes(tokens: np.ndarray, percent: int) -> np.ndarray:
    """A code for each of a set's fragments, in its own size class and the one below.

    The upper 48 bits are a digest of the fragment. The lower ones tell the class, and how many of its
    fragments the set can do without: a similar set agrees on more of them than that.
    """
    tops, fragments = size_classes(percent)
    own = int(np.searchsorted(tops, len(tokens)))
    out = []
    mixed = mix(tokens)
    for kind in range(max(own - 1, 0), own + 1):
        count, spare = fragments[kind]
        if not count:
            continue  # so small that only equal sets are similar
        place = (tokens >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        salt = mix(np.array([kind + 1], np.uint64))
        digests = mix(np.add.reduceat(mixed, starts) + place[starts] * _PLACE + salt)
        empty = count - len(starts)
        if empty > spare:
            # So many empty fragments that similar sets may agree on nothing else.
            empties = np.setdiff1d(np.arange(count, dtype=np.uint64), place[starts], assume_unique=True)
            digests = np.concatenate([digests, mix(empties * _PLACE + salt + _EMPTY)])
        spared = min(max(spare - empty, 0), _SPARED)
        out.append(digests & ~np.uint64(0xFFFF) | np.uint64((kind < own) << 15 | spared))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _dealt(keys: np.ndarray, rows: np.ndarray, parts: int) -> pa.RecordBatch:
    """``rows`` of 64-bit numbers packed by the part that their key falls in."""
    to = (mix(keys) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    rows = np.ascontiguousarray(rows[order])
    bounds = np.searchsorted(to[order], np.arange(parts + 1))
    filled = [part for part in range(parts) if bounds[part] < bounds[part + 1]]
    packed = [rows[bounds[part] : bounds[part + 1]].tobytes() for part in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], names=["part", "rows"])


def _gathered(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    """All packed rows that reached a task."""
    rows = [np.frombuffer(row.as_py(), np.uint64).reshape(-1, width) for batch in batches for row in batch.column(1)]
    return np.concatenate(rows) if rows else np.zeros((0, width), np.uint64)


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where the groups of equal keys begin."""
    apart = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.append(True, apart)) if len(keys[0]) else np.zeros(0, np.int64)


def candidate_edges(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """Edges ``a``-``b`` that connect all similar sets; ``docs`` has a text column only.

    Similar sets agree on several fragments, so a set needs only its rarest ones to meet them: as many
    of its most frequent fragments as it can spare are left out. One that has no more fragments in common
    with others than it can spare meets nobody, whatever passages it shares with them.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: list[np.ndarray] = []
        nodes: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            rows = np.stack([np.concatenate(codes), np.concatenate(nodes)], axis=1)
            codes.clear()
            nodes.clear()
            return _dealt(rows[:, 0] >> np.uint64(16), rows, parts)

        seen: set[int] = set()
        for batch in batches:
            for tokens in text_sets(batch.column(0), size):
                node = set_node(tokens) if len(tokens) else None
                if node is None or int(node) in seen:
                    continue
                seen.add(int(node))
                codes.append(fragment_codes(tokens, percent))
                nodes.append(np.full(len(codes[-1]), node))
                held += len(codes[-1])
                if held > _BUFFER:
                    yield flush()
                    seen.clear()
                    held = 0
        if held:
            yield flush()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fragments that several sets have, with their number, back to the sets."""
        code, node = _gathered(batches, 2).T
        digest = code >> np.uint64(16)
        order = np.lexsort((node, digest))
        order = order[_group_starts(digest[order], node[order])]
        starts = _group_starts(digest[order])
        sets = np.repeat(np.diff(starts, append=len(order)), np.diff(starts, append=len(order)))
        shared = order[sets > 1]
        if len(shared):
            yield _dealt(node[shared], np.stack([node[shared], code[shared], sets[sets > 1].astype(np.uint64)], axis=1), parts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each set's shared fragments the rarest, without those it can spare."""
        node, code, sets = _gathered(batches, 3).T
        lower = code & np.uint64(0x8000)
        order = np.lexsort((code >> np.uint64(16), sets, lower, node))
        node, code, lower = node[order], code[order], lower[order]
        starts = _group_starts(node, lower)
        lengths = np.diff(starts, append=len(node))
        left = np.repeat(starts + lengths, lengths) - np.arange(len(node))
        chosen = left > (code & np.uint64(_SPARED)).astype(np.int64)
        if chosen.any():
            digest = code[chosen] >> np.uint64(16)
            yield _dealt(digest, np.stack([digest, node[chosen]], axis=1), parts)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Edges from all sets of a fragment to its smallest."""
        digest, node = _gathered(batches, 2).T
        node = np.ascontiguousarray(node).view(np.int64)
        order = np.lexsort((node, digest))
        digest, node = digest[order], node[order]
        starts = _group_starts(digest)
        least = np.repeat(node[starts], np.diff(starts, append=len(node)))
        edges = np.unique(np.stack([node, least])[:, node != least], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], names=["a", "b"])

    packed = "part int, rows binary"
    posted = docs.mapInArrow(post, packed).repartition("part").mapInArrow(count, packed)
    return posted.repartition("part").mapInArrow(choose, packed).repartition("part").mapInArrow(tie, "a long, b long")


def _links(group: pa.RecordBatch, linked: np.ndarray) -> pa.RecordBatch:
    """Edges that connect what is linked, one per node, not one per pair."""
    nodes = group.column("node").to_numpy()
    label = np.arange(len(nodes))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(nodes)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    apart = label != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[label[apart]])], names=["a", "b"])


def near_copy_groups(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, of every document."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(text_sets(batch.column(1), size))
            nodes = [int(set_node(tokens).view(np.int64)) if len(tokens) else None for tokens in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array([len(tokens) for tokens in sets], pa.int64())],
                names=["doc_id", "node", "n_shingles"],
            )

    known = checkpointed(docs.mapInArrow(describe, f"doc_id {id_type}, node long, n_shingles long"))
    groups = connected_components(candidate_edges(docs.select("text"), percent, size))
    members = member_filter(groups)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for tokens in text_sets(batch.column(0), size):
                if len(tokens):
                    node = set_node(tokens)
                    if in_filter(members.value, np.array([node]))[0]:
                        found[int(node.view(np.int64))] = tokens.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["node", "tokens"]
            )

    sets = docs.select("text").mapInArrow(fetch, "node long, tokens binary").groupBy("node").agg(F.first("tokens").alias("tokens"))
    links = compare_in_blocks(groups, groups.join(sets, "node"), percent, _links, "a long, b long")
    classes = connected_components(links)
    placed = known.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    least = placed.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(
    docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without near-copies: of each group the document with the smallest id stays, all columns unchanged."""
    mark = free_name(docs, "component_id")
    groups = near_copy_groups(docs, percent, size, id_col, text_col)
    later = groups.where("doc_id != component_id").select(F.col("doc_id").alias(mark)).distinct()
    return docs.join(later, docs[id_col] == later[mark], "left_anti")


def documents_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 percent of their three-word shingles."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=90, size=3)
