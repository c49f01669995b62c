"""Removing lines that repeat, exactly or nearly, an earlier line of the corpus.

A line is the set of its words. Words are ordered by rarity in the whole corpus; two lines
with a Jaccard similarity of at least the threshold must share a word among the rarest few
of each (prefix filter), with enough words after it (positional filter) and similar sizes
(length filter). Lines that pass are compared exactly, and a line that matches any earlier
one, in order of document id and line number, is removed. Equal lines are compared once.

Rarity is counted in a fixed number of buckets that words are hashed into. That can misplace
a word in the order but never loses a match, because all lines use the same order.

Defined results: lines without words are kept and match nothing. A document that keeps none
of its words only repeated others and is dropped; one that had no words stays.
Repeated rows are one document, so all stay or go together. Rows with a missing id come
before all others. A missing text stays missing. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import free_name
from tillbook.llm.components import connected_components
from tillbook.llm.segments import TextSlice, mix, text_slices
from tillbook.llm.set_blocks import compare_in_blocks, in_filter, member_filter
from tillbook.session import checkpointed

RARITY_BITS = 18
_CHUNKS = 64
_BUFFER = 1 << 19
_POST = np.dtype([("token", "<u4"), ("size", "<u4"), ("node", "<i8"), ("even", "<u8"), ("odd", "<u8"), ("place", "<u2")])


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def word_ranks(docs: DataFrame) -> np.ndarray:
    """Place of each word bucket in the order from rare to frequent; buckets of one word occurrence get -1.

    ``docs`` has a text column only. Partial counts are summed per chunk of buckets, so the
    driver receives one table of fixed size (1 MB).
    """
    width = (1 << RARITY_BITS) // _CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(_bucket(part.word_hashes(lower=True)), minlength=1 << RARITY_BITS)
        chunks = [chunk.tobytes() for chunk in total.reshape(_CHUNKS, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array(chunks)], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["chunk"]] = totals.get(row["chunk"], 0) + np.frombuffer(row["counts"], np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([chunk.tobytes() for chunk in totals.values()], pa.binary())],
            names=["chunk", "counts"],
        )

    schema = "chunk int, counts binary"
    summed = docs.mapInArrow(count, schema).repartition(_CHUNKS, "chunk").mapInArrow(add, schema).collect()
    counts = np.zeros((_CHUNKS, width), np.int64)
    for row in summed:
        counts[row.chunk] = np.frombuffer(row.counts, np.int64)
    counts = counts.ravel()
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranks[counts == 1] = -1
    return ranks


class LineSets:
    """The lines with words of a slice, as sets of word hashes, in ascending order of ``ranks`` if given."""

    def __init__(self, part: TextSlice, ranks: np.ndarray | None = None) -> None:
        words = part.word_hashes(lower=True)
        inside = np.diff(np.searchsorted(part.word_starts, part.line_offsets))
        self.lines = np.flatnonzero(inside)  # numbers of the lines, over the slice
        self.texts = part.line_texts[self.lines]
        first_line = np.searchsorted(part.line_texts, np.arange(part.rows))
        self.numbers = self.lines - first_line[self.texts]
        self.words = inside[self.lines]
        line = np.repeat(np.arange(len(self.lines)), self.words)
        fresh = ~pd.Series(words + mix(line.astype(np.uint64))).duplicated().to_numpy()
        self.tokens, self.line = words[fresh], line[fresh]
        if ranks is not None:
            self.rank = ranks[_bucket(self.tokens)] + 1
            # Hash bits that the bucket does not use order the words of a bucket.
            within = (self.rank << 26) + (self.tokens >> np.uint64(17) & np.uint64((1 << 26) - 1)).astype(np.int64)
            if len(self.lines) < 1 << 17:
                order = np.argsort((self.line << 46) + within)
            else:
                order = np.lexsort((within, self.line))
            self.tokens, self.line, self.rank = self.tokens[order], self.line[order], self.rank[order]
        self.starts = np.flatnonzero(np.append(True, self.line[1:] != self.line[:-1])) if len(self.line) else np.zeros(0, np.int64)
        self.sizes = np.diff(self.starts, append=len(self.line))

    def nodes(self) -> np.ndarray:
        """One hash for each line's set."""
        if not len(self.starts):
            return np.zeros(0, np.int64)
        return mix(np.add.reduceat(mix(self.tokens), self.starts) + self.sizes.astype(np.uint64)).view(np.int64)

    def posts(self, percent: int, seen: set[int]) -> np.ndarray:
        """An entry for each of the rarest words by which similar lines must meet, once per distinct set."""
        nodes = self.nodes()
        if not len(nodes):
            return np.zeros(0, _POST)
        fresh = np.array([node not in seen and not seen.add(node) for node in nodes.tolist()])
        place = np.arange(len(self.line)) - self.starts[self.line]
        reach = self.sizes - (percent * self.sizes + 99) // 100 + 1
        # A word that occurs once in the corpus has nothing to meet.
        chosen = (place < reach[self.line]) & fresh[self.line] & (self.rank > 0)
        # Parity of the words that fall on each of 128 bits: sets differ in at least as many words as bits.
        bits, half = np.uint64(1) << (self.tokens & np.uint64(63)), self.tokens >> np.uint64(6) & np.uint64(1)
        even, odd = (np.bitwise_xor.reduceat(bits * (half == side), self.starts) for side in (0, 1))
        line = self.line[chosen]
        out = np.empty(len(line), _POST)
        out["token"] = self.tokens[chosen] >> np.uint64(32)
        out["size"] = self.sizes[line]
        out["node"] = nodes[line]
        out["even"], out["odd"] = even[line], odd[line]
        out["place"] = np.minimum(place[chosen], 0xFFFF)
        return out


def meetings(posts: np.ndarray, percent: int) -> np.ndarray:
    """Edges that connect all sets of ``posts`` which share a word and pass the filters."""
    pairs = posts["token"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + posts["node"].astype(np.uint64)
    posts = posts[~pd.Series(pairs).duplicated().to_numpy()]
    posts = posts[np.argsort((posts["token"].astype(np.uint64) << np.uint64(32)) + posts["size"])]
    token, size, node = (posts[name].copy() for name in ("token", "size", "node"))
    even, odd, place = posts["even"].copy(), posts["odd"].copy(), posts["place"].astype(np.int64)
    group = np.arange(len(posts))
    edges = [np.zeros((0, 2), np.int64)]
    left = np.arange(len(posts))
    step = 0
    while len(left):
        step += 1
        left = left[left + step < len(posts)]
        other = left + step
        near = (token[left] == token[other]) & (100 * size[left].astype(np.int64) >= percent * size[other].astype(np.int64))
        left, other = left[near], other[near]
        apart = group[left] != group[other]
        one, two = left[apart], other[apart]
        total = size[one].astype(np.int64) + size[two]
        needed = -(-percent * total // (100 + percent))
        after = np.minimum(size[one] - place[one], size[two] - place[two])
        differ = np.bitwise_count(even[one] ^ even[two]).astype(np.int64) + np.bitwise_count(odd[one] ^ odd[two])
        passed = (after >= needed) & (differ <= total - 2 * needed)
        one, two = one[passed], two[passed]
        if len(one):
            edges.append(np.stack([node[one], node[two]], axis=1))
            # Later pairs of sets that are connected already need no edge.
            high, low = np.maximum(group[one], group[two]), np.minimum(group[one], group[two])
            np.minimum.at(group, high, low)
            while (group[group] != group).any():
                group = group[group]
    return np.unique(np.concatenate(edges), axis=0)


def candidate_lines(docs: DataFrame, percent: int, ranks: np.ndarray) -> DataFrame:
    """Edges ``a``-``b`` that connect all lines which may be similar; ``docs`` has a text column only."""
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks.astype(np.int32))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value.astype(np.int64)
        held: list[np.ndarray] = []
        seen: set[int] = set()

        def flush() -> pa.RecordBatch:
            posts = np.concatenate(held)
            to = mix(posts["token"].astype(np.uint64)) % np.uint64(parts)
            by = np.argsort(to, kind="stable")
            posts, bounds = posts[by], np.searchsorted(to[by], np.arange(parts + 1, dtype=np.uint64))
            filled = [part for part in range(parts) if bounds[part] < bounds[part + 1]]
            held.clear()
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([posts[bounds[p] : bounds[p + 1]].tobytes() for p in filled], pa.binary())],
                names=["part", "posts"],
            )

        for batch in batches:
            for part in text_slices(batch.column(0)):
                held.append(LineSets(part, order).posts(percent, seen))
                if sum(map(len, held)) > _BUFFER:
                    yield flush()
        if held:
            yield flush()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posts = [np.frombuffer(row.as_py(), _POST) for batch in batches for row in batch.column(1)]
        if posts:
            edges = meetings(np.concatenate(posts), percent)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])

    return docs.mapInArrow(post, "part int, posts binary").repartition("part").mapInArrow(meet, "a long, b long")


def _matches_earlier(group: pa.RecordBatch, linked: np.ndarray) -> pa.RecordBatch:
    """The sets that are similar to one which occurs earlier in the corpus."""
    firsts = [tuple((value is not None, value) for value in first.values()) for first in group.column("first").to_pylist()]
    place = np.empty(len(firsts), np.int64)
    place[sorted(range(len(firsts)), key=firsts.__getitem__)] = np.arange(len(firsts))
    later = (linked & (place[None, :] < place[:, None])).any(axis=1)
    return pa.RecordBatch.from_arrays([group.column("node").filter(pa.array(later))], names=["node"])


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``key``, ``line`` and ``words`` of each line that repeats an earlier one; ``docs``: key, doc_id, text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                sets = LineSets(part)
                rows = pa.array(sets.texts + part.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows)]
                    + [pa.array(column.astype(np.int64)) for column in (sets.numbers, sets.nodes(), sets.words)],
                    names=["key", "doc_id", "line", "node", "words"],
                )

    lines = docs.mapInArrow(describe, f"key long, doc_id {id_type}, line long, node long, words long")
    lines = checkpointed(lines)
    groups = connected_components(candidate_lines(texts, percent, word_ranks(texts)))
    members = member_filter(groups)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for part in text_slices(batch.column(0)):
                sets = LineSets(part)
                nodes = sets.nodes()
                for at in np.flatnonzero(in_filter(members.value, nodes.view(np.uint64))).tolist():
                    start = sets.starts[at]
                    found[int(nodes[at])] = sets.tokens[start : start + sets.sizes[at]].tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["node", "tokens"]
            )

    tokens = texts.mapInArrow(fetch, "node long, tokens binary").groupBy("node").agg(F.first("tokens").alias("tokens"))
    firsts = lines.groupBy("node").agg(F.min(F.struct("doc_id", "key", "line")).alias("first"))
    matched = compare_in_blocks(
        groups, groups.join(tokens, "node").join(firsts, "node"), percent, _matches_earlier, "node long"
    ).distinct()
    marked = firsts.join(matched.withColumn("matched", F.lit(True)), "node", "left")
    return (
        lines.join(marked, "node")
        .where("matched OR key != first.key OR line != first.line")
        .select("key", "line", "words")
    )


def remove_repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and without documents of which no word is left."""
    key, lines, gone = (free_name(docs, name) for name in ("key", "repeated", "words_removed"))
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col)))
    repeats = repeated_lines(
        keyed.select(F.col(key).alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), percent
    )
    # A repeated row gives each of its lines twice, hence the distinct ones.
    by_document = repeats.distinct().groupBy(F.col("key").alias(key)).agg(
        F.collect_list(F.col("line").cast("int")).alias(lines), F.sum("words").alias(gone)
    )
    text = F.col(text_col)
    kept = F.array_join(
        F.filter(
            F.transform(F.split(text, "\n"), lambda line, at: F.when(~F.array_contains(lines, at), line)), F.isnotnull
        ),
        "\n",
    )
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return (
        docs.withColumn(key, F.xxhash64(F.col(id_col), text))
        .join(by_document, key, "left")
        .where(F.col(lines).isNull() | (F.col(gone) < words))
        .withColumn(text_col, F.when(F.col(lines).isNull(), text).otherwise(kept))
        .select(docs.columns)
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that stays, with the text that is left of it."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
