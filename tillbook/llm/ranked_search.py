"""The documents that match each of many items best, by weighted terms in whole numbers.

The items' terms are dealt to owners, the rarest to the first. Documents stand in blocks, and
each block has bundles of items, which pass the owners one after another: at each, a cogroup
brings a block's bundles together with that owner's postings, and what its terms add is
summed per item and document. A bundle carries on only documents that can still be among the
best of their block: what later owners can add at most is known. So the result is exact.

Terms are maximal runs of ASCII letters, digits and characters beyond ASCII; only A-Z are
lower-cased. A term found in df of the N documents that have any term weighs
floor(1000 ln((2N + 2) / (2df + 1))). Found tf times in a document of n terms, it adds weight *
(10^9 tf div (1000 tf + 8m)), with m = 10 + 90 n N div L and L terms in all. Equal terms are told
by 64-bit hashes.

Defined results: a missing or empty text has no terms; such an item gets no rows, and such a
document is never found. Equal items count once, items that share only their id are ranked
each for itself. Repeated documents are ranked each for itself. Equal scores are ordered by
document id. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.segments import TextSlice, text_slices
from tillbook.session import checkpointed, run_folder

OWNERS = 4
BUNDLE = 64
MOST_TERMS = 1 << 20  # terms of items searched at once; more items are searched in several rounds
_PART_LIMIT = 1_000_000  # no term adds this many times its weight

_IN_TERM = np.zeros(256, bool)
_IN_TERM[48:58] = _IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True


class TermSlice(TextSlice):
    """A slice of texts whose words are search terms."""

    @cached_property
    def solid(self) -> np.ndarray:
        return _IN_TERM[self.data]


def term_slices(texts: pa.Array) -> Iterator[TermSlice]:
    for part in text_slices(texts):
        yield TermSlice(part.first, part.data, part.offsets)


@dataclass(frozen=True)
class Items:
    """Items of one round: their ids, and pairs of item and term, the terms numbered by their hash."""

    ids: pa.Array
    hashes: np.ndarray
    owners: np.ndarray
    terms: np.ndarray

    def hits(self, part: TermSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and frequency of the items' terms in each text."""
        found = part.word_hashes(lower=True)
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[place] == found
        text = np.repeat(np.arange(part.rows), part.word_counts)[hit]
        pairs, often = np.unique(text * len(self.hashes) + place[hit], return_counts=True)
        return pairs // len(self.hashes), pairs % len(self.hashes), often


def item_rounds(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """All items with any term, as many at a time as have ``MOST_TERMS`` terms together."""
    ids = items.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for part in term_slices(batch.column(1)):
                terms += np.split(part.word_hashes(lower=True), np.cumsum(part.word_counts)[:-1])
            terms = [np.unique(own) for own in terms]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([own.tobytes() for own in terms], pa.binary())], names=["id", "terms"]
            )

    read_items = items.select(id_col, text_col).distinct().mapInArrow(read, f"id {ids}, terms binary").where("length(terms) > 0")
    known = checkpointed(read_items)
    total = known.agg(F.sum(F.length("terms") / 8)).first()[0] or 0
    rounds = math.ceil(total / MOST_TERMS)
    for number in range(rounds):
        own = known.where(F.pmod(F.xxhash64("id", "terms"), F.lit(rounds)) == number).orderBy("id", "terms").toArrow()
        if own.num_rows:
            terms = [np.frombuffer(row.as_py(), np.uint64) for row in own["terms"]]
            hashes, place = np.unique(np.concatenate(terms), return_inverse=True)
            owners = np.repeat(np.arange(len(terms)), [len(row) for row in terms])
            yield Items(own["id"].combine_chunks(), hashes, owners, place)


def corpus_counts(texts: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with any term, terms in all, and the documents that hold each of the items' terms."""
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        total = np.zeros(2 + len(items.hashes), np.int64)
        for batch in batches:
            for part in term_slices(batch.column(0)):
                total[0] += np.count_nonzero(part.word_counts)
                total[1] += part.word_counts.sum()
                total[2:] += np.bincount(items.hits(part)[1], minlength=len(items.hashes))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "part"])

    sums = texts.mapInArrow(count, "place long, part long").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    total = np.zeros(2 + len(items.hashes), np.int64)
    total[sums["place"].to_numpy()] = sums["part"].to_numpy()
    return int(total[0]), int(total[1]), total[2:]


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def owners_of_terms(holding: np.ndarray) -> np.ndarray:
    """The owner of each term; owners have about as many postings each, the first the rarest terms."""
    order = np.argsort(holding, kind="stable")
    before = np.cumsum(holding[order]) - holding[order]
    out = np.zeros(len(holding), np.int64)
    out[order] = before * OWNERS // max(int(holding.sum()), 1)
    return out


def _packed(*columns: np.ndarray) -> bytes:
    return np.stack([column.astype(np.int64) for column in columns]).tobytes()


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(columns, -1)


def write_postings(docs: DataFrame, items: Items, documents: int, terms: int, owners: np.ndarray, path: str) -> None:
    """Postings of all blocks by owner, and under owner -1 the ids of each block's documents."""
    ids = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((items, owners))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, owners = shared.value
        for number, batch in enumerate(batches):
            found = []
            for part in term_slices(batch.column(1)):
                text, term, often = items.hits(part)
                middle = 10 + 90 * part.word_counts[text] * documents // max(terms, 1)
                found.append(np.stack([term, part.first + text, 1_000_000_000 * often // (1000 * often + 8 * middle)]))
            if not found:
                continue
            rows = np.concatenate(found, axis=1)
            rows = rows[:, np.argsort(rows[0], kind="stable")]
            of = owners[rows[0]]
            held = np.unique(of).tolist()
            block = (TaskContext.get().partitionId() << 32) + number
            listed = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([-1, *held], pa.int32()),
                    pa.array([block] * (1 + len(held)), pa.int64()),
                    pa.concat_arrays([listed, pa.nulls(len(held), listed.type)]),
                    pa.array([None, *[_packed(*rows[:, of == owner]) for owner in held]], pa.binary()),
                ],
                names=["owner", "block", "ids", "postings"],
            )

    docs.mapInArrow(post, f"owner int, block long, ids array<{ids}>, postings binary").write.partitionBy("owner").parquet(path)


def _contenders(scores: np.ndarray, later: np.ndarray, most: int) -> np.ndarray:
    """Which documents of a block can still be among an item's ``most`` best when ``later`` may be added."""
    keep = scores > 0
    if scores.shape[1] > most:
        last_best = np.partition(scores, -most, axis=1)[:, -most]
        keep &= scores + later[:, None] >= last_best[:, None]
    return keep


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``most`` best documents with a score above 0."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    types = items.schema[item_id_col].dataType.simpleString(), docs.schema["id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {types[0]}, item int, doc_id {types[1]}, score long, round int")
    for number, own in enumerate(item_rounds(items, item_id_col, item_text_col)):
        found = found.unionByName(_search(docs, own, most, types).withColumn("round", F.lit(number)))
    best_first = Window.partitionBy("round", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= most)
        .select("item_id", "rank", "doc_id", "score")
    )


def _search(docs: DataFrame, items: Items, most: int, types: tuple[str, str]) -> DataFrame:
    """item_id, its number, doc_id and score of every block's best documents for the items of one round."""
    spark = docs.sparkSession
    documents, terms, holding = corpus_counts(docs.select("text"), items)
    weights, owners = term_weights(documents, holding), owners_of_terms(holding)
    path = f"{run_folder(spark, 'ranked-search')}/postings"
    write_postings(docs, items, documents, terms, owners, path)
    stored = spark.read.schema(f"block long, ids array<{types[1]}>, postings binary, owner int").parquet(path)

    # What the terms of each owner and all later ones can add to an item at most.
    ahead = np.zeros((OWNERS + 1, len(items.ids)), np.int64)
    np.add.at(ahead, (owners[items.terms], items.owners), weights[items.terms] * _PART_LIMIT)
    ahead = np.cumsum(ahead[::-1], axis=0)[::-1]
    shared = spark.sparkContext.broadcast((items, weights, owners, ahead))
    blocks = f"block long, ids array<{types[1]}>, bundles array<binary>"
    bundles = stored.where("owner = -1").select("block", "ids", F.array().cast("array<binary>").alias("bundles"))

    def visit(owner: int):
        def add(left: pa.Table, right: pa.Table) -> pa.Table:
            """One block: its bundles, taken on by what ``owner`` holds."""
            items, weights, owners, ahead = shared.value
            ids, carried = left["ids"].combine_chunks(), left["bundles"][0].as_py()
            term, text, part = _unpacked(b"".join(row.as_py() for row in right["postings"]), 3)
            out = []
            for first in range(0, len(items.ids), BUNDLE):
                count = min(BUNDLE, len(items.ids) - first)
                scores = np.zeros((count, len(ids[0])), np.int64)
                if carried:
                    item, found, score = _unpacked(carried[len(out)], 3)
                    scores[item, found] = score
                pairs = slice(*np.searchsorted(items.owners, [first, first + count]))
                own = owners[items.terms[pairs]] == owner
                wanted, asking = items.terms[pairs][own], items.owners[pairs][own] - first
                order = np.argsort(wanted, kind="stable")
                wanted, asking = wanted[order], asking[order]
                starts = np.flatnonzero(np.diff(wanted, prepend=-1))
                lows, highs = np.searchsorted(term, wanted[starts]), np.searchsorted(term, wanted[starts], "right")
                for start, end, low, high in zip(starts, [*starts[1:], len(wanted)], lows, highs):
                    if low < high:
                        gain = weights[wanted[start]] * part[low:high]
                        scores[np.ix_(asking[start:end], text[low:high])] += gain
                item, found = np.nonzero(_contenders(scores, ahead[owner + 1, first : first + count], most))
                out.append(_packed(item, found, scores[item, found]))
            return pa.table({"block": left["block"], "ids": ids, "bundles": pa.array([out], pa.list_(pa.binary()))})

        return add

    for owner in range(OWNERS):
        postings = stored.where(F.col("owner") == owner).select("block", "postings")
        pairs = bundles.groupBy("block").cogroup(postings.groupBy("block"))
        bundles = pairs.applyInArrow(visit(owner), blocks)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value[0]
        for batch in batches:
            for ids, carried in zip(batch.column(0), batch.column(1)):
                for number, bundle in enumerate(carried):
                    item, found, score = _unpacked(bundle.as_py(), 3)
                    rows = pa.table({"item": item, "doc_id": ids.values.take(pa.array(found)), "score": score})
                    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
                    item = rows["item"].to_numpy()
                    rows = rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < most)).combine_chunks()
                    item = rows["item"].to_numpy() + number * BUNDLE
                    best = {"item_id": items.ids.take(pa.array(item)), "item": pa.array(item, pa.int32())}
                    best |= {name: rows[name].combine_chunks() for name in ("doc_id", "score")}
                    yield pa.RecordBatch.from_arrays([*best.values()], names=[*best])

    return bundles.select("ids", "bundles").mapInArrow(select, f"item_id {types[0]}, item int, doc_id {types[1]}, score long")


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
