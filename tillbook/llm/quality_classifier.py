"""Quality classifier trained without labels, from heuristics that vote.

Simple labellers look at every document and vote good, bad or not at all. Expectation
maximisation over how often each combination of votes occurs estimates how reliable each
labeller is, and so how likely each document is to be good. These posterior labels train a
linear scorer over hashed letter patterns and a few ratios, which also judges documents on
which the labellers are silent.

Defined results: a missing or empty text scores as a text without words; repeated rows get
equal scores; a missing id stays missing. If the labellers never disagree, or the table is
empty, every document is kept with score 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from tillbook.llm.columns import free_name
from tillbook.llm.segments import TextSlice, shingle_hashes, text_slices

#: Documents, about, on which the scorer is trained; the labellers are judged on all.
TRAINING_DOCUMENTS = 4000
PATTERNS = 1024

RATIOS = ("symbols", "exclamations", "capitals", "distinct_words", "letters_per_word", "stops", "odd_ends", "doubled_marks",
          "repeated_pairs", "repeated_fours")
GOOD, BAD, SILENT = 1, 2, 0


@dataclass(frozen=True)
class Labeller:
    """Votes bad or good where a ratio lies in an interval, and is silent elsewhere."""

    ratio: str
    bad: tuple[float, float]
    good: tuple[float, float]


#: Several labellers overlap on each kind of junk, which is what makes their accuracies estimable.
LABELLERS = (
    Labeller("symbols", bad=(0.10, np.inf), good=(-1, 0.02)),
    Labeller("exclamations", bad=(0.10, np.inf), good=(-1, 0.02)),
    Labeller("capitals", bad=(0.30, np.inf), good=(-1, 0.10)),
    Labeller("distinct_words", bad=(-1, 0.35), good=(0.45, np.inf)),
    Labeller("letters_per_word", bad=(7.5, np.inf), good=(2.5, 6.5)),
    Labeller("stops", bad=(-1, 0.01), good=(0.02, 0.25)),
    Labeller("odd_ends", bad=(0.25, np.inf), good=(-1, 0.05)),
    Labeller("doubled_marks", bad=(0.20, np.inf), good=(-1, 0.05)),
    Labeller("repeated_pairs", bad=(0.50, np.inf), good=(-1, 0.25)),
    Labeller("repeated_fours", bad=(0.30, np.inf), good=(-1, 0.10)),
)

#: Bytes that a word of prose ends in.
_ENDS = np.zeros(256, bool)
_ENDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 256), *b".,;:?)'\"-"]] = True

_SHAPES = np.arange(256, dtype=np.int64)
_SHAPES[97:123] = _SHAPES[0x80:] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48


_ODD = np.uint64(0x9E3779B97F4A7C15)


def _repeated_runs(words: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Share of each text's runs of ``size`` words that occur earlier in it."""
    runs, totals = shingle_hashes(words, counts, size)
    owner = np.repeat(np.arange(len(counts)), totals)
    again = pd.Series(runs + owner.astype(np.uint64) * _ODD).duplicated().to_numpy()
    return np.bincount(owner[again], minlength=len(counts)) / np.maximum(totals, 1)


def text_ratios(texts: TextSlice) -> np.ndarray:
    """RATIOS of each text, one row per text."""
    counts = texts.word_counts
    words = np.maximum(counts, 1)
    shapes = _SHAPES[texts.data]
    per_text = lambda flags: texts.per_text(np.flatnonzero(flags))
    letters = per_text((shapes == 97) & ((texts.data & 0xC0) != 0x80))
    capitals = per_text(shapes == 65)
    owner = np.repeat(np.arange(texts.rows), counts)
    hashes = texts.word_hashes(lower=True)
    again = pd.Series(hashes + owner.astype(np.uint64) * _ODD).duplicated().to_numpy()
    odd = np.bincount(owner[~_ENDS[texts.word_last_bytes]], minlength=texts.rows)
    doubled = np.zeros(len(shapes), bool)
    doubled[1:] = (shapes[1:] == shapes[:-1]) & (shapes[1:] > 32) & ~np.isin(shapes[1:], (46, 48, 65, 97), kind="table")
    # Vocabulary grows with the square root of a text's length, roughly.
    distinct = (counts - np.bincount(owner[again], minlength=texts.rows)) / words * np.sqrt(np.maximum(counts, 400) / 400)
    return np.stack(
        [
            per_text(np.isin(texts.data, np.frombuffer(b"#*$%&|<>^~=@", np.uint8), kind="table")) / words,
            per_text(texts.data == ord("!")) / words,
            capitals / np.maximum(letters + capitals, 1),
            np.where(counts > 0, np.minimum(distinct, 1), 0),
            (letters + capitals) / words,
            per_text(texts.data == ord(".")) / words,
            odd / words,
            per_text(doubled) / words,
            _repeated_runs(hashes, counts, 2),
            _repeated_runs(hashes, counts, 4),
        ],
        axis=1,
    )


def text_features(texts: TextSlice, ratios: np.ndarray) -> np.ndarray:
    """Shares of hashed three-letter shapes, then the ratios, one row per text."""
    shapes = _SHAPES[texts.data]
    grams = np.zeros(len(shapes), np.int64)
    grams[2:] = (shapes[:-2] * 0x9E3779B1 + shapes[1:-1] * 0x85EBCA6B + shapes[2:] * 0xC2B2AE35) >> 13 & (PATTERNS - 1)
    bounds = texts.offsets.tolist()
    shares = np.zeros((texts.rows, PATTERNS + len(RATIOS)), np.float32)
    for row, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if end - start > 2:
            shares[row, :PATTERNS] = np.sqrt(np.bincount(grams[start + 2 : end], minlength=PATTERNS) / (end - start - 2))
    most = np.where(np.array(RATIOS) == "letters_per_word", 12, 1)
    shares[:, PATTERNS:] = np.minimum(ratios, most) / most
    return shares


def vote_code(ratios: np.ndarray) -> np.ndarray:
    """The votes of all labellers on each text as one number, base 3."""
    code = np.zeros(len(ratios), np.int64)
    for place, labeller in enumerate(LABELLERS):
        values = ratios[:, RATIOS.index(labeller.ratio)]
        within = lambda interval: (values > interval[0]) & (values < interval[1])
        code += 3**place * np.where(within(labeller.bad), BAD, np.where(within(labeller.good), GOOD, SILENT))
    return code


def estimate_labels(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> dict[int, float]:
    """Probability that a document is good, by its vote code.

    ``counts``: documents with each code. Each labeller's votes are taken to be independent
    of the others' given the true class; the classes start from the share of good votes.
    """
    votes = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = ((votes == GOOD).sum(1) + 0.5) / ((votes != SILENT).sum(1) + 1)
    for _ in range(rounds):
        likelihoods = []
        for weight in (good * counts, (1 - good) * counts):
            share = np.log((weight.sum() + 1) / (counts.sum() + 2))
            given = np.stack([(weight[:, None] * (votes == vote)).sum(0) + 0.1 for vote in range(3)]) / (weight.sum() + 0.3)
            likelihoods.append(share + np.log(given)[votes, np.arange(len(LABELLERS))].sum(1))
        new = 1 / (1 + np.exp(np.clip(likelihoods[1] - likelihoods[0], -50, 50)))
        done = np.abs(new - good).max() < 1e-9
        good = new
        if done:
            break
    return dict(zip(codes.tolist(), good.tolist()))


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights and bias of a logistic regression on soft labels, both classes weighing the same."""
    weight = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1)).astype(np.float32)
    centre = features.mean(0)
    scale = features.std(0) + 0.01
    inputs = np.column_stack([(features - centre) / scale, np.ones(len(features), np.float32)]).astype(np.float32)
    line = np.zeros(inputs.shape[1], np.float32)
    speed = np.zeros_like(line)
    rate = 1 / (0.25 * np.einsum("ij,ij,i->", inputs, inputs, weight))
    for _ in range(rounds):
        slope = inputs.T @ (weight * (1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30))) - good)) + 1e-3 * line
        speed = 0.9 * speed - 4 * rate * slope.astype(np.float32)
        line += speed
    weights = line[:-1] / scale
    return np.append(weights, line[-1] - weights @ centre)


def training_sample(docs: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``share`` of the rows, the same ones on a rerun.

    Id and text choose together, so that neither missing texts nor copies of one text are taken all or not at all.
    Rows without id are told apart by their place in the table.
    """
    own = F.coalesce(F.col(id_col).cast("string"), F.rand(11).cast("string"))
    return docs.where(F.pmod(F.xxhash64(own, F.col(text_col).cast("string")), F.lit(1 << 30)) < int(share * (1 << 30)))


def train_classifier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray | None:
    """The scorer's weights for ``docs``, or None where the labellers see one class only."""
    schema = StructType([StructField("code", LongType()), StructField("pick", LongType()), StructField("features", BinaryType())])

    def votes(batches: Iterator[pa.RecordBatch], sampled: float) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                ratios = text_ratios(part)
                codes = vote_code(ratios)
                if not sampled:
                    kinds, counts = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(counts), pa.nulls(len(kinds), pa.binary())], schema.names)
                    continue
                rows = text_features(part, ratios).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes), pa.nulls(len(codes), pa.int64()), pa.array([row.tobytes() for row in rows], pa.binary())], schema.names
                )

    texts = lambda rows: rows.select(F.col(text_col).cast("string").alias("text"))
    counted = texts(docs).mapInArrow(lambda batches: votes(batches, 0), schema).groupBy("code").agg(F.sum("pick").alias("n")).collect()
    if not counted:
        return None
    codes, counts = np.array([(row.code, row.n) for row in counted], np.int64).T
    labels = estimate_labels(codes, counts.astype(float))
    share = min(1.0, TRAINING_DOCUMENTS / counts.sum())
    chosen = training_sample(docs, share, id_col, text_col)
    sample = texts(chosen).mapInArrow(lambda batches: votes(batches, share), schema).select("code", "features").toArrow()
    good = np.array([labels.get(code, 0.5) for code in sample["code"].to_pylist()], np.float32)
    if not len(good) or good.min() > 0.5 or good.max() < 0.5:
        return None
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).reshape(len(good), -1)
    return fit_scorer(features.astype(np.float32), good)


def quality_score(text: Column, weights: np.ndarray | None) -> Column:
    """Probability that a text is good."""
    if weights is None:
        return F.lit(1.0)

    def scored(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in text_slices(texts):
            line = text_features(part, text_ratios(part)) @ weights[:-1] + weights[-1]
            out.append(1 / (1 + np.exp(-np.clip(line.astype(float), -30, 30))))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(scored, DoubleType()).asNondeterministic()(text.cast("string"))


def score_documents(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score and ``kept`` of every document, by a classifier trained on ``docs``."""
    weights = train_classifier(docs, id_col, text_col)
    scored = docs.select(F.col(id_col).alias("doc_id"), quality_score(F.col(text_col), weights).alias("score"))
    return scored.withColumn("kept", F.col("score") >= threshold)


def keep_likely_good(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns unchanged."""
    name = free_name(docs, "score")
    scored = docs.withColumn(name, quality_score(F.col(text_col), train_classifier(docs, id_col, text_col)))
    return scored.where(F.col(name) >= threshold).drop(name)


def documents_quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
