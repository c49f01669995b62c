"""Whitened embeddings: decorrelated main directions of unit variance.

Every entry c of a vector is read as the whole number floor(256 * c), so counts and sums are
exact. The directions are fitted on each distinct vector once, by Golub-Kahan-Lanczos
bidiagonalisation of the centred vectors X: products Xv and X'u alternate, both sides kept
orthogonal to all earlier ones, and a small bidiagonal matrix remains, whose singular values
and vectors give deviations and components. The left vectors are as long as the table, so
none is stored: each is X times a short vector, which every task multiplies out again.

Defined results: rows without a vector, or with a missing, NaN or infinite entry, are left out,
as are vectors of another length than most (of equally frequent lengths the largest counts).
Repeated rows weigh once in the fit and each get their result. Of equal eigenvalues any
orthogonal directions are taken. Directions without variance have no whitened value and are left
out, so equal vectors only, or an empty table, give an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import run_folder

SCALE = 256
BLOCK_ROWS = 4096
LEAST_STEPS = 128
_TINY = 1e-12


@dataclass(frozen=True)
class Fit:
    """What whitening needs of the fitted vectors: their number, sums, and components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one row each, of unit length
    deviations: np.ndarray
    explained: np.ndarray


def whole_vectors(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and their entries as whole numbers, one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), length), False).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(fits)
    entries = pc.list_flatten(vectors.take(pa.array(rows))).cast(pa.float64()).to_numpy(zero_copy_only=False)
    entries = entries.reshape(-1, length)  # a missing entry is NaN here
    usable = np.isfinite(entries).all(axis=1)
    return rows[usable], np.floor(SCALE * entries[usable]).astype(np.int64)


def vector_length(vectors: DataFrame, vector_col: str) -> int | None:
    """The most frequent length of a vector."""
    lengths = vectors.groupBy(F.size(vector_col).alias("length")).count().where("length > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most.length if most else None


def _distinct_blocks(vectors: DataFrame, vector_col: str, length: int) -> DataFrame:
    """Each distinct vector once, many to a row, written to the shared folder."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, whole = whole_vectors(batch.column(0), length)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in whole], pa.binary())], names=["vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = b"".join(batch.column(0).slice(first, BLOCK_ROWS).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    path = f"{run_folder(vectors.sparkSession, 'whitening')}/vectors"
    distinct = vectors.select(vector_col).mapInArrow(read, "vector binary").distinct()
    distinct.mapInArrow(pack, "block binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _summed(blocks: DataFrame, length: int, measure, kind: str) -> np.ndarray:
    """``measure`` of every block, an array, added up over all blocks in Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = measure(np.frombuffer(block.as_py(), np.int64).reshape(-1, length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    parts = blocks.mapInArrow(partial, f"place long, part {kind}")
    sums = parts.groupBy("place").agg(F.sum("part").alias("part")).toArrow()
    out = np.zeros(sums.num_rows, np.int64 if kind == "long" else np.float64)
    out[sums["place"].to_numpy()] = sums["part"].to_numpy()
    return out


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in others:
            vector = vector - other * (other @ vector)
    return vector


def _settled(diagonal: list[float], above: list[float], count: int) -> bool:
    """Whether further steps would no longer move the ``count`` largest singular values."""
    left, sizes, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    return bool((above[-1] * np.abs(left[-1, :count]) <= 1e-15 * sizes[0]).all())


def bidiagonalise(blocks: DataFrame, mean: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Right Lanczos vectors, as columns, and the upper bidiagonal matrix of the centred vectors.

    One pass a step: of q = Xw it brings the length, the products with all earlier left vectors
    and X'q, from which w and its products are made orthogonal without a second pass.
    """
    length = len(mean)
    random = np.random.RandomState(20240229)
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []  # left vector i is X @ left[i]
    back: list[np.ndarray] = []  # X' times left vector i
    diagonal: list[float] = []
    above: list[float] = []
    largest = 0.0
    following, beta = random.standard_normal(length), 0.0
    following /= np.linalg.norm(following)
    while len(right) < length:
        right.append(following)
        short = following - beta * left[-1] if left else following
        earlier = np.array(left).reshape(-1, length)

        def products(block: np.ndarray, short=short, earlier=earlier) -> np.ndarray:
            centred = block - mean
            image = centred @ short
            return np.concatenate([[image @ image], (centred @ earlier.T).T @ image, centred.T @ image])

        sums = _summed(blocks, length, products, "double")
        square, shared, product = sums[0], sums[1 : 1 + len(left)], sums[1 + len(left) :]
        if left:
            short = short - shared @ earlier
            square -= shared @ shared
            product = product - shared @ np.array(back)
        alpha = float(np.sqrt(max(square, 0.0)))
        largest = max(largest, alpha)
        if alpha > _TINY * largest and alpha > 0:
            left.append(short / alpha)
            back.append(product / alpha)
            diagonal.append(alpha)
            following = _orthogonal(back[-1] - alpha * right[-1], right)
        else:
            left.append(np.zeros(length))
            back.append(np.zeros(length))
            diagonal.append(0.0)
            following = np.zeros(length)
        beta = float(np.linalg.norm(following))
        if beta <= _TINY * largest or beta == 0:
            # These vectors reach no further; go on with a new direction, tied to none of them.
            beta = 0.0
            following = _orthogonal(random.standard_normal(length), right)
        following = following / (np.linalg.norm(following) or 1.0)
        above.append(beta)
        if len(right) >= LEAST_STEPS and _settled(diagonal, above, count):
            break
    return np.array(right).T, np.diag(diagonal) + np.diag(above[:-1], 1)


def fit_whitening(vectors: DataFrame, most: int = 4, vector_col: str = "embedding") -> tuple[Fit, DataFrame] | None:
    """The fit and the distinct vectors behind it; None without any usable vector."""
    length = vector_length(vectors, vector_col)
    if length is None:
        return None
    blocks = _distinct_blocks(vectors, vector_col, length)
    counted = _summed(
        blocks, length, lambda block: np.concatenate([[len(block)], block.sum(axis=0), (block * block).sum(axis=0)]), "long"
    )
    if not len(counted):
        return None
    n, sums, squares = int(counted[0]), counted[1 : length + 1], counted[length + 1 :]
    right, small = bidiagonalise(blocks, sums / n, most)
    _, sizes, turned = np.linalg.svd(small)
    kept = np.flatnonzero(sizes[:most] > _TINY * max(sizes[0], 1.0))
    components = turned[kept] @ right.T
    for row in components:
        row *= np.sign(row[np.argmax(np.abs(row))]) / np.linalg.norm(row)
    spread = sum(n * int(square) - int(total) ** 2 for total, square in zip(sums, squares)) / n
    return Fit(n, sums, components, sizes[kept] / np.sqrt(n), sizes[kept] ** 2 / (spread or 1.0)), blocks


def identity_error(blocks: DataFrame, fit: Fit) -> float:
    """The largest entry by which the whitened vectors' covariance differs from the identity."""
    mean, count = fit.sums / fit.n, len(fit.components)

    def moments(block: np.ndarray) -> np.ndarray:
        white = (block - mean) @ fit.components.T / fit.deviations
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    sums = _summed(blocks, len(mean), moments, "double") / fit.n
    covariance = sums[count:].reshape(count, count) - np.outer(sums[:count], sums[:count])
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(vectors: DataFrame, most: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each usable vector and each of the first ``most`` components.

    deviation is the squared distance of n times the vector from the sum of all; explained is the
    component's share of the variance; identity_error tells how well the whole fit whitens.
    """
    ids = vectors.schema[id_col].dataType.simpleString()
    schema = (
        f"{id_col} {ids}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    vectors = vectors.select(id_col, vector_col)
    fitted = fit_whitening(vectors, most, vector_col)
    if fitted is None or not len(fitted[0].components):
        return vectors.sparkSession.createDataFrame([], schema)
    fit, blocks = fitted
    error = identity_error(blocks, fit)
    names = [part.split(" ")[0] for part in schema.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(fit.components)
        for batch in batches:
            rows, whole = whole_vectors(batch.column(1), len(fit.sums))
            apart = fit.n * whole - fit.sums
            white = (apart / fit.n) @ fit.components.T / fit.deviations
            columns = [
                batch.column(0).take(pa.array(np.repeat(rows, count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * count, fit.n)),
                pa.array(np.repeat((apart * apart).sum(axis=1), count)),
                pa.array(white.ravel()),
                pa.array(np.tile(fit.explained, len(rows))),
                pa.array(np.full(len(rows) * count, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(project, schema)


def embeddings_whitened(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four main components of every embedding."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
