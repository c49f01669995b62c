"""Packing documents into training sequences of equal attention cost.

The cost of a piece is linear in its length plus a share of its square, as in a
transformer layer. Documents are taken longest first and each goes to the sequence that
is cheapest so far among those with room for it. The sequences of a window together hold
exactly its tokens: all have full length but for a few of a smaller power of two, so
nothing is padded. A document is cut only where it is longer than a sequence, or where
the room left is spread over several.

Each task packs windows of its own documents, so packing needs no shuffle and its memory
does not depend on the size of the corpus.

Defined results: a missing or empty text is a document of its end token alone; repeated
rows are packed once each; a missing id stays missing; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from tillbook.llm.subwords import encode_column

WINDOW_TOKENS = 1 << 22


def sequence_rooms(tokens: int, length: int) -> np.ndarray:
    """Lengths of the sequences that hold ``tokens`` tokens without padding, longest first."""
    rest = tokens % length
    small = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([length] * (tokens // length) + small, np.int64)


def pack_lengths(sizes: np.ndarray, length: int, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, size, sequence, offset) of documents with ``sizes`` tokens each."""
    pieces = []
    sequence = 0
    rests = []
    for document, size in enumerate(sizes.tolist()):
        for start in range(0, size - length + 1, length):
            pieces.append((document, start, length, sequence, 0))
            sequence += 1
        if size % length:
            rests.append((size % length, document, size - size % length))
    rooms = sequence_rooms(sum(size for size, _, _ in rests), length)
    room, cost = rooms.copy(), np.zeros(len(rooms))
    for size, document, start in sorted(rests, key=lambda rest: (-rest[0], rest[1])):
        while size:
            fits = np.where(room >= size, cost, np.inf)
            to = int(fits.argmin())
            if room[to] < size:
                to = int(room.argmax())
            part = min(size, int(room[to]))
            pieces.append((document, start, part, sequence + to, int(rooms[to] - room[to])))
            room[to] -= part
            cost[to] += part + quadratic * part * part
            size, start = size - part, start + part
    return pieces


def pack_sequences(
    docs: DataFrame,
    ranks: str,
    length: int = 2048,
    end_id: int = 1,
    quadratic: float = 1 / 6144,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``length`` tokens.

    ``ranks`` is a byte-level BPE rank file; every document ends in ``end_id``. One row per
    piece: doc_id, start (tokens of its document before it), length, ids (little-endian
    32-bit), doc_tokens, sequence_id, offset in the sequence, and the piece's cost.
    ``quadratic`` weighs the squared length: one over six times the model's width.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        names: list = []
        tokens: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            nonlocal task, names, tokens
            pieces = pack_lengths(np.array([len(ids) for ids in tokens]), length, quadratic)
            document, start, size, sequence, offset = np.array(pieces, np.int64).T
            ids = [tokens[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
            totals = np.array([len(ids) for ids in tokens], np.int64)[document]
            rows = pa.RecordBatch.from_arrays(
                [
                    pa.array(names, id_type).take(pa.array(document)),
                    pa.array(start),
                    pa.array(size),
                    pa.array(ids, pa.binary()),
                    pa.array(totals),
                    pa.array(task + sequence),
                    pa.array(offset),
                    pa.array(size + quadratic * size * size),
                ],
                names=schema.names,
            )
            task += int(sequence.max()) + 1
            names, tokens = [], []
            return rows

        held = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, ids in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), ranks)):
                names.append(name)
                tokens.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
                if held >= WINDOW_TOKENS:
                    yield flush()
                    held = 0
        if names:
            yield flush()

    schema = StructType(
        [
            StructField("doc_id", docs.schema[id_col].dataType),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids", BinaryType()),
            StructField("doc_tokens", LongType()),
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
            StructField("cost", DoubleType()),
        ]
    )
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(packed, schema)


def documents_packed(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "cost"
    )
