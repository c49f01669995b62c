"""Byte-level BPE encoding of documents of any length, and decoding back to the same bytes.

A long document is cut into overlapping chunks that are pre-tokenised and encoded in
parallel. Neighbouring chunks are stitched at the first place in their overlap where both
start a piece: from there on the split depends on the text ahead alone, so both agree.
The overlap always reaches past a word followed by a blank, where every split has a
boundary. Decoding joins the raw bytes of the ids.

Defined results: a missing or empty text has no ids and decodes to no bytes; repeated rows
give repeated results; a missing id stays missing; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType

from tillbook.llm.subwords import encode_column, load_encoding, piece_encoder, piece_starts

CHUNK_CHARS = 1 << 16
#: No piece depends on more than this many characters after its last one.
LOOK_AHEAD = 3
_SURE_BOUNDARY = regex.compile(r"[\p{L}\p{N}]\p{White_Space}")


def cut_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[tuple[int, str]]:
    """(start, chunk) of overlapping chunks that cover ``text``.

    Each chunk reaches past the next one's start to a word's end before a blank, and beyond
    it to the end of the following word and blank, so that this boundary is certain.
    """
    start = 0
    while True:
        following = start + size
        shared = _SURE_BOUNDARY.search(text, following)
        end = _SURE_BOUNDARY.search(text, shared.end()) if shared else None
        if end is None:
            yield start, text[start:]
            return
        yield start, text[start : end.end() + LOOK_AHEAD]
        start = following


def encode_chunk(start: int, chunk: str, last: bool, ranks: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of a chunk start in the document, ids before each of them, and all ids.

    The last start bounds the last piece that more text could not change.
    """
    codes = np.frombuffer(chunk.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = piece_starts(codes)
    ids, lengths = piece_encoder(ranks).encode(chunk, codes, starts)
    starts = np.append(starts, len(codes))
    before = np.concatenate([[0], np.cumsum(lengths)])
    sure = len(starts) if last else np.searchsorted(starts, len(codes) - LOOK_AHEAD, "right")
    return starts[:sure] + start, before[:sure], ids


def stitch(chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """All ids of a document from its encoded chunks, in order."""
    out = []
    begin = place = 0
    for (starts, before, ids), (next_starts, next_before, _) in zip(chunks, chunks[1:]):
        common, here, there = np.intersect1d(starts, next_starts, assume_unique=True, return_indices=True)
        meeting = np.searchsorted(common, place)
        place = common[meeting]
        out.append(ids[begin : before[here[meeting]]])
        begin = next_before[there[meeting]]
    out.append(chunks[-1][2][begin:])
    return np.concatenate(out)


@dataclass(frozen=True)
class Result:
    """What is kept of a document's ids: a value for each column, worked out where the ids are."""

    columns: pa.Schema
    of: Callable[[np.ndarray], tuple]


IDS = Result(pa.schema({"ids": pa.binary()}), lambda ids: (ids.tobytes(),))


def encode_documents(
    docs: DataFrame,
    ranks: str,
    chunk_chars: int = CHUNK_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
    result: Result = IDS,
) -> DataFrame:
    """doc_id and ids (little-endian 32-bit integers) of every document by the rank file ``ranks``.

    With another ``result`` the ids themselves stay in the task that made them.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c.name} {from_arrow_type(c.type).simpleString()}" for c in result.columns)

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*map(result.of, encode_column(batch.column(1), ranks)))
            columns = [pa.array(values, column.type) for values, column in zip(found, result.columns)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *result.columns.names])

    short = docs.where(F.length("text") <= chunk_chars).mapInArrow(encode_whole, schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py()
                digest = hashlib.sha256(text.encode()).digest()
                chunks = list(cut_chunks(text, chunk_chars))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column(0)[row].as_py()] * len(chunks), batch.column(0).type),
                        pa.array([digest] * len(chunks)),
                        pa.array([start for start, _ in chunks], pa.int64()),
                        pa.array([chunk for _, chunk in chunks]),
                        pa.array([start == chunks[-1][0] for start, _ in chunks]),
                    ],
                    names=["doc_id", "digest", "start", "chunk", "last"],
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                starts, before, ids = encode_chunk(row["start"], row["chunk"], row["last"], ranks)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_id"]], batch.column(0).type),
                        pa.array([row["digest"]]),
                        pa.array([row["start"]], pa.int64()),
                        *(pa.array([part.tobytes()]) for part in (starts, before, ids)),
                    ],
                    names=["doc_id", "digest", "start", "starts", "before", "ids"],
                )

    def join(chunks: pd.DataFrame) -> pd.DataFrame:
        # Rows repeated in full share a digest: stitch once and return one result for each.
        copies = int((chunks.start == 0).sum())
        ordered = chunks.drop_duplicates("start").sort_values("start")
        arrays = [
            (np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), np.frombuffer(c, np.uint32))
            for a, b, c in zip(ordered.starts, ordered.before, ordered.ids)
        ]
        values = dict(zip(result.columns.names, result.of(stitch(arrays))))
        return pd.DataFrame([{"doc_id": chunks.doc_id.iloc[0], **values}] * copies)

    chunks = docs.where(F.length("text") > chunk_chars).mapInArrow(
        cut, f"doc_id {id_type}, digest binary, start long, chunk string, last boolean"
    )
    encoded = chunks.repartition("digest", "start").mapInArrow(
        encode, f"doc_id {id_type}, digest binary, start long, starts binary, before binary, ids binary"
    )
    long = encoded.groupBy("doc_id", "digest").applyInPandas(join, schema)
    return short.unionByName(long)


@functools.cache
def _token_bytes(ranks: str) -> list[bytes]:
    encoding = load_encoding(ranks)
    return [encoding.decode_single_token_bytes(token) for token in range(encoding.n_vocab)]


def joined_bytes(ids: np.ndarray, ranks: str) -> bytes:
    return b"".join(map(_token_bytes(ranks).__getitem__, ids.tolist()))


def decode_ids(ids: Column, ranks: str) -> Column:
    """The raw bytes that encoded ids stand for."""

    def decoded(column: pa.Array) -> pa.Array:
        read = [None if x is None else joined_bytes(np.frombuffer(x, np.uint32), ranks) for x in column.to_pylist()]
        return pa.array(read, pa.binary())

    return F.arrow_udf(decoded, BinaryType()).asNondeterministic()(ids)


def documents_encoded(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the bytes they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def digests(ids: np.ndarray) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(joined_bytes(ids, ranks)).hexdigest()

    columns = pa.schema({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks, result=Result(columns, digests))
