"""Beginnings of toxic words in any language, learned from labelled documents.

Learned from is a sample of the labels table: documents picked by a checksum of their id, at
most half of those labelled and about SAMPLE_DOCUMENTS at any table size. The other labelled
documents are never read here, so the result can be measured on them. A beginning counts as
toxic if it occurs in several different toxic texts of the sample and hardly in others.

Defined results: labels without id or verdict are ignored, and one toxic label outweighs
others for the same document; equal texts count once; without labels nothing is learned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 4000
#: Toxic texts that a beginning occurs in, at least, and how many there are for each other text with it.
LEAST_TEXTS, LEAST_RATIO = 3, 5
SHORTEST, LONGEST = 4, 12

_WORD = re.compile(rf"[^\W\d_]{{{SHORTEST},}}")


def labels_to_learn_from(labels: DataFrame) -> DataFrame:
    """doc_id and toxic (0 or 1) of the sampled documents."""
    verdicts = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    share = min(0.5, SAMPLE_DOCUMENTS / max(verdicts.count(), 1))
    return verdicts.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) < int(share * (1 << 32)))


def most_telling(texts: dict[str, int]) -> list[str]:
    """Of beginnings found in so many texts, the longest that lose none, without those that a shorter one covers."""
    longer = {(word[:-1], count) for word, count in texts.items()}
    left = {word for word, count in texts.items() if (word, count) not in longer}
    return sorted(word for word in left if not any(word[:end] in left for end in range(SHORTEST, len(word))))


def learn_toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Lower-case beginnings of toxic words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall(text.lower()))
                found[toxic > 0].update({word[:end] for word in words for end in range(SHORTEST, min(len(word), LONGEST) + 1)})
            every = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(every, pa.string())] + [pa.array([part[word] for word in every], pa.int64()) for part in found],
                names=["word", "others", "toxic"],
            )

    sample = labels_to_learn_from(labels).withColumnRenamed("doc_id", id_col)
    texts = (
        docs.select(id_col, F.col(text_col).cast("string").alias("text"))
        .where("text IS NOT NULL")
        .join(F.broadcast(sample), id_col)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    counted = texts.mapInArrow(count, "word string, others long, toxic long").groupBy("word")
    telling = counted.agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).where(
        (F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_RATIO * F.col("others"))
    )
    return most_telling({row.word: row.toxic for row in telling.collect()})
