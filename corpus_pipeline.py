"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: documents that fail the quality rules go,
then those the quality classifier rejects; repeated lines are removed, one document of each
group of near copies stays, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.near_copies import keep_one_of_each_group
from tillbook.llm.packing import pack_sequences
from tillbook.llm.quality_classifier import keep_likely_good
from tillbook.llm.quality_rules import keep_good_documents
from tillbook.llm.repeated_lines import remove_repeated_lines
from tillbook.llm.toxic_words import learn_toxic_words
from tillbook.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs, learn_toxic_words(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_likely_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's output is written before the next reads it."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
