"""Operators that look at one document at a time, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm import licences, quality_rules
from tillbook.llm.byte_bpe import decode_ids, encode_documents
from tillbook.llm.fingerprints import fingerprint_documents, likeness, winnow
from tillbook.llm.packing import pack_sequences
from tillbook.llm.quality_classifier import keep_likely_good, score_documents, training_sample
from tillbook.llm.subwords import load_encoding
from tillbook.llm.toxic_words import labels_to_learn_from, learn_toxic_words

SCHEMA = "doc_id long, text string"
PROSE = "The old house by the river was sold last year. Nobody knows who lives there now, or why they came."


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts(count: int = 200) -> list[tuple[int | None, str | None]]:
    random_ = random.Random(3)
    letters = " '\n\t   sStTrevmldé12²٣!?.’中😀"
    texts = ["".join(random_.choice(letters) for _ in range(random_.randint(1, 400))) for _ in range(count)]
    return [*enumerate(texts), (None, "no id"), (900, None), (901, ""), (902, "x" * 5000), (903, " " * 3000 + "a")]


def test_encoding_in_chunks_equals_whole_encoding_and_round_trips(spark, ranks):
    rows = odd_texts()
    found = encode_documents(spark.createDataFrame(rows + rows[:2], SCHEMA), ranks, chunk_chars=40)
    by_id = defaultdict(list)
    for row in found.withColumn("back", decode_ids(F.col("ids"), ranks)).collect():
        by_id[row.doc_id].append((np.frombuffer(row.ids, np.uint32).tolist(), bytes(row.back)))
    for doc, text in rows:
        expected = (load_encoding(ranks).encode_ordinary(text or ""), (text or "").encode())
        assert by_id[doc] == [expected] * (2 if doc in (0, 1) else 1)


def test_packing_loses_nothing_and_pads_nothing(spark, ranks):
    rows = [(i, PROSE * (i % 50)) for i in range(300)] + [(None, None)]
    pieces = pack_sequences(spark.createDataFrame(rows, SCHEMA).coalesce(1), ranks, length=64).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, np.uint32).tolist()))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for doc, text in rows:
        assert [i for _, part in sorted(documents[doc]) for i in part] == [*load_encoding(ranks).encode_ordinary(text or ""), 1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_winnowing_chooses_the_rightmost_minimum_of_each_window():
    random_ = random.Random(2)
    for _ in range(100):
        data = np.frombuffer(bytes(random_.choice(b"abc") for _ in range(random_.randint(1, 90))), np.uint8)
        gram, window = random_.randint(1, 30), random_.randint(1, 20)
        every, _ = winnow(data, gram, 1)
        hashes, places = winnow(data, gram, window)
        window = min(window, len(every))
        expected = []
        for start in range(len(every) - window + 1):
            part = every[start : start + window].tolist()
            last = start + max(i for i, value in enumerate(part) if value == min(part))
            if not expected or expected[-1] != last:
                expected.append(last)
        assert places.tolist() == expected and hashes.tolist() == every[expected].tolist()


def test_short_texts_that_share_half_are_alike():
    random_ = random.Random(4)
    made_up = lambda: bytes(random_.choice(b"abcdefgh ") for _ in range(25))
    for _ in range(300):
        half = made_up()
        one, other = (winnow(np.frombuffer(half + made_up(), np.uint8))[0] for _ in range(2))
        assert likeness(one, other) > 0


def test_fingerprints_of_equal_and_missing_texts(spark):
    rows = {row.doc_id: bytes(row.hashes) for row in fingerprint_documents(spark.createDataFrame([(1, PROSE), (2, PROSE), (3, None)], SCHEMA)).collect()}
    assert rows[1] == rows[2] != rows[3] == b""
    assert likeness(np.zeros(0), np.zeros(0)) == 1


def test_quality_ledger_and_ablation(spark):
    long = "\n".join(f"{PROSE} {i} {i + 1} {i + 2}" for i in range(1, 4)).replace("house", "barn", 1)
    varied = " ".join(f"word{i} and thing{i}." for i in range(60))
    rows = [(1, varied), (2, varied + " idiot, moron!"), (3, "short"), (4, None), (5, varied.replace(".", "$$$")), (6, "a b c\n" * 40), (7, long)]
    ledger = quality_rules.quality_ledger(spark.createDataFrame(rows, SCHEMA)).cache()
    kept = {row.doc_id: row.kept for row in quality_rules.with_verdict(ledger).collect()}
    assert [doc for doc, good in kept.items() if good and doc != 7] == [1]
    six = ledger.where("doc_id = 6").first()
    assert (six.n_words, six.n_dup_lines, six.n_repeat_words) == (120, 39, 120)
    rules = {row.rule: row for row in quality_rules.rule_ablation(ledger).collect()}
    assert rules["insults"].rejected == rules["insults"].rejected_alone == 1
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("ledger", F.lit(1)).withColumn("n_words", F.lit(None).cast("int"))
    left = quality_rules.keep_good_documents(docs)
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == {doc for doc, good in kept.items() if good}


def test_toxic_words_of_all_languages_are_found_in_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    ledger = quality_rules.quality_ledger(docs, learn_toxic_words(docs, labels))
    held_out = labels.join(labels_to_learn_from(labels), "doc_id", "left_anti")
    rows = ledger.join(held_out, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").select("lang", "toxic", "n_insults").collect()
    found = defaultdict(list)
    for row in rows:
        found[row.lang if row.toxic else "clean"].append(row.n_insults >= 2)
    shares = {kind: sum(hits) / len(hits) for kind, hits in found.items()}
    assert shares.pop("clean") < 0.01
    assert len(shares) == 4 and min(shares.values()) > 0.8, shares


def test_classifier_agrees_with_held_back_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    joined = score_documents(docs).join(labels, "doc_id").select("kept", "quality").collect()
    assert sum(row.kept == (row.quality == 1) for row in joined) >= 0.97 * len(joined)
    assert keep_likely_good(docs.limit(0)).count() == 0


def test_missing_and_copied_texts_are_sampled_like_others(spark):
    kinds = F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, PROSE).otherwise(F.concat(F.lit(PROSE), "id"))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), kinds.alias("text"))
    picked = {row.kind: row["count"] for row in training_sample(docs, 0.1).groupBy((F.col("doc_id") % 3).alias("kind")).count().collect()}
    assert len(picked) == 3 and all(850 < count < 1150 for count in picked.values()), picked
    assert 2700 < training_sample(docs.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).alias("text")), 0.1).count() < 3300


def test_licences_need_their_sentences_in_order(spark):
    grant, keep = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-keep"]
    rows = [(1, f"Intro.\n{grant.replace(' to ', chr(10) + 'to ')}\n\n{keep}"), (2, f"{keep} {grant}"), (3, "RELEASED under the MIT license"), (4, None)]
    found = licences.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id, row.licence, row.kind) for row in found) == [(1, "MIT", "text"), (3, "MIT", "notice")]


GNU = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
FSF = "as published by the Free Software Foundation"
LATER = "of the License, or (at your option) any later version."
BSD = " ".join(licences.SENTENCES[name] for name in ("bsd-grant", "bsd-source"))
BINARY = "Redistributions in binary form must reproduce the above copyright notice in the documentation."
ENDORSE = "may be used to endorse or promote products derived from this software without specific prior written permission."


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"This program {GNU} General Public License {FSF}; either version 2 {LATER}", {("GPL-2.0-or-later", "header")}),
        (f"Tool {GNU} General Public License version 2 {FSF}.", {("GPL-2.0-only", "header")}),
        (f"This program {GNU} General Public License {FSF}, either version 3 {LATER}", {("GPL-3.0-or-later", "header")}),
        (f"This library {GNU} Lesser General Public License {FSF}; either version 2.1 {LATER}", {("LGPL-2.1-or-later", "header")}),
        (f"This program {GNU} Affero General Public License {FSF}, either version 3 {LATER}", {("AGPL-3.0-or-later", "header")}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {("MPL-2.0", "header")}),
        (licences.SENTENCES["isc-grant"], {("ISC", "text")}),
        ("Released under the GNU General Public License v2.0 or later", {("GPL-2.0-or-later", "notice")}),
        (f"{BSD} {BINARY} Neither the name of the University nor the names of its contributors {ENDORSE}", {("BSD-3-Clause", "text")}),
        (f"{BSD} {BINARY} {licences.SENTENCES['bsd-advertise']} Neither the name of Example {ENDORSE}", {("BSD-4-Clause", "text")}),
        (f"{BSD} {BINARY}", {("BSD-2-Clause", "text")}),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", {("GPL-2.0-only", "spdx"), ("MIT", "spdx")}),
    ],
)
def test_common_licences_are_recognised(text, expected):
    assert set(licences.SentenceRules(licences.SENTENCES, licences.RULES, 60).licences(text)) == expected
