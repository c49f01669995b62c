"""Source mixes on sizes made up for the tests: targets, limits, odd rows."""

from __future__ import annotations

import random
import re

import pytest

from tillbook.llm.source_mix import mix_sources, repeat_taken, source_targets, word_count

SCHEMA = "doc_id long, source string, words int"


def shared_out(sizes: dict[str | None, int], share: float, weights: tuple[int, ...], most: int) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, full, out = share * sum(sizes.values()), set(), {}
    while True:
        open_ = [name for name in names if name not in full]
        for name in open_:
            out[name] = left * weight[name] / sum(weight[other] for other in open_)
        over = [name for name in open_ if out[name] > most * sizes[name]]
        if not over:
            return out
        for name in over:
            out[name] = most * sizes[name]
            left -= out[name]
            full.add(name)


def test_targets_equal_sharing_out_by_hand(spark):
    random_ = random.Random(4)
    sizes = {f"s{i}": random_.choice([0, 5, 80, 900, 7000]) for i in range(17)} | {None: 300, "é": 40, "Z": 2000}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {row.source: row.target for row in found} == pytest.approx(shared_out(sizes, 1.5, (3, 1, 2), 2))


def test_sources_come_near_their_targets_and_no_document_is_overused(spark):
    random_ = random.Random(5)
    rows = [(i, random_.choice(["hot"] * 6 + ["a", "b", "c", None]), random_.randint(0, 300)) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs, "words").collect()
    assert sorted((row.doc_id, row.source or "", row.size) for row in found) == sorted((i, s or "", n) for i, s, n in rows)
    for name in {row.source for row in found}:
        own = [row for row in found if row.source == name]
        assert {row.source_size for row in own} == {sum(row.size for row in own)}
        assert sum(row.size * row.copies for row in own) == pytest.approx(own[0].target, rel=0.02)
        rate = own[0].target / own[0].source_size
        assert {row.copies for row in own} <= {int(rate), -int(-rate // 1)}
    again = mix_sources(docs.repartition(7), "words").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_the_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x"), (2, "a", 5, "y"), (2, "a", 5, "y")], f"{SCHEMA}, target string")
    mixed = mix_sources(docs, "words", share=2.0)
    taken = repeat_taken(mixed)
    assert taken.columns == ["doc_id", "source", "words", "size", "source_size", "target"]
    assert sorted(row.doc_id for row in taken.collect()) == [1, 1, 2, 2, 2, 2]


def test_odd_rows(spark):
    rows = [(None, None, None), (1, None, None), (2, "", 0), (2, "", 0)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), "words").collect()
    assert len(found) == 4 and all(row.copies == 0 and row.target == 0 for row in found)
    assert mix_sources(spark.createDataFrame([], SCHEMA), "words").count() == 0


def test_words_are_counted_as_by_a_pattern(spark):
    texts = ["", " ", "a", " a\x0bb\x1fc d \n\t e", "x" * 70_000 + " y", None, "中 😀\r\nz"]
    counts = [row.n for row in spark.createDataFrame([(t,) for t in texts], "text string").select(word_count("text").alias("n")).collect()]
    assert counts == [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
