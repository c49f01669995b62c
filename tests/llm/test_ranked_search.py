"""Ranked search against a plain scorer, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tillbook.llm import ranked_search
from tillbook.llm.ranked_search import best_documents

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(docs, items, most=10):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, own in counts if own), sum(own.total() for _, own in counts)
    holding = Counter(term for _, own in counts for term in own)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            middle = 100 - 90 + 90 * own.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * middle))
                for term in set(terms(text)) & own.keys()
            )
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def made_up(count: int, random_: random.Random) -> list[str]:
    words = ["the", "The", "of", "and"] * 6 + [f"w{i}" for i in range(60)] + ["Éa", "中", "x_y", "q'r"]
    return [random_.choice(" -,\n").join(random_.choices(words, k=random_.choice([1, 4, 12, 60]))) for _ in range(count)]


def test_equals_a_plain_scorer(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "MOST_TERMS", 300)  # so that the items take several rounds
    random_ = random.Random(6)
    texts = made_up(700, random_)
    docs = [*enumerate(texts + texts[:9] * 30), (5000, None), (5001, ""), (5002, "x" * 70_000 + " w1"), (5003, "x" * 70_000)]
    items = [*enumerate(made_up(90, random_)), (200, None), (201, "nowhere"), (202, "x" * 70_000), (203, " ?")]
    table = spark.createDataFrame([(*row, "") for row in docs], DOCS).repartition(5)
    found = best_documents(table, spark.createDataFrame([(*row, "") for row in items + items[:3]], ITEMS))
    assert sorted(map(tuple, found.collect())) == plain(docs, items)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "red fox", ""), (2, "red fox", ""), (2, "red fox", ""), (3, "hen", "")], DOCS)
    items = spark.createDataFrame([(None, "fox", ""), (1, "fox", ""), (1, "hen", "")], ITEMS)
    found = [(row.item_id, row.rank, row.doc_id) for row in best_documents(docs, items, most=2).collect()]
    assert sorted(found, key=str) == sorted([(None, 1, 2), (None, 2, 2), (1, 1, 2), (1, 2, 2), (1, 1, 3)], key=str)
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
