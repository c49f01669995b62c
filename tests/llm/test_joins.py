"""Near-copy groups and repeated lines against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tillbook.llm.near_copies import keep_one_of_each_group, near_copy_groups
from tillbook.llm.repeated_lines import remove_repeated_lines


def edited(random_: random.Random, words: list[str]) -> list[str]:
    words = list(words)
    for _ in range(random_.choice([0, 1, 1, 2, 3, 5, 9])):
        if words:
            words[random_.randrange(len(words))] = random_.choice("abcdefgh") * random_.randint(1, 3)
    return words


def brute_groups(docs, percent, size):
    sets, parent = {}, {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        parent[doc] = doc

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b]) if b < a else 0
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5)])
def test_groups_equal_brute_force(spark, percent, size):
    random_ = random.Random(1)
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n")]
    for doc in range(3, 500):
        if doc > 9 and random_.random() < 0.6:
            words = edited(random_, (random_.choice(docs)[1] or "").split())
        else:
            words = [random_.choice("abcdefgh") * random_.randint(1, 4) for _ in range(random_.choice([1, 2, 3, 9, 40, 150]))]
        docs.append((doc, " ".join(words)))
    found = near_copy_groups(spark.createDataFrame(docs, "doc_id long, text string"), percent, size).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == brute_groups(docs, percent, size)


def test_one_of_each_group_stays_with_all_columns(spark):
    text = "one two three four five six seven eight"
    rows = [(5, text, "a"), (3, text, None), (None, text, "b"), (9, None, "c"), (9, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = [tuple(row) for row in keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[1], rows[2], rows[3], rows[4]], key=str)
    assert keep_one_of_each_group(docs.limit(0)).count() == 0


def test_lines_equal_brute_force(spark):
    random_ = random.Random(1)
    lines, docs = [], []
    for doc in range(300):
        own = []
        for _ in range(random_.randint(0, 7)):
            if lines and random_.random() < 0.4:
                words = edited(random_, random_.choice(lines).split())
            else:
                words = [random_.choice("abcdefghijklm") * random_.randint(1, 9) for _ in range(random_.choice([0, 1, 2, 5, 20, 80]))]
            own.append(" ".join(words))
        lines += own
        docs.append((doc, "\n".join(own)))
    earlier, expected = [], {}
    for doc, text in docs:
        left = []
        for line in text.split("\n"):
            words = set(line.split())
            if not any(100 * len(words & other) >= 80 * len(words | other) for other in earlier if words):
                left.append(line)
            earlier.append(words) if words else None
        if "".join(left).split() or not text.split():
            expected[doc] = "\n".join(left)
    found = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text for row in found} == expected


def test_own_lines_stay_however_few_they_are(spark):
    template = "\n".join(f"menu entry {i} of the site {i * i}" for i in range(50))
    rows = [(1, template), (2, f"{template}\nonly here"), (3, template)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.text.split("\n")[-1] for row in found} == {1: template.split("\n")[-1], 2: "only here"}


def test_line_removal_keeps_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (3, "new words here", 3), (3, "new words here", 3), (4, "new words here", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    assert sorted(map(tuple, remove_repeated_lines(docs).collect()), key=str) == sorted(rows[:4], key=str)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_a_very_long_word_changes_nothing_for_other_texts(spark):
    """Equal texts are found in two partitions, one of which also holds a word of 70,000 letters."""
    text = "some words that two documents have in common"
    rows = [(1, text), (2, "x" * 70_000), (3, text)]
    docs = spark.createDataFrame(rows[:2], "doc_id long, text string").coalesce(1)
    docs = docs.unionByName(spark.createDataFrame(rows[2:], "doc_id long, text string").coalesce(1))
    assert {row.doc_id: row.component_id for row in near_copy_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}
    assert {row.doc_id for row in remove_repeated_lines(docs).collect()} == {1, 2}
