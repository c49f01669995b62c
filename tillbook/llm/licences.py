"""Licence recognition from known sentences and the order they come in.

Known licence sentences have identifiers. A document becomes the sequence of identifiers
of the sentences it contains, with a break where other text stands between two of them,
and a licence is found where its rule, an ordered list of identifiers, occurs unbroken.
Sentences are compared by their words alone: case, punctuation and line breaks play no part.
Where a sentence names somebody, any few words fit. SPDX lines name their licences themselves.

Defined results: a missing or empty text has no licence, so no row; a document has one row
per licence found, however often it occurs; repeated rows repeat their findings; a missing
id stays missing; an empty table gives no findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences by the names that short notices call them.
NAMES = {
    "MIT License": "MIT",
    "ISC License": "ISC",
    "Apache License 2.0": "Apache-2.0",
    "Apache License, Version 2.0": "Apache-2.0",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "Mozilla Public License 2.0": "MPL-2.0",
    "Mozilla Public License, v. 2.0": "MPL-2.0",
    "Mozilla Public License, Version 2.0": "MPL-2.0",
}
#: GNU licences: name in the texts, short name, versions.
_GNU = (
    ("General Public License", "GPL", ("2", "3")),
    ("Library General Public License", "LGPL", ("2",)),
    ("Lesser General Public License", "LGPL", ("2.1", "3")),
    ("Affero General Public License", "AGPL", ("3",)),
)
_TITLES = {
    "GNU General Public License Version 2, June 1991": "GPL-2.0",
    "GNU General Public License Version 3, 29 June 2007": "GPL-3.0",
    "GNU Library General Public License Version 2, June 1991": "LGPL-2.0",
    "GNU Lesser General Public License Version 2.1, February 1999": "LGPL-2.1",
    "GNU Lesser General Public License Version 3, 29 June 2007": "LGPL-3.0",
    "GNU Affero General Public License Version 3, 19 November 2007": "AGPL-3.0",
    "Apache License Version 2.0, January 2004": "Apache-2.0",
    "Mozilla Public License Version 2.0 1. Definitions": "MPL-2.0",
}


def _regular_sentences() -> Iterator[tuple[str, str, str]]:
    """(sentence, licence, kind) of notices that differ in names and versions only."""
    for title, licence in _TITLES.items():
        yield title, licence, "text"
    names = dict(NAMES)
    for name, short, versions in _GNU:
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            for form in (f"version {version}", f"v{version}", f"version {version}.0", f"v{version}.0"):
                names[f"GNU {name} {form}"] = f"{licence}-only"
                names[f"GNU {name} {form} or later"] = names[f"GNU {name} {form} or any later version"] = f"{licence}-or-later"
            start = f"free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
            for publisher in (
                f"as published by the Free Software Foundation, either version {version} of the License",
                f"as published by the Free Software Foundation, version {version} of the License",
                f"as published by the Free Software Foundation, version {version}",
                f"version {version} as published by the Free Software Foundation",
                f"version {version} only as published by the Free Software Foundation",
            ):
                yield f"{start} {publisher}", f"{licence}-only", "header"
                yield f"{start} {publisher}, or (at your option) any later version", f"{licence}-or-later", "header"
    for name, licence in names.items():
        for verb in ("licensed", "released", "distributed", "available"):
            for under in ("under the", "under the terms of the"):
                yield f"{verb} {under} {name}", licence, "notice"
    yield "subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0", "header"


_REGULAR = {f"regular-{at}": found for at, found in enumerate(_regular_sentences())}

#: Sentences of licence texts and notices, by identifier; <name> stands for up to MOST_NAME_WORDS words.
SENTENCES = {name: sentence for name, (sentence, _, _) in _REGULAR.items()} | {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-notice-full": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "mit-keep": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-endorse": (
        "Neither the name of <name> may be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "bsd-endorse-names": (
        "Neither the names of <name> may be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "bsd-endorse-author": (
        "The name of <name> may not be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "bsd-advertise": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement:"
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "reserved": "All rights reserved.",
}

#: (licence, kind, ordered sentence identifiers).
RULES = (
    *((licence, kind, (name,)) for name, (_, licence, kind) in _REGULAR.items()),
    *(
        (licence, "text", ("bsd-grant", "bsd-source", *between, endorse))
        for licence, between in (("BSD-3-Clause", ()), ("BSD-4-Clause", ("bsd-advertise",)))
        for endorse in ("bsd-endorse", "bsd-endorse-names", "bsd-endorse-author")
    ),
    ("Apache-2.0", "notice", ("apache-notice",)),
    ("Apache-2.0", "header", ("apache-notice-full", "apache-comply", "apache-copy")),
    ("MIT", "notice", ("mit-notice",)),
    ("MIT", "notice", ("mit-notice-licensed",)),
    ("MIT", "text", ("mit-grant", "mit-keep")),
    ("BSD-2-Clause", "text", ("bsd-grant", "bsd-source")),
    ("GPL-3.0-only", "notice", ("gpl3-notice",)),
    ("ISC", "text", ("isc-grant",)),
    ("ISC", "text", ("isc-grant-and",)),
    ("CC-BY-4.0", "notice", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", "notice", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", "notice", ("cc-by-nc-notice",)),
    ("CC0-1.0", "notice", ("cc0-notice",)),
    ("all-rights-reserved", "notice", ("reserved",)),
)

MOST_NAME_WORDS = 40

_WORD = re.compile(r"[^\W_]+")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
#: A licence of an SPDX expression, without the exception that may follow it.
_SPDX_TERM = re.compile(r"\s*\(*\s*([A-Za-z0-9][A-Za-z0-9.+-]*)(?:\s+WITH\s+[A-Za-z0-9.-]+)?[\s)]*(AND\b|OR\b)?")


def spdx_licences(text: str) -> Iterator[str]:
    """The licences that the SPDX lines of a text name."""
    for line in _SPDX.findall(text):
        at = 0
        while term := _SPDX_TERM.match(line, at):
            yield term[1].rstrip(".")
            if not term[2]:
                break
            at = term.end()


class SentenceRules:
    """Finds known sentences in a text and matches their identifiers against the rules."""

    def __init__(self, sentences: Mapping[str, str], rules: Sequence[tuple[str, str, tuple[str, ...]]], gap: int) -> None:
        parts = {name: [tuple(_WORD.findall(part.lower())) for part in text.split("<name>")] for name, text in sentences.items()}
        self._known = {words[0]: name for name, words in parts.items() if len(words) == 1}
        self._open: dict[str, list[tuple[str, tuple[str, ...], tuple[str, ...]]]] = {}
        for name, words in parts.items():
            if len(words) == 2:
                self._open.setdefault(words[0][0], []).append((name, *words))
        self._lengths: dict[str, list[int]] = {}
        for words in self._known:
            self._lengths.setdefault(words[0], []).append(len(words))
        for lengths in self._lengths.values():
            lengths.sort(reverse=True)
        # A text without the longest word of any sentence holds none of them.
        self._marks = re.compile("|".join(sorted({max(sum(words, ()), key=len) for words in parts.values()})))
        self._rules, self._gap = rules, gap

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """(identifier, first word, word after the last) of each known sentence, in order."""
        lowered = text.lower()
        if not self._marks.search(lowered):
            return []
        words = _WORD.findall(lowered)
        found, at = [], 0
        while at < len(words):
            for length in self._lengths.get(words[at], ()):
                name = self._known.get(tuple(words[at : at + length]))
                if name:
                    found.append((name, at, at + length))
                    at += length - 1
                    break
            else:
                if named := self._with_name(words, at):
                    found.append(named)
                    at = named[2] - 1
            at += 1
        return found

    def _with_name(self, words: list[str], at: int) -> tuple[str, int, int] | None:
        """The sentence with a variable part that starts at a word, if any."""
        for name, head, tail in self._open.get(words[at], ()):
            first = at + len(head)
            if tuple(words[at:first]) == head:
                for start in range(first + 1, first + MOST_NAME_WORDS + 1):
                    if tuple(words[start : start + len(tail)]) == tail:
                        return name, at, start + len(tail)
        return None

    def licences(self, text: str) -> dict[tuple[str, str], int]:
        """How often each (licence, kind) occurs; a longer rule hides those that start with it."""
        found = self.sentences(text)
        counts: dict[tuple[str, str], int] = {}
        at = 0
        while at < len(found):
            best = None
            for licence, kind, rule in self._rules:
                run = found[at : at + len(rule)]
                if tuple(name for name, _, _ in run) != rule:
                    continue
                together = all(b[1] - a[2] <= self._gap for a, b in zip(run, run[1:]))
                if together and (best is None or len(rule) > len(best[2])):
                    best = (licence, kind, rule)
            if best:
                counts[best[:2]] = counts.get(best[:2], 0) + 1
            at += len(best[2]) if best else 1
        for licence in spdx_licences(text):
            counts[licence, "spdx"] = counts.get((licence, "spdx"), 0) + 1
        return counts


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[tuple[str, str, tuple[str, ...]]] = RULES,
    gap: int = 60,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """doc_id, licence, kind and occurrences of every licence found in ``docs``.

    Up to ``gap`` other words may stand between neighbouring sentences of a rule.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = SentenceRules(sentences, rules, gap)
        for batch in batches:
            rows = [
                (row, licence, kind, count)
                for row, text in enumerate(batch.column(1))
                for (licence, kind), count in matcher.licences(text.as_py() or "").items()
            ]
            at, licence, kind, count = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at, pa.int64())),
                    pa.array(licence, pa.string()),
                    pa.array(kind, pa.string()),
                    pa.array(count, pa.int64()),
                ],
                names=["doc_id", "licence", "kind", "occurrences"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, licence string, kind string, occurrences long"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(scan, schema)


def documents_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence that a document names or carries."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
