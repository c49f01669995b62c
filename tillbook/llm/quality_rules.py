"""Document quality rules, kept as a ledger of failure bits.

Every rule is evaluated once per document: the ledger stores the measurements and one
bit per failed rule. A policy is a named set of rules, so changing what counts as
acceptable, or asking what each rule costs, reads the small ledger and never the texts.

Defined results: a missing or empty text has no words, all its measurements are 0 and it
fails ``few_words``. Rows are judged one by one, so repeated rows repeat, rows with
missing ids or other missing columns are kept as they are, and an empty table gives an
empty ledger.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.llm.columns import free_name
from tillbook.llm.segments import BYTE_VALUES, TextSlice, segment_hashes, shingle_hashes, text_slices
from tillbook.llm.toxic_words import learn_toxic_words

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_exclamations",
    "n_insults",
)

INSULTS = (
    "bastard", "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser",
    "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
)


@dataclass(frozen=True)
class Rule:
    """``fails``: SQL condition over the measurements. The position in RULES is the rule's bit."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("shouting", "100 * n_exclamations > 10 * n_words OR 100 * n_capitals > 40 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 14 * n_words"),
    Rule("insults", "n_insults >= 2"),
)

#: Policies by version: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "2024-1": ("few_words", "repeated_passages", "symbols", "shouting", "repeated_lines", "word_length"),
    "2024-2": tuple(rule.name for rule in RULES),
}
CURRENT_POLICY = "2024-2"


def _repeats(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Per text, lines equal to an earlier one and words in three-word runs found twice or more."""
    holds_words = np.diff(np.searchsorted(texts.word_starts, texts.line_offsets)) > 0
    inside = texts.data != 10
    filled = np.concatenate([[0], np.cumsum(inside)])[texts.line_offsets]
    nonempty = np.diff(filled) > 0
    hashes = segment_hashes(BYTE_VALUES[texts.data[inside]], filled[:-1][nonempty])
    lines = pd.DataFrame({"text": texts.line_texts[nonempty], "line": hashes})[holds_words[nonempty]]
    again = lines.text[lines.duplicated()].to_numpy()

    counts = texts.word_counts
    runs, totals = shingle_hashes(texts.word_hashes(), counts, 3)
    whole = np.repeat(counts >= 3, totals)
    owner = np.repeat(np.arange(texts.rows), totals)[whole]
    repeated = pd.DataFrame({"text": owner, "run": runs[whole]}).duplicated(keep=False).to_numpy()
    first_word = np.cumsum(counts) - counts
    first_run = np.cumsum(np.maximum(counts - 2, 0)) - np.maximum(counts - 2, 0)
    at = (np.arange(len(owner)) - first_run[owner] + first_word[owner])[repeated]
    covered = np.zeros(int(counts.sum()), bool)
    for step in range(3):
        covered[at + step] = True
    return (
        np.bincount(again, minlength=texts.rows),
        np.diff(np.searchsorted(np.flatnonzero(covered), np.append(first_word, counts.sum()))),
    )


#: Kind of each byte; a letter beyond ASCII counts by its first byte.
_PLAIN, _CAPITAL, _SYMBOL, _EXCLAMATION, _CONTINUED, _BLANK, _FEED = range(7)
_KINDS = np.full(256, _PLAIN, np.uint8)
_KINDS[0x80:0xC0] = _CONTINUED
_KINDS[65:91] = _CAPITAL
_KINDS[[*b"#*$%&|<>"]] = _SYMBOL
_KINDS[ord("!")] = _EXCLAMATION
_KINDS[[*b" \t\x0b\x0c\r"]] = _BLANK
_KINDS[ord("\n")] = _FEED


def measure_slice(texts: TextSlice, insults: np.ndarray) -> np.ndarray:
    """One row for each of MEASURES, one column per text."""
    kinds = _KINDS[texts.data]
    bounds = texts.offsets.tolist()
    kinds = np.stack([np.bincount(kinds[a:b], minlength=7) for a, b in zip(bounds, bounds[1:])], axis=1)
    again, repeated = _repeats(texts)
    return np.stack(
        [
            texts.word_counts,
            kinds[[_PLAIN, _CAPITAL, _SYMBOL, _EXCLAMATION]].sum(axis=0),
            kinds[_SYMBOL],
            kinds[_FEED] + 1,
            again,
            repeated,
            kinds[_CAPITAL],
            kinds[_EXCLAMATION],
            insults[texts.first : texts.first + texts.rows],
        ]
    )


def count_insults(texts: pa.Array, beginnings: Sequence[str] = ()) -> np.ndarray:
    """Words in each text that are listed insults or start with one of ``beginnings``, in any case."""
    letter = r"\pL\pM\pN_"
    known = rf"(?:{'|'.join(INSULTS)})\b"
    if beginnings:
        known += rf"|(?:{'|'.join(beginnings)})[{letter}]*"
    return pc.count_substring_regex(pc.fill_null(texts, ""), rf"(?i)(?:^|[^{letter}])(?:{known})").to_numpy(False)


def measure_texts(texts: pa.Array, beginnings: Sequence[str] = ()) -> pa.StructArray:
    """The measurements of each text, one struct per row."""
    insults = count_insults(texts, beginnings)
    parts = [measure_slice(part, insults) for part in text_slices(texts)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0))
    return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], names=list(MEASURES))


def _measures(text: Column, toxic_words: Sequence[str]) -> Column:
    kind = StructType([StructField(name, LongType()) for name in MEASURES])

    def measured(texts: pa.Array) -> pa.Array:
        return measure_texts(texts, toxic_words)

    # Not deterministic, to the optimiser: a filter on the result must not run it a second time.
    return F.arrow_udf(measured, kind).asNondeterministic()(text.cast("string"))


def _failures() -> Column:
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)]
    return sum(bits[1:], bits[0]).cast("long")


def policy_mask(policy: str = CURRENT_POLICY) -> int:
    """The bits of the rules that reject a document under ``policy``."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def quality_ledger(
    docs: DataFrame, toxic_words: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, every measurement, and ``failures`` with a bit per failed rule.

    Words that start with one of ``toxic_words`` count as insults, besides those listed.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), _measures(F.col(text_col), toxic_words).alias("measures"))
    return measured.select("doc_id", "measures.*").withColumn("failures", _failures())


def with_verdict(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Add ``base_failed`` and ``kept`` under ``policy``; a document failing the base rules is never kept."""
    failed = lambda name: F.col("failures").bitwiseAND(F.lit(policy_mask(name))) != 0
    return ledger.withColumn("base_failed", failed("base")).withColumn("kept", ~failed("base") & ~failed(policy))


def rule_ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy rejects, alone and at all, and how many documents stay without it."""
    mask = policy_mask(policy)
    rules = [(bit, rule.name) for bit, rule in enumerate(RULES) if mask >> bit & 1]
    own = F.col("failures").bitwiseAND(F.lit(mask))
    sets = ledger.groupBy(own.alias("own")).agg(F.count("*").alias("documents"))
    counted = sets.select(
        "own", "documents", F.explode(F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(n).alias("rule")) for b, n in rules])).alias("r")
    )
    bit = F.col("r.bit")
    total = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0)).cast("long")
    return counted.groupBy(F.col("r.rule").alias("rule")).agg(
        total(F.col("own").bitwiseAND(bit) != 0).alias("rejected"),
        total(F.col("own") == bit).alias("rejected_alone"),
        total((F.col("own") == 0) | (F.col("own") == bit)).alias("kept_without_rule"),
    )


def keep_good_documents(
    docs: DataFrame, toxic_words: Sequence[str] = (), policy: str = CURRENT_POLICY, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, all columns unchanged."""
    name = free_name(docs, "ledger")
    judged = docs.withColumn(name, _measures(F.col(text_col), toxic_words))
    passed = judged.withColumn(name, _rejecting(name, policy_mask(policy) | policy_mask("base")))
    return passed.where(~F.col(name)).drop(name)


def _rejecting(measures: str, mask: int) -> Column:
    """Whether any rule in ``mask`` fails, from a struct column of measurements."""
    names = "|".join(MEASURES)
    inside = lambda sql: re.sub(rf"\b({names})\b", rf"`{measures}`.\1", sql)
    conditions = [f"({inside(rule.fails)})" for bit, rule in enumerate(RULES) if mask >> bit & 1]
    return F.expr(" OR ".join(conditions))


def documents_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    toxic_words = learn_toxic_words(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_verdict(quality_ledger(docs, toxic_words))
