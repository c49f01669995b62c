"""A training mix: how often each document is taken so that every source reaches its target.

Sources share a part of all words by weight. A source without enough words stops at a
multiple of its own size, and what it leaves goes to the others by weight. Within a source
the documents stand in order of size, each adding the copies expected of it to a running
sum that starts at one random offset; a document is taken once for each whole number the
sum passes. Large and small documents are thus taken at the same rate, and no document is
taken more than the expected number of times rounded up.

Defined results: a missing source is a source of its own, ordered last. A document of missing
size counts as size 0; it may be taken, and adds nothing. Repeated rows are documents of their
own. Documents of equal size follow each other by a hash of their id. Without any words all
targets are 0 and nothing is taken. An empty table gives an empty result. Given columns named
size, source_size, target or copies are replaced; all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import free_name
from tillbook.operators.ranking import with_positions
from tillbook.session import checkpointed, run_folder

WEIGHTS = (3, 1, 2)
OFFSETS = 16
_FRACTION = 24  # bits after the point of the expected copies


def word_count(text: str | Column) -> Column:
    """Runs of characters other than the ASCII blanks 0x09-0x0D and 0x20; 0 for a missing text."""
    marks = F.regexp_replace(text, "[^\\x20\\x09-\\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[int] = WEIGHTS, most: int = 2) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words to take from each source.

    Sources take their weights in turn, by code point. Together they aim at ``share`` times
    all words, none at more than ``most`` times its own.
    """
    ranked = with_positions(sizes, [F.asc_nulls_last("source")], "weight")
    turn = F.pmod(F.col("weight") - 1, F.lit(len(weights))).cast("int")
    ranked = checkpointed(ranked.withColumn("weight", F.get(F.array(*[F.lit(weight) for weight in weights]), turn)))
    limit = (F.col("source_size") * most).cast("double")
    per_weight, full = 0.0, -1
    while True:
        # Full sources keep their limit; the rest of the words is spread over the others again.
        at_limit = F.col("weight") * F.lit(per_weight) > limit if full >= 0 else F.lit(False)
        state = ranked.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, limit)).alias("kept"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
            F.sum("source_size").alias("words"),
        ).first()
        if state.full == full or not state.open:
            break
        full = state.full
        per_weight = (share * state.words - (state.kept or 0.0)) / state.open
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(per_weight), limit).alias("target"))


def mix_sources(
    docs: DataFrame,
    size: str | Column,
    share: float = 1.5,
    weights: Sequence[int] = WEIGHTS,
    most: int = 2,
    seed: int = 20240229,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with size, source_size, target and copies, the number of times each is taken.

    The rows are sorted across the cluster, so pass only the columns that are needed.
    """
    own = [name for name in docs.columns if name.lower() not in ("size", "source_size", "target", "copies")]
    size = F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("bigint")
    docs = docs.select(*[F.col(name) for name in own], size.alias("size"))
    place, source = free_name(docs, "place"), free_name(docs, "mixed_source")
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, share, weights, most)

    order = [F.asc_nulls_last(source_col), F.asc("size"), F.xxhash64(F.lit(seed), F.col(id_col)), F.asc(id_col)]
    placed = with_positions(docs, order, place)
    firsts = placed.groupBy(F.col(source_col).alias("source")).agg(F.min(place).alias("first"))
    one = 1 << _FRACTION
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * one).otherwise(0).cast("bigint")
    steps = targets.join(firsts, targets["source"].eqNullSafe(firsts["source"])).select(
        targets["source"].alias(source), "source_size", "target", "first", step.alias("step"),
        F.pmod(F.xxhash64(F.lit(seed), targets["source"]), F.lit(one)).alias("offset"),
    )
    steps = _kept(steps)

    def copies(offset: Column) -> Column:
        passed = (placed[place] - steps["first"]) * steps["step"] + offset
        return F.shiftright(passed + steps["step"], _FRACTION) - F.shiftright(passed, _FRACTION)

    # One long document more or less moves a small source far from its target, so of some
    # offsets, evenly spaced from the random one, the source takes that which comes nearest.
    offsets = [F.pmod(steps["offset"] + F.lit(k * one // OFFSETS), F.lit(one)) for k in range(OFFSETS)]
    tried = placed.join(steps, placed[source_col].eqNullSafe(steps[source])).groupBy(source).agg(
        *[
            F.struct(
                F.abs(F.sum(placed["size"] * copies(offset)) - F.first("target")).alias("missed"),
                F.first(offset).alias("offset"),
            ).alias(f"try{k}")
            for k, offset in enumerate(offsets)
        ]
    )
    nearest = F.array_min(F.array(*[f"try{k}" for k in range(OFFSETS)]))["offset"]
    chosen = tried.select(F.col(source).alias("chosen_source"), nearest.alias("chosen"))
    steps = _kept(
        steps.join(chosen, steps[source].eqNullSafe(chosen["chosen_source"])).select(
            source, "source_size", "target", "first", "step", F.col("chosen").alias("offset")
        )
    )
    return placed.join(steps, placed[source_col].eqNullSafe(steps[source])).select(
        *[placed[name] for name in [*own, "size"]],
        *[steps[name] for name in ("source_size", "target")],
        copies(steps["offset"]).alias("copies"),
    )


def _kept(sources: DataFrame) -> DataFrame:
    """Written and read back: the few sources then have a known size and are broadcast only if it is small."""
    path = f"{run_folder(sources.sparkSession, 'source-mix')}/sources"
    sources.write.parquet(path)
    return sources.sparkSession.read.parquet(path)


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it is taken."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")


def documents_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix_sources(sizes, "size")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
