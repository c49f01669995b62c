"""Reloading only what a new delivery changed.

Each part of a table, a month of a dated one or else the whole, has a digest of its distinct
rows that does not depend on their order, layout or repetition. A delivery is digested in one
pass, and only parts whose digest differs from the stored one are written anew. Digests are
listed together with the parts they describe, so a stopped reload is simply run again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import SPECS, TABLES
from tillbook.plans.concurrency import in_parallel
from tillbook.sources.parts import UNDATED, PartedTable, month_part
from tillbook.sources.raw import task_count

Tables = Mapping[str, DataFrame]

DATED = {"sales_orders": "order_date", "payments": "paid_on", "refunds": "refund_date"}
CHANGES = "table_name string, month string, rows_before long, rows_now long, state string"


def part_of(table: str) -> Column:
    return month_part(DATED[table]) if table in DATED else F.lit(UNDATED)


def content_digests(rows: DataFrame, part: Column) -> dict[str, tuple[int, str]]:
    """Number and digest of the distinct rows of each part.

    Two 64-bit hashes stand for a row, so repeats are found without moving whole rows. Hashing skips
    missing values; which they are is therefore hashed too.
    """
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    hashed = rows.select(
        part.alias("part"), F.xxhash64(*rows.columns, missing).alias("a"), F.xxhash64(F.lit(1), missing, *rows.columns).alias("b")
    )
    digests = hashed.repartition(*task_count(rows), "a").distinct().groupBy("part").agg(
        F.count("*").alias("rows"), F.bit_xor("a").alias("a"), F.sum(F.col("b").cast("decimal(20,0)")).alias("b")
    )
    return {row.part: (row.rows, f"{row.a} {row.b}") for row in digests.collect()}


def reload_table(spark: SparkSession, name: str, rows: DataFrame, root: str) -> list[tuple]:
    """Bring the stored copy of one table up to date with ``rows``; one tuple of ``CHANGES`` per part."""
    stored = PartedTable(spark, f"{root.rstrip('/')}/{name}", rows.schema)
    before, now = stored.parts(), content_digests(rows, part_of(name))
    report = []
    for part in sorted(before.keys() | now.keys()):
        old = before[part].rows if part in before else 0
        count, digest = now.get(part, (0, None))
        state = "new" if not old else "removed" if not count else "same" if before[part].note == digest else "changed"
        report.append((name, None if part == UNDATED else part, old, count, state))
    touched = [part for part, (_, digest) in now.items() if part not in before or before[part].note != digest]
    removed = before.keys() - now.keys()
    if touched or removed:
        changed = rows.where(part_of(name).isin(touched)).repartition(*task_count(rows), *SPECS[name].key).distinct()
        stored.replace(changed, part_of(name), removed=removed, notes={part: digest for part, (_, digest) in now.items()})
    return report


def reload_changed_parts(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Reload the new, changed and removed parts of all tables, and tell the state of every part."""
    reports = in_parallel([lambda s=spec: reload_table(spark, s.name, t[s.name], root) for spec in TABLES])
    found = spark.createDataFrame([row for report in reports for row in report], CHANGES)
    return found.select("table_name", F.to_date("month", "yyyy-MM").alias("part"), "rows_before", "rows_now", "state")
