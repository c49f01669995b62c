"""Sinks: clustered layout, key-based merge and dense surrogate ids.

Writers never overwrite a path they read from; they write to the path they are given
and refuse one that already holds data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.measures import month_start
from tillbook.operators.ranking import with_positions


def write_clustered(
    df: DataFrame,
    path: str,
    month_col: str = "order_date",
    sort_by: Sequence[str] = ("store_id", "customer_id"),
    partition_col: str = "order_month",
) -> T.StructType:
    """Write ``df`` with one folder per month of ``month_col`` and rows sorted by ``sort_by`` within it.

    Rows are range partitioned on (month, *sort_by) and sorted, so each file holds a
    disjoint, sorted key range whose statistics let readers skip files; a store holding
    a large share of the orders is split by customer. No partition count is fixed:
    adaptive execution merges neighbouring ranges up to its advisory size, so a small
    month is one sorted file and a large one several. Null months land in their own
    folder. Returns the written schema, partition column included.
    """
    out = df.withColumn(partition_col, month_start(month_col))
    laid = out.repartitionByRange(partition_col, *sort_by).sortWithinPartitions(partition_col, *sort_by)
    laid.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    return out.schema


def read_clustered(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


GRAINS = 64


def range_ends(df: DataFrame, columns: Sequence[str], ranges: int) -> dict[str, list]:
    """For each column the highest values of all but the last of ``ranges`` ranges of its values.

    The ranges hold as even shares of the rows as frequent values allow: these are seen by how
    many of evenly spaced quantiles they take up, and never divided.
    """
    shares = [(i + 0.5) / GRAINS for i in range(GRAINS)]
    quantiles = df.agg(*[F.percentile_approx(c, shares, 100 * GRAINS).alias(c) for c in columns]).first()
    return {c: _even_ranges(quantiles[c] or [], ranges) for c in columns}


def _even_ranges(quantiles: list, ranges: int) -> list:
    sizes: dict = {}
    for value in quantiles:
        sizes[value] = sizes.get(value, 0) + 1
    for most in range(1, len(quantiles) + 1):
        ends, held, last = [], 0, None
        for value, size in sizes.items():
            if held and held + size > most:
                ends.append(last)
                held = 0
            held, last = held + size, value
        if len(ends) < ranges and max(sizes.values()) <= most:
            return ends
    return []


def write_for_lookups(df: DataFrame, path: str, columns: Sequence[str], files: int = 64, file_col: str = "file_no") -> T.StructType:
    """Write ``df`` so that looking up one value of any of ``columns`` reads only some of the files.

    Each column's values are cut into equally many ranges, and a file holds the rows of one range of
    every column. So the statistics of most files exclude a given value, whichever column it is of. A
    missing value goes with the lowest range. Returns the written schema with the number of the file.
    """
    ranges = int(files ** (1 / len(columns)) + 1e-9)
    cell = F.lit(0)
    for c, ends in range_ends(df, columns, ranges).items():
        above = [F.coalesce((F.col(c) > F.lit(end)).cast("int"), F.lit(0)) for end in ends]
        cell = cell * ranges + sum(above, F.lit(0))
    out = df.withColumn(file_col, (cell + 1).cast("int"))
    laid = out.repartition(ranges ** len(columns), file_col).sortWithinPartitions(file_col, *columns)
    laid.write.mode("errorifexists").partitionBy(file_col).parquet(path)
    return out.schema


class DuplicateUpdateKey(ValueError):
    """An update batch holds one key in two different rows."""


def upsert(target: DataFrame | None, updates: DataFrame, keys: Sequence[str], set_cols: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target`` by ``keys``.

    A key only in the target keeps its row; a key in both keeps the target's other
    columns and takes ``set_cols`` from the update; a key only in the updates is
    inserted as given. An absent target acts as empty. An update batch holding a key
    in two different rows is refused. Write the result to a new path: it is computed
    from the target, so it must not replace the files it reads.
    """
    keys = list(keys)
    updates = updates.distinct()
    repeated = updates.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateUpdateKey(f"update batch repeats key {tuple(repeated[0][k] for k in keys)}")
    if target is None:
        return updates
    columns = target.columns
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in columns if c not in keys], F.lit(True).alias("_in_u"))
    t = target.select(*columns, F.lit(True).alias("_in_t"))
    merged = t.join(u, keys, "full_outer")

    def pick(c: str):
        if c in keys:
            return F.col(c)
        if c in set_cols:
            return F.when(F.col("_in_u").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
        return F.when(F.col("_in_t").isNotNull(), F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c)

    return merged.select(*[pick(c) for c in columns])


def assign_ids(df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Dense ids ``start..start+n-1`` in the order of ``order_by``, whatever the partitioning.

    ``order_by`` must identify rows uniquely for the ids to be reproducible.
    """
    out = with_positions(df, [F.asc(c) for c in order_by], id_col)
    return out.withColumn(id_col, F.col(id_col) + F.lit(start - 1)) if start != 1 else out


# Plain-SQL statements of the rows these writers read back, over the raw tables.

WRITE_CLUSTERED_ORDERS_SQL = (
    "SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM (SELECT DISTINCT * FROM sales_orders) o"
)

ASSIGN_LINE_IDS_SQL = (
    "SELECT line_id, CAST(row_number() OVER (ORDER BY line_id) AS BIGINT) AS new_line_id "
    "FROM (SELECT DISTINCT * FROM order_lines) l"
)

LOAD_TABLE_SQL = "SELECT line_id, order_id, product_id, quantity, unit_price, discount_pct FROM order_lines"

APPLY_DEFAULTS_SQL = (
    "SELECT line_id, order_id, product_id, quantity, unit_price, "
    "CAST(coalesce(discount_pct, 0) AS DECIMAL(5,2)) AS discount_pct FROM order_lines"
)
