"""Dense positions 1..n in a total order, computed without a global window.

A window ``row_number()`` over a whole table runs in one task. Here the rows are range
partitioned and sorted by the order, each row takes its index inside its partition,
and the partition sizes (one small row per partition) give each partition's offset.
The sorted, tagged rows are checkpointed first so that the sizes and the indexes come
from the same partitioning even when tasks are retried. The order must be total (end
it with a key) for positions not to depend on how the data is split.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import shared_folder


def with_positions(
    df: DataFrame, order: list[Column | str], name: str = "position", total: str | None = None
) -> DataFrame:
    """``df`` with a ``name`` column holding each row's 1-based position under ``order``.

    With ``total`` set, a column of that name holds the number of rows.
    """
    shared_folder(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_rid"))
        .checkpoint(eager=True)
    )
    sizes = dict(tagged.groupBy("_part").count().collect())
    parts = range(max(sizes, default=-1) + 1)
    starts = [0, *accumulate(sizes.get(p, 0) for p in parts)][:-1]
    offset = F.element_at(F.array(*[F.lit(s) for s in starts]), F.col("_part") + 1) if starts else F.lit(0)
    # The row id holds the partition index in its upper bits and the index within the partition below.
    local = F.col("_rid") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = tagged.withColumn(name, (offset + local + 1).cast("bigint"))
    if total:
        out = out.withColumn(total, F.lit(sum(sizes.values())).cast("bigint"))
    return out.drop("_part", "_rid")
