"""Short numbers for long keys that stay the same from load to load.

A key map remembers every key it has met. A load gives numbers only to keys it brings for the
first time, from the highest number on, and adds them as a part of their own. A load that
stops before its part is listed has given no numbers, so running it again gives each number
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import checkpointed
from tillbook.sources.parts import PartedTable, columns
from tillbook.sources.writers import assign_ids


def key_map(spark: SparkSession, root: str, key: str = "customer_id") -> PartedTable:
    return PartedTable(spark, root, columns(f"{key} long, short_id long, first_load integer"))


def number_new_keys(known: PartedTable, keys: DataFrame, load: int) -> DataFrame:
    """Number the keys in ``keys`` that the map lacks, in ascending order, and return the whole map.

    ``load`` is remembered with them as the load that brought them. Missing keys get no number.
    """
    key = known.schema.names[0]
    new = keys.select(key).dropna().distinct().join(known.read().select(key), key, "left_anti")
    last = sum(part.rows for part in known.parts().values())
    numbered = assign_ids(new, "short_id", [key], start=last + 1).withColumn("first_load", F.lit(load))
    known.add(checkpointed(numbered), [key])
    return known.read()
