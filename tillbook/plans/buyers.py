"""Estimates of how many different customers bought, for any period and group of stores.

Distinct counts do not add up, sketches of them do: one is stored per day and store, and any
of them combine into an estimate of the customers they saw together. New orders add sketches
of their own, and orders seen twice change nothing, so days are never counted again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import month_start
from tillbook.sources.parts import PartedTable, columns

Tables = Mapping[str, DataFrame]

PRECISION = 14  # 2^14 registers, a standard error of about 0.8 percent
SKETCHES = columns("day date, store_id long, buyers binary")


def buyer_sketches(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, SKETCHES)


def add_buyers(sketches: PartedTable, orders: DataFrame) -> None:
    """Add the completed, dated orders in ``orders`` to the stored estimates."""
    bought = orders.where("status = 'completed' AND order_date IS NOT NULL")
    daily = bought.groupBy(F.col("order_date").alias("day"), "store_id").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("buyers"))
    sketches.add(daily, ["day", "store_id"])


def active_buyers_by_region(sketches: PartedTable, stores: DataFrame, months: int = 12) -> DataFrame:
    """Different buyers per region in each month and the ones before it, ``months`` in all.

    A region has a row for each month in which it sold.
    """
    monthly = (
        sketches.read()
        .join(stores.select("store_id", "region").distinct(), "store_id")
        .groupBy("region", month_start("day").alias("month"))
        .agg(F.hll_union_agg("buyers").alias("buyers"))
    )
    # Each month also counts towards those that follow it.
    counted = monthly.select("region", "buyers", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later"), "month")
    return (
        counted.groupBy("region", F.add_months("month", F.col("later")).alias("month"))
        .agg(F.hll_union_agg("buyers").alias("buyers"), F.min("later").alias("latest"))
        .where("latest = 0")
        .select("region", "month", F.hll_sketch_estimate("buyers").cast("double").alias("approx_buyers"))
    )


# The exact numbers that the estimates come close to.
ACTIVE_BUYERS_BY_REGION_SQL = f"""
WITH {S.DISTINCT_TABLES}, b AS (
  SELECT DISTINCT st.region, {S.month('so.order_date')} AS month, so.customer_id FROM so JOIN st USING (store_id)
  WHERE so.status = 'completed' AND so.order_date IS NOT NULL),
m AS (SELECT DISTINCT region, month FROM b)
SELECT m.region, m.month, CAST(count(DISTINCT b.customer_id) AS DOUBLE) AS approx_buyers
FROM m JOIN b ON b.region = m.region AND b.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY ALL
"""
