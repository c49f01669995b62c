"""The states each order went through, with the days they held.

Updates are kept as they arrive, batch by batch. The history is worked out from all of them,
so it depends neither on their order, nor on late or repeated ones. It answers what state
every order was in on any past day.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.sources.parts import PartedTable, columns
from tillbook.sources.store import VersionedStore

Tables = Mapping[str, DataFrame]

STATES = ("open", "cancelled", "paid", "refunded")  # of several on one day the last in this order counts
UPDATE = columns("order_id long, day date, state string")
HISTORY = columns("order_id long, state string, valid_from date, valid_to date")


def order_updates(t: Tables) -> DataFrame:
    """What orders, payments and refunds say of the state of known orders, each on its day."""
    orders = t["sales_orders"].select(
        "order_id", F.col("order_date").alias("day"), F.when(F.col("status") == "cancelled", "cancelled").otherwise("open").alias("state")
    )
    known = t["sales_orders"].select("order_id").distinct()
    money = t["payments"].select("order_id", F.col("paid_on").alias("day"), F.lit("paid").alias("state")).unionByName(
        t["refunds"].select("order_id", F.col("refund_date").alias("day"), F.lit("refunded").alias("state"))
    )
    return orders.unionByName(money.join(known, "order_id", "left_semi")).where("day IS NOT NULL")


class OrderHistory:
    """Updates and the history made of them, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.updates = PartedTable(spark, f"{root.rstrip('/')}/updates", UPDATE)
        self._store = VersionedStore(spark, f"{root.rstrip('/')}/history")

    def take_in(self, updates: DataFrame) -> None:
        """Keep one more batch of updates."""
        self.updates.add(updates.distinct(), ["order_id"])

    def write(self) -> DataFrame:
        """Work out the history from all updates so far, write it and return it."""
        version = self._store.new_version()
        laid = versions(self.updates.read()).repartitionByRange("valid_from", "order_id").sortWithinPartitions("valid_from", "order_id")
        laid.write.parquet(f"{version}/orders")
        self._store.mark_complete(version)
        return self.read()

    def read(self) -> DataFrame:
        found = self._store.table("orders")
        return self.updates.spark.createDataFrame([], HISTORY) if found is None else found.select(*HISTORY.names)

    def on(self, day: date) -> DataFrame:
        """order_id and state of every order there was on ``day``."""
        held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day)))
        return self.read().where(held).select("order_id", "state")


def versions(updates: DataFrame) -> DataFrame:
    """One row per state an order was in, from its first day to the day before the next state began."""
    rank = F.array_position(F.array(*[F.lit(state) for state in STATES]), F.col("state")).cast("int")
    by_order = Window.partitionBy("order_id").orderBy("day")
    daily = updates.repartition("order_id").groupBy("order_id", "day").agg(F.max(rank).alias("rank"))
    changes = daily.withColumn("previous", F.lag("rank").over(by_order)).where("previous IS NULL OR previous != rank")
    return changes.select(
        "order_id",
        F.element_at(F.array(*[F.lit(state) for state in STATES]), F.col("rank")).alias("state"),
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_order), 1).alias("valid_to"),
    )


BUILD_ORDER_HISTORY_SQL = f"""
WITH {S.DISTINCT_TABLES}, u AS (
  SELECT order_id, order_date AS day, CASE WHEN status = 'cancelled' THEN 2 ELSE 1 END AS rank FROM so
  UNION ALL SELECT order_id, paid_on, 3 FROM pm WHERE order_id IN (SELECT order_id FROM so)
  UNION ALL SELECT order_id, refund_date, 4 FROM rf WHERE order_id IN (SELECT order_id FROM so)),
d AS (SELECT order_id, day, max(rank) AS rank FROM u WHERE day IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(rank) OVER (PARTITION BY order_id ORDER BY day) AS previous FROM d)
SELECT order_id, ['open', 'cancelled', 'paid', 'refunded'][rank] AS state, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY order_id ORDER BY day) - 1 AS DATE) AS valid_to
FROM c WHERE previous IS NULL OR previous <> rank
"""
