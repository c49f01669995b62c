"""Approximate aggregates for very large order tables.

Distinct customers use HyperLogLog++ sketches, merged per month; quantiles use
Greenwald-Khanna summaries merged per channel. Both are combined map-side, so no
group of rows is ever gathered in one task. Heavy products are counted exactly per
product id, which costs one partially aggregated shuffle of one row per product and
partition; the one-percent threshold is then applied against the total line count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.measures import month_start
from tillbook.operators.sales import order_totals, orders_with_status, sales_lines

Tables = Mapping[str, DataFrame]


def approx_distinct_customers_by_month(t: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month; the set of months is exact."""
    orders = t["sales_orders"].filter((F.col("status") == "completed") & F.col("order_date").isNotNull())
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers")
    )


def approx_order_total_quantiles(t: Tables, accuracy: int = 100000) -> DataFrame:
    """Exact order counts and estimated median, 90th and 99th percentile of order totals per channel."""
    totals = order_totals(t).filter(F.col("total").isNotNull())
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy("channel")
        .agg(F.count("*").alias("orders"), q.alias("q"))
        .select("channel", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_hitter_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of completed sales lines, with their line counts."""
    per_product = sales_lines(t).groupBy("product_id").agg(F.count("*").alias("lines"))
    total = per_product.agg(F.sum("lines")).first()[0] or 0
    return per_product.filter(F.col("lines") >= F.lit(share * total)).select(
        "product_id", F.col("lines").cast("double").alias("lines")
    )


def distinct_buyers_exact(t: Tables) -> DataFrame:
    """The exact counts the distinct-customer estimate approximates."""
    return (
        orders_with_status(t, dated=True)
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
