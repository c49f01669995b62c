"""Sellers: what each one sold, with their entry on the staff roster."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import net_amount, percent, round_money
from tillbook.operators.sales import distinct_lines, orders_with_status
from tillbook.sources.raw import distinct_table


def store_staff_productivity(t: Mapping[str, DataFrame], employees: DataFrame) -> DataFrame:
    """Completed orders and net revenue per seller and store, against the store's average seller.

    A seller who sold in two stores has two rows. Sellers missing from ``employees`` stay,
    without a name. The percent is null where the store's average is 0.
    """
    net = distinct_lines(t).groupBy("order_id").agg(F.sum(net_amount()).alias("net"))
    sellers = (
        orders_with_status(t)
        .join(net, "order_id", "left")
        .groupBy("store_id", "employee_id")
        .agg(F.count("*").alias("orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("net"))
    )
    # A store has few sellers, so its rows fit one window.
    store = Window.partitionBy("store_id")
    sellers = sellers.withColumns({"sellers": F.count("*").over(store), "store_net": F.sum("net").over(store)})
    stores = distinct_table(t, "stores").select("store_id", F.col("name").alias("store"))
    roster = employees.select(
        "employee_id", F.col("name").alias("seller"), "job_title", F.col("store_id").alias("home_store_id")
    ).distinct()
    return (
        sellers.join(stores, "store_id", "left")
        .join(roster, "employee_id", "left")
        .select(
            "store_id",
            "store",
            "employee_id",
            "seller",
            "job_title",
            "home_store_id",
            "orders",
            round_money("net").alias("net_revenue"),
            percent(F.col("net") * F.col("sellers"), "store_net").alias("pct_of_store_average"),
        )
    )


STORE_STAFF_PRODUCTIVITY_SQL = (
    f"{S.with_sales()}, n AS (SELECT order_id, sum(net) AS net FROM sl GROUP BY order_id), "
    "e AS (SELECT so.store_id, so.employee_id, count(*) AS orders, coalesce(sum(n.net), 0) AS net "
    "FROM so LEFT JOIN n ON n.order_id = so.order_id WHERE so.status = 'completed' GROUP BY ALL), "
    "w AS (SELECT *, count(*) OVER (PARTITION BY store_id) AS sellers, sum(net) OVER (PARTITION BY store_id) AS store_net FROM e) "
    "SELECT w.store_id, st.name AS store, w.employee_id, em.name AS seller, em.job_title, em.store_id AS home_store_id, "
    f"w.orders, {S.money('w.net')} AS net_revenue, {S.percent('w.net * w.sellers', 'w.store_net')} AS pct_of_store_average "
    "FROM w LEFT JOIN st ON st.store_id = w.store_id LEFT JOIN employees em ON em.employee_id = w.employee_id"
)
