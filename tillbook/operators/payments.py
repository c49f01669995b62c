"""Payments against order value, and order and payment counts over time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import month_start, net_amount, percent, ratio, round_money
from tillbook.operators.sales import distinct_lines, orders_with_status
from tillbook.sources.raw import distinct_table

Tables = Mapping[str, DataFrame]


def _order_net(t: Tables) -> DataFrame:
    return distinct_lines(t).withColumn("net", net_amount()).groupBy("order_id").agg(F.sum("net").alias("net"))


def payment_reconciliation(t: Tables) -> DataFrame:
    """Closed orders' rounded net value against what was paid: balanced, underpaid or overpaid."""
    orders = orders_with_status(t, ("completed", "returned")).select("order_id", "status")
    paid = distinct_table(t, "payments", "order_id").groupBy("order_id").agg(F.sum("amount").alias("paid"))
    order_net = round_money(F.coalesce(F.col("net"), F.lit(0)))
    paid_amount = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(18,2)")
    out = orders.join(_order_net(t), "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "status", order_net.alias("order_net"), paid_amount.alias("paid")
    )
    difference = (F.col("paid") - F.col("order_net")).cast("decimal(18,2)")
    return out.withColumn("difference", difference).withColumn(
        "state",
        F.when(F.col("difference") == 0, "balanced").when(F.col("difference") < 0, "underpaid").otherwise("overpaid"),
    )


def unpaid_completed_orders(t: Tables) -> DataFrame:
    """Completed orders with no payment row at all, with their net value."""
    orders = orders_with_status(t).select("order_id", "customer_id", "order_date")
    payers = t["payments"].select("order_id")
    return (
        orders.join(payers, "order_id", "left_anti")
        .join(_order_net(t), "order_id", "left")
        .select("order_id", "customer_id", "order_date", round_money("net").alias("order_net"))
    )


def payments_by_method_month(t: Tables) -> DataFrame:
    """Number and amount of payments per month paid and method as stored."""
    return (
        distinct_table(t, "payments")
        .groupBy(month_start("paid_on").alias("month"), "method")
        .agg(F.count("*").alias("payments"), round_money(F.sum("amount")).alias("amount"))
    )


def orders_by_status_month(t: Tables) -> DataFrame:
    """Distinct orders per order month and status as stored."""
    return (
        distinct_table(t, "sales_orders")
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def payment_lag_by_method(t: Tables, late_after_days: int = 7) -> DataFrame:
    """How long after the order each payment method is paid: payments, mean and longest lag, late share.

    Distinct payments of known, dated orders; lag = paid_on minus order_date in days
    (negative when paid before the order date). A payment is late when its lag is above
    ``late_after_days``.
    """
    orders = distinct_table(t, "sales_orders", "order_id").filter(F.col("order_date").isNotNull())
    paid = distinct_table(t, "payments", "order_id").filter(F.col("paid_on").isNotNull())
    lag = F.datediff("paid_on", "order_date")
    return (
        paid.join(orders.select("order_id", "order_date"), "order_id")
        .withColumn("lag", lag)
        .groupBy("method")
        .agg(
            F.count("*").alias("payments"),
            ratio(F.sum("lag"), F.count("*")).alias("avg_lag_days"),
            F.max("lag").cast("int").alias("max_lag_days"),
            percent(F.count_if(F.col("lag") > late_after_days), F.count("*")).alias("late_pct"),
        )
    )


PAYMENT_RECONCILIATION_SQL = (
    f"WITH {S.DISTINCT_TABLES}, n AS (SELECT order_id, sum({S.net()}) AS net FROM ol GROUP BY order_id), "
    "p AS (SELECT order_id, sum(amount) AS paid FROM pm GROUP BY order_id), "
    f"o AS (SELECT so.order_id, so.status, {S.money('coalesce(n.net, 0)')} AS order_net, "
    "CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid FROM so LEFT JOIN n ON so.order_id = n.order_id "
    "LEFT JOIN p ON so.order_id = p.order_id WHERE so.status IN ('completed', 'returned')) "
    "SELECT order_id, status, order_net, paid, CAST(paid - order_net AS DECIMAL(18,2)) AS difference, "
    "CASE WHEN paid = order_net THEN 'balanced' WHEN paid < order_net THEN 'underpaid' ELSE 'overpaid' END AS state FROM o"
)

UNPAID_COMPLETED_ORDERS_SQL = (
    f"WITH {S.DISTINCT_TABLES}, n AS (SELECT order_id, sum({S.net()}) AS net FROM ol GROUP BY order_id) "
    f"SELECT so.order_id, so.customer_id, so.order_date, {S.money('n.net')} AS order_net FROM so "
    "LEFT JOIN n ON so.order_id = n.order_id WHERE so.status = 'completed' "
    "AND so.order_id NOT IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL)"
)

PAYMENTS_BY_METHOD_MONTH_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT {S.month('paid_on')} AS month, method, CAST(count(*) AS BIGINT) AS payments, "
    f"{S.money('sum(amount)')} AS amount FROM pm GROUP BY 1, 2"
)

ORDERS_BY_STATUS_MONTH_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT {S.month('order_date')} AS month, status, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM so WHERE order_date IS NOT NULL GROUP BY 1, 2"
)

PAYMENT_LAG_BY_METHOD_SQL = (
    f"WITH {S.DISTINCT_TABLES}, j AS (SELECT pm.method, CAST(pm.paid_on - so.order_date AS BIGINT) AS lag FROM pm "
    "JOIN so ON pm.order_id = so.order_id WHERE so.order_date IS NOT NULL AND pm.paid_on IS NOT NULL) "
    f"SELECT method, CAST(count(*) AS BIGINT) AS payments, {S.ratio('sum(lag)', 'count(*)')} AS avg_lag_days, "
    f"CAST(max(lag) AS INTEGER) AS max_lag_days, {S.percent('count(*) FILTER (WHERE lag > 7)', 'count(*)')} AS late_pct "
    "FROM j GROUP BY method"
)
