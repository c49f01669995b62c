"""Revenue of completed sales, by time, place, product and customer.

Shared shape: orders and order lines are each shuffled once on ``order_id``, which
also de-duplicates them, and joined without another exchange. Aggregations by a
dimension first sum per foreign key on the fact side (partial aggregation absorbs
hot keys such as the web shop or the walk-in customer) and only then join the
dimension, so no join partition ever holds a hot key's lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import month_start, net_amount, percent, ratio, round_money
from tillbook.sources.raw import distinct_table

Tables = Mapping[str, DataFrame]

COMPLETED = ("completed",)


def orders_with_status(t: Tables, statuses=COMPLETED, dated: bool = False) -> DataFrame:
    """Distinct sales orders whose status is exactly one of ``statuses``."""
    chosen = F.col("status").isin(*statuses)
    if dated:
        chosen &= F.col("order_date").isNotNull()
    return distinct_table(t, "sales_orders", "order_id", where=chosen)


def distinct_lines(t: Tables) -> DataFrame:
    return distinct_table(t, "order_lines", "order_id")


def sales_lines(t: Tables, statuses=COMPLETED, dated: bool = False) -> DataFrame:
    """Distinct order lines of orders with the given status, with the order's columns and ``net``."""
    orders = orders_with_status(t, statuses, dated)
    return distinct_lines(t).join(orders, "order_id").withColumn("net", net_amount())


def _by_key(sales: DataFrame, key: str) -> DataFrame:
    return sales.groupBy(key).agg(F.sum("net").alias("net"))


def net_revenue_total(t: Tables) -> DataFrame:
    """Total net revenue of completed orders; one row, null when nothing was sold."""
    return sales_lines(t).agg(round_money(F.sum("net")).alias("net_revenue"))


def net_revenue_by_month(t: Tables) -> DataFrame:
    """Net revenue per calendar month of the order date, oldest first; no gap filling."""
    return (
        sales_lines(t, dated=True)
        .groupBy(month_start("order_date").alias("month"))
        .agg(round_money(F.sum("net")).alias("net_revenue"))
        .orderBy("month")
    )


def net_revenue_by_store(t: Tables) -> DataFrame:
    """Net revenue per store name, highest first; stores sharing a name merge."""
    per_store = _by_key(sales_lines(t), "store_id")
    stores = distinct_table(t, "stores").select("store_id", "name")
    return (
        per_store.join(stores, "store_id")
        .groupBy(F.col("name").alias("store"))
        .agg(round_money(F.sum("net")).alias("net_revenue"))
        .orderBy(F.desc_nulls_last("net_revenue"), "store")
    )


def _net_by_category(t: Tables, sales: DataFrame) -> DataFrame:
    """Sales summed per product, then attached to product and category rows."""
    per_product = _by_key(sales, "product_id")
    products = distinct_table(t, "products").select("product_id", "category_id")
    categories = distinct_table(t, "categories").select("category_id", F.col("name").alias("category"), "department")
    return per_product.join(products, "product_id").join(categories, "category_id")


def net_revenue_by_category(t: Tables) -> DataFrame:
    """Net revenue per category name, highest first; namesake categories merge."""
    return (
        _net_by_category(t, sales_lines(t))
        .groupBy("category")
        .agg(round_money(F.sum("net")).alias("net_revenue"))
        .orderBy(F.desc_nulls_last("net_revenue"), "category")
    )


def order_totals(t: Tables, statuses=COMPLETED) -> DataFrame:
    """One row per order that has lines: its net total, line count and units, with the order's columns."""
    lines = distinct_lines(t).withColumn("net", net_amount())
    totals = lines.groupBy("order_id").agg(
        F.sum("net").alias("total"),
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
    )
    return totals.join(orders_with_status(t, statuses), "order_id")


def average_ticket_by_channel(t: Tables) -> DataFrame:
    """Exact mean net total of a completed order per channel, highest first."""
    return (
        order_totals(t)
        .groupBy("channel")
        .agg(ratio(F.sum("total"), F.count("total")).alias("average_ticket"))
        .orderBy(F.desc_nulls_last("average_ticket"), "channel")
    )


def top_products(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` product names with the most net revenue, with units sold."""
    per_product = sales_lines(t).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("net").alias("net")
    )
    products = distinct_table(t, "products").select("product_id", "name")
    return (
        per_product.join(products, "product_id")
        .groupBy(F.col("name").alias("product"))
        .agg(F.sum("units").cast("bigint").alias("units_sold"), round_money(F.sum("net")).alias("net_revenue"))
        .orderBy(F.desc_nulls_last("net_revenue"), "product")
        .limit(n)
    )


def net_revenue_by_segment(t: Tables) -> DataFrame:
    """Net revenue per customer segment as stored, highest first."""
    per_customer = _by_key(sales_lines(t), "customer_id")
    customers = distinct_table(t, "customers").select("customer_id", "segment")
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("segment")
        .agg(round_money(F.sum("net")).alias("net_revenue"))
        .orderBy(F.desc_nulls_last("net_revenue"), "segment")
    )


def net_revenue_by_store_month(t: Tables) -> DataFrame:
    """Net revenue per store id and order month, with the store's name."""
    per = sales_lines(t, dated=True).groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.sum("net").alias("net")
    )
    stores = distinct_table(t, "stores").select("store_id", F.col("name").alias("store"))
    return per.join(stores, "store_id").select(
        "store_id", "month", "store", round_money("net").alias("net_revenue")
    )


def net_revenue_by_region(t: Tables) -> DataFrame:
    """Net revenue and orders with sales lines per sales region of the selling store."""
    per_store = sales_lines(t).groupBy("store_id").agg(
        F.sum("net").alias("net"), F.count_distinct("order_id").alias("orders")
    )
    stores = distinct_table(t, "stores").select("store_id", "region")
    # An order belongs to one store, so per-store distinct orders add up per region.
    return (
        per_store.join(stores, "store_id")
        .groupBy("region")
        .agg(round_money(F.sum("net")).alias("net_revenue"), F.sum("orders").cast("bigint").alias("orders"))
        .orderBy(F.desc_nulls_last("net_revenue"), "region")
    )


def net_revenue_by_region_department(t: Tables) -> DataFrame:
    """Net revenue of completed orders per sales region and product department.

    Lines are summed per (store, product) first; stores and products then join as
    one row per pair, so neither the web shop nor the best-selling product skews a join.
    Unknown stores, products or categories drop out.
    """
    per_pair = sales_lines(t).groupBy("store_id", "product_id").agg(F.sum("net").alias("net"))
    stores = distinct_table(t, "stores").select("store_id", "region")
    products = distinct_table(t, "products").select("product_id", "category_id")
    categories = distinct_table(t, "categories").select("category_id", "department")
    return (
        per_pair.join(stores, "store_id")
        .join(products, "product_id")
        .join(categories, "category_id")
        .groupBy("region", "department")
        .agg(round_money(F.sum("net")).alias("net_revenue"))
    )


def channel_mix_by_month(t: Tables) -> DataFrame:
    """Each channel's share of a month's completed net revenue."""
    per = sales_lines(t, dated=True).groupBy(month_start("order_date").alias("month"), "channel").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net").alias("net")
    )
    month_total = Window.partitionBy("month")
    return per.select(
        "month",
        "channel",
        "orders",
        round_money("net").alias("net_revenue"),
        percent(F.col("net"), F.sum("net").over(month_total)).alias("share_pct"),
    )


def revenue_by_weekday(t: Tables) -> DataFrame:
    """Completed orders and net revenue per day of the week, 1 for Monday to 7 for Sunday."""
    per_day = sales_lines(t, dated=True).groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("net").alias("net")
    )
    # An order has one date, so distinct orders per date add up per weekday.
    return (
        per_day.groupBy(((F.dayofweek("order_date") + 5) % 7 + 1).alias("day_of_week"))
        .agg(F.sum("orders").cast("bigint").alias("orders"), round_money(F.sum("net")).alias("net_revenue"))
        .orderBy("day_of_week")
    )


def _monthly_net(t: Tables) -> DataFrame:
    return sales_lines(t, dated=True).groupBy(month_start("order_date").alias("month")).agg(
        F.sum("net").alias("net")
    )


def cumulative_revenue_by_year(t: Tables) -> DataFrame:
    """Monthly net revenue with the running total of the same calendar year."""
    year_to_date = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _monthly_net(t)
        .select(
            "month",
            round_money("net").alias("net_revenue"),
            round_money(F.sum("net").over(year_to_date)).alias("ytd_net_revenue"),
        )
        .orderBy("month")
    )


def store_month_over_month_growth(t: Tables) -> DataFrame:
    """Each store's monthly net revenue against the calendar month before, as growth percent."""
    per = sales_lines(t, dated=True).groupBy("store_id", month_start("order_date").alias("month")).agg(
        F.sum("net").alias("net")
    )
    before = per.select(
        "store_id", F.add_months("month", 1).alias("month"), F.col("net").alias("previous")
    )
    return per.join(before, ["store_id", "month"], "left").select(
        "store_id",
        "month",
        round_money("net").alias("net_revenue"),
        round_money("previous").alias("previous_net"),
        percent(F.col("net") - F.col("previous"), F.col("previous")).alias("growth_pct"),
    )


def discount_depth_by_month(t: Tables) -> DataFrame:
    """How much and how often completed sales were discounted, per month."""
    d = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    return (
        sales_lines(t, dated=True)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(d > 0).alias("discounted_lines"),
            ratio(F.sum(d), F.count("*")).alias("avg_discount_pct"),
            round_money(F.sum(F.col("quantity") * F.col("unit_price") * d * F.lit(0.01).cast("decimal(3,2)"))).alias(
                "discount_amount"
            ),
        )
        .orderBy("month")
    )


def basket_size_by_channel(t: Tables) -> DataFrame:
    """Lines and units per completed order that has lines, per channel."""
    return (
        order_totals(t)
        .groupBy("channel")
        .agg(
            F.count("*").alias("orders"),
            ratio(F.sum("lines"), F.count("*")).alias("avg_lines"),
            ratio(F.sum("units"), F.count("*")).alias("avg_units"),
            F.max("lines").cast("bigint").alias("max_lines"),
        )
        .orderBy("channel")
    )


def orders_without_lines(t: Tables) -> DataFrame:
    """Orders, whatever their status, that have no order line at all."""
    orders = distinct_table(t, "sales_orders", "order_id")
    line_orders = t["order_lines"].select("order_id")
    return orders.join(line_orders, "order_id", "left_anti").select("order_id", "status", "order_date", "store_id")


def employee_sales_ranking(t: Tables) -> DataFrame:
    """Sellers ranked by completed net revenue, with their completed order counts."""
    from tillbook.operators.ranking import with_positions

    orders = orders_with_status(t)
    lines = distinct_lines(t).withColumn("net", net_amount()).groupBy("order_id").agg(F.sum("net").alias("net"))
    per_order = orders.join(lines, "order_id", "left")
    per_seller = per_order.groupBy("employee_id").agg(
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("net")
    )
    ranked = with_positions(per_seller, [F.desc("net"), F.asc("employee_id")], "sales_rank")
    return ranked.select("employee_id", "orders", round_money("net").alias("net_revenue"), "sales_rank")


# Plain-SQL statements of the same results, for comparison in tests.

NET_REVENUE_TOTAL_SQL = f"{S.with_sales()} SELECT {S.money('sum(net)')} AS net_revenue FROM sl"

NET_REVENUE_BY_MONTH_SQL = (
    f"{S.with_sales(dated=True)} SELECT {S.month('order_date')} AS month, {S.money('sum(net)')} AS net_revenue "
    "FROM sl GROUP BY 1 ORDER BY 1"
)

NET_REVENUE_BY_STORE_SQL = (
    f"{S.with_sales()} SELECT st.name AS store, {S.money('sum(sl.net)')} AS net_revenue "
    "FROM sl JOIN st ON sl.store_id = st.store_id GROUP BY st.name ORDER BY net_revenue DESC NULLS LAST, store"
)

NET_REVENUE_BY_CATEGORY_SQL = (
    f"{S.with_sales()} SELECT ca.name AS category, {S.money('sum(sl.net)')} AS net_revenue "
    "FROM sl JOIN pr ON sl.product_id = pr.product_id JOIN ca ON pr.category_id = ca.category_id "
    "GROUP BY ca.name ORDER BY net_revenue DESC NULLS LAST, category"
)

AVERAGE_TICKET_BY_CHANNEL_SQL = (
    f"{S.with_sales()}, tot AS (SELECT order_id, channel, sum(net) AS total FROM sl GROUP BY order_id, channel) "
    f"SELECT channel, {S.ratio('sum(total)', 'count(total)')} AS average_ticket FROM tot GROUP BY channel "
    "ORDER BY average_ticket DESC NULLS LAST, channel"
)

TOP_PRODUCTS_SQL = (
    f"{S.with_sales()} SELECT pr.name AS product, CAST(sum(sl.quantity) AS BIGINT) AS units_sold, "
    f"{S.money('sum(sl.net)')} AS net_revenue FROM sl JOIN pr ON sl.product_id = pr.product_id "
    "GROUP BY pr.name ORDER BY net_revenue DESC NULLS LAST, product LIMIT 10"
)

NET_REVENUE_BY_SEGMENT_SQL = (
    f"{S.with_sales()} SELECT cu.segment, {S.money('sum(sl.net)')} AS net_revenue "
    "FROM sl JOIN cu ON sl.customer_id = cu.customer_id GROUP BY cu.segment "
    "ORDER BY net_revenue DESC NULLS LAST, segment"
)

NET_REVENUE_BY_STORE_MONTH_SQL = (
    f"{S.with_sales(dated=True)} SELECT sl.store_id, {S.month('sl.order_date')} AS month, st.name AS store, "
    f"{S.money('sum(sl.net)')} AS net_revenue FROM sl JOIN st ON sl.store_id = st.store_id "
    "GROUP BY sl.store_id, st.name, 2"
)

NET_REVENUE_BY_REGION_SQL = (
    f"{S.with_sales()} SELECT st.region, {S.money('sum(sl.net)')} AS net_revenue, "
    "CAST(count(DISTINCT sl.order_id) AS BIGINT) AS orders FROM sl JOIN st ON sl.store_id = st.store_id "
    "GROUP BY st.region ORDER BY net_revenue DESC NULLS LAST, region"
)

CHANNEL_MIX_BY_MONTH_SQL = (
    f"{S.with_sales(dated=True)}, g AS (SELECT {S.month('order_date')} AS month, channel, "
    "count(DISTINCT order_id) AS orders, sum(net) AS net FROM sl GROUP BY 1, 2), "
    "m AS (SELECT month, sum(net) AS mnet FROM g GROUP BY month) "
    f"SELECT g.month, g.channel, CAST(g.orders AS BIGINT) AS orders, {S.money('g.net')} AS net_revenue, "
    f"{S.percent('g.net', 'm.mnet')} AS share_pct FROM g JOIN m ON g.month = m.month"
)

REVENUE_BY_WEEKDAY_SQL = (
    f"{S.with_sales(dated=True)} SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week, "
    f"CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {S.money('sum(net)')} AS net_revenue "
    "FROM sl GROUP BY 1 ORDER BY 1"
)

CUMULATIVE_REVENUE_BY_YEAR_SQL = (
    f"{S.with_sales(dated=True)}, m AS (SELECT {S.month('order_date')} AS month, sum(net) AS net FROM sl GROUP BY 1) "
    f"SELECT month, {S.money('net')} AS net_revenue, "
    f"{S.money('sum(net) OVER (PARTITION BY year(month) ORDER BY month)')} AS ytd_net_revenue FROM m ORDER BY month"
)

STORE_MONTH_OVER_MONTH_GROWTH_SQL = (
    f"{S.with_sales(dated=True)}, g AS (SELECT store_id, {S.month('order_date')} AS month, sum(net) AS net "
    "FROM sl GROUP BY 1, 2) "
    f"SELECT a.store_id, a.month, {S.money('a.net')} AS net_revenue, {S.money('b.net')} AS previous_net, "
    f"{S.percent('a.net - b.net', 'b.net')} AS growth_pct FROM g a LEFT JOIN g b "
    "ON a.store_id = b.store_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"
)

DISCOUNT_DEPTH_BY_MONTH_SQL = (
    f"{S.with_sales(dated=True)} SELECT {S.month('order_date')} AS month, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE coalesce(discount_pct, 0) > 0) AS BIGINT) AS discounted_lines, "
    f"{S.ratio('sum(coalesce(discount_pct, 0))', 'count(*)')} AS avg_discount_pct, "
    f"{S.money('sum(quantity * unit_price * coalesce(discount_pct, 0) * 0.01)')} AS discount_amount "
    "FROM sl GROUP BY 1 ORDER BY 1"
)

BASKET_SIZE_BY_CHANNEL_SQL = (
    f"{S.with_sales()}, b AS (SELECT order_id, channel, count(*) AS lines, sum(quantity) AS units FROM sl "
    "GROUP BY order_id, channel) "
    f"SELECT channel, CAST(count(*) AS BIGINT) AS orders, {S.ratio('sum(lines)', 'count(*)')} AS avg_lines, "
    f"{S.ratio('sum(units)', 'count(*)')} AS avg_units, CAST(max(lines) AS BIGINT) AS max_lines "
    "FROM b GROUP BY channel ORDER BY channel"
)

ORDERS_WITHOUT_LINES_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT order_id, status, order_date, store_id FROM so "
    "WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)"
)

EMPLOYEE_SALES_RANKING_SQL = (
    f"WITH {S.DISTINCT_TABLES}, o AS (SELECT * FROM so WHERE status = 'completed'), "
    f"n AS (SELECT order_id, sum({S.net()}) AS net FROM ol GROUP BY order_id), "
    "e AS (SELECT o.employee_id, count(DISTINCT o.order_id) AS orders, coalesce(sum(n.net), 0) AS net "
    "FROM o LEFT JOIN n ON o.order_id = n.order_id GROUP BY o.employee_id) "
    f"SELECT employee_id, CAST(orders AS BIGINT) AS orders, {S.money('net')} AS net_revenue, "
    "CAST(row_number() OVER (ORDER BY net DESC, employee_id) AS BIGINT) AS sales_rank FROM e"
)

NET_REVENUE_BY_REGION_DEPARTMENT_SQL = (
    f"{S.with_sales()} SELECT st.region, ca.department, {S.money('sum(sl.net)')} AS net_revenue FROM sl "
    "JOIN st ON sl.store_id = st.store_id JOIN pr ON sl.product_id = pr.product_id "
    "JOIN ca ON pr.category_id = ca.category_id GROUP BY st.region, ca.department"
)
