"""Gross margin, pricing and provider views of completed sales.

Margin uses the product's current unit cost. Since cost is per product, a line's
margin ``net - quantity * cost`` sums per product to ``sum(net) - cost * sum(priced
quantity)``: lines are summed per product on the fact side first and meet the product
table only as one row per product, so a best-selling product never skews a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import net_unit_price, percent, round_money
from tillbook.operators.ranking import with_positions
from tillbook.operators.sales import sales_lines
from tillbook.sources.raw import distinct_table

Tables = Mapping[str, DataFrame]


def product_sales(t: Tables, statuses=("completed",)) -> DataFrame:
    """Per sold product id: units, net and margin of its priced lines, with the product's columns.

    Lines with a null price count in neither net nor margin; ``units`` counts all lines.
    """
    per = sales_lines(t, statuses).groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("net").alias("net"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity"))).alias("priced_units"),
    )
    products = distinct_table(t, "products")
    return per.join(products, "product_id").withColumn(
        "margin", F.col("net") - F.col("priced_units") * F.col("unit_cost")
    )


def _with_categories(t: Tables, df: DataFrame) -> DataFrame:
    categories = distinct_table(t, "categories").select(
        "category_id", F.col("name").alias("category"), "department"
    )
    return df.join(categories, "category_id")


def gross_margin_by_department(t: Tables) -> DataFrame:
    """Gross margin and its percent of net revenue per department, highest margin first."""
    return (
        _with_categories(t, product_sales(t))
        .groupBy("department")
        .agg(F.sum("margin").alias("m"), F.sum("net").alias("n"))
        .select("department", round_money("m").alias("gross_margin"), percent("m", "n").alias("margin_pct"))
        .orderBy(F.desc_nulls_last("gross_margin"), "department")
    )


def gross_margin_by_category(t: Tables) -> DataFrame:
    """Net revenue, gross margin and margin percent per category id; namesakes stay apart."""
    return (
        _with_categories(t, product_sales(t))
        .groupBy("category_id", "category", "department")
        .agg(F.sum("margin").alias("m"), F.sum("net").alias("n"))
        .select(
            "category_id",
            "category",
            "department",
            round_money("n").alias("net_revenue"),
            round_money("m").alias("gross_margin"),
            percent("m", "n").alias("margin_pct"),
        )
    )


def product_margin_ranking(t: Tables) -> DataFrame:
    """Every sold product ranked by gross margin, loss makers last."""
    per = product_sales(t)
    ranked = with_positions(per, [F.desc_nulls_last("margin"), F.asc("product_id")], "margin_rank")
    return ranked.select(
        "product_id",
        F.col("name").alias("product"),
        F.col("priced_units").cast("bigint").alias("units_sold"),
        round_money("net").alias("net_revenue"),
        round_money("margin").alias("gross_margin"),
        "margin_rank",
    )


def top_products_per_category(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` products with the most net revenue in each category.

    The rank filter lets Spark keep only the top rows per category on the map side
    before the shuffle, so a large category never reaches one task whole.
    """
    per = _with_categories(t, product_sales(t))
    best = Window.partitionBy("category_id").orderBy(F.desc_nulls_last("net"), F.asc("product_id"))
    return (
        per.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select(
            "category_id",
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            F.col("name").alias("product"),
            round_money("net").alias("net_revenue"),
        )
    )


def below_cost_sales(t: Tables) -> DataFrame:
    """Completed sales lines sold below cost after discount, and the money lost, per category.

    Whether a line is below cost depends only on its product, price and discount, so
    lines are first summed per (product, price, discount); the product join then sees
    one row per price point instead of every line of a best-selling product.
    """
    points = (
        sales_lines(t)
        .filter(F.col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price", "discount_pct")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    products = distinct_table(t, "products").select("product_id", "category_id", "unit_cost")
    below = points.join(products, "product_id").filter(net_unit_price() < F.col("unit_cost"))
    per = below.groupBy("category_id").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum(F.col("units") * (F.col("unit_cost") - net_unit_price())).alias("loss"),
    )
    categories = distinct_table(t, "categories").select("category_id", F.col("name").alias("category"))
    return per.join(categories, "category_id").select(
        "category_id", "category", "lines", "units", round_money("loss").alias("loss")
    )


def price_deviation_lines(t: Tables, tolerance_pct: int = 20) -> DataFrame:
    """Lines of any status charged more than ``tolerance_pct`` percent away from the list price."""
    lines = distinct_table(t, "order_lines").filter(F.col("unit_price").isNotNull())
    products = distinct_table(t, "products").select("product_id", "list_price").filter(
        F.col("list_price").isNotNull() & (F.col("list_price") != 0)
    )
    joined = lines.join(products, "product_id")
    off = F.abs(F.col("unit_price") - F.col("list_price")) > F.col("list_price") * F.lit(tolerance_pct) / F.lit(100)
    return joined.filter(off).select(
        "line_id",
        "order_id",
        "product_id",
        "unit_price",
        "list_price",
        percent(F.col("unit_price") - F.col("list_price"), F.col("list_price")).alias("deviation_pct"),
    )


def provider_scorecard(t: Tables) -> DataFrame:
    """Per provider: products supplied, completed net revenue and margin, refunds, lead time and rating."""
    products = distinct_table(t, "products")
    sold = product_sales(t).select("product_id", "net", "margin")
    refunds = distinct_table(t, "refunds").groupBy("product_id").agg(F.sum("amount").alias("refunded"))
    per_product = products.select("product_id", "provider_id").join(sold, "product_id", "left").join(
        refunds, "product_id", "left"
    )
    per_provider = per_product.groupBy("provider_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("net").alias("net"),
        F.sum("margin").alias("margin"),
        F.sum("refunded").alias("refunded"),
    )
    providers = distinct_table(t, "providers").select("provider_id", "lead_time_days", "rating")
    zero = F.lit(0)
    return providers.join(per_provider, "provider_id", "left").select(
        "provider_id",
        "lead_time_days",
        "rating",
        F.coalesce(F.col("products"), zero).cast("bigint").alias("products"),
        round_money(F.coalesce(F.col("net"), zero)).alias("net_revenue"),
        round_money(F.coalesce(F.col("margin"), zero)).alias("gross_margin"),
        round_money(F.coalesce(F.col("refunded"), zero)).alias("refunded"),
    )


_MARGIN_LINES = (
    f"{S.with_sales()}, ml AS (SELECT sl.product_id, sl.net, "
    "sl.quantity * (sl.unit_price * (1 - coalesce(sl.discount_pct, 0) * 0.01) - pr.unit_cost) AS margin, "
    "sl.quantity, pr.name AS product, pr.category_id FROM sl JOIN pr ON sl.product_id = pr.product_id)"
)

GROSS_MARGIN_BY_DEPARTMENT_SQL = (
    f"{_MARGIN_LINES} SELECT ca.department, {S.money('sum(ml.margin)')} AS gross_margin, "
    f"{S.percent('sum(ml.margin)', 'sum(ml.net)')} AS margin_pct FROM ml JOIN ca ON ml.category_id = ca.category_id "
    "GROUP BY ca.department ORDER BY gross_margin DESC NULLS LAST, department"
)

GROSS_MARGIN_BY_CATEGORY_SQL = (
    f"{_MARGIN_LINES} SELECT ca.category_id, ca.name AS category, ca.department, "
    f"{S.money('sum(ml.net)')} AS net_revenue, {S.money('sum(ml.margin)')} AS gross_margin, "
    f"{S.percent('sum(ml.margin)', 'sum(ml.net)')} AS margin_pct FROM ml JOIN ca ON ml.category_id = ca.category_id "
    "GROUP BY ca.category_id, ca.name, ca.department"
)

PRODUCT_MARGIN_RANKING_SQL = (
    f"{_MARGIN_LINES}, g AS (SELECT product_id, product, sum(CASE WHEN net IS NOT NULL THEN quantity END) AS units, "
    "sum(net) AS net, sum(margin) AS margin FROM ml GROUP BY product_id, product) "
    f"SELECT product_id, product, CAST(units AS BIGINT) AS units_sold, {S.money('net')} AS net_revenue, "
    f"{S.money('margin')} AS gross_margin, "
    "CAST(row_number() OVER (ORDER BY margin DESC NULLS LAST, product_id) AS BIGINT) AS margin_rank FROM g"
)

TOP_PRODUCTS_PER_CATEGORY_SQL = (
    f"{_MARGIN_LINES}, g AS (SELECT ml.category_id, ml.product_id, ml.product, sum(ml.net) AS net FROM ml "
    "JOIN ca ON ml.category_id = ca.category_id GROUP BY 1, 2, 3), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY net DESC NULLS LAST, product_id) AS rank "
    f"FROM g) SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, product, {S.money('net')} AS net_revenue "
    "FROM r WHERE rank <= 3"
)

BELOW_COST_SALES_SQL = (
    f"{S.with_sales()}, b AS (SELECT pr.category_id, sl.quantity, "
    "sl.quantity * (pr.unit_cost - sl.unit_price * (1 - coalesce(sl.discount_pct, 0) * 0.01)) AS loss "
    "FROM sl JOIN pr ON sl.product_id = pr.product_id WHERE sl.unit_price IS NOT NULL "
    "AND sl.unit_price * (1 - coalesce(sl.discount_pct, 0) * 0.01) < pr.unit_cost) "
    "SELECT b.category_id, ca.name AS category, CAST(count(*) AS BIGINT) AS lines, "
    f"CAST(sum(b.quantity) AS BIGINT) AS units, {S.money('sum(b.loss)')} AS loss "
    "FROM b JOIN ca ON b.category_id = ca.category_id GROUP BY b.category_id, ca.name"
)

PRICE_DEVIATION_LINES_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT ol.line_id, ol.order_id, ol.product_id, ol.unit_price, pr.list_price, "
    f"{S.percent('ol.unit_price - pr.list_price', 'pr.list_price')} AS deviation_pct "
    "FROM ol JOIN pr ON ol.product_id = pr.product_id WHERE ol.unit_price IS NOT NULL AND pr.list_price <> 0 "
    "AND abs(ol.unit_price - pr.list_price) > 0.20 * pr.list_price"
)

PROVIDER_SCORECARD_SQL = (
    f"{_MARGIN_LINES}, s AS (SELECT pr.provider_id, sum(ml.net) AS net, sum(ml.margin) AS margin FROM ml "
    "JOIN pr ON ml.product_id = pr.product_id GROUP BY pr.provider_id), "
    "r AS (SELECT pr.provider_id, sum(rf.amount) AS refunded FROM rf JOIN pr ON rf.product_id = pr.product_id "
    "GROUP BY pr.provider_id), k AS (SELECT provider_id, count(DISTINCT product_id) AS products FROM pr GROUP BY provider_id) "
    "SELECT pv.provider_id, pv.lead_time_days, pv.rating, CAST(coalesce(k.products, 0) AS BIGINT) AS products, "
    f"{S.money('coalesce(s.net, 0)')} AS net_revenue, {S.money('coalesce(s.margin, 0)')} AS gross_margin, "
    f"{S.money('coalesce(r.refunded, 0)')} AS refunded FROM pv LEFT JOIN s ON pv.provider_id = s.provider_id "
    "LEFT JOIN r ON pv.provider_id = r.provider_id LEFT JOIN k ON pv.provider_id = k.provider_id"
)
