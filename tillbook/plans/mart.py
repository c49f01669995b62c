"""The sales mart: one wide row per order line, stored by order month.

Sales figures read the mart alone, without joining orders, products, stores or customers
again. New orders are added month by month: a month is written anew only when the batch
brings a line that it does not hold yet, so late entries find their place and a batch that
arrives twice changes nothing.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import month_start, net_amount, round_money
from tillbook.session import checkpointed
from tillbook.sources.parts import UNDATED, PartedTable, columns, month_part
from tillbook.sources.raw import distinct_table, task_count

Tables = Mapping[str, DataFrame]

AMOUNT = "decimal(28,6)"
MART = columns(
    "line_id long, order_id long, order_date date, order_month date, status string, channel string, "
    "customer_id long, segment string, employee_id long, store_id long, store string, region string, "
    f"product_id long, product string, category string, department string, quantity integer, net_amount {AMOUNT}, margin {AMOUNT}"
)


def sold_lines(t: Tables) -> DataFrame:
    """Every distinct line of a known order with what is known of its order and customer, names left out.

    Customers are attached to orders, before these meet their many lines.
    """
    customers = t["customers"].select("customer_id", "segment")
    tasks = task_count(customers, t["sales_orders"])
    if tasks:
        customers = customers.repartition(*tasks, "customer_id")
    customers = customers.dropDuplicates(["customer_id"])
    orders = ChainMap({"sales_orders": t["sales_orders"].join(customers, "customer_id", "left")}, t)
    return distinct_table(t, "order_lines", "order_id").join(distinct_table(orders, "sales_orders", "order_id"), "order_id")


def with_names(t: Tables, lines: DataFrame) -> DataFrame:
    """The mart's rows for ``lines``, with names and amounts.

    Stores and the catalogue go to where the lines are, so that these keep their place and order.
    """
    stores = distinct_table(t, "stores").select("store_id", F.col("name").alias("store"), "region")
    categories = distinct_table(t, "categories").select("category_id", F.col("name").alias("category"), "department")
    products = distinct_table(t, "products").select("product_id", F.col("name").alias("product"), "category_id", "unit_cost")
    net = net_amount()
    return (
        lines.join(F.broadcast(stores), "store_id", "left")
        .join(F.broadcast(products), "product_id", "left")
        .join(F.broadcast(categories), "category_id", "left")
        .withColumns(
            {
                "order_month": month_start("order_date"),
                "net_amount": net.cast(AMOUNT),
                "margin": (net - F.col("quantity") * F.col("unit_cost")).cast(AMOUNT),
            }
        )
    )


def lines_not_in(stored: DataFrame, lines: DataFrame, tasks: tuple[int, ...]) -> DataFrame:
    """The ``lines`` that ``stored`` lacks, compared by ``tasks`` tasks if given."""
    ids = stored.select("line_id")
    if tasks:
        lines, ids = lines.repartition(*tasks, "line_id"), ids.repartition(*tasks, "line_id")
    return lines.join(ids, "line_id", "left_anti")


def sales_mart(spark: SparkSession, root: str) -> PartedTable:
    return PartedTable(spark, root, MART)


def build_sales_mart(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write the whole mart, replacing what it held, and return its rows."""
    mart = sales_mart(spark, root)
    month = month_part(month_start("order_date"))
    mart.replace(sold_lines(t), month, ["order_id", "line_id"], removed=None, complete=lambda lines: with_names(t, lines))
    return mart.read()


def refresh_sales_mart(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Add the orders and lines of ``t`` to the stored mart and report on each of its months.

    Returns order_month, lines_before, lines_after, whether the month was rewritten, and its
    completed net revenue now.
    """
    mart = sales_mart(spark, root)
    before = mart.parts()
    batch = checkpointed(sold_lines(t).withColumn("part", month_part(month_start("order_date"))))
    months = [row.part for row in batch.select("part").distinct().collect()]
    stored = mart.read(months)
    # What is checkpointed no longer shows its size; the tables it comes from do.
    tasks = task_count(stored, t["sales_orders"], t["order_lines"])
    new = checkpointed(lines_not_in(stored, batch, tasks))
    touched = {row.part for row in new.select("part").distinct().collect()}
    if touched:
        mart.extend(new, F.col("part"), ["order_id", "line_id"], complete=lambda lines: with_names(t, lines), tasks=tasks)
    counts = [
        (None if name == UNDATED else name, before[name].rows if name in before else 0, part.rows, name in touched)
        for name, part in mart.parts().items()
    ]
    report = spark.createDataFrame(counts, "month string, lines_before long, lines_after long, rewritten boolean")
    revenue = (
        mart.read().where("status = 'completed'")
        .groupBy(F.col("order_month").alias("sold_month"))
        .agg(round_money(F.sum("net_amount")).alias("net_revenue"))
    )
    return (
        report.withColumn("order_month", F.to_date("month", "yyyy-MM"))
        .join(revenue, F.col("order_month").eqNullSafe(F.col("sold_month")), "left")
        .select("order_month", "lines_before", "lines_after", "rewritten", "net_revenue")
    )


BUILD_SALES_MART_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT ol.line_id, ol.order_id, so.order_date, {S.month('so.order_date')} AS order_month, "
    "so.status, so.channel, so.customer_id, cu.segment, so.employee_id, so.store_id, st.name AS store, st.region, "
    "ol.product_id, pr.name AS product, ca.name AS category, ca.department, ol.quantity, "
    f"CAST({S.net('ol')} AS DECIMAL(28,6)) AS net_amount, "
    f"CAST({S.net('ol')} - ol.quantity * pr.unit_cost AS DECIMAL(28,6)) AS margin "
    "FROM ol JOIN so USING (order_id) LEFT JOIN pr ON pr.product_id = ol.product_id "
    "LEFT JOIN ca ON ca.category_id = pr.category_id LEFT JOIN st ON st.store_id = so.store_id "
    "LEFT JOIN (SELECT DISTINCT customer_id, segment FROM cu) cu ON cu.customer_id = so.customer_id"
)
