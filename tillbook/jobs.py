"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the twelve tables stored as ``<folder>/<table>.parquet`` and returns a
DataFrame. Jobs that write put their output under the session's shared checkpoint folder
and return what they read back from it: loads, refreshes and layouts in a new folder,
streams, publishing and the load check in a lasting one, where the next run finds it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import REQUIRED_FOR_LOAD, SPECS
from tillbook.operators import approx, campaigns, customers, learning, margin, payments, quality, refunds, sales, staff, stock
from tillbook.plans import buyers, load, mart, people, publish, roster
from tillbook.session import run_folder, state_folder
from tillbook.sources import writers
from tillbook.sources.raw import load_table as scan_table
from tillbook.sources.raw import distinct_table, read_model, table_path
from tillbook.streaming import feeds, intake

Job = Callable[[SparkSession, str], DataFrame]


def _tables(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    return read_model(spark, root)


def over_tables(operator: Callable[[Mapping[str, DataFrame]], DataFrame]) -> Job:
    """The job that applies ``operator`` to the tables of a folder."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return operator(_tables(spark, root))

    job.__name__, job.__doc__ = operator.__name__, operator.__doc__
    return job


# Commercial indicators

net_revenue_total = over_tables(sales.net_revenue_total)
net_revenue_by_month = over_tables(sales.net_revenue_by_month)
net_revenue_by_store = over_tables(sales.net_revenue_by_store)
net_revenue_by_category = over_tables(sales.net_revenue_by_category)
average_ticket_by_channel = over_tables(sales.average_ticket_by_channel)
top_products = over_tables(sales.top_products)


# Profitability indicators

gross_margin_by_department = over_tables(margin.gross_margin_by_department)
monthly_refund_rate = over_tables(refunds.monthly_refund_rate)
net_revenue_by_segment = over_tables(sales.net_revenue_by_segment)
purchase_frequency_by_segment = over_tables(customers.purchase_frequency_by_segment)
low_stock_by_store = over_tables(stock.low_stock_by_store)
campaign_efficiency = over_tables(campaigns.campaign_efficiency)
campaign_efficiency_campaign_budget = over_tables(campaigns.campaign_efficiency_campaign_budget)


# Sales detail

net_revenue_by_store_month = over_tables(sales.net_revenue_by_store_month)
net_revenue_by_region = over_tables(sales.net_revenue_by_region)
net_revenue_by_region_department = over_tables(sales.net_revenue_by_region_department)
channel_mix_by_month = over_tables(sales.channel_mix_by_month)
revenue_by_weekday = over_tables(sales.revenue_by_weekday)
cumulative_revenue_by_year = over_tables(sales.cumulative_revenue_by_year)
store_month_over_month_growth = over_tables(sales.store_month_over_month_growth)
discount_depth_by_month = over_tables(sales.discount_depth_by_month)
basket_size_by_channel = over_tables(sales.basket_size_by_channel)
orders_without_lines = over_tables(sales.orders_without_lines)
employee_sales_ranking = over_tables(sales.employee_sales_ranking)


# Margin and pricing

gross_margin_by_category = over_tables(margin.gross_margin_by_category)
top_products_per_category = over_tables(margin.top_products_per_category)
product_margin_ranking = over_tables(margin.product_margin_ranking)
below_cost_sales = over_tables(margin.below_cost_sales)
price_deviation_lines = over_tables(margin.price_deviation_lines)
provider_scorecard = over_tables(margin.provider_scorecard)


# Refunds

refund_reasons_by_department = over_tables(refunds.refund_reasons_by_department)
refunds_by_reason_month = over_tables(refunds.refunds_by_reason_month)
refund_rate_by_category = over_tables(refunds.refund_rate_by_category)
refund_rate_by_store = over_tables(refunds.refund_rate_by_store)
refund_lag_days = over_tables(refunds.refund_lag_days)


# Customers

customer_value_summary = over_tables(customers.customer_value_summary)
customer_rfm_scores = over_tables(customers.customer_rfm_scores)
cohort_retention = over_tables(customers.cohort_retention)
new_customers_by_month = over_tables(customers.new_customers_by_month)
repeat_purchase_rate_by_segment = over_tables(customers.repeat_purchase_rate_by_segment)
customer_name_duplicates = over_tables(customers.customer_name_duplicates)


# Stock

low_stock_detail = over_tables(stock.low_stock_detail)
stock_cover_days = over_tables(stock.stock_cover_days)
stale_restock_inventory = over_tables(stock.stale_restock_inventory)
inventory_value_by_store = over_tables(stock.inventory_value_by_store)
stock_transfer_plan = over_tables(stock.stock_transfer_plan)


# Campaigns

campaign_attributed_revenue = over_tables(campaigns.campaign_attributed_revenue)
campaign_response_by_segment = over_tables(campaigns.campaign_response_by_segment)
campaign_uplift = over_tables(campaigns.campaign_uplift)


# Payments and order flow

payment_reconciliation = over_tables(payments.payment_reconciliation)
unpaid_completed_orders = over_tables(payments.unpaid_completed_orders)
payment_lag_by_method = over_tables(payments.payment_lag_by_method)
payments_by_method_month = over_tables(payments.payments_by_method_month)
orders_by_status_month = over_tables(payments.orders_by_status_month)


# Integrity checks

check_not_null = over_tables(quality.check_not_null)
check_unique_keys = over_tables(quality.check_unique_keys)
check_foreign_keys = over_tables(quality.check_foreign_keys)
check_allowed_values = over_tables(quality.check_allowed_values)
check_ranges = over_tables(quality.check_ranges)
check_type_fit = over_tables(quality.check_type_fit)
check_campaign_dates = over_tables(quality.check_campaign_dates)
validate_model = over_tables(quality.validate_model)


# Customers, refunds, stock and staff at a glance

customer_lifetime_value = over_tables(customers.customer_lifetime_value)
refund_reconciliation = over_tables(refunds.refund_reconciliation)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """The purchase plan; stock keys that need a recount are written beside it."""
    t = _tables(spark, root)
    folder = run_folder(spark, "replenishment")
    stock.stock_to_recount(t).write.parquet(f"{folder}/recount")
    stock.replenishment_plan(t).write.parquet(f"{folder}/plan")
    return spark.read.parquet(f"{folder}/plan")


def store_staff_productivity(spark: SparkSession, root: str) -> DataFrame:
    return staff.store_staff_productivity(_tables(spark, root), spark.read.parquet(table_path(root, "employees")))


# Loading and publishing


def load_table(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, the largest table, scanned under its declared schema."""
    return scan_table(spark, "order_lines", table_path(root, "order_lines"))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with their defaults filled; campaign contacts are filled and written beside them."""
    folder = run_folder(spark, "defaults")
    for name in ("order_lines", "campaign_contacts"):
        spec = SPECS[name]
        rows = scan_table(spark, spec, table_path(root, name), optional=spec.defaults)
        quality.apply_defaults(rows, spec).select(spec.column_names).write.parquet(f"{folder}/{name}")
    return spark.read.schema(SPECS["order_lines"].schema).parquet(f"{folder}/order_lines")


def assign_line_ids(spark: SparkSession, root: str) -> DataFrame:
    lines = _tables(spark, root)["order_lines"].select("line_id").distinct()
    return writers.assign_ids(lines, "new_line_id", ["line_id"])


def load_retail_model(spark: SparkSession, root: str) -> DataFrame:
    return load.load_retail_model(spark, root, run_folder(spark, "curated"))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    return load.quarantine_invalid_rows(spark, root, run_folder(spark, "curated"))


def ensure_model_loaded(spark: SparkSession, root: str) -> DataFrame:
    facts = [table_path(root, name) for name in REQUIRED_FOR_LOAD]
    return load.ensure_model_loaded(spark, root, state_folder(spark, "curated", *facts))


def load_status(spark: SparkSession, root: str) -> DataFrame:
    return load.load_status(spark, root)


def refresh_tables(spark: SparkSession, root: str) -> DataFrame:
    return load.refresh_tables(spark, _tables(spark, root), run_folder(spark, "curated"))


def dedupe_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return load.dedupe_raw_tables(spark, _tables(spark, root), run_folder(spark, "deduplicated"))


def write_clustered_orders(spark: SparkSession, root: str) -> DataFrame:
    orders = _tables(spark, root)["sales_orders"].distinct()
    path = run_folder(spark, "clustered-orders")
    schema = writers.write_clustered(orders, path)
    return writers.read_clustered(spark, path, schema)


def publish_indicators(spark: SparkSession, root: str) -> DataFrame:
    sources = [table_path(root, name) for name in SPECS]
    return publish.publish_indicators(spark, _tables(spark, root), state_folder(spark, "indicators", *sources))


def build_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    return mart.build_sales_mart(spark, _tables(spark, root), run_folder(spark, "sales-mart"))


def load_staff_roster(spark: SparkSession, root: str) -> DataFrame:
    employees = spark.read.parquet(table_path(root, "employees"))
    return roster.load_staff_roster(spark, _tables(spark, root), employees, run_folder(spark, "roster"))


def active_buyers_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    sketches = buyers.buyer_sketches(spark, run_folder(spark, "buyers"))
    buyers.add_buyers(sketches, t["sales_orders"])
    return buyers.active_buyers_by_region(sketches, t["stores"])


def write_orders_for_any_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Orders laid out for look-ups by day, store or customer, with the file each lies in."""
    path = run_folder(spark, "orders-for-lookups")
    orders = distinct_table(_tables(spark, root), "sales_orders")
    schema = writers.write_for_lookups(orders, path, ["order_date", "store_id", "customer_id"])
    return writers.read_clustered(spark, path, schema).select("order_id", "order_date", "store_id", "customer_id", "file_no")


def merge_customer_registrations(spark: SparkSession, root: str) -> DataFrame:
    return people.merge_customer_registrations(spark, _tables(spark, root), run_folder(spark, "merged-customers"))


def erase_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    return people.erase_inactive_customers(spark, _tables(spark, root), run_folder(spark, "erased-customers"))


# A typical analyst question, asked in SQL: completed net revenue per year and channel.
ANALYST_SQL = """
SELECT year(o.order_date) AS year, o.channel,
       count(DISTINCT o.order_id) AS orders,
       round(sum(l.quantity * l.unit_price * (1 - coalesce(l.discount_pct, 0) * 0.01)), 2) AS net_revenue
FROM (SELECT DISTINCT * FROM sales_orders) o
JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = o.order_id
WHERE o.status = 'completed' AND o.order_date IS NOT NULL
GROUP BY year(o.order_date), o.channel
"""


def run_sql(spark: SparkSession, root: str) -> DataFrame:
    return publish.run_sql(spark, _tables(spark, root), ANALYST_SQL)


# Streaming: each job streams the stored table, one file or a folder of them, and
# returns the sink's content once the stream has caught up.


def stream_dedupe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    work = state_folder(spark, "stream-lines", table_path(root, "order_lines"))
    lines = feeds.table_stream(spark, table_path(root, "order_lines"), "order_lines")
    with feeds.state_for(_tables(spark, root)["order_lines"]):
        feeds.wait_for([feeds.deliver_lines_once(lines, f"{work}/sink", f"{work}/checkpoint")])
    return spark.read.schema(SPECS["order_lines"].schema).parquet(f"{work}/sink")


def stream_low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = state_folder(spark, "stream-stock", table_path(root, "inventory"))
    stock_rows = feeds.table_stream(spark, table_path(root, "inventory"), "inventory")
    feeds.wait_for([feeds.low_stock_alerts(stock_rows, f"{work}/alerts", f"{work}/checkpoint")])
    return spark.read.parquet(f"{work}/alerts").select("product_id", "store_id", "on_hand", "min_stock")


def stream_net_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    work = state_folder(spark, "stream-revenue-by-key", table_path(root, "sales_orders"), table_path(root, "order_lines"))
    orders = feeds.table_stream(spark, table_path(root, "sales_orders"), "sales_orders")
    lines = feeds.table_stream(spark, table_path(root, "order_lines"), "order_lines")
    t = _tables(spark, root)
    with feeds.state_for(t["sales_orders"], t["order_lines"]):
        feeds.wait_for([feeds.completed_sales_lines(orders, lines, f"{work}/sales", f"{work}/checkpoint-join")])
    sales_stream = feeds.sales_line_stream(spark, f"{work}/sales")
    feeds.wait_for([feeds.monthly_net_totals(sales_stream, f"{work}/totals", f"{work}/checkpoint-totals")])
    return feeds.monthly_net_revenue(spark, f"{work}/totals")


def stream_refunds_by_day(spark: SparkSession, root: str) -> DataFrame:
    work = state_folder(spark, "stream-refunds", table_path(root, "refunds"))
    refund_rows = feeds.table_stream(spark, table_path(root, "refunds"), "refunds")
    with feeds.state_for(_tables(spark, root)["refunds"]):
        feeds.wait_for([feeds.daily_refund_totals(refund_rows, f"{work}/totals", f"{work}/checkpoint")])
    return feeds.daily_refunds(spark, f"{work}/totals")


def stream_load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Load the four sales tables as they arrive; lines, payments and refunds wait for their order."""
    streamed = (intake.ORDERS, *intake.FOLLOWERS)
    work = state_folder(spark, "stream-load", *(table_path(root, table) for table in streamed))
    streams = {table: feeds.table_stream(spark, table_path(root, table), table) for table in streamed}
    t = _tables(spark, root)
    parents = intake.accepted_parents(t)
    with feeds.state_for(*(t[table] for table in streamed)):
        feeds.wait_for(intake.start_checks(streams, parents, work))
        feeds.wait_for(intake.start_settling(spark, work))
    return intake.intake_counts(spark, work)


# Approximate aggregates

approx_distinct_customers_by_month = over_tables(approx.approx_distinct_customers_by_month)
approx_order_total_quantiles = over_tables(approx.approx_order_total_quantiles)
approx_heavy_hitter_products = over_tables(approx.approx_heavy_hitter_products)


# Learning

customer_kmeans_segments = over_tables(learning.customer_kmeans_segments)
frequently_bought_together = over_tables(learning.frequently_bought_together)
campaign_response_model = over_tables(learning.campaign_response_model)
monthly_revenue_forecast = over_tables(learning.monthly_revenue_forecast)
product_recommendations = over_tables(learning.product_recommendations)
