"""The twelve dashboard indicators on a hand-sized model with results worked out by hand.

Expected rows are in order; money and ratios are exact sums rounded once, half away
from zero.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden, model
from tillbook.operators import campaigns, customers, margin, sales, stock


def D(x):
    return None if x is None else Decimal(x)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def t(spark):
    return golden(spark)


def test_total_rounds_once_after_summing(t):
    # Rounding every line first would give 220.03.
    assert rows(sales.net_revenue_total(t)) == [(D("220.02"),)]


def test_total_is_null_without_completed_sales(spark):
    t = model(spark, {"sales_orders": (("order_id", "status"), [(1, "pending")]), "order_lines": (("line_id", "order_id"), [(1, 1)])})
    assert rows(sales.net_revenue_total(t)) == [(None,)]


def test_by_month_rounds_half_away_from_zero(t):
    assert rows(sales.net_revenue_by_month(t)) == [
        (date(2024, 1, 1), D("215.00")),
        (date(2024, 2, 1), D("5.03")),
        (date(2024, 3, 1), D("0.00")),
    ]


def test_by_store_merges_namesakes(t):
    assert rows(sales.net_revenue_by_store(t)) == [("North", D("190.05")), ("South", D("29.97"))]


def test_by_category_keeps_zero_groups(t):
    assert rows(sales.net_revenue_by_category(t)) == [
        ("Phones", D("180.00")),
        ("Cables", D("40.02")),
        ("Samples", D("0.00")),
    ]


def test_average_ticket_skips_orders_without_lines(t):
    assert rows(sales.average_ticket_by_channel(t)) == [("store", D("92.51")), ("online", D("17.50"))]


def test_top_products(t):
    assert rows(sales.top_products(t)) == [
        ("Handset", 2, D("180.00")),
        ("Cable", 5, D("40.02")),
        ("Sampler", 2, D("0.00")),
    ]
    assert rows(sales.top_products(t, n=2)) == [("Handset", 2, D("180.00")), ("Cable", 5, D("40.02"))]


def test_top_products_breaks_ties_by_name(spark):
    t = model(
        spark,
        {
            "products": (("product_id", "name"), [(1, "Beta"), (2, "Alpha")]),
            "order_lines": (("line_id", "order_id", "product_id", "unit_price"), [(1, 1, 1, "5.00"), (2, 1, 2, "5.00")]),
        },
    )
    assert rows(sales.top_products(t)) == [("Alpha", 1, D("5.00")), ("Beta", 1, D("5.00"))]


def test_gross_margin_negative_and_zero_denominator(t):
    assert rows(margin.gross_margin_by_department(t)) == [("Tech", D("77.02"), D("35.01")), ("Promo", D("-2.00"), None)]


def test_by_segment(t):
    assert rows(sales.net_revenue_by_segment(t)) == [("vip", D("190.05")), ("regular", D("29.97")), ("new", D("0.00"))]


def test_purchase_frequency_counts_orders_without_lines(t):
    assert rows(customers.purchase_frequency_by_segment(t)) == [
        ("vip", 3, 1, D("3.00")),
        ("new", 1, 1, D("1.00")),
        ("regular", 1, 1, D("1.00")),
    ]


def test_low_stock_is_strict(t):
    assert rows(stock.low_stock_by_store(t)) == [("North", 2)]


def test_campaign_efficiency_budget_per_contact_and_per_campaign(t):
    assert rows(campaigns.campaign_efficiency(t)) == [
        ("email", 4, 2, D("50.00"), D("1750.00")),
        ("sms", 1, 0, D("0.00"), None),
    ]
    assert rows(campaigns.campaign_efficiency(t, budget_per="campaign")) == [
        ("email", 4, 2, D("50.00"), D("750.00")),
        ("sms", 1, 0, D("0.00"), None),
    ]


def test_unrounded_dimension_sums_add_up_to_the_total(t):
    lines = sales.sales_lines(t)
    total = lines.agg(F.sum("net")).first()[0]
    for key in ("store_id", "product_id", "customer_id"):
        assert lines.groupBy(key).agg(F.sum("net").alias("n")).agg(F.sum("n")).first()[0] == total


def test_results_do_not_depend_on_partitioning(t):
    spread = {k: v.repartition(7) for k, v in t.items()}
    for indicator in (sales.net_revenue_by_month, margin.gross_margin_by_department, customers.purchase_frequency_by_segment):
        assert rows(indicator(t)) == rows(indicator(spread))


def test_ratio_rounds_half_away_from_zero_for_any_signs(spark):
    from tillbook.functions.measures import percent, ratio

    df = spark.createDataFrame(
        [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("1"), Decimal("-8")), (Decimal("-1"), Decimal("-8")),
         (Decimal("0.049996"), Decimal("10")), (Decimal("5"), Decimal("0"))],
        "n decimal(38,6), d decimal(38,6)",
    )
    got = [(r.r, r.p) for r in df.select(ratio("n", "d").alias("r"), percent("n", "d").alias("p")).collect()]
    assert got == [
        (D("0.13"), D("12.50")),
        (D("-0.13"), D("-12.50")),
        (D("-0.13"), D("-12.50")),
        (D("0.13"), D("12.50")),
        (D("0.00"), D("0.50")),
        (None, None),
    ]
