"""Physical plans of the indicators: built-in expressions only, no row pairing, pushed filters."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from tillbook.model import SPECS, TABLES
from tillbook.operators import approx, customers, quality, sales
from tillbook.plans import mart
from tillbook.sources import raw
from tillbook.sources.raw import read_model


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_model(spark, os.path.join(data_dir, "sf0.001"))


def test_guessed_sizes_ask_for_no_tasks(spark, t):
    pairs = t["sales_orders"].crossJoin(t["order_lines"].select("line_id")).limit(5).join(t["order_lines"], "line_id")
    assert raw.stored_bytes(t["order_lines"]) > 0
    assert raw.stored_bytes(pairs.checkpoint()) == 0


def test_only_rows_of_repeated_keys_are_grouped(t):
    text = plan(quality.check_unique_keys(t))
    assert text.split("\n\n")[0].count("Window") == len(TABLES)


def test_top_products_plans_as_top_k(t):
    assert "TakeOrderedAndProject" in plan(sales.top_products(t))


def test_status_filter_reaches_the_scan(t):
    assert "EqualTo(status,completed)" in plan(sales.net_revenue_by_month(t))


def test_orders_and_lines_shuffle_once_before_the_join(spark, t):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(sales.sales_lines(t))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    physical = text.split("\n\n")[0]
    assert "SortMergeJoin" in physical
    assert physical.count("Exchange") == 2


def test_total_reads_only_the_columns_it_needs(t):
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan(sales.net_revenue_total(t)))
    read = {frozenset(re.findall(r"(\w+):", schema)) for schema in schemas}
    assert read == {
        frozenset(["order_id", "status"]),
        frozenset(["line_id", "order_id", "quantity", "unit_price", "discount_pct"]),
    }


def test_mart_lines_keep_their_place_when_names_are_added(spark, t):
    lines = mart.sold_lines(t).repartitionByRange(3, "order_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        laid, named = plan(lines), plan(mart.with_names(t, lines))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert named.split("\n\n")[0].count("SortMergeJoin") == laid.split("\n\n")[0].count("SortMergeJoin")


def test_new_lines_of_a_large_mart_are_found_by_more_tasks(t):
    text = plan(mart.lines_not_in(t["order_lines"].where("line_id < 5"), t["order_lines"], (33,)))
    assert len(re.findall(r"hashpartitioning\(line_id#\d+L?, 33\), REPARTITION_BY_NUM", text)) == 2
