"""Streams over files that arrive in pieces, out of order, with re-sent rows and a restart."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from tests.fixtures import table
from tillbook import jobs
from tillbook.operators.sales import net_revenue_by_month
from tillbook.streaming import feeds


def land(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_lines_delivered_once_across_restart(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cols = ("line_id", "order_id", "quantity")
    land(table(spark, "order_lines", cols, [(1, 1, 1), (2, 1, 2), (2, 1, 2)]), source, "a")
    feeds.wait_for([feeds.deliver_lines_once(feeds.table_stream(spark, source, "order_lines"), sink, ckpt)])
    # Line 1 is sent again much later, together with a new line.
    land(table(spark, "order_lines", cols, [(3, 2, 1), (1, 1, 1)]), source, "b")
    feeds.wait_for([feeds.deliver_lines_once(feeds.table_stream(spark, source, "order_lines", max_files=1), sink, ckpt)])
    delivered = sorted(r.line_id for r in spark.read.parquet(sink).collect())
    assert delivered == [1, 2, 3]


def test_low_stock_alerts_once(spark, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    cols = ("product_id", "store_id", "on_hand", "min_stock")
    land(table(spark, "inventory", cols, [(1, 1, 0, 5), (1, 2, 5, 5), (2, 1, 1, None)]), source, "a")
    feeds.wait_for([feeds.low_stock_alerts(feeds.table_stream(spark, source, "inventory"), sink, ckpt)])
    land(table(spark, "inventory", cols, [(1, 1, 0, 5), (1, 1, 2, 5)]), source, "b")
    feeds.wait_for([feeds.low_stock_alerts(feeds.table_stream(spark, source, "inventory"), sink, ckpt)])
    alerts = sorted(tuple(r) for r in spark.read.parquet(sink).select("product_id", "store_id", "on_hand", "min_stock").collect())
    assert alerts == [(1, 1, 0, 5), (1, 1, 2, 5)]


def test_monthly_revenue_with_lines_before_orders(spark, tmp_path):
    orders_in, lines_in = str(tmp_path / "orders"), str(tmp_path / "lines")
    sales, totals = str(tmp_path / "sales"), str(tmp_path / "totals")
    ocols = ("order_id", "order_date", "status")
    lcols = ("line_id", "order_id", "quantity", "unit_price", "discount_pct")
    lines_a = [(1, 1, 2, "10.00", None), (2, 2, 1, "5.005", "0"), (2, 2, 1, "5.005", "0")]
    orders_b = [(1, "2024-01-10", "completed"), (2, "2024-02-01", "completed"), (3, "2024-02-02", "pending")]
    lines_b = [(3, 3, 1, "99.00", "0"), (4, 1, 1, "0.01", "50")]

    def run():
        o = feeds.table_stream(spark, orders_in, "sales_orders")
        lines = feeds.table_stream(spark, lines_in, "order_lines")
        feeds.wait_for([feeds.completed_sales_lines(o, lines, sales, str(tmp_path / "ck1"))])
        joined = feeds.sales_line_stream(spark, sales)
        feeds.wait_for([feeds.monthly_net_totals(joined, totals, str(tmp_path / "ck2"))])

    land(table(spark, "order_lines", lcols, lines_a), lines_in, "a")
    land(table(spark, "sales_orders", ocols, [(9, "2024-03-01", "cancelled")]), orders_in, "a")
    run()
    land(table(spark, "sales_orders", ocols, orders_b), orders_in, "b")
    land(table(spark, "order_lines", lcols, lines_b), lines_in, "b")
    run()
    got = [tuple(r) for r in feeds.monthly_net_revenue(spark, totals).collect()]
    assert got == [(date(2024, 1, 1), Decimal("20.01")), (date(2024, 2, 1), Decimal("5.01"))]
    batch = {
        "sales_orders": spark.read.parquet(orders_in),
        "order_lines": spark.read.parquet(lines_in),
    }
    assert got == [tuple(r) for r in net_revenue_by_month(batch).collect()]


def test_state_lies_on_disk_and_the_session_keeps_its_settings(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    land(table(spark, "order_lines", ("line_id", "order_id", "product_id"), [(1, 1, 1), (1, 1, 1)]), source, "a")
    lines = feeds.table_stream(spark, source, "order_lines")
    feeds.wait_for([feeds.deliver_lines_once(lines, str(tmp_path / "sink"), ckpt)])
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert spark.conf.get(provider) == before


def test_state_is_divided_by_the_size_of_the_tables(spark, tmp_path, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    land(table(spark, "order_lines", ("line_id", "order_id", "product_id"), [(1, 1, 1), (1, 1, 1)]), source, "a")
    monkeypatch.setattr(feeds, "STATE_BYTES", 100)
    with feeds.state_for(spark.read.parquet(source)):
        feeds.wait_for([feeds.deliver_lines_once(feeds.table_stream(spark, source, "order_lines"), str(tmp_path / "sink"), ckpt)])
    parts = re.search(setting + r'":"(\d+)"', (tmp_path / "ckpt" / "offsets" / "0").read_text())
    assert int(parts[1]) > int(before) and spark.conf.get(setting) == before


def test_daily_refunds_with_repeats_and_late_rows(spark, tmp_path):
    source, totals, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    cols = ("refund_id", "refund_date", "amount")
    land(table(spark, "refunds", cols, [(1, "2024-03-01", "10.00"), (1, "2024-03-01", "10.00")]), source, "a")
    feeds.wait_for([feeds.daily_refund_totals(feeds.table_stream(spark, source, "refunds"), totals, ckpt)])
    land(table(spark, "refunds", cols, [(2, "2024-01-15", "2.505"), (1, "2024-03-01", "10.00")]), source, "b")
    feeds.wait_for([feeds.daily_refund_totals(feeds.table_stream(spark, source, "refunds"), totals, ckpt)])
    got = [tuple(r) for r in feeds.daily_refunds(spark, totals).collect()]
    assert got == [(date(2024, 1, 15), 1, Decimal("2.51")), (date(2024, 3, 1), 1, Decimal("10.00"))]


@pytest.mark.parametrize("job", ["stream_dedupe_order_lines", "stream_refunds_by_day"])
def test_jobs_read_tables_stored_as_one_file_or_as_many(spark, data_dir, tmp_path, job):
    single = f"{data_dir}/sf0.001"
    for table in ("order_lines", "refunds"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    one, many = (sorted(map(str, getattr(jobs, job)(spark, folder).collect())) for folder in (single, str(tmp_path)))
    assert one == many and one
