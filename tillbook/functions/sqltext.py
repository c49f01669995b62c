"""Fragments for the plain-SQL statements of the indicators.

Each indicator module carries, beside its DataFrame code, one SQL statement per query
that states the same result over the raw tables registered by name. Those statements
are written for DuckDB, where a decimal division returns a double; the exact
half-away-from-zero ratio is therefore computed on integers scaled by 10^6.
"""

from __future__ import annotations


def net(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"({p}quantity * {p}unit_price * (1 - coalesce({p}discount_pct, 0) * 0.01))"


def money(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(18,2))"


def ratio(num: str, den: str, factor: int = 1, scale: int = 2) -> str:
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"abs(CAST(({den}) * 1000000 AS HUGEINT))"
    q = f"((2 * {factor * 10**scale} * abs({n}) + {d}) // (2 * {d}))"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"CAST(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -{q} ELSE {q} END AS DECIMAL(18,0)) * {unit} END "
        f"AS DECIMAL(18,{scale}))"
    )


def percent(num: str, den: str, scale: int = 2) -> str:
    return ratio(num, den, factor=100, scale=scale)


def month(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


# Distinct copies of every raw table, the starting point of most statements.
DISTINCT_TABLES = (
    "so AS (SELECT DISTINCT * FROM sales_orders), "
    "ol AS (SELECT DISTINCT * FROM order_lines), "
    "st AS (SELECT DISTINCT * FROM stores), "
    "cu AS (SELECT DISTINCT * FROM customers), "
    "pr AS (SELECT DISTINCT * FROM products), "
    "ca AS (SELECT DISTINCT * FROM categories), "
    "pv AS (SELECT DISTINCT * FROM providers), "
    "rf AS (SELECT DISTINCT * FROM refunds), "
    "pm AS (SELECT DISTINCT * FROM payments), "
    "iv AS (SELECT DISTINCT * FROM inventory), "
    "cp AS (SELECT DISTINCT * FROM campaigns), "
    "cc AS (SELECT DISTINCT * FROM campaign_contacts)"
)


def with_sales(statuses: tuple[str, ...] = ("completed",), dated: bool = False) -> str:
    """``WITH`` clause ending in ``sl``: sales lines with their order's columns."""
    status_list = ", ".join(f"'{s}'" for s in statuses)
    date_filter = " AND so.order_date IS NOT NULL" if dated else ""
    return (
        f"WITH {DISTINCT_TABLES}, "
        "sl AS (SELECT ol.line_id, ol.order_id, ol.product_id, ol.quantity, ol.unit_price, ol.discount_pct, "
        "so.customer_id, so.employee_id, so.store_id, so.order_date, so.status, so.channel, "
        f"{net('ol')} AS net FROM ol JOIN so ON ol.order_id = so.order_id "
        f"WHERE so.status IN ({status_list}){date_filter})"
    )
