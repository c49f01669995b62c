"""Stock: shortages, cover, restock age and stock value per store."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import ratio, round_money
from tillbook.operators.sales import sales_lines
from tillbook.sources.raw import distinct_table

Tables = Mapping[str, DataFrame]

STOCK_AS_OF = date(2024, 12, 31)


def low_stock_rows(t: Tables) -> DataFrame:
    """Distinct stock rows strictly below their minimum; a null minimum is never low."""
    return distinct_table(t, "inventory").filter(F.col("on_hand") < F.col("min_stock"))


def low_stock_by_store(t: Tables) -> DataFrame:
    """Number of stock rows below minimum per store name, most first; stores without any are absent."""
    per_store = low_stock_rows(t).groupBy("store_id").agg(F.count("*").alias("low"))
    stores = distinct_table(t, "stores").select("store_id", "name")
    return (
        per_store.join(stores, "store_id")
        .groupBy(F.col("name").alias("store"))
        .agg(F.sum("low").cast("bigint").alias("low_stock_products"))
        .orderBy(F.desc("low_stock_products"), "store")
    )


def low_stock_detail(t: Tables) -> DataFrame:
    """Replenishment work list: every low stock row with its shortfall and product and store names."""
    products = distinct_table(t, "products").select("product_id", F.col("name").alias("product"))
    stores = distinct_table(t, "stores").select("store_id", F.col("name").alias("store"))
    return (
        low_stock_rows(t)
        .join(products, "product_id", "left")
        .join(stores, "store_id", "left")
        .select(
            "product_id",
            "store_id",
            "on_hand",
            "min_stock",
            (F.col("min_stock") - F.col("on_hand")).cast("int").alias("shortfall"),
            "product",
            "store",
        )
        .distinct()
    )


def _recent_units(t: Tables, as_of: date, days: int) -> DataFrame:
    """Units sold per product and store in the last ``days`` days."""
    start = as_of - timedelta(days=days - 1)
    return (
        sales_lines(t)
        .filter(F.col("order_date").between(F.lit(start), F.lit(as_of)))
        .groupBy("product_id", "store_id")
        .agg(F.sum("quantity").alias("units"))
    )


def stock_cover_days(t: Tables, as_of: date = STOCK_AS_OF, days: int = 90) -> DataFrame:
    """Days of sales the stock covers per product and store, from the last ``days`` days of completed sales."""
    recent = _recent_units(t, as_of, days)
    stock = distinct_table(t, "inventory").select("product_id", "store_id", "on_hand").distinct()
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return stock.join(recent, ["product_id", "store_id"], "left").select(
        "product_id",
        "store_id",
        "on_hand",
        units.alias("units_90d"),
        F.when(units > 0, ratio(F.lit(days) * F.col("on_hand").cast("bigint"), units, scale=1)).alias("cover_days"),
    )


def stock_to_recount(t: Tables) -> DataFrame:
    """Stock keys held by rows that contradict each other, with how many there are."""
    return (
        distinct_table(t, "inventory").groupBy("product_id", "store_id").agg(F.count("*").alias("versions")).filter("versions > 1")
    )


def replenishment_plan(t: Tables, as_of: date = STOCK_AS_OF, days: int = 90) -> DataFrame:
    """Units each store must order now to stay above its minimum until the provider delivers.

    Expected sales during delivery follow the last ``days`` days. Stock keys with
    contradicting rows are not planned (see ``stock_to_recount``), nor are products that are
    unknown or come from an unknown provider.
    """
    keys = ["product_id", "store_id"]
    stock = (
        distinct_table(t, "inventory")
        .groupBy(*keys)
        .agg(F.count("*").alias("versions"), F.first("on_hand").alias("on_hand"), F.first("min_stock").alias("min_stock"))
        .filter("versions = 1")
    )
    products = distinct_table(t, "products").select("product_id", "provider_id", "unit_cost")
    providers = distinct_table(t, "providers").select("provider_id", "lead_time_days")
    supplied = products.join(providers, "provider_id")
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    # The need times ``days``, which is a whole number.
    short = F.lit(days) * (F.coalesce("min_stock", F.lit(0)).cast("bigint") - F.col("on_hand")) + F.greatest(
        "units_90d", F.lit(0)
    ) * F.col("lead_time_days")
    return (
        stock.join(_recent_units(t, as_of, days), keys, "left")
        .withColumn("units_90d", units)
        .join(supplied, "product_id")
        .withColumn("short", short)
        .filter("short > 0")
        .withColumn("order_units", F.call_function("div", F.col("short") + (days - 1), F.lit(days)).cast("bigint"))
        .select(
            *keys,
            "provider_id",
            "on_hand",
            "units_90d",
            "lead_time_days",
            "order_units",
            (F.col("order_units") * F.col("unit_cost")).cast("decimal(18,2)").alias("order_cost"),
        )
    )


def stale_restock_inventory(t: Tables, as_of: date = STOCK_AS_OF, max_age_days: int = 180) -> DataFrame:
    """Stock rows never restocked, restocked more than ``max_age_days`` before ``as_of``, or in the future."""
    cutoff = as_of - timedelta(days=max_age_days)
    d = F.col("last_restocked_on")
    state = (
        F.when(d.isNull(), "never")
        .when(d < F.lit(cutoff), "stale")
        .when(d > F.lit(as_of), "future")
    )
    return (
        distinct_table(t, "inventory")
        .select("product_id", "store_id", "last_restocked_on")
        .distinct()
        .withColumn("state", state)
        .filter(F.col("state").isNotNull())
        .select(
            "product_id",
            "store_id",
            "last_restocked_on",
            F.datediff(F.lit(as_of), d).cast("int").alias("days_since"),
            "state",
        )
    )


def inventory_value_by_store(t: Tables) -> DataFrame:
    """Stock rows, units and their value at current cost per store."""
    products = distinct_table(t, "products").select("product_id", "unit_cost")
    stores = distinct_table(t, "stores").select("store_id", F.col("name").alias("store"))
    return (
        distinct_table(t, "inventory")
        .join(products, "product_id")
        .join(stores, "store_id")
        .groupBy("store_id", "store")
        .agg(
            F.count("*").alias("stock_rows"),
            F.sum("on_hand").cast("bigint").alias("units"),
            round_money(F.sum(F.col("on_hand") * F.col("unit_cost"))).alias("stock_value"),
        )
    )


def stock_transfer_plan(t: Tables) -> DataFrame:
    """Units to move between stores, so that what one can spare fills what another misses.

    A product's missing and spare units are lined up, the stores with most first, and unit k of one
    side goes to unit k of the other. So each store holds a range of units, and two stores trade the
    overlap of theirs. Stock keys with several different rows are left out.
    """
    keys = ["product_id", "store_id"]
    stock = distinct_table(t, "inventory")
    single = stock.groupBy(*keys).agg(F.count("*").alias("rows"), F.first("on_hand").alias("on_hand"), F.first("min_stock").alias("min_stock"))
    units = single.where("rows = 1").select(*keys, (F.col("on_hand").cast("bigint") - F.col("min_stock")).alias("over"))
    # Both sides of a product stand in one row order, each with a running sum of its own.
    line = Window.partitionBy("product_id", "spare").orderBy(F.desc("units"), "store_id")
    ranges = (
        units.where("over != 0")
        .select(*keys, (F.col("over") > 0).alias("spare"), F.abs("over").alias("units"))
        .withColumn("end", F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("start", F.col("end") - F.col("units"))
    )
    giving = ranges.where("spare").select("product_id", F.col("store_id").alias("from_store_id"), "start", "end")
    taking = ranges.where("NOT spare").select("product_id", F.col("store_id").alias("to_store_id"), F.col("start").alias("low"), F.col("end").alias("high"))
    return (
        giving.join(taking, "product_id")
        .withColumn("units", F.least("end", "high") - F.greatest("start", "low"))
        .where("units > 0")
        .select("product_id", "from_store_id", "to_store_id", "units")
    )


LOW_STOCK_BY_STORE_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT st.name AS store, CAST(count(*) AS BIGINT) AS low_stock_products "
    "FROM iv JOIN st ON iv.store_id = st.store_id WHERE iv.on_hand < iv.min_stock GROUP BY st.name "
    "ORDER BY low_stock_products DESC, store"
)

LOW_STOCK_DETAIL_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT DISTINCT iv.product_id, iv.store_id, iv.on_hand, iv.min_stock, "
    "CAST(iv.min_stock - iv.on_hand AS INTEGER) AS shortfall, pr.name AS product, st.name AS store FROM iv "
    "LEFT JOIN pr ON iv.product_id = pr.product_id LEFT JOIN st ON iv.store_id = st.store_id "
    "WHERE iv.on_hand < iv.min_stock"
)

STOCK_COVER_DAYS_SQL = (
    f"{S.with_sales()}, u AS (SELECT product_id, store_id, sum(quantity) AS units FROM sl "
    "WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY 1, 2), "
    "s AS (SELECT DISTINCT product_id, store_id, on_hand FROM iv) "
    "SELECT s.product_id, s.store_id, s.on_hand, CAST(coalesce(u.units, 0) AS BIGINT) AS units_90d, "
    f"CASE WHEN coalesce(u.units, 0) > 0 THEN {S.ratio('90 * CAST(s.on_hand AS BIGINT)', 'u.units', scale=1)} END AS cover_days "
    "FROM s LEFT JOIN u ON s.product_id = u.product_id AND s.store_id = u.store_id"
)

STALE_RESTOCK_INVENTORY_SQL = (
    f"WITH {S.DISTINCT_TABLES}, r AS (SELECT DISTINCT product_id, store_id, last_restocked_on FROM iv), "
    "f AS (SELECT *, CASE WHEN last_restocked_on IS NULL THEN 'never' "
    "WHEN last_restocked_on < DATE '2024-07-04' THEN 'stale' WHEN last_restocked_on > DATE '2024-12-31' "
    "THEN 'future' END AS state FROM r) SELECT product_id, store_id, last_restocked_on, "
    "CAST(DATE '2024-12-31' - last_restocked_on AS INTEGER) AS days_since, state FROM f WHERE state IS NOT NULL"
)

INVENTORY_VALUE_BY_STORE_SQL = (
    f"WITH {S.DISTINCT_TABLES} SELECT iv.store_id, st.name AS store, CAST(count(*) AS BIGINT) AS stock_rows, "
    f"CAST(sum(iv.on_hand) AS BIGINT) AS units, {S.money('sum(iv.on_hand * pr.unit_cost)')} AS stock_value "
    "FROM iv JOIN pr ON iv.product_id = pr.product_id JOIN st ON iv.store_id = st.store_id "
    "GROUP BY iv.store_id, st.name"
)

REPLENISHMENT_PLAN_SQL = (
    f"{S.with_sales()}, "
    "u AS (SELECT product_id, store_id, sum(quantity) AS units FROM sl "
    "WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY ALL), "
    "k AS (SELECT product_id, store_id, any_value(on_hand) AS on_hand, any_value(min_stock) AS min_stock "
    "FROM iv GROUP BY ALL HAVING count(*) = 1), "
    "p AS (SELECT k.product_id, k.store_id, pr.provider_id, k.on_hand, CAST(coalesce(u.units, 0) AS BIGINT) AS units_90d, "
    "pv.lead_time_days, pr.unit_cost, "
    "90 * (coalesce(k.min_stock, 0) - k.on_hand) + greatest(coalesce(u.units, 0), 0) * pv.lead_time_days AS short "
    "FROM k JOIN pr ON pr.product_id = k.product_id JOIN pv ON pv.provider_id = pr.provider_id "
    "LEFT JOIN u ON u.product_id = k.product_id AND u.store_id = k.store_id) "
    "SELECT product_id, store_id, provider_id, on_hand, units_90d, lead_time_days, "
    "CAST((short + 89) // 90 AS BIGINT) AS order_units, "
    "CAST((short + 89) // 90 * unit_cost AS DECIMAL(18,2)) AS order_cost FROM p WHERE short > 0"
)

# Unit by unit: the k-th spare unit of a product goes to its k-th missing one.
STOCK_TRANSFER_PLAN_SQL = """
WITH i AS (SELECT product_id, store_id, any_value(on_hand) - any_value(min_stock) AS over
           FROM (SELECT DISTINCT * FROM inventory) GROUP BY ALL HAVING count(*) = 1 AND count(min_stock) = 1),
u AS (SELECT product_id, store_id, over > 0 AS spare, unnest(range(abs(over))) AS unit, abs(over) AS units FROM i),
k AS (SELECT product_id, store_id, spare,
             row_number() OVER (PARTITION BY product_id, spare ORDER BY units DESC, store_id, unit) AS place FROM u)
SELECT a.product_id, a.store_id AS from_store_id, b.store_id AS to_store_id, count(*) AS units
FROM k a JOIN k b ON a.product_id = b.product_id AND a.place = b.place AND a.spare AND NOT b.spare GROUP BY ALL
"""
