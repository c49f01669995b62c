"""Publishing indicators as result tables, and ad hoc SQL over the model.

The twelve dashboard indicators come in two groups of six. Publishing a group writes
one table per indicator into a new version folder of the group and a marker after
the last one; a group that already has a complete version is skipped unless forced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillbook.operators import campaigns, customers, margin, refunds, sales, stock
from tillbook.plans.concurrency import in_parallel
from tillbook.sources.raw import bucket_by_key
from tillbook.sources.store import VersionedStore

Tables = Mapping[str, DataFrame]

GROUPS = {
    "commercial": {
        "net_revenue_total": sales.net_revenue_total,
        "net_revenue_by_month": sales.net_revenue_by_month,
        "net_revenue_by_store": sales.net_revenue_by_store,
        "net_revenue_by_category": sales.net_revenue_by_category,
        "average_ticket_by_channel": sales.average_ticket_by_channel,
        "top_products": sales.top_products,
    },
    "profitability": {
        "gross_margin_by_department": margin.gross_margin_by_department,
        "monthly_refund_rate": refunds.monthly_refund_rate,
        "net_revenue_by_segment": sales.net_revenue_by_segment,
        "purchase_frequency_by_segment": customers.purchase_frequency_by_segment,
        "low_stock_by_store": stock.low_stock_by_store,
        "campaign_efficiency": campaigns.campaign_efficiency,
    },
}

PUBLISHED = T.StructType(
    [
        T.StructField("group_name", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def publish_indicators(
    spark: SparkSession, t: Tables, out_root: str, group: str = "all", force: bool = False
) -> DataFrame:
    """Compute and write the indicators of ``group`` (all, commercial or profitability).

    Returns one row per indicator with the row count of its published table.
    """
    chosen = list(GROUPS) if group == "all" else [group]
    if any(g not in GROUPS for g in chosen):
        raise ValueError(f"unknown group {group!r}; use all, commercial or profitability")
    rows = []
    shared = None
    for g in chosen:
        store = VersionedStore(spark, f"{out_root.rstrip('/')}/{g}")
        version = None if force else store.current()
        if version is None:
            if shared is None:
                # Orders and lines feed most indicators: de-duplicate and bucket them by
                # order once for every group published now, so no indicator shuffles them.
                shared = bucket_by_key(
                    spark,
                    t,
                    VersionedStore(spark, f"{out_root.rstrip('/')}/_prepared").new_version(),
                    {"sales_orders": ("order_id",), "order_lines": ("order_id",)},
                )
            version = _publish_group(shared, store, g)
        for name in GROUPS[g]:
            rows.append((g, name, spark.read.parquet(f"{version}/{name}").count()))
    if shared is not None:
        shared.forget()
    return spark.createDataFrame(rows, PUBLISHED)


def _publish_group(shared: Tables, store: VersionedStore, group: str) -> str:
    version = store.new_version()

    def publish_one(name: str) -> None:
        # Indicator results are small (one row per month, store, segment...), so one file each.
        GROUPS[group][name](shared).coalesce(1).write.mode("errorifexists").parquet(f"{version}/{name}")

    in_parallel([lambda n=n: publish_one(n) for n in GROUPS[group]])
    store.mark_complete(version, group)
    return version


def run_sql(spark: SparkSession, t: Tables, text: str) -> DataFrame:
    """Run an analyst's SQL over the model's tables, each registered as a view under its name."""
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def _indicator_sql(name: str) -> str:
    for module in (campaigns, customers, margin, refunds, sales, stock):
        text = getattr(module, f"{name.upper()}_SQL", None)
        if text:
            return text
    raise KeyError(name)


# Row counts of every published table, stated through each indicator's own SQL.
PUBLISH_INDICATORS_SQL = " UNION ALL ".join(
    f"SELECT '{group}' AS group_name, '{name}' AS indicator, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM ({_indicator_sql(name)}) x"
    for group, members in GROUPS.items()
    for name in members
)
