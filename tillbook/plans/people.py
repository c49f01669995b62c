"""Changes to who a customer is, carried through every table that names customers.

Both jobs write customers, sales_orders and campaign_contacts together as one new version
and report from what they wrote. A stopped run leaves the earlier version in force, and a
second run over the written tables changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.operators.campaigns import WALK_IN
from tillbook.operators.customers import normal_text_udf
from tillbook.plans.concurrency import in_parallel
from tillbook.session import checkpointed
from tillbook.sources.raw import distinct_table
from tillbook.sources.store import VersionedStore

Tables = Mapping[str, DataFrame]

REPLACED = "replaced_customers"


def _write_together(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    store = VersionedStore(spark, root)
    version = store.new_version()
    in_parallel([lambda n=name, df=df: df.write.mode("errorifexists").parquet(f"{version}/{n}") for name, df in tables.items()])
    store.mark_complete(version)
    return {name: spark.read.schema(df.schema).parquet(f"{version}/{name}") for name, df in tables.items()}


def registrations_to_merge(customers: DataFrame) -> DataFrame:
    """customer_id and kept_id of every registration that gives way to an earlier id of the same person.

    Registrations are one person's when name and city agree apart from case, blanks and accents.
    One without a name stands for nobody else.
    """
    normal = normal_text_udf()
    named = checkpointed(
        customers.select("customer_id", normal("name").alias("person"), F.coalesce(normal("city"), F.lit("")).alias("town"))
        .where("person != '' AND customer_id IS NOT NULL")
        .distinct()
    )
    kept = named.groupBy("person", "town").agg(F.min("customer_id").alias("kept_id"), F.max("customer_id").alias("last_id"))
    # Only people with several ids meet their registrations again.
    return named.join(kept.where("kept_id < last_id"), ["person", "town"]).where("customer_id > kept_id").select("customer_id", "kept_id")


def _with_kept_ids(rows: DataFrame, replaced: DataFrame) -> DataFrame:
    return (
        rows.join(replaced, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
        .select(*rows.columns)
    )


def merge_customer_registrations(spark: SparkSession, t: Tables, root: str) -> DataFrame:
    """Write the tables with one id per person, and return each person with what their ids did together."""
    customers = t["customers"].dropDuplicates(["customer_id"])
    replaced = checkpointed(registrations_to_merge(customers))
    first_seen = (
        _with_kept_ids(customers, replaced)
        .groupBy("customer_id")
        .agg(F.min("registered_on").alias("first_on"), F.count("*").alias("registrations"))
    )
    merged = customers.join(replaced.select("customer_id"), "customer_id", "left_anti").join(first_seen, "customer_id")
    contacts = _with_kept_ids(t["campaign_contacts"], replaced).groupBy("campaign_id", "customer_id")
    written = _write_together(
        spark,
        root,
        {
            "customers": merged.withColumn("registered_on", F.col("first_on")).select(*customers.columns),
            "sales_orders": _with_kept_ids(distinct_table(t, "sales_orders"), replaced),
            "campaign_contacts": contacts.agg(F.max(F.coalesce("responded", F.lit(False))).alias("responded")),
            REPLACED: replaced,
        },
    )
    orders = written["sales_orders"].groupBy("customer_id").agg(F.count("*").alias("orders"))
    campaigns = written["campaign_contacts"].groupBy("customer_id").agg(
        F.count("*").alias("campaigns"), F.count_if("responded").alias("responses")
    )
    merges = written[REPLACED].groupBy(F.col("kept_id").alias("customer_id")).agg(F.count("*").alias("merged"))
    people = written["customers"].join(merges, "customer_id", "left").join(orders, "customer_id", "left").join(campaigns, "customer_id", "left")
    return people.select(
        "customer_id",
        "name",
        "segment",
        "city",
        "registered_on",
        (F.coalesce("merged", F.lit(0)) + 1).cast("bigint").alias("registrations"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("orders", "campaigns", "responses")],
    )


def erase_inactive_customers(spark: SparkSession, t: Tables, root: str, cutoff: date = date(2023, 1, 1)) -> DataFrame:
    """Write the tables without customers who registered and last bought before ``cutoff``, and list these.

    Their orders stay, as those of the anonymous walk-in buyer, so no sales total changes. An undated
    order protects its customer.
    """
    orders = distinct_table(t, "sales_orders")
    customers = t["customers"].dropDuplicates(["customer_id"])
    contacts = t["campaign_contacts"].dropDuplicates(["campaign_id", "customer_id"])
    bought = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("orders_moved"),
        F.bool_or(F.col("order_date").isNull() | (F.col("order_date") >= F.lit(cutoff))).alias("active"),
    )
    erased = checkpointed(
        customers.where((F.col("registered_on") < F.lit(cutoff)) & (F.col("customer_id") != WALK_IN))
        .select("customer_id")
        .join(bought, "customer_id", "left")
        .where("active IS NULL OR NOT active")
        .select("customer_id", "last_order_date", F.coalesce("orders_moved", F.lit(0)).cast("bigint").alias("orders_moved"))
    )
    ids = erased.select("customer_id")
    reached = contacts.join(ids, "customer_id", "left_semi").groupBy("customer_id").agg(F.count("*").alias("contacts_removed"))
    report = checkpointed(
        erased.join(reached, "customer_id", "left").withColumn(
            "contacts_removed", F.coalesce("contacts_removed", F.lit(0)).cast("bigint")
        )
    )
    _write_together(
        spark,
        root,
        {
            "customers": customers.join(ids, "customer_id", "left_anti"),
            "sales_orders": _with_kept_ids(orders, ids.withColumn("kept_id", F.lit(WALK_IN).cast("bigint"))),
            "campaign_contacts": contacts.join(ids, "customer_id", "left_anti"),
        },
    )
    return report


ERASE_INACTIVE_CUSTOMERS_SQL = (
    f"WITH {S.DISTINCT_TABLES}, e AS (SELECT DISTINCT customer_id FROM cu WHERE registered_on < DATE '2023-01-01' "
    "AND customer_id <> 1 AND NOT EXISTS (SELECT 1 FROM so WHERE so.customer_id = cu.customer_id "
    "AND (so.order_date IS NULL OR so.order_date >= DATE '2023-01-01'))) "
    "SELECT customer_id, (SELECT max(order_date) FROM so WHERE so.customer_id = e.customer_id) AS last_order_date, "
    "(SELECT count(*) FROM so WHERE so.customer_id = e.customer_id) AS orders_moved, "
    "(SELECT count(DISTINCT campaign_id) FROM cc WHERE cc.customer_id = e.customer_id) AS contacts_removed FROM e"
)
