"""Customer behaviour: frequency, value, recency scores, cohorts and duplicate registrations.

Per-customer measures are aggregated on the order side first; the walk-in customer's
many orders are combined map-side before any shuffle on the customer key.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillbook.functions import sqltext as S
from tillbook.functions.measures import month_start, net_amount, percent, ratio, round_money
from tillbook.operators.ranking import with_positions
from tillbook.operators.sales import distinct_lines, orders_with_status
from tillbook.session import checkpointed
from tillbook.sources.raw import distinct_table

Tables = Mapping[str, DataFrame]

RFM_AS_OF = date(2025, 1, 1)


def _net_per_order(t: Tables) -> DataFrame:
    return distinct_lines(t).withColumn("net", net_amount()).groupBy("order_id").agg(F.sum("net").alias("net"))


def purchase_frequency_by_segment(t: Tables) -> DataFrame:
    """Completed orders per buying customer in each segment, highest first."""
    orders = orders_with_status(t).groupBy("customer_id").agg(F.count("*").alias("orders"))
    segments = distinct_table(t, "customers").select("customer_id", "segment").distinct()
    return (
        orders.join(segments, "customer_id")
        .groupBy("segment")
        .agg(F.sum("orders").alias("completed_orders"), F.count("*").alias("customers"))
        .withColumn("orders_per_customer", ratio("completed_orders", "customers"))
        .orderBy(F.desc_nulls_last("orders_per_customer"), "segment")
    )


def customer_value_summary(t: Tables) -> DataFrame:
    """Per known customer: completed orders, net spend and first and last purchase day."""
    orders = orders_with_status(t).join(_net_per_order(t), "order_id", "left")
    per = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("completed_orders"),
        F.sum("net").alias("net"),
        F.min("order_date").alias("first_order_on"),
        F.max("order_date").alias("last_order_on"),
    )
    customers = distinct_table(t, "customers").select("customer_id", "segment").distinct()
    return customers.join(per, "customer_id", "left").select(
        "customer_id",
        "segment",
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("bigint").alias("completed_orders"),
        round_money(F.coalesce(F.col("net"), F.lit(0))).alias("net_spend"),
        "first_order_on",
        "last_order_on",
    )


def rfm_measures(t: Tables, as_of: date = RFM_AS_OF) -> DataFrame:
    """Recency in days, frequency and exact monetary value per customer with a dated completed order."""
    orders = orders_with_status(t, dated=True).join(_net_per_order(t), "order_id", "left")
    return orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("net"), F.lit(0)).alias("monetary"),
    )


def daily_purchases(t: Tables) -> DataFrame:
    """Completed orders and their exact net value per customer and day."""
    orders = orders_with_status(t, dated=True).join(_net_per_order(t), "order_id", "left")
    return orders.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"), F.sum("net").alias("net"))


def customer_lifetime_value(t: Tables, as_of: date = RFM_AS_OF, horizon_years: int = 3) -> DataFrame:
    """Value of each customer over the next years if they go on buying as they have, highest first.

    The yearly rate divides by at least one year, so a newcomer's first purchases are not
    blown up. Customer 1 stands for all anonymous buyers and is left out.
    """
    per = daily_purchases(t).groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("net"), F.lit(0)).alias("net"),
        F.datediff(F.lit(as_of), F.min("order_date")).cast("int").alias("tenure_days"),
    )
    known = distinct_table(t, "customers").select("customer_id").distinct().filter("customer_id != 1")
    days = F.greatest("tenure_days", F.lit(365))
    none = F.lit(0).cast("decimal(18,2)")
    valued = known.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(round_money("net"), none).alias("net_spend"),
        "tenure_days",
        F.coalesce(ratio("orders", days, factor=365), none).alias("orders_per_year"),
        F.coalesce(ratio("net", days, factor=365 * horizon_years), none).alias("projected_value"),
    )
    return with_positions(valued, [F.desc("projected_value"), F.asc("customer_id")], "value_rank")


def _score(position: str, total: str) -> F.Column:
    return (F.lit(5) - F.call_function("div", F.lit(5) * (F.col(position) - 1), F.col(total))).cast("int")


def customer_rfm_scores(t: Tables, as_of: date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 by position from best to worst, in fifths."""
    per = rfm_measures(t, as_of)
    per = with_positions(per, [F.asc("recency_days"), F.asc("customer_id")], "_r", total="_n")
    per = with_positions(per, [F.desc("frequency"), F.asc("customer_id")], "_f")
    per = with_positions(per, [F.desc("monetary"), F.asc("customer_id")], "_m")
    return per.select(
        "customer_id",
        "recency_days",
        "frequency",
        round_money("monetary").alias("monetary"),
        _score("_r", "_n").alias("r_score"),
        _score("_f", "_n").alias("f_score"),
        _score("_m", "_n").alias("m_score"),
    )


def _months_between(later: str, earlier: str) -> F.Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def cohort_retention(t: Tables) -> DataFrame:
    """Share of each first-purchase cohort buying again in each later calendar month."""
    active = (
        orders_with_status(t, dated=True)
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", _months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            percent("active_customers", "cohort_size").alias("retention_pct"),
        )
    )


def new_customers_by_month(t: Tables) -> DataFrame:
    """Customers registered per month beside known customers making their first completed purchase."""
    customers = distinct_table(t, "customers")
    registered = (
        customers.filter(F.col("registered_on").isNotNull())
        .groupBy(month_start("registered_on").alias("month"))
        .agg(F.count_distinct("customer_id").alias("registered"))
    )
    known = customers.select("customer_id").distinct()
    first = (
        orders_with_status(t, dated=True)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_on"))
        .join(known, "customer_id")
        .groupBy(month_start("first_on").alias("month"))
        .agg(F.count("*").alias("first_buyers"))
    )
    return registered.join(first, "month", "full_outer").select(
        "month",
        F.coalesce(F.col("registered"), F.lit(0)).cast("bigint").alias("registered"),
        F.coalesce(F.col("first_buyers"), F.lit(0)).cast("bigint").alias("first_buyers"),
    )


def repeat_purchase_rate_by_segment(t: Tables) -> DataFrame:
    """Share of each segment's buying customers who placed a second completed order."""
    per_customer = orders_with_status(t).groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    segments = distinct_table(t, "customers").select("customer_id", "segment").distinct()
    return (
        per_customer.join(segments, "customer_id")
        .groupBy("segment")
        .agg(F.count("*").alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate_pct", percent("repeat_buyers", "buyers"))
    )


def normal_text_udf():
    """Vectorised text normal form: compatibility decomposition, combining marks removed,
    lower case, white space trimmed and inner runs made one blank.

    The work is self-contained so the function ships to Python workers by value.
    """

    def normalise(values: pd.Series) -> pd.Series:
        def one(value: str) -> str:
            decomposed = unicodedata.normalize("NFKD", value)
            bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
            return " ".join(bare.lower().split())

        return values.map(one, na_action="ignore")

    return pandas_udf(normalise, "string")


def customer_name_duplicates(t: Tables) -> DataFrame:
    """Customers registered more than once under different ids, matched on normalised name and city."""
    normal = normal_text_udf()
    # The Python normal form runs once per customer; both uses below read the checkpoint.
    keyed = checkpointed(
        distinct_table(t, "customers")
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", F.concat_ws("|", normal("name"), normal("city")).alias("match_key"))
        .distinct()
    )
    groups = (
        keyed.groupBy("match_key")
        .agg(F.count_distinct("customer_id").alias("group_size"), F.min("customer_id").alias("first_customer_id"))
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "match_key").select("customer_id", "match_key", "group_size", "first_customer_id")


PURCHASE_FREQUENCY_BY_SEGMENT_SQL = (
    f"WITH {S.DISTINCT_TABLES}, o AS (SELECT so.order_id, so.customer_id, cu.segment FROM so "
    "JOIN (SELECT DISTINCT customer_id, segment FROM cu) cu ON so.customer_id = cu.customer_id "
    "WHERE so.status = 'completed'), g AS (SELECT segment, count(DISTINCT order_id) AS completed_orders, "
    "count(DISTINCT customer_id) AS customers FROM o GROUP BY segment) "
    "SELECT segment, CAST(completed_orders AS BIGINT) AS completed_orders, CAST(customers AS BIGINT) AS customers, "
    f"{S.ratio('completed_orders', 'customers')} AS orders_per_customer FROM g "
    "ORDER BY orders_per_customer DESC NULLS LAST, segment"
)

CUSTOMER_VALUE_SUMMARY_SQL = (
    f"WITH {S.DISTINCT_TABLES}, n AS (SELECT order_id, sum({S.net()}) AS net FROM ol GROUP BY order_id), "
    "o AS (SELECT so.customer_id, count(DISTINCT so.order_id) AS k, sum(n.net) AS net, min(so.order_date) AS f, "
    "max(so.order_date) AS l FROM so LEFT JOIN n ON so.order_id = n.order_id WHERE so.status = 'completed' "
    "GROUP BY so.customer_id) "
    "SELECT c.customer_id, c.segment, CAST(coalesce(o.k, 0) AS BIGINT) AS completed_orders, "
    f"{S.money('coalesce(o.net, 0)')} AS net_spend, o.f AS first_order_on, o.l AS last_order_on "
    "FROM (SELECT DISTINCT customer_id, segment FROM cu) c LEFT JOIN o ON c.customer_id = o.customer_id"
)

_RFM = (
    f"WITH {S.DISTINCT_TABLES}, n AS (SELECT order_id, sum({S.net()}) AS net FROM ol GROUP BY order_id), "
    "m AS (SELECT so.customer_id, CAST(DATE '2025-01-01' - max(so.order_date) AS INTEGER) AS recency_days, "
    "count(DISTINCT so.order_id) AS frequency, coalesce(sum(n.net), 0) AS monetary FROM so "
    "LEFT JOIN n ON so.order_id = n.order_id WHERE so.status = 'completed' AND so.order_date IS NOT NULL "
    "GROUP BY so.customer_id)"
)

CUSTOMER_RFM_SCORES_SQL = (
    f"{_RFM}, p AS (SELECT *, count(*) OVER () AS n, "
    "row_number() OVER (ORDER BY recency_days, customer_id) AS pr, "
    "row_number() OVER (ORDER BY frequency DESC, customer_id) AS pf, "
    "row_number() OVER (ORDER BY monetary DESC, customer_id) AS pm FROM m) "
    f"SELECT customer_id, recency_days, CAST(frequency AS BIGINT) AS frequency, {S.money('monetary')} AS monetary, "
    "CAST(5 - (5 * (pr - 1)) // n AS INTEGER) AS r_score, CAST(5 - (5 * (pf - 1)) // n AS INTEGER) AS f_score, "
    "CAST(5 - (5 * (pm - 1)) // n AS INTEGER) AS m_score FROM p"
)

COHORT_RETENTION_SQL = (
    f"WITH {S.DISTINCT_TABLES}, a AS (SELECT DISTINCT customer_id, {S.month('order_date')} AS month FROM so "
    "WHERE status = 'completed' AND order_date IS NOT NULL), c AS (SELECT customer_id, min(month) AS cohort_month "
    "FROM a GROUP BY customer_id), z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1), "
    "g AS (SELECT c.cohort_month, CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) "
    "- month(c.cohort_month) AS INTEGER) AS months_since, count(*) AS active_customers FROM a "
    "JOIN c ON a.customer_id = c.customer_id GROUP BY 1, 2) "
    "SELECT g.cohort_month, g.months_since, CAST(z.cohort_size AS BIGINT) AS cohort_size, "
    "CAST(g.active_customers AS BIGINT) AS active_customers, "
    f"{S.percent('g.active_customers', 'z.cohort_size')} AS retention_pct FROM g JOIN z ON g.cohort_month = z.cohort_month"
)

NEW_CUSTOMERS_BY_MONTH_SQL = (
    f"WITH {S.DISTINCT_TABLES}, r AS (SELECT {S.month('registered_on')} AS month, count(DISTINCT customer_id) AS k "
    "FROM cu WHERE registered_on IS NOT NULL GROUP BY 1), "
    "f AS (SELECT customer_id, min(order_date) AS d FROM so WHERE status = 'completed' AND order_date IS NOT NULL "
    "GROUP BY customer_id), b AS (SELECT "
    f"{S.month('d')} AS month, count(*) AS k FROM f WHERE customer_id IN (SELECT customer_id FROM cu) GROUP BY 1) "
    "SELECT coalesce(r.month, b.month) AS month, CAST(coalesce(r.k, 0) AS BIGINT) AS registered, "
    "CAST(coalesce(b.k, 0) AS BIGINT) AS first_buyers FROM r FULL OUTER JOIN b ON r.month = b.month"
)

REPEAT_PURCHASE_RATE_BY_SEGMENT_SQL = (
    f"WITH {S.DISTINCT_TABLES}, k AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM so "
    "WHERE status = 'completed' GROUP BY customer_id), g AS (SELECT c.segment, count(*) AS buyers, "
    "count(*) FILTER (WHERE k.n >= 2) AS repeat_buyers FROM k JOIN (SELECT DISTINCT customer_id, segment FROM cu) c "
    "ON k.customer_id = c.customer_id GROUP BY c.segment) SELECT segment, CAST(buyers AS BIGINT) AS buyers, "
    f"CAST(repeat_buyers AS BIGINT) AS repeat_buyers, {S.percent('repeat_buyers', 'buyers')} AS repeat_rate_pct FROM g"
)

CUSTOMER_LIFETIME_VALUE_SQL = (
    f"{S.with_sales(dated=True)}, "
    "o AS (SELECT customer_id, count(*) AS orders, date_diff('day', min(order_date), DATE '2025-01-01') AS tenure "
    "FROM so WHERE status = 'completed' AND order_date IS NOT NULL GROUP BY customer_id), "
    "n AS (SELECT customer_id, sum(net) AS net FROM sl GROUP BY customer_id), "
    "v AS (SELECT c.customer_id, CAST(coalesce(orders, 0) AS BIGINT) AS orders, "
    f"{S.money('coalesce(net, 0)')} AS net_spend, CAST(tenure AS INT) AS tenure_days, "
    f"coalesce({S.ratio('orders', 'greatest(tenure, 365)', factor=365)}, 0) AS orders_per_year, "
    f"coalesce({S.ratio('net', 'greatest(tenure, 365)', factor=1095)}, 0) AS projected_value "
    "FROM (SELECT DISTINCT customer_id FROM cu WHERE customer_id <> 1) c "
    "LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN n ON n.customer_id = c.customer_id) "
    "SELECT *, row_number() OVER (ORDER BY projected_value DESC, customer_id) AS value_rank FROM v"
)
