"""Campaign reach, response and attributed revenue.

Contacts are first counted per campaign and only then meet the campaign table (a
fixed, small dimension), so budgets are multiplied by counts instead of being
repeated on every contact row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.functions.measures import net_amount, percent, ratio, round_money
from tillbook.operators.sales import distinct_lines, orders_with_status
from tillbook.sources.raw import distinct_table

Tables = Mapping[str, DataFrame]


def _contacts_per_campaign(t: Tables) -> DataFrame:
    contacts = distinct_table(t, "campaign_contacts")
    per = contacts.groupBy("campaign_id").agg(
        F.count("*").alias("contacts"), F.count_if(F.col("responded")).alias("responses")
    )
    campaigns = distinct_table(t, "campaigns").select("campaign_id", "campaign_type", "budget")
    return per.join(campaigns, "campaign_id")


def campaign_efficiency(t: Tables, budget_per: str = "contact") -> DataFrame:
    """Contacts, responses, response rate and cost per response by campaign type, highest rate first.

    ``budget_per="contact"`` adds a campaign's budget once per contact, the convention of
    the published indicator; ``budget_per="campaign"`` counts each contacted campaign's
    budget once, which gives the true cost per response.
    """
    if budget_per not in ("contact", "campaign"):
        raise ValueError("budget_per is 'contact' or 'campaign'")
    per = _contacts_per_campaign(t)
    spent = F.col("budget") * F.col("contacts") if budget_per == "contact" else F.col("budget")
    return (
        per.groupBy("campaign_type")
        .agg(
            F.sum("contacts").cast("bigint").alias("contacts"),
            F.sum("responses").cast("bigint").alias("responses"),
            F.sum(spent).alias("spent"),
        )
        .select(
            "campaign_type",
            "contacts",
            "responses",
            percent("responses", "contacts").alias("response_rate_pct"),
            ratio("spent", "responses").alias("cost_per_response"),
        )
        .orderBy(F.desc_nulls_last("response_rate_pct"), "campaign_type")
    )


def campaign_efficiency_campaign_budget(t: Tables) -> DataFrame:
    """Campaign efficiency with each contacted campaign's budget counted once."""
    return campaign_efficiency(t, budget_per="campaign")


def campaign_response_by_segment(t: Tables) -> DataFrame:
    """Response rate of campaign contacts by campaign type and customer segment."""
    contacts = distinct_table(t, "campaign_contacts")
    campaigns = distinct_table(t, "campaigns").select("campaign_id", "campaign_type")
    customers = distinct_table(t, "customers").select("customer_id", "segment")
    return (
        contacts.join(campaigns, "campaign_id")
        .join(customers, "customer_id")
        .groupBy("campaign_type", "segment")
        .agg(F.count("*").alias("contacts"), F.count_if(F.col("responded")).alias("responses"))
        .withColumn("response_rate_pct", percent("responses", "contacts"))
    )


def campaign_attributed_revenue(t: Tables) -> DataFrame:
    """Completed revenue of responding contacts during each campaign's run, against its budget.

    Orders are first summed per customer and day, so the walk-in customer's many orders
    reach the join with responders as at most one row per day.
    """
    campaigns = distinct_table(t, "campaigns").select("campaign_id", "starts_on", "ends_on", "budget")
    responders = (
        distinct_table(t, "campaign_contacts")
        .filter(F.col("responded"))
        .select("campaign_id", "customer_id")
        .distinct()
    )
    lines = distinct_lines(t).withColumn("net", net_amount()).groupBy("order_id").agg(F.sum("net").alias("net"))
    daily = (
        orders_with_status(t, dated=True)
        .join(lines, "order_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum("net").alias("net"))
    )
    windows = responders.join(campaigns.select("campaign_id", "starts_on", "ends_on"), "campaign_id")
    attributed = (
        windows.join(daily, "customer_id")
        .filter(F.col("order_date").between(F.col("starts_on"), F.col("ends_on")))
        .groupBy("campaign_id")
        .agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))
    )
    reach = responders.groupBy("campaign_id").agg(F.count("*").alias("responders"))
    net = F.coalesce(F.col("net"), F.lit(0))
    return (
        campaigns.join(reach, "campaign_id", "left")
        .join(attributed, "campaign_id", "left")
        .select(
            "campaign_id",
            F.coalesce(F.col("responders"), F.lit(0)).cast("bigint").alias("responders"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("attributed_orders"),
            round_money(net).alias("attributed_net"),
            "budget",
            percent(net, F.col("budget")).alias("return_pct"),
        )
    )


WALK_IN = 1  # the customer_id all anonymous buyers share


def _spend_by_period(daily: DataFrame, periods: DataFrame, who: list[str]) -> DataFrame:
    """Spend before and during each campaign, as differences of running sums.

    ``daily``: net per day, for each value of ``who``; ``periods``: campaign_id, starts_on, ends_on and
    ``who``. Each period asks for three running sums, those at its ends; they stand among the
    purchases in order of day, so one pass answers all, however long and overlapping the periods.
    """
    length = F.datediff("ends_on", "starts_on") + 1
    asked = periods.select(
        *who,
        "campaign_id",
        F.inline(
            F.array(
                F.struct(F.col("ends_on").alias("day"), F.lit(1).alias("during"), F.lit(0).alias("before")),
                F.struct(F.date_sub("starts_on", 1).alias("day"), F.lit(-1).alias("during"), F.lit(1).alias("before")),
                F.struct(F.date_sub("starts_on", length + 1).alias("day"), F.lit(0).alias("during"), F.lit(-1).alias("before")),
            )
        ),
    )
    days = daily.select(*who, F.col("order_date").alias("day"), "net").unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*who).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("running", F.coalesce(F.sum("net").over(so_far), F.lit(0)))
        .where("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(F.sum(F.col("running") * F.col("before")).alias("before"), F.sum(F.col("running") * F.col("during")).alias("during"))
    )


def campaign_uplift(t: Tables) -> DataFrame:
    """Change in mean spend of contacted customers against the change among all others, per campaign.

    The days before a campaign are as many as it ran. The others' spend is everybody's less that of
    the contacted, so nobody is joined with campaigns that did not reach them.
    """
    people = t["customers"].select("customer_id").where(F.col("customer_id") != WALK_IN).distinct()
    campaigns = distinct_table(t, "campaigns").where("starts_on <= ends_on").select("campaign_id", "starts_on", "ends_on")
    reached = t["campaign_contacts"].select("campaign_id", "customer_id").distinct().join(people, "customer_id")
    lines = distinct_lines(t).withColumn("net", net_amount()).groupBy("order_id").agg(F.sum("net").alias("net"))
    daily = (
        orders_with_status(t, dated=True)
        .where(F.col("customer_id") != WALK_IN)
        .join(lines, "order_id")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("net").cast("decimal(38,6)").alias("net"))
        .join(people, "customer_id")
    )
    contacted = _spend_by_period(daily, reached.join(campaigns, "campaign_id"), ["customer_id"])
    # One row a day is left of everybody's purchases, few enough for one running sum.
    everybody = daily.groupBy("order_date").agg(F.sum("net").alias("net")).withColumn("all", F.lit(True))
    total = _spend_by_period(everybody, campaigns.withColumn("all", F.lit(True)), ["all"])
    sizes = reached.groupBy("campaign_id").agg(F.count("*").alias("contacted"))

    def amount(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(30,6)")

    spent = (
        campaigns.select("campaign_id")
        .join(sizes, "campaign_id", "left")
        .join(contacted.toDF("campaign_id", "c_before", "c_during"), "campaign_id", "left")
        .join(total.toDF("campaign_id", "t_before", "t_during"), "campaign_id", "left")
        .select(
            "campaign_id",
            F.coalesce("contacted", F.lit(0)).cast("bigint").alias("contacted"),
            (F.lit(people.count()) - F.coalesce("contacted", F.lit(0))).cast("bigint").alias("others"),
            *[amount(f"c_{period}").alias(f"c_{period}") for period in ("before", "during")],
            *[(amount(f"t_{period}") - amount(f"c_{period}")).cast("decimal(30,6)").alias(f"o_{period}") for period in ("before", "during")],
        )
    )
    change = [(F.col(f"{group}_during") - F.col(f"{group}_before")).cast("decimal(30,6)") for group in ("c", "o")]
    return spent.select(
        "campaign_id",
        "contacted",
        "others",
        ratio("c_before", "contacted").alias("contacted_before"),
        ratio("c_during", "contacted").alias("contacted_during"),
        ratio("o_before", "others").alias("others_before"),
        ratio("o_during", "others").alias("others_during"),
        ratio(change[0] * F.col("others") - change[1] * F.col("contacted"), F.col("contacted") * F.col("others")).alias("uplift"),
    )


CAMPAIGN_EFFICIENCY_SQL = (
    f"WITH {S.DISTINCT_TABLES}, j AS (SELECT cp.campaign_type, cp.budget, cc.responded FROM cc "
    "JOIN cp ON cc.campaign_id = cp.campaign_id), g AS (SELECT campaign_type, count(*) AS contacts, "
    "count(*) FILTER (WHERE responded) AS responses, sum(budget) AS spent FROM j GROUP BY campaign_type) "
    "SELECT campaign_type, CAST(contacts AS BIGINT) AS contacts, CAST(responses AS BIGINT) AS responses, "
    f"{S.percent('responses', 'contacts')} AS response_rate_pct, {S.ratio('spent', 'responses')} AS cost_per_response "
    "FROM g ORDER BY response_rate_pct DESC NULLS LAST, campaign_type"
)

CAMPAIGN_EFFICIENCY_CAMPAIGN_BUDGET_SQL = (
    f"WITH {S.DISTINCT_TABLES}, j AS (SELECT cp.campaign_type, cc.responded FROM cc "
    "JOIN cp ON cc.campaign_id = cp.campaign_id), b AS (SELECT campaign_type, sum(budget) AS spent FROM cp "
    "WHERE campaign_id IN (SELECT campaign_id FROM cc) GROUP BY campaign_type), "
    "g AS (SELECT campaign_type, count(*) AS contacts, count(*) FILTER (WHERE responded) AS responses "
    "FROM j GROUP BY campaign_type) SELECT g.campaign_type, CAST(contacts AS BIGINT) AS contacts, "
    f"CAST(responses AS BIGINT) AS responses, {S.percent('responses', 'contacts')} AS response_rate_pct, "
    f"{S.ratio('b.spent', 'responses')} AS cost_per_response FROM g JOIN b ON g.campaign_type = b.campaign_type "
    "ORDER BY response_rate_pct DESC NULLS LAST, campaign_type"
)

CAMPAIGN_RESPONSE_BY_SEGMENT_SQL = (
    f"WITH {S.DISTINCT_TABLES}, g AS (SELECT cp.campaign_type, cu.segment, count(*) AS contacts, "
    "count(*) FILTER (WHERE cc.responded) AS responses FROM cc JOIN cp ON cc.campaign_id = cp.campaign_id "
    "JOIN cu ON cc.customer_id = cu.customer_id GROUP BY 1, 2) SELECT campaign_type, segment, "
    "CAST(contacts AS BIGINT) AS contacts, CAST(responses AS BIGINT) AS responses, "
    f"{S.percent('responses', 'contacts')} AS response_rate_pct FROM g"
)

CAMPAIGN_ATTRIBUTED_REVENUE_SQL = (
    f"WITH {S.DISTINCT_TABLES}, r AS (SELECT DISTINCT campaign_id, customer_id FROM cc WHERE responded), "
    f"n AS (SELECT order_id, sum({S.net()}) AS net FROM ol GROUP BY order_id), "
    "o AS (SELECT so.order_id, so.customer_id, so.order_date, n.net FROM so LEFT JOIN n ON so.order_id = n.order_id "
    "WHERE so.status = 'completed' AND so.order_date IS NOT NULL), "
    "a AS (SELECT r.campaign_id, count(DISTINCT o.order_id) AS orders, sum(o.net) AS net FROM r "
    "JOIN cp ON r.campaign_id = cp.campaign_id JOIN o ON o.customer_id = r.customer_id "
    "AND o.order_date BETWEEN cp.starts_on AND cp.ends_on GROUP BY r.campaign_id), "
    "k AS (SELECT campaign_id, count(*) AS responders FROM r GROUP BY campaign_id) "
    "SELECT cp.campaign_id, CAST(coalesce(k.responders, 0) AS BIGINT) AS responders, "
    f"CAST(coalesce(a.orders, 0) AS BIGINT) AS attributed_orders, {S.money('coalesce(a.net, 0)')} AS attributed_net, "
    f"cp.budget, {S.percent('coalesce(a.net, 0)', 'cp.budget')} AS return_pct FROM cp "
    "LEFT JOIN k ON cp.campaign_id = k.campaign_id LEFT JOIN a ON cp.campaign_id = a.campaign_id"
)

CAMPAIGN_UPLIFT_SQL = (
    f"WITH {S.DISTINCT_TABLES}, p AS (SELECT DISTINCT customer_id FROM cu WHERE customer_id <> 1), "
    f"d AS (SELECT so.customer_id, so.order_date, {S.net('ol')} AS net FROM so JOIN ol USING (order_id) "
    "JOIN p ON p.customer_id = so.customer_id WHERE so.status = 'completed'), "
    "k AS (SELECT DISTINCT cc.campaign_id, cc.customer_id FROM cc JOIN p USING (customer_id)), "
    "w AS (SELECT campaign_id, starts_on, ends_on, starts_on - CAST(ends_on - starts_on + 1 AS INTEGER) AS before_on, "
    "(SELECT count(*) FROM k WHERE k.campaign_id = cp.campaign_id) AS contacted, (SELECT count(*) FROM p) AS people "
    "FROM cp WHERE starts_on <= ends_on), "
    "s AS (SELECT w.campaign_id, w.contacted, w.people - w.contacted AS others, "
    "coalesce(sum(d.net) FILTER (WHERE d.order_date < w.starts_on AND k.customer_id IS NOT NULL), 0) AS cb, "
    "coalesce(sum(d.net) FILTER (WHERE d.order_date >= w.starts_on AND k.customer_id IS NOT NULL), 0) AS cd, "
    "coalesce(sum(d.net) FILTER (WHERE d.order_date < w.starts_on AND k.customer_id IS NULL), 0) AS ob, "
    "coalesce(sum(d.net) FILTER (WHERE d.order_date >= w.starts_on AND k.customer_id IS NULL), 0) AS od "
    "FROM w LEFT JOIN d ON d.order_date BETWEEN w.before_on AND w.ends_on "
    "LEFT JOIN k ON k.campaign_id = w.campaign_id AND k.customer_id = d.customer_id GROUP BY ALL) "
    f"SELECT campaign_id, contacted, others, {S.ratio('cb', 'contacted')} AS contacted_before, "
    f"{S.ratio('cd', 'contacted')} AS contacted_during, {S.ratio('ob', 'others')} AS others_before, "
    f"{S.ratio('od', 'others')} AS others_during, "
    f"{S.ratio('(cd - cb) * others - (od - ob) * contacted', 'contacted * others')} AS uplift FROM s"
)
