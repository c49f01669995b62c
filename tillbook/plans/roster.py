"""Loading the staff roster, which comes from another system than the sales tables.

Rows that break a rule are set aside with the rules they break. Sellers named by orders but
missing from the roster are found at the same time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import sqltext as S
from tillbook.model import SPECS
from tillbook.plans.load import distinct_by_key, flag_rows
from tillbook.session import checkpointed
from tillbook.sources.raw import distinct_table
from tillbook.sources.store import VersionedStore

Tables = Mapping[str, DataFrame]

COLUMNS = ("employee_id", "name", "job_title", "store_id", "salary", "hired_on", "active")
LENGTHS = {"name": 150, "job_title": 100}


def staff_rules(employees: DataFrame, stores: DataFrame) -> DataFrame:
    """``employees`` with ``broken_rules``, their names in order; ``stores`` holds the accepted stores."""
    known = stores.select("store_id", F.lit(True).alias("known_store")).distinct()
    broken = {f"length:{name}": F.length(name) > most for name, most in LENGTHS.items()}
    broken |= {f"not_null:{name}": F.col(name).isNull() for name in COLUMNS}
    broken |= {
        "range:salary": F.col("salary") <= 0,
        "references:store_id->stores": F.col("store_id").isNotNull() & F.col("known_store").isNull(),
    }
    named = F.array_compact(F.array(*[F.when(broken[name], F.lit(name)) for name in sorted(broken)]))
    return (
        employees.select(*COLUMNS).distinct().withColumn("active", F.coalesce("active", F.lit(True)))
        .join(known, "store_id", "left")
        .select(*COLUMNS, F.array_join(named, ",").alias("broken_rules"))
    )


def load_staff_roster(spark: SparkSession, t: Tables, employees: DataFrame, root: str) -> DataFrame:
    """Write accepted and rejected staff, and tell of everyone on the roster or on an order how they fared."""
    stores = flag_rows(SPECS["stores"], distinct_by_key(SPECS["stores"], t["stores"]), {}).where("size(_rules) = 0")
    checked = checkpointed(staff_rules(employees, stores))
    store = VersionedStore(spark, root)
    version = store.new_version()
    checked.where("broken_rules = ''").select(*COLUMNS).write.parquet(f"{version}/employees")
    checked.where("broken_rules != ''").write.parquet(f"{version}/rejected_employees")
    store.mark_complete(version)
    orders = distinct_table(t, "sales_orders").groupBy("employee_id").agg(F.count("*").alias("orders"))
    state = F.when(F.col("broken_rules").isNull(), "missing").when(F.col("broken_rules") != "", "rejected").otherwise("loaded")
    return checked.select("employee_id", "broken_rules").join(orders, "employee_id", "full_outer").select(
        "employee_id",
        state.alias("state"),
        F.coalesce("broken_rules", F.lit("")).alias("broken_rules"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


_BROKEN = {f"length:{name}": f"length({name}) > {most}" for name, most in LENGTHS.items()}
_BROKEN |= {f"not_null:{name}": f"{name} IS NULL" for name in COLUMNS if name != "active"}
_BROKEN |= {
    "range:salary": "salary <= 0",
    "references:store_id->stores": "store_id NOT IN (SELECT store_id FROM st WHERE length(name) <= 100 AND length(city) <= 100 "
    "AND length(region) <= 50 AND opened_on IS NOT NULL)",
}
LOAD_STAFF_ROSTER_SQL = f"""
WITH {S.DISTINCT_TABLES},
e AS (SELECT employee_id, concat_ws(',', {", ".join(f"CASE WHEN {_BROKEN[rule]} THEN '{rule}' END" for rule in sorted(_BROKEN))}) AS broken
      FROM (SELECT DISTINCT * FROM employees)),
o AS (SELECT employee_id, count(*) AS orders FROM so GROUP BY employee_id)
SELECT coalesce(e.employee_id, o.employee_id) AS employee_id,
       CASE WHEN e.employee_id IS NULL THEN 'missing' WHEN e.broken = '' THEN 'loaded' ELSE 'rejected' END AS state,
       coalesce(e.broken, '') AS broken_rules, coalesce(o.orders, 0) AS orders
FROM e FULL JOIN o ON e.employee_id = o.employee_id
"""
