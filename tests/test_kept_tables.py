"""Tables that are kept and brought up to date: marts, key maps, histories, merged and reloaded tables."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import defaultdict
from datetime import date, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden, model, table
from tests.test_against_sql import _duck, _normal
from tillbook import jobs
from tillbook.model import SPECS
from tillbook.operators import sales
from tillbook.plans import buyers, history, mart, people, reload, roster
from tillbook.sources.keys import key_map, number_new_keys
from tillbook.sources.raw import read_model
from tillbook.sources.writers import _even_ranges


def files_under(root) -> dict[str, float]:
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names}


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.build_sales_mart, mart.BUILD_SALES_MART_SQL),
        (jobs.erase_inactive_customers, people.ERASE_INACTIVE_CUSTOMERS_SQL),
        (jobs.load_staff_roster, roster.LOAD_STAFF_ROSTER_SQL),
        (lambda spark, root: history.versions(history.order_updates(read_model(spark, root))), history.BUILD_ORDER_HISTORY_SQL),
    ],
    ids=["sales_mart", "erased_customers", "staff_roster", "order_history"],
)
def test_job_matches_sql(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.01")
    tables = _duck(root)
    tables.execute(f"CREATE VIEW employees AS SELECT * FROM read_parquet('{root}/employees.parquet')")
    assert _normal(map(tuple, job(spark, root).collect())) == _normal(tables.execute(sql).fetchall())


# Parts


# Sales mart


def test_refreshed_mart_equals_a_full_one(spark, tmp_path):
    t = golden(spark)
    t["sales_orders"] = t["sales_orders"].unionByName(
        table(spark, "sales_orders", ("order_id", "order_date", "customer_id"), [(20, None, 77), (21, "2024-01-03", 2)])
    )
    t["order_lines"] = t["order_lines"].unionByName(
        table(spark, "order_lines", ("line_id", "order_id", "product_id"), [(20, 20, 999), (21, 21, 1), (22, 404, 1)])
    )
    late = F.col("order_id").isin(3, 20, 21)
    old = t | {name: t[name].where(~late) for name in ("sales_orders", "order_lines")}
    new = t | {name: t[name].where(late) for name in ("sales_orders", "order_lines")}
    root = str(tmp_path / "mart")
    mart.build_sales_mart(spark, old, root)
    untouched = {path: at for path, at in files_under(root).items() if "_part=2024-03" in path}
    report = {row.order_month: tuple(row)[1:4] for row in mart.refresh_sales_mart(spark, new, root).collect()}
    assert report[date(2024, 1, 1)] == (3, 4, True) and report[None] == (0, 1, True) and report[date(2024, 3, 1)] == (1, 1, False)
    assert untouched and untouched.items() <= files_under(root).items()
    finished = rows(mart.sales_mart(spark, root).read())
    assert finished == rows(mart.build_sales_mart(spark, t, str(tmp_path / "full")))
    assert not any(row.rewritten for row in mart.refresh_sales_mart(spark, new, root).collect())
    assert rows(mart.sales_mart(spark, root).read()) == finished
    total = mart.sales_mart(spark, root).read().where("status = 'completed'").agg(F.round(F.sum("net_amount"), 2)).first()[0]
    assert total == sales.net_revenue_total(t).first().net_revenue


# Keys


def test_known_keys_keep_their_numbers(spark, tmp_path):
    known = key_map(spark, str(tmp_path / "ids"))

    def load(number, *keys):
        found = number_new_keys(known, spark.createDataFrame([(k,) for k in keys], "customer_id long"), number)
        return sorted(map(tuple, found.collect()))

    assert load(1, 50, 7, 50, None) == [(7, 1, 1), (50, 2, 1)]
    both = [(3, 3, 2), (7, 1, 1), (9, 4, 2), (50, 2, 1)]
    assert load(2, 9, 7, 3) == both
    assert load(3, 9, 3, 50) == both


# Order history


def test_any_past_day_follows_from_the_updates(spark, tmp_path):
    random_ = random.Random(2)
    first = date(2024, 1, 1)
    updates = [(random_.randint(1, 40), first + timedelta(random_.randint(0, 20)), random_.choice(history.STATES)) for _ in range(200)]
    kept = history.OrderHistory(spark, str(tmp_path))
    assert kept.on(first).count() == 0
    for start in (120, 0, 60, 0):  # late, and partly repeated
        kept.take_in(spark.createDataFrame(updates[start : start + 80], history.UPDATE))
    found = kept.write().collect()
    for day in (first + timedelta(n) for n in (0, 7, 13, 30)):
        states = {}
        for order, at, state in sorted(updates, key=lambda u: (u[1], history.STATES.index(u[2]))):
            if at <= day:
                states[order] = state
        assert {row.order_id: row.state for row in kept.on(day).collect()} == states
        assert len(states) == sum(row.valid_from <= day and (row.valid_to is None or row.valid_to >= day) for row in found)


# People


def test_registrations_of_one_person_become_one(spark, tmp_path):
    t = model(
        spark,
        {
            "customers": (
                ("customer_id", "name", "city", "registered_on", "segment"),
                [(5, "José  Díaz", "Ávila", "2022-01-01", "vip"), (9, "jose diaz ", "avila", "2020-01-01", "new"), (7, " ", "Ávila", "2021-01-01", "new"),
                 (8, "", "Ávila", "2021-01-01", "new"), (5, "José  Díaz", "Ávila", "2022-01-01", "vip")],
            ),
            "sales_orders": (("order_id", "customer_id"), [(1, 5), (2, 9), (2, 9), (3, 404)]),
            "campaign_contacts": (("campaign_id", "customer_id", "responded"), [(1, 5, None), (1, 9, True), (2, 9, False), (3, 404, True)]),
        },
    )
    found = people.merge_customer_registrations(spark, t, str(tmp_path / "once"))
    assert {tuple(row)[:1] + tuple(row)[4:] for row in found.collect()} == {
        (5, date(2020, 1, 1), 2, 2, 2, 1), (7, date(2021, 1, 1), 1, 0, 0, 0), (8, date(2021, 1, 1), 1, 0, 0, 0)
    }
    version = next(p for p in (tmp_path / "once").iterdir())
    written = t | {name: spark.read.parquet(str(version / name)) for name in ("customers", "sales_orders", "campaign_contacts")}
    assert {row.customer_id for row in written["sales_orders"].collect()} == {5, 404}
    people.merge_customer_registrations(spark, written, str(tmp_path / "twice"))
    version = next(p for p in (tmp_path / "twice").iterdir())
    for name in ("customers", "sales_orders", "campaign_contacts"):
        assert rows(spark.read.parquet(str(version / name)).select(*written[name].columns)) == rows(written[name])


def test_merging_equals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")

    def normal(text):
        bare = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        return " ".join(bare.lower().split())

    person = defaultdict(set)
    for key, name, city in duckdb.sql(f"SELECT DISTINCT customer_id, name, city FROM '{root}/customers.parquet'").fetchall():
        person[(normal(name), normal(city)) if normal(name) else key].add(key)
    found = {row.customer_id: row.registrations for row in jobs.merge_customer_registrations(spark, root).collect()}
    assert found == {min(ids): len(ids) for ids in person.values()} and max(found.values()) > 1


# Changed parts


def test_swapped_missing_values_change_the_digest(spark):
    one, other = (spark.createDataFrame([row], "a long, b long") for row in ((None, 5), (5, None)))
    assert reload.content_digests(one, F.lit("x")) != reload.content_digests(other, F.lit("x"))


# Buyers


def test_buyer_estimates_are_close_and_ignore_repeats(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.1")
    t = read_model(spark, root)
    sketches = buyers.buyer_sketches(spark, str(tmp_path / "sketches"))
    split = F.pmod("order_id", F.lit(3))
    for chosen in (split == 0, split > 0, split == 1):
        buyers.add_buyers(sketches, t["sales_orders"].where(chosen))
    found = {(row.region, row.month): row.approx_buyers for row in buyers.active_buyers_by_region(sketches, t["stores"]).collect()}
    exact = {(region, month): count for region, month, count in _duck(root).execute(buyers.ACTIVE_BUYERS_BY_REGION_SQL).fetchall()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] / exact[key] - 1) < 0.05 for key in exact)


# Layout for look-ups


def test_any_lookup_reads_part_of_the_files(spark, data_dir):
    found = jobs.write_orders_for_any_lookup(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len({row.order_id for row in found}) == len(found)
    assert {row.file_no for row in found} <= set(range(1, 65))
    sizes = defaultdict(int)
    for row in found:
        sizes[row.file_no] += 1
    for column in ("order_date", "store_id", "customer_id"):
        held = defaultdict(list)
        for row in found:
            if row[column] is not None:
                held[row.file_no].append(row[column])
        bounds = [(min(own), max(own), sizes[file]) for file, own in held.items()]
        values = {value for own in held.values() for value in own}
        cost = [sum(size for low, high, size in bounds if low <= value <= high) for value in values]
        assert sum(cost) / len(cost) <= 0.5 * len(found)


def test_frequent_values_are_not_divided():
    assert _even_ranges([1, 1, 2, 2, 3, 3, 4, 4], 4) == [1, 2, 3]
    assert _even_ranges([1, 2, 3, 5, 5, 5, 6, 7, 8], 3) == [3, 5]
    assert _even_ranges([7] * 9, 4) == [] == _even_ranges([], 4)
