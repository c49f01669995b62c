"""Approximations within their bounds, models against brute-force versions and planted data."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import table
from tillbook.operators import approx, customers
from tillbook.operators.sales import order_totals
from tillbook.sources.raw import read_model


@pytest.fixture(scope="module")
def sf001(spark, data_dir):
    return read_model(spark, os.path.join(data_dir, "sf0.01"))


def test_distinct_customers_within_five_percent(sf001):
    est = {r.month: r.approx_customers for r in approx.approx_distinct_customers_by_month(sf001).collect()}
    exact = {r.month: r.customers for r in approx.distinct_buyers_exact(sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_one_percent(sf001):
    totals = order_totals(sf001).filter(F.col("total").isNotNull())
    by_channel = {}
    for r in totals.select("channel", "total").collect():
        by_channel.setdefault(r.channel, []).append(float(r.total))
    for r in approx.approx_order_total_quantiles(sf001).collect():
        values = sorted(by_channel[r.channel])
        assert r.orders == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(est - exact) <= 0.01 * abs(exact)


def test_heavy_hitters(sf001):
    from tillbook.operators.sales import sales_lines

    counts = {r.product_id: r["count"] for r in sales_lines(sf001).groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r.product_id: r.lines for r in approx.approx_heavy_hitter_products(sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def _kmeans_brute_force(rows, k=4, rounds=100):
    rows = sorted(rows, key=lambda r: (r.monetary, r.customer_id))
    x = np.array([[r.x1, r.x2, r.x3] for r in rows])
    n = len(rows)
    centres = np.array([x[math.ceil(n * (2 * j - 1) / (2 * k)) - 1] for j in range(1, k + 1)])
    assigned = None
    for _ in range(rounds):
        new = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
        if assigned is not None and (new == assigned).all():
            break
        assigned = new
        for j in range(k):
            if (assigned == j).any():
                centres[j] = x[assigned == j].mean(0)
    dist = np.sqrt(((x - centres[assigned]) ** 2).sum(1))
    return {r.customer_id: (int(c), float(d)) for r, c, d in zip(rows, assigned, dist)}


def test_name_duplicates_ignore_case_blanks_and_accents(spark):
    # Made-up registrations of one person under three ids, and one other person.
    t = {
        "customers": table(
            spark,
            "customers",
            ("customer_id", "name", "city"),
            [(7, "José  Pérez", "Málaga"), (3, " jose perez", "MALAGA "), (9, "JOSE PÉREZ", "malaga"), (4, "Ana", "Málaga")],
        )
    }
    got = {r.customer_id: (r.match_key, r.group_size, r.first_customer_id) for r in customers.customer_name_duplicates(t).collect()}
    assert got == {c: ("jose perez|malaga", 3, 3) for c in (3, 7, 9)}


def test_name_duplicates_match_brute_force(sf001):
    import unicodedata

    def normal(text):
        bare = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        return " ".join(bare.lower().split())

    groups = {}
    for r in sf001["customers"].distinct().collect():
        groups.setdefault(f"{normal(r.name)}|{normal(r.city)}", set()).add(r.customer_id)
    want = {c: (k, len(ids), min(ids)) for k, ids in groups.items() if len(ids) > 1 for c in ids}
    got = {r.customer_id: (r.match_key, r.group_size, r.first_customer_id) for r in customers.customer_name_duplicates(sf001).collect()}
    assert got == want and len(got) > 0
