"""Each DataFrame job against its plain-SQL statement, run by DuckDB over the same raw tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from tillbook.model import TABLES
from tillbook.operators import customers, quality, staff
from tillbook.sources.raw import read_model


def _normal(rows):
    out = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def _sets(data_dir):
    found = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    for candidate in (os.path.join(data_dir, "odd"), odd):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return found


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {root: (read_model(spark, root), _duck(root)) for root in _sets(data_dir)}


def _duck(root):
    con = duckdb.connect()
    for spec in TABLES:
        con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{root}/{spec.name}.parquet')")
    return con


def test_staff_productivity_matches_sql(spark, tables, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t, con = tables[root]
    con.execute(f"CREATE OR REPLACE VIEW employees AS SELECT * FROM read_parquet('{root}/employees.parquet')")
    got = staff.store_staff_productivity(t, spark.read.parquet(f"{root}/employees.parquet"))
    assert _normal(tuple(r) for r in got.collect()) == _normal(con.execute(staff.STORE_STAFF_PRODUCTIVITY_SQL).fetchall())
