"""Loading, replacing and laying out tables: round trips, reruns and refusals."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden, table
from tillbook import jobs
from tillbook.model import SPECS
from tillbook.plans import publish
from tillbook.sources import raw, writers
from tillbook.sources.store import VersionedStore


def write_raw(t, folder):
    for name, df in t.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    """The golden model with a repeated order, an off-list status and a line of an unknown order."""
    t = golden(spark)
    t["providers"] = table(spark, "providers", ("provider_id",), [(1,)])
    t["payments"] = table(spark, "payments", ("payment_id", "order_id"), [(1, 1)])
    orders = t["sales_orders"]
    t["sales_orders"] = orders.unionByName(orders.filter("order_id = 1")).unionByName(
        orders.filter("order_id = 2").withColumn("order_id", F.lit(9).cast("bigint")).withColumn("status", F.lit("done"))
    )
    lines = t["order_lines"]
    t["order_lines"] = lines.unionByName(
        lines.filter("line_id = 1").withColumns({"line_id": F.lit(20).cast("bigint"), "order_id": F.lit(9).cast("bigint")})
    ).unionByName(lines.filter("line_id = 2").withColumns({"line_id": F.lit(21).cast("bigint"), "order_id": F.lit(999).cast("bigint")}))
    return write_raw(t, str(tmp_path_factory.mktemp("raw")))


def summary(df):
    return {r.table_name: (r.rows_read, r.duplicates_dropped, r.rows_rejected, r.rows_loaded) for r in df.collect()}


def test_upsert_by_key(spark, tmp_path):
    schema = "k bigint, v string, w string"
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema)
    updates = spark.createDataFrame([(2, "c", "z"), (3, "d", "q")], schema)
    merged = writers.upsert(target, updates, ["k"], ["v"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a", "x"), (2, "c", "y"), (3, "d", "q")]
    merged.write.parquet(str(tmp_path / "m1"))
    again = writers.upsert(spark.read.parquet(str(tmp_path / "m1")), updates, ["k"], ["v"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    assert sorted(tuple(r) for r in writers.upsert(None, updates, ["k"], ["v"]).collect()) == [(2, "c", "z"), (3, "d", "q")]
    with pytest.raises(writers.DuplicateUpdateKey):
        writers.upsert(target, updates.unionByName(spark.createDataFrame([(3, "e", "q")], schema)), ["k"], ["v"])


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 100003).alias("line_id"))
    one = writers.assign_ids(df.coalesce(1), "new_id", ["line_id"]).collect()
    seven = writers.assign_ids(df.repartition(7), "new_id", ["line_id"]).collect()
    assert sorted(tuple(r) for r in one) == sorted(tuple(r) for r in seven)
    assert sorted(r.new_id for r in one) == list(range(1, 1001))
    ordered = sorted(one, key=lambda r: r.line_id)
    assert [r.new_id for r in ordered] == list(range(1, 1001))


def test_clustered_layout_round_trip(spark, tmp_path):
    orders = table(
        spark,
        "sales_orders",
        ("order_id", "store_id", "customer_id", "order_date"),
        [(1, 2, 5, "2024-01-15"), (2, 1, 9, "2024-01-02"), (3, 1, 3, "2024-02-01"), (4, 1, 1, None)],
    )
    path = str(tmp_path / "clustered")
    schema = writers.write_clustered(orders, path)
    folders = sorted(p for p in os.listdir(path) if p.startswith("order_month="))
    assert folders == ["order_month=2024-01-01", "order_month=2024-02-01", "order_month=__HIVE_DEFAULT_PARTITION__"]
    back = writers.read_clustered(spark, path, schema)
    assert sorted(tuple(r)[:7] for r in back.collect()) == sorted(tuple(r) for r in orders.collect())
    january = spark.read.parquet(f"{path}/order_month=2024-01-01")
    assert [(r.store_id, r.customer_id) for r in january.collect()] == [(1, 9), (2, 5)]
    assert back.filter("order_id = 4").first().order_month is None
    assert back.filter("order_id = 1").first().order_month == date(2024, 1, 1)


def test_load_table_refuses_missing_or_mistyped_columns(spark, tmp_path):
    lines = table(spark, "order_lines", ("line_id",), [(1,)])
    lines.drop("quantity").write.parquet(str(tmp_path / "a"))
    with pytest.raises(raw.SchemaMismatch, match="quantity is missing"):
        raw.load_table(spark, "order_lines", str(tmp_path / "a"))
    lines.withColumn("quantity", F.lit("many")).write.parquet(str(tmp_path / "b"))
    with pytest.raises(raw.SchemaMismatch, match="quantity is stored as string"):
        raw.load_table(spark, "order_lines", str(tmp_path / "b"))
    lines.withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "c"))
    assert raw.load_table(spark, "order_lines", str(tmp_path / "c")).columns == [c for c, _ in raw.SPECS["order_lines"].columns]


def test_publish_skips_a_published_group(spark, dirty, tmp_path):
    t = raw.read_model(spark, dirty)
    root = str(tmp_path / "published")
    first = sorted(tuple(r) for r in publish.publish_indicators(spark, t, root, "commercial").collect())
    version = VersionedStore(spark, f"{root}/commercial").current()
    again = sorted(tuple(r) for r in publish.publish_indicators(spark, t, root, "commercial").collect())
    assert first == again and len(first) == 6
    assert VersionedStore(spark, f"{root}/commercial").current() == version
    forced = publish.publish_indicators(spark, t, root, "commercial", force=True).collect()
    assert sorted(tuple(r) for r in forced) == first
    assert VersionedStore(spark, f"{root}/commercial").current() != version
    assert len(publish.publish_indicators(spark, t, root).collect()) == 12


def test_published_tables_equal_direct_results(spark, dirty, tmp_path):
    from tillbook.operators import sales

    t = raw.read_model(spark, dirty)
    root = str(tmp_path / "published")
    publish.publish_indicators(spark, t, root, "commercial")
    version = VersionedStore(spark, f"{root}/commercial").current()
    for name in ("net_revenue_by_month", "average_ticket_by_channel", "top_products"):
        published = sorted(tuple(r) for r in spark.read.parquet(f"{version}/{name}").collect())
        direct = sorted(tuple(r) for r in getattr(sales, name)(t).collect())
        assert published == direct


def test_prepared_tables_join_without_a_shuffle(spark, dirty, tmp_path):
    import contextlib
    import io

    from tillbook.operators import sales

    t = raw.read_model(spark, dirty)
    shared = raw.bucket_by_key(spark, t, str(tmp_path / "prepared"), {"sales_orders": ("order_id",), "order_lines": ("order_id",)})
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            sales.sales_lines(shared).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    text = out.getvalue()
    assert "SortMergeJoin" in text and "Exchange" not in text
    assert sorted(tuple(r) for r in sales.sales_lines(shared).collect()) == sorted(tuple(r) for r in sales.sales_lines(t).collect())


def test_run_sql_sees_every_table(spark, dirty):
    t = raw.read_model(spark, dirty)
    out = publish.run_sql(spark, t, "SELECT count(*) AS n FROM sales_orders JOIN stores USING (store_id)")
    assert out.first().n == t["sales_orders"].join(t["stores"], "store_id").count()


def test_jobs_find_what_earlier_runs_left(spark, dirty):
    assert [r.reloaded for r in jobs.ensure_model_loaded(spark, dirty).collect()] == [True, True]
    assert [(r.row_count, r.reloaded) for r in jobs.ensure_model_loaded(spark, dirty).collect()] == [(8, False), (8, False)]
    # A resumed stream has nothing new to read and keeps what it delivered.
    first = sorted(jobs.stream_dedupe_order_lines(spark, dirty).collect())
    assert sorted(jobs.stream_dedupe_order_lines(spark, dirty).collect()) == first and len(first) > 0


def test_defaults_are_added_for_missing_columns(spark, dirty, tmp_path):
    for name, column in (("order_lines", "discount_pct"), ("campaign_contacts", "responded")):
        spark.read.parquet(f"{dirty}/{name}.parquet").drop(column).write.parquet(f"{tmp_path}/{name}.parquet")
    filled = jobs.apply_defaults(spark, str(tmp_path))
    assert filled.columns == SPECS["order_lines"].column_names
    assert filled.count() > 0 and filled.filter("discount_pct IS NULL OR discount_pct != 0").count() == 0


def test_publishing_leaves_no_tables_in_the_catalog(spark, dirty, tmp_path):
    before = {x.name for x in spark.catalog.listTables()}
    publish.publish_indicators(spark, raw.read_model(spark, dirty), str(tmp_path), "commercial")
    assert {x.name for x in spark.catalog.listTables()} == before


def test_csv_columns_are_taken_by_name(spark, tmp_path):
    folder = tmp_path / "stores.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("city,store_id,note,region,name,opened_on\nAvila,7,x,Centre,Old Town,2020-01-02\n")
    found = raw.load_table(spark, "stores", str(folder), fmt="csv")
    assert found.schema.names == list(SPECS["stores"].column_names)
    assert [tuple(row) for row in found.collect()] == [(7, "Old Town", "Avila", "Centre", date(2020, 1, 2))]
    (folder / "a.csv").write_text("city,store_id,region,name\nAvila,7,Centre,Old Town\n")
    with pytest.raises(raw.SchemaMismatch, match="stores.opened_on is missing"):
        raw.load_table(spark, "stores", str(folder), fmt="csv")
