"""One planted violation per kind of rule: each is found, and clean rows raise nothing."""

from __future__ import annotations

import pytest

from tests.fixtures import golden, model, table
from tillbook.operators import quality


def counts(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


@pytest.fixture(scope="module")
def clean(spark):
    t = golden(spark)
    t["providers"] = table(spark, "providers", ("provider_id",), [(1,)])
    t["payments"] = table(spark, "payments", ("payment_id", "order_id"), [(1, 1)])
    return t


def test_clean_model_breaks_no_rule(clean):
    report = counts(quality.validate_model(clean))
    assert len(report) > 100
    assert {k: v for k, v in report.items() if v} == {}
    quality.validate_model(clean, strict=True)


def test_null_status_is_not_also_off_list(spark, clean):
    t = dict(clean, sales_orders=table(spark, "sales_orders", ("order_id", "status"), [(1, None), (2, "completed")]))
    report = counts(quality.validate_model(t))
    assert report[("sales_orders", "not_null:status")] == 1
    assert report[("sales_orders", "allowed:status")] == 0
    assert [tuple(r) for r in quality.check_not_null(t).collect()] == [("sales_orders", "1", "status")]


def test_repeated_keys(spark, clean):
    t = dict(
        clean,
        sales_orders=table(spark, "sales_orders", ("order_id", "store_id"), [(1, 1), (1, 2), (2, 1), (2, 1)]),
        inventory=table(spark, "inventory", ("product_id", "store_id", "on_hand"), [(1, 1, 2), (1, 1, 3)]),
    )
    report = counts(quality.validate_model(t))
    assert report[("sales_orders", "unique:order_id")] == 1
    assert report[("inventory", "unique:product_id,store_id")] == 1
    found = {(r.table_name, r.key_value): (r.rows, r.distinct_rows) for r in quality.check_unique_keys(t).collect()}
    assert found[("sales_orders", "1")] == (2, 2)
    assert found[("sales_orders", "2")] == (2, 1)
    assert found[("inventory", "1,1")] == (2, 2)


def test_orphan_line(spark, clean):
    lines = table(spark, "order_lines", ("line_id", "order_id"), [(1, 1), (2, 999), (3, 999), (4, None)])
    t = dict(clean, order_lines=lines)
    assert counts(quality.validate_model(t))[("order_lines", "references:order_id->sales_orders")] == 2
    fk = {(r.child_table, r.child_column): (r.orphan_rows, r.orphan_values) for r in quality.check_foreign_keys(t).collect()}
    assert fk[("order_lines", "order_id")] == (2, 1)
    assert len(fk) == 13


def test_off_list_values_exactly_as_stored(spark, clean):
    t = dict(
        clean,
        customers=table(spark, "customers", ("customer_id", "segment"), [(1, "Vip"), (2, "vip")]),
        sales_orders=table(spark, "sales_orders", ("order_id", "channel"), [(1, "both"), (2, "store ")]),
    )
    found = {(r.column_name, r.value): r.rows for r in quality.check_allowed_values(t).collect()}
    assert found == {("segment", "Vip"): 1, ("channel", "both"): 1, ("channel", "store "): 1}


def test_bounds_are_inclusive_where_declared(spark, clean):
    t = dict(
        clean,
        order_lines=table(
            spark,
            "order_lines",
            ("line_id", "quantity", "discount_pct"),
            [(1, 0, "10"), (2, 1, "100.01"), (3, 1, "100"), (4, 1, None)],
        ),
        inventory=table(spark, "inventory", ("product_id", "store_id", "on_hand"), [(1, 1, -1), (1, 2, 0)]),
        providers=table(spark, "providers", ("provider_id", "rating"), [(1, "5.0"), (2, "5.1")]),
    )
    found = {(r.table_name, r.column_name): r.violations for r in quality.check_ranges(t).collect()}
    assert found[("order_lines", "quantity")] == 1
    assert found[("order_lines", "discount_pct")] == 1
    assert found[("inventory", "on_hand")] == 1
    assert found[("providers", "rating")] == 1
    assert len(found) == 12


def test_campaign_order(spark, clean):
    t = dict(
        clean,
        campaigns=table(
            spark,
            "campaigns",
            ("campaign_id", "starts_on", "ends_on"),
            [(1, "2024-02-01", "2024-01-31"), (2, "2024-02-01", "2024-02-01")],
        ),
    )
    assert [r.campaign_id for r in quality.check_campaign_dates(t).collect()] == [1]
    assert counts(quality.validate_model(t))[("campaigns", "order:ends_on>=starts_on")] == 1


def test_type_fit(spark, clean):
    t = dict(
        clean,
        stores=table(spark, "stores", ("store_id", "name"), [(1, "x" * 101), (2, "é" * 100)]),
        order_lines=table(spark, "order_lines", ("line_id", "unit_price"), [(1, "123456789.00"), (2, "99999999.99")]),
    )
    found = {(r.table_name, r.column_name): r.violations for r in quality.check_type_fit(t).collect()}
    assert found[("stores", "name")] == 1
    assert found[("order_lines", "unit_price")] == 1
    assert len(found) == 19


def test_strict_mode_raises(spark, clean):
    t = dict(clean, sales_orders=table(spark, "sales_orders", ("order_id", "status"), [(1, "done")]))
    with pytest.raises(ValueError, match="allowed:status"):
        quality.validate_model(t, strict=True)


def test_defaults_fill_missing_and_null(spark):
    lines = table(spark, "order_lines", ("line_id", "discount_pct"), [(1, None), (2, "5")])
    filled = quality.apply_defaults(lines, "order_lines")
    assert [str(r.discount_pct) for r in filled.orderBy("line_id").collect()] == ["0.00", "5.00"]
    assert quality.apply_defaults(filled, "order_lines").collect() == filled.collect()
    dropped = quality.apply_defaults(lines.drop("discount_pct"), "order_lines")
    assert {str(r.discount_pct) for r in dropped.collect()} == {"0.00"}
    contacts = table(spark, "campaign_contacts", ("campaign_id", "customer_id", "responded"), [(1, 1, None)])
    assert quality.apply_defaults(contacts, "campaign_contacts").first().responded is False


def test_model_helper_builds_valid_rows(spark):
    assert model(spark, {})["stores"].count() == 1


def test_raw_text_values_that_do_not_fit_their_type(spark, tmp_path):
    from tillbook.sources.raw import load_table

    path = tmp_path / "order_lines.csv"
    path.write_text(
        "line_id,order_id,product_id,quantity,unit_price,discount_pct\n"
        "1,1,1,2,5.025,0\n"
        "2,1,1,two,10.00,0\n"
        "3,1,1,1,123456789012.00,0\n"
        "4,1,1,1,10.00,\n"
    )
    raw = load_table(spark, "order_lines", str(path), fmt="csv", raw=True)
    found = {r.column_name: r.violations for r in quality.check_castable(raw, "order_lines").collect()}
    assert found == {"line_id": 0, "order_id": 0, "product_id": 0, "quantity": 1, "unit_price": 1, "discount_pct": 0}
    stores = tmp_path / "stores.csv"
    stores.write_text("store_id,name,city,region,opened_on\n1,A,B,C,2024-02-30\n2,A,B,C,2024-02-29\n")
    raw = load_table(spark, "stores", str(stores), fmt="csv", raw=True)
    assert {r.column_name: r.violations for r in quality.check_castable(raw, "stores").collect()}["opened_on"] == 1
    typed = load_table(spark, "order_lines", str(tmp_path / "order_lines.csv"), fmt="csv")
    with pytest.raises(Exception):
        typed.collect()
