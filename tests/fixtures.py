"""Hand-sized retail tables for tests.

Every table is built from its model spec: tests give the columns they care about and
the rest take a valid constant, so a row only breaks the rules a test means it to.
All names, places and amounts here are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillbook.model import SPECS, TABLES

FILLER = {
    "stores": {"name": "Store", "city": "Town", "region": "Centre", "opened_on": date(2020, 1, 1)},
    "customers": {"name": "Ana Ruiz", "segment": "regular", "city": "Town", "registered_on": date(2020, 1, 1)},
    "categories": {"name": "Misc", "department": "General"},
    "providers": {"name": "Supplier", "country": "Spain", "lead_time_days": 5, "rating": Decimal("4.0")},
    "products": {
        "name": "Item",
        "category_id": 1,
        "provider_id": 1,
        "unit_cost": Decimal("1.00"),
        "list_price": Decimal("100.00"),
    },
    "sales_orders": {
        "customer_id": 1,
        "employee_id": 1,
        "store_id": 1,
        "order_date": date(2024, 1, 1),
        "status": "completed",
        "channel": "store",
    },
    "order_lines": {"quantity": 1, "unit_price": Decimal("1.00"), "discount_pct": Decimal("0.00")},
    "payments": {"order_id": 1, "method": "cash", "amount": Decimal("1.00"), "paid_on": date(2024, 1, 1)},
    "inventory": {"on_hand": 1, "min_stock": 0, "last_restocked_on": date(2024, 1, 1)},
    "refunds": {"reason": "other", "refund_date": date(2024, 1, 1), "amount": Decimal("1.00")},
    "campaigns": {
        "name": "Campaign",
        "campaign_type": "email",
        "starts_on": date(2024, 1, 1),
        "ends_on": date(2024, 1, 31),
        "budget": Decimal("1.00"),
        "channel": "both",
    },
    "campaign_contacts": {"responded": False},
}


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    return value


def table(spark: SparkSession, name: str, columns: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    spec = SPECS[name]
    types = dict(spec.columns)
    full = []
    for row in rows:
        given = dict(zip(columns, row))
        full.append(tuple(_coerce(given.get(c, FILLER[name].get(c)), types[c]) for c in spec.column_names))
    return spark.createDataFrame(full, spec.schema)


def model(spark: SparkSession, given: dict[str, tuple[tuple[str, ...], list[tuple]]]) -> dict[str, DataFrame]:
    """All twelve tables; those not in ``given`` hold one valid row keyed 1."""
    out = {}
    for spec in TABLES:
        if spec.name in given:
            cols, rows = given[spec.name]
        else:
            cols, rows = spec.key, [tuple(1 for _ in spec.key)]
        out[spec.name] = table(spark, spec.name, cols, rows)
    return out


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    """Eight orders over four stores, four customers and four products, with refunds, stock and campaigns."""
    return model(
        spark,
        {
            "stores": (("store_id", "name"), [(1, "North"), (2, "South"), (3, "North"), (4, "Idle")]),
            "customers": (("customer_id", "segment"), [(1, "vip"), (2, "regular"), (3, "regular"), (4, "new")]),
            "categories": (
                ("category_id", "name", "department"),
                [(1, "Phones", "Tech"), (2, "Cables", "Tech"), (3, "Samples", "Promo")],
            ),
            "products": (
                ("product_id", "name", "category_id", "unit_cost"),
                [(1, "Handset", 1, "60.00"), (2, "Cable", 2, "4.00"), (3, "Cable", 2, "5.00"), (4, "Sampler", 3, "1.00")],
            ),
            "sales_orders": (
                ("order_id", "customer_id", "store_id", "order_date", "status", "channel"),
                [
                    (1, 1, 1, "2024-01-15", "completed", "store"),
                    (2, 2, 2, "2024-01-31", "completed", "online"),
                    (3, 1, 3, "2024-02-01", "completed", "online"),
                    (4, 2, 1, "2024-02-10", "returned", "store"),
                    (5, 3, 2, "2024-02-11", "pending", "online"),
                    (6, 4, 2, "2024-03-05", "completed", "store"),
                    (7, 1, 1, "2024-03-20", "completed", "store"),
                    (8, 3, 4, "2024-04-02", "cancelled", "store"),
                ],
            ),
            "order_lines": (
                ("line_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"),
                [
                    (1, 1, 1, 2, "100.00", "10"),
                    (2, 1, 2, 1, "10.05", "50"),
                    (3, 2, 3, 3, "9.99", "0"),
                    (4, 3, 2, 1, "10.05", "50"),
                    (5, 4, 1, 1, "100.00", "0"),
                    (6, 5, 1, 5, "100.00", "0"),
                    (7, 6, 4, 2, "3.00", "100"),
                    (8, 8, 1, 1, "100.00", "0"),
                ],
            ),
            "refunds": (
                ("refund_id", "order_id", "product_id", "refund_date", "amount"),
                [(1, 4, 1, "2024-02-20", "60.00"), (2, 4, 1, "2024-04-03", "40.00")],
            ),
            "inventory": (
                ("product_id", "store_id", "on_hand", "min_stock"),
                [(1, 1, 2, 5), (2, 1, 5, 5), (1, 3, 0, 1), (1, 2, 9, 3), (2, 2, 0, 0)],
            ),
            "campaigns": (
                ("campaign_id", "campaign_type", "budget"),
                [(1, "email", "1000.00"), (2, "email", "500.00"), (3, "sms", "300.00"), (4, "social", "800.00")],
            ),
            "campaign_contacts": (
                ("campaign_id", "customer_id", "responded"),
                [(1, 1, True), (1, 2, False), (1, 3, False), (2, 1, True), (3, 2, False)],
            ),
        },
    )
