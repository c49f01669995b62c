"""The retail model as data: schemas, keys, references, value lists, bounds and defaults.

Every job reads its rules from here, so a rule is declared once and checked, loaded
and reported the same way everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
BOOL = T.BooleanType()


def money(precision: int = 10, scale: int = 2) -> T.DecimalType:
    return T.DecimalType(precision, scale)


@dataclass(frozen=True)
class Bound:
    """A numeric bound on one column, with its display text."""

    column: str
    text: str
    low: Decimal
    high: Decimal | None = None
    strict_low: bool = False


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child must exist as ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    bounds: tuple[Bound, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    fits: dict[str, tuple[int, int]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    ordered: tuple[tuple[str, str], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c in self.column_names if c not in self.nullable]


# Value lists of the model, exact and case-sensitive.
SEGMENTS = ("vip", "regular", "new")
ORDER_STATUSES = ("pending", "completed", "cancelled", "returned")
ORDER_CHANNELS = ("store", "online")
PAYMENT_METHODS = ("cash", "card", "transfer")
REFUND_REASONS = ("defective", "wrong_item", "below_expectations", "shipping_damage", "other")
CAMPAIGN_TYPES = ("email", "social", "sms", "direct_discount")
CAMPAIGN_CHANNELS = ("store", "online", "both")

ZERO = Decimal("0")


def _gt0(column: str) -> Bound:
    return Bound(column, "> 0", ZERO, strict_low=True)


def _ge0(column: str) -> Bound:
    return Bound(column, ">= 0", ZERO)


STORES = TableSpec(
    "stores",
    (("store_id", ID), ("name", TEXT), ("city", TEXT), ("region", TEXT), ("opened_on", DATE)),
    key=("store_id",),
    lengths={"name": 100, "city": 100, "region": 50},
)

CUSTOMERS = TableSpec(
    "customers",
    (("customer_id", ID), ("name", TEXT), ("segment", TEXT), ("city", TEXT), ("registered_on", DATE)),
    key=("customer_id",),
    allowed={"segment": SEGMENTS},
    lengths={"name": 150, "city": 100, "segment": 20},
)

CATEGORIES = TableSpec(
    "categories",
    (("category_id", ID), ("name", TEXT), ("department", TEXT)),
    key=("category_id",),
    lengths={"name": 100, "department": 100},
)

PROVIDERS = TableSpec(
    "providers",
    (("provider_id", ID), ("name", TEXT), ("country", TEXT), ("lead_time_days", INT), ("rating", money(3, 1))),
    key=("provider_id",),
    bounds=(
        _gt0("lead_time_days"),
        Bound("rating", "between 1.0 and 5.0", Decimal("1.0"), Decimal("5.0")),
    ),
    lengths={"name": 150, "country": 100},
)

PRODUCTS = TableSpec(
    "products",
    (
        ("product_id", ID),
        ("name", TEXT),
        ("category_id", ID),
        ("provider_id", ID),
        ("unit_cost", money()),
        ("list_price", money()),
    ),
    key=("product_id",),
    references=(
        Reference("category_id", "categories", "category_id"),
        Reference("provider_id", "providers", "provider_id"),
    ),
    bounds=(_gt0("unit_cost"), _gt0("list_price")),
    lengths={"name": 150},
)

SALES_ORDERS = TableSpec(
    "sales_orders",
    (
        ("order_id", ID),
        ("customer_id", ID),
        ("employee_id", ID),
        ("store_id", ID),
        ("order_date", DATE),
        ("status", TEXT),
        ("channel", TEXT),
    ),
    key=("order_id",),
    references=(
        Reference("customer_id", "customers", "customer_id"),
        Reference("store_id", "stores", "store_id"),
    ),
    allowed={"status": ORDER_STATUSES, "channel": ORDER_CHANNELS},
    lengths={"status": 20, "channel": 20},
)

ORDER_LINES = TableSpec(
    "order_lines",
    (
        ("line_id", ID),
        ("order_id", ID),
        ("product_id", ID),
        ("quantity", INT),
        ("unit_price", money(12, 2)),
        ("discount_pct", money(5, 2)),
    ),
    key=("line_id",),
    references=(
        Reference("order_id", "sales_orders", "order_id"),
        Reference("product_id", "products", "product_id"),
    ),
    bounds=(
        _gt0("quantity"),
        _gt0("unit_price"),
        Bound("discount_pct", "between 0 and 100", Decimal("0"), Decimal("100")),
    ),
    fits={"unit_price": (10, 2)},
    defaults={"discount_pct": Decimal("0.00")},
)

PAYMENTS = TableSpec(
    "payments",
    (("payment_id", ID), ("order_id", ID), ("method", TEXT), ("amount", money()), ("paid_on", DATE)),
    key=("payment_id",),
    references=(Reference("order_id", "sales_orders", "order_id"),),
    allowed={"method": PAYMENT_METHODS},
    bounds=(_gt0("amount"),),
    lengths={"method": 20},
)

INVENTORY = TableSpec(
    "inventory",
    (
        ("product_id", ID),
        ("store_id", ID),
        ("on_hand", INT),
        ("min_stock", INT),
        ("last_restocked_on", DATE),
    ),
    key=("product_id", "store_id"),
    nullable=("last_restocked_on",),
    references=(
        Reference("product_id", "products", "product_id"),
        Reference("store_id", "stores", "store_id"),
    ),
    bounds=(_ge0("on_hand"), _ge0("min_stock")),
)

REFUNDS = TableSpec(
    "refunds",
    (
        ("refund_id", ID),
        ("order_id", ID),
        ("product_id", ID),
        ("refund_date", DATE),
        ("reason", TEXT),
        ("amount", money()),
    ),
    key=("refund_id",),
    references=(
        Reference("order_id", "sales_orders", "order_id"),
        Reference("product_id", "products", "product_id"),
    ),
    allowed={"reason": REFUND_REASONS},
    bounds=(_gt0("amount"),),
    lengths={"reason": 50},
)

CAMPAIGNS = TableSpec(
    "campaigns",
    (
        ("campaign_id", ID),
        ("name", TEXT),
        ("campaign_type", TEXT),
        ("starts_on", DATE),
        ("ends_on", DATE),
        ("budget", money(12, 2)),
        ("channel", TEXT),
    ),
    key=("campaign_id",),
    allowed={"campaign_type": CAMPAIGN_TYPES, "channel": CAMPAIGN_CHANNELS},
    bounds=(_gt0("budget"),),
    lengths={"name": 150, "campaign_type": 50, "channel": 20},
    ordered=(("ends_on", "starts_on"),),
)

CAMPAIGN_CONTACTS = TableSpec(
    "campaign_contacts",
    (("campaign_id", ID), ("customer_id", ID), ("responded", BOOL)),
    key=("campaign_id", "customer_id"),
    references=(
        Reference("campaign_id", "campaigns", "campaign_id"),
        Reference("customer_id", "customers", "customer_id"),
    ),
    defaults={"responded": False},
)

# Parents come before their children, so a load can decide parents first.
TABLES: tuple[TableSpec, ...] = (
    STORES,
    CUSTOMERS,
    CATEGORIES,
    PROVIDERS,
    PRODUCTS,
    SALES_ORDERS,
    ORDER_LINES,
    PAYMENTS,
    INVENTORY,
    REFUNDS,
    CAMPAIGNS,
    CAMPAIGN_CONTACTS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in TABLES}

# The two tables whose absence or emptiness makes a load incomplete.
REQUIRED_FOR_LOAD = ("sales_orders", "order_lines")
