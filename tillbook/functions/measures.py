"""Money and ratio expressions, all exact decimal arithmetic.

Net line amount is ``quantity * unit_price * (1 - discount_pct / 100)``; dividing by
100 is written as a multiplication by the decimal 0.01 so the expression stays a
decimal (a division by ``100.0`` would turn it into a double). Sums keep six places;
rounding to cents happens once, after aggregation, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_or_zero(discount: str | Column = "discount_pct") -> Column:
    """A missing discount means none."""
    return F.coalesce(col(discount), F.lit(Decimal("0.00")))


def discount_factor(discount: str | Column = "discount_pct") -> Column:
    """``1 - discount / 100`` as an exact decimal."""
    return F.lit(1) - discount_or_zero(discount) * F.lit(Decimal("0.01"))


def net_amount(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    discount: str | Column = "discount_pct",
) -> Column:
    """Net line amount after the line discount; null when the price is null."""
    return col(quantity) * col(unit_price) * discount_factor(discount)


def net_unit_price(unit_price: str | Column = "unit_price", discount: str | Column = "discount_pct") -> Column:
    return col(unit_price) * discount_factor(discount)


def line_margin(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    discount: str | Column = "discount_pct",
    unit_cost: str | Column = "unit_cost",
) -> Column:
    """Net line amount minus the line's cost at the product's current unit cost.

    Null when the price is null, so such a line adds to neither sum.
    """
    return net_amount(quantity, unit_price, discount) - col(quantity) * col(unit_cost)


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero and type the result as the report's decimal."""
    return F.round(col(c), scale).cast(f"decimal(18,{scale})")


def ratio(num: str | Column, den: str | Column, factor: int = 1, scale: int = 2) -> Column:
    """``factor * num / den`` rounded half away from zero, computed without intermediate rounding.

    A decimal division in Spark keeps a bounded number of places, and rounding that
    quotient again to cents can move a value sitting just below a half cent. Here the
    rounded quotient comes from one integral division on magnitudes,
    ``round(|x| / |d|) = (2 * |x| + |d|) div (2 * |d|)``, signed afterwards.
    Null when ``den`` is 0 or null, or ``num`` is null.
    """
    n = col(num).cast("decimal(38,6)")
    d = F.nullif(col(den).cast("decimal(38,6)"), F.lit(0))
    scaled = F.abs(n) * F.lit(2 * factor * 10**scale)
    q = F.call_function("div", scaled + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(18,{scale})")


def percent(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``100 * num / den``, exact then rounded."""
    return ratio(num, den, factor=100, scale=scale)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col(c), "month")
