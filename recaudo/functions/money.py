"""Money parsing, discounts, formatting and debt bands, as exact decimal expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(24,6)"

# Debt bands: inclusive upper edge and label, in ascending order; amounts above the
# last edge get BAND_TOP.
BAND_EDGES = [
    (20000, "1 Menos a 20 mil"),
    (50000, "2 Entre 20 a 50 mil"),
    (100000, "3 Entre 50 a 100 mil"),
    (150000, "4 Entre 100 a 150 mil"),
    (200000, "5 Entre 150 mil a 200 mil"),
    (300000, "6 Entre 200 mil a 300 mil"),
    (500000, "7 Entre 300 mil a 500 mil"),
    (1000000, "8 Entre 500 mil a 1 Millón"),
    (2000000, "9 Entre 1 a 2 millones"),
]
BAND_TOP = "9.1 Mayor a 2 millones"


def parse_decimal(col: Column) -> Column:
    """Trimmed text as ``decimal(24,6)``; NULL when it does not parse."""
    return F.trim(col).try_cast(DECIMAL)


def truncate_amount(amount: Column) -> Column:
    """Whole units toward zero, as a long."""
    return amount.cast("long")


def discount_pct(col: Column) -> Column:
    """Discount percent of a ``descuento`` value, or NULL when there is none.

    The text is trimmed and loses ``%``; NULL, ``0``, ``N/A``, junk and values
    outside 0..100 all mean no discount.
    """
    pct = F.trim(F.replace(F.trim(col), F.lit("%"), F.lit(""))).try_cast(DECIMAL)
    return F.when((pct > 0) & (pct <= 100), pct)


def apply_discount(amount: Column, pct: Column) -> Column:
    """``amount × (1 − pct/100)`` truncated to a long; the amount itself when pct is NULL."""
    discounted = F.when(pct.isNull(), amount).otherwise(amount * (F.lit(100) - pct) / F.lit(100))
    return truncate_amount(discounted)


def format_thousands(col: Column) -> Column:
    """Whole amount with comma thousands, ``1,234,567``."""
    return F.format_number(col, 0)


def format_money(col: Column, prefix: str = "$ ") -> Column:
    """``$ 1,234,567``."""
    return F.concat(F.lit(prefix), format_thousands(col))


def decimal_comma(col: Column) -> Column:
    """Amount as text with a decimal comma and no padding zeros: ``306622``, ``12,5``."""
    text = F.regexp_replace(col.cast("string"), "([.][0-9]*?)0+$", "$1")
    return F.translate(F.rtrim(text, F.lit(".")), ".", ",")


def debt_band(amount: Column) -> Column:
    """Band label of an amount, upper edges inclusive; NULL for a NULL amount."""
    expr = None
    for edge, label in BAND_EDGES:
        cond = amount <= F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(BAND_TOP))
