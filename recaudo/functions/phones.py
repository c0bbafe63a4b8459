"""Phone number validation and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of valid numbers for campaign lists.
MOBILE_RANGE = (3000000009, 3599999999)
LANDLINE_RANGE = (6010000009, 6089999999)
# Inclusive ranges used by line validation of the creditor feed.
LINE_MOBILE_RANGE = (3000000000, 3599999999)
LINE_LANDLINE_RANGE = (6010000000, 6089999999)
# Landline range of the phone directory's reachability profile.
PROFILE_LANDLINE_RANGE = (6000000009, 6599999999)


def is_digits(col: Column) -> Column:
    return col.rlike("^[0-9]+$")


def in_range(value: Column, bounds: tuple[int, int]) -> Column:
    """``value`` is all digits and, as a number, within the inclusive ``bounds``."""
    lo, hi = bounds
    return is_digits(value) & value.try_cast("long").between(lo, hi)


def phone_class_filter(value: Column, kind: str | None = None,
                       mobile: tuple[int, int] = MOBILE_RANGE,
                       landline: tuple[int, int] = LANDLINE_RANGE) -> Column:
    """Keep mobiles (``Celular``), landlines (``Fijo``) or both (anything else)."""
    if kind == "Celular":
        return in_range(value, mobile)
    if kind == "Fijo":
        return in_range(value, landline)
    return in_range(value, mobile) | in_range(value, landline)


def phone_type(value: Column, mobile: tuple[int, int] = MOBILE_RANGE,
               landline: tuple[int, int] = LANDLINE_RANGE) -> Column:
    """``MOVIL``, ``FIJO`` or NULL for a value already trimmed."""
    return F.when(in_range(value, mobile), "MOVIL").when(in_range(value, landline), "FIJO")
