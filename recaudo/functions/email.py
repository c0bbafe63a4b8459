"""E-mail address cleaning for campaign lists and contact reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Creditor brand that appears inside placeholder addresses of its own platform.
DEFAULT_BRAND = "claro"

# Placeholder fragments that mark an address as unusable; ``{brand}`` is the creditor brand.
PLACEHOLDERS = [
    "notiene", "nousa", "nobrinda", "000@00.com.co", "nolorecuerda", "notengo", "noposee",
    "nosirve", "notien", "noutili", "nomanej", "nolegust", "nohay", "nocorreo", "noindic",
    "@gamil", "pendienteconfirmar", "sincorreo", "pendienteporcrear{brand}", "correo.{brand}",
    "crear{brand}",
]
NO_SEGMENT = "sin segmento"

# Fragments that the contact report replaces by '0'.
REPORT_PLACEHOLDERS = ["notiene", "nocorreo", "sincorreo"]
# Characters the contact report removes from addresses.
REPORT_REMOVED = "#&\";,/<>*"


def _literal_pattern(values: list[str]) -> str:
    special = "\\.^$|?*+()[]{}"
    return "|".join("".join("\\" + ch if ch in special else ch for ch in v) for v in values)


def placeholders(brand: str = DEFAULT_BRAND) -> list[str]:
    return [p.format(brand=brand) for p in PLACEHOLDERS]


def normalize_email(col: Column) -> Column:
    """Lower-cased and trimmed address."""
    return F.trim(F.lower(col))


def email_rejected(address: Column, brand: str = DEFAULT_BRAND) -> Column:
    """True for a normalised address that cannot be used (NULL counts as rejected)."""
    bad = ~address.contains("@") | address.contains(NO_SEGMENT) | address.rlike(
        _literal_pattern(placeholders(brand)))
    return F.coalesce(bad, F.lit(True))


def email_channel(address: Column) -> Column:
    """``EMAIL`` for exactly one ``@``, otherwise ``DELIMITAR`` (the value needs splitting)."""
    ats = F.length(address) - F.length(F.replace(address, F.lit("@"), F.lit("")))
    return F.when(ats == 1, "EMAIL").otherwise("DELIMITAR")


def scrub_email(col: Column) -> Column:
    """Contact-report form of an address slot.

    Values holding a placeholder become ``0``; otherwise a leading list number such as
    ``1. `` and the characters ``# & " ; , / < > *`` are removed, and the value is
    lower-cased and trimmed. NULL stays NULL.
    """
    lowered = F.lower(col)
    placeholder = lowered.rlike(_literal_pattern(REPORT_PLACEHOLDERS))
    s = F.regexp_replace(col, "^\\s*[0-9]+\\.\\s+", "")
    s = F.regexp_replace(s, "[" + REPORT_REMOVED.replace("\\", "\\\\") + "]", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).when(placeholder, F.lit("0")).otherwise(
        F.trim(F.lower(s)))
