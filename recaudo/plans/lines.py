"""Line validation of the creditor feed: valid lines, and short landlines repaired with
the area code of the account's place. Both branches come from one pass over the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import phones
from ..functions.text import clean_account, strip_letters
from ..operators.relational import dedup_by_key

LINE_SLOTS = ["col_47", "col_48", "col_49", "col_50", "col_52", "col_53", "col_54", "col_55", "col_56", "col_28"]
DEFAULT_PLACE = "BOGOTA"
VALID, REPAIRED = "valido", "reparado"

# Landline area code per department or town (the text before '/' in the place column).
AREA_CODES = {
    "BOGOTA": "1",
    "CAUCA": "2", "NARIÑO": "2", "VALLE": "2",
    "ANTIOQUIA": "4", "CORDOBA": "4", "CHOCO": "4", "MEDELLÍN": "4", "MEDELLIN": "4",
    "ATLANTICO": "5", "BOLIVAR": "5", "CESAR": "5", "LA GUAJIRA": "5", "MAGDALENA": "5", "SUCRE": "5",
    "CALDAS": "6", "QUINDIO": "6", "RISARALDA": "6",
    "ARAUCA": "7", "NORTE DE SANTANDER": "7", "SANTANDER": "7",
    "AMAZONAS": "8", "BOYACA": "8", "CASANARE": "8", "CAQUETA": "8", "GUAVIARE": "8", "GUAINIA": "8",
    "HUILA": "8", "META": "8", "TOLIMA": "8", "PUTUMAYO": "8", "SAN ANDRES": "8", "VAUPES": "8", "VICHADA": "8",
}


def area_code(place: Column, codes: dict[str, str] | None = None) -> Column:
    """Area code of a place in ``codes``, by default the landline areas; NULL for an unknown place."""
    pairs = [F.lit(x) for pair in (codes or AREA_CODES).items() for x in pair]
    return F.element_at(F.create_map(*pairs), place)


def _line_slots(assignment: DataFrame) -> DataFrame:
    """(identificacion, cuenta, slot value after letter stripping, place) per slot."""
    ident = clean_account(strip_letters(F.col("col_1"), upper_first=True), ".-")
    account = clean_account(strip_letters(F.col("col_2")), ".-")
    values = F.array(*[strip_letters(F.col(s)) for s in LINE_SLOTS])
    return assignment.select(ident.alias("identificacion"), account.alias("cuenta"), "col_22",
                             F.explode(values).alias("value"))


def _valid_range(value):
    return phones.in_range(value, phones.LINE_MOBILE_RANGE) | phones.in_range(value, phones.LINE_LANDLINE_RANGE)


def _repaired(codes: dict[str, str] | None) -> Column:
    """A value of seven or eight digits as a ten-digit landline, else NULL."""
    short = F.replace(F.col("value"), F.lit(" "), F.lit(""))
    place = F.split_part(F.col("col_22"), F.lit("/"), F.lit(1))
    code = area_code(F.when(F.col("col_22").isNull() | (place == ""), F.lit(DEFAULT_PLACE)).otherwise(place), codes)
    # An unknown place has no landlines, with an area code of their own or not.
    return F.when(F.length(short).isin(7, 8) & phones.is_digits(short), F.concat(
        F.lit("60"), F.when(F.length(short) == 7, code).when(code.isNotNull(), ""), short))


def _checked_lines(assignment: DataFrame, branches: list[str], codes: dict[str, str] | None = None) -> DataFrame:
    """One row per (estado, cuenta, dato): each slot value feeds one branch at most.

    A value in range is ``valido``; of the others, one of seven or eight digits is rebuilt
    with the area code of the account's place and is ``reparado``.
    """
    def lines(state: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.array(F.struct(F.lit(state).alias("estado"), value.alias("dato"))))

    valid = _valid_range(F.col("value"))
    repaired = lines(REPAIRED, _repaired(codes)) if REPAIRED in branches else F.lit(None)
    line = F.when(valid, lines(VALID, F.col("value")) if VALID in branches else F.lit(None)).otherwise(repaired)
    rows = _line_slots(assignment).select("identificacion", "cuenta", F.inline(line))
    one = dedup_by_key(rows, ["estado", "cuenta", "dato"], ["identificacion"])
    return one.select("estado", "identificacion", "cuenta", F.lit(DEFAULT_PLACE).alias("ciudad"),
                      F.lit(DEFAULT_PLACE).alias("depto"), "dato", F.lit("telefono").alias("tipodato"))


def valid_lines(assignment: DataFrame) -> DataFrame:
    """One row per account and valid mobile or landline of the feed's line slots."""
    return _checked_lines(assignment, [VALID]).drop("estado")


def repaired_lines(assignment: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Seven- and eight-digit landlines rebuilt to ten digits with the place's area code.

    ``codes`` has the code of each place, by default those of the landline areas.
    """
    return _checked_lines(assignment, [REPAIRED], codes).drop("estado")


def line_validation(assignment: DataFrame, codes: dict[str, str] | None = None) -> DataFrame:
    """Both branches from one scan: ``estado`` is ``valido`` or ``reparado``."""
    return _checked_lines(assignment, [VALID, REPAIRED], codes)
