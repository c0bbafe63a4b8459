"""Date parsing and send stamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAPSHOT_DATE_FORMAT = "d/M/yyyy"


def snapshot_date(col: Column) -> Column:
    """A snapshot file's day written ``d/M/yyyy`` (leading zeros optional); NULL if invalid."""
    return F.try_to_date(F.trim(col), SNAPSHOT_DATE_FORMAT)


def parse_date(col: Column, fmt: str) -> Column:
    return F.try_to_date(F.trim(col), fmt)


def send_stamps(as_of: datetime) -> dict[str, Column]:
    """``Hora_Envio`` (HH), ``Hora_Real`` (HH:mm) and ``Fecha_Envio`` (dd/MM/yyyy) of ``as_of``."""
    return {
        "Hora_Envio": F.lit(as_of.strftime("%H")),
        "Hora_Real": F.lit(as_of.strftime("%H:%M")),
        "Fecha_Envio": F.lit(as_of.strftime("%d/%m/%Y")),
    }


def stamp(as_of: datetime) -> str:
    """Folder stamp ``yyyyMMdd_HHmm`` of ``as_of``."""
    return as_of.strftime("%Y%m%d_%H%M")


def days_past_due(due: Column, as_of: Column) -> Column:
    """Days from the due date to ``as_of``; negative before the due date."""
    return F.datediff(as_of, F.try_to_date(due))
