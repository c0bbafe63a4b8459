"""Writing the lists where the contact platforms pick them up.

Each writer overwrites its own stamped folder, so a rerun after a stop replaces the
whole output instead of mixing two runs. Ordered lists are written as range parts of
their export order, each part sorted, so that reading the parts by name returns the
list in order; helper columns such as ``pos`` are not written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .functions.dates import stamp
from .plans.feed import SHEET_COLUMN
from .sources.delimited import write_by_class, write_delimited
from .spec import CampaignSpec


def _columns_without(df: DataFrame, *names: str) -> list[str]:
    return [c for c in df.columns if c not in names]


def publish_sms(sms: DataFrame, root: str, spec: CampaignSpec) -> str:
    """``<root>/SMS_MULTIMARCA_<yyyyMMdd_HHmm>`` with ``spec.parts`` ';' header files."""
    path = f"{root.rstrip('/')}/SMS_MULTIMARCA_{stamp(spec.as_of)}"
    return write_delimited(sms, path, parts=spec.parts, order=[F.col("Cuenta_Next"), F.col("Dato_Contacto")])


def publish_email(email: DataFrame, root: str, spec: CampaignSpec) -> str:
    """``<root>/Multimarca_<yyyyMMdd_HHmm>`` with ordered parts of the e-mail list."""
    path = f"{root.rstrip('/')}/Multimarca_{stamp(spec.as_of)}"
    return write_delimited(email, path, parts=spec.parts, order=[F.col("pos")],
                           columns=_columns_without(email, "pos"))


def publish_ordered(rows: DataFrame, root: str, prefix: str, as_of: datetime, parts: int | None = None) -> str:
    """Any list with ``pos`` as ``<root>/<prefix><stamp>`` ordered parts (IVR, bots)."""
    path = f"{root.rstrip('/')}/{prefix}{stamp(as_of)}"
    return write_delimited(rows, path, parts=parts, order=[F.col("pos")], columns=_columns_without(rows, "pos"))


def publish_assignment_sheets(loaded: DataFrame, root: str, as_of: datetime) -> str:
    """The three upload sheets of the classified feed in one pass, one folder per sheet
    under ``<root>/Cargue_<stamp>``."""
    path = f"{root.rstrip('/')}/Cargue_{stamp(as_of)}"
    return write_by_class(loaded, SHEET_COLUMN, path)


def publish_line_branches(lines: DataFrame, root: str, parts: int | None = None) -> str:
    """Valid and repaired lines, each branch in its own folder (``estado=...``), one pass."""
    return write_delimited(lines, f"{root.rstrip('/')}/Lineas", parts=parts, partition_by=["estado"])


def publish_stamped(rows: DataFrame, root: str, prefix: str, as_of: datetime, parts: int | None = None) -> str:
    """``<root>/<prefix><stamp>`` with ``parts`` ';' header files (new accounts, lists)."""
    return write_delimited(rows, f"{root.rstrip('/')}/{prefix}{stamp(as_of)}", parts=parts)


def publish_single_file(rows: DataFrame, path: str, sep: str = ";") -> str:
    """One header file (small reports such as the login log)."""
    return write_delimited(rows, path, parts=1, sep=sep)


def publish_repaired_feed(repaired: DataFrame, root: str) -> str:
    """Accepted and rejected records of the repaired feed, each in a folder of its own, in one pass."""
    columns = [c for c in repaired.columns if c != "accepted"]
    return write_delimited(repaired, f"{root.rstrip('/')}/repaired", columns=columns, partition_by=["accepted"])


def publish_payments(consolidated: DataFrame, root: str) -> str:
    """Consolidated payments, one folder per source tag (``ARCHIVO=...``), in one pass."""
    return write_by_class(consolidated, "ARCHIVO", f"{root.rstrip('/')}/Pagos")
