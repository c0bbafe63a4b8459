"""Automated-call list of the second creditor's (retail) portfolio.

Days in arrears replace stages: each loan is Brigada, Sin clasificar or Honorarios, and
only Brigada loans carry the discount benefit. Phones are deduplicated across loans
with ``min_by`` so that a phone shared by thousands of loans is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money, phones
from ..functions.stages import client_type
from ..functions.text import clean_name
from ..operators.ordering import with_position
from ..operators.relational import dedup_by_key
from ..operators.reshape import unpivot_contacts
from ..tables import RETAIL_COLUMNS, require_columns

RETAIL_OPEN_STATES = ["", "Pago Parcial", "Sin Pago"]
UNPAID_OUTCOME = "No ha pagado"
NOT_HOLDER = "USUARIO NO ES TITULAR"
# Last-contact profiles whose loans are not called.
EXCLUDED_PROFILES = ["Dificultad de Pago", "No Asume Deuda", "Numero Errado", "Reclamacion"]
WITH_BENEFIT = "Con Descuento"
WITHOUT_BENEFIT = "Sin Descuento"

RETAIL_IVR_COLUMNS = ["VENDOR LEAD CODE", "SOURCE ID", "PHONE NUMBER", "TITLE", "FIRST NAME", "**", "LAST NAME",
                      "NOMBRE", "Tipo de Cliente", "Dias_Mora", "Beneficio", "Honorarios"]


def filter_outcomes(retail: DataFrame) -> DataFrame:
    """Unpaid holders whose last profile is not excluded; a NULL in any of the three drops the row."""
    return retail.filter(
        (F.col("PAGO_REAL") == UNPAID_OUTCOME) & (F.col("ESTADO_INTERMEDIO_BOT") != NOT_HOLDER)
        & ~F.col("ULTIMO_PERFIL_MES").isin(*EXCLUDED_PROFILES))


def filter_any_column(retail: DataFrame, values: list[str] | None) -> DataFrame:
    """``Credito`` or ``Marca`` in the upper-cased values, or ``Franja`` in the values as given."""
    if not values:
        return retail
    upper = [v.upper() for v in values]
    return retail.filter(F.col("Credito").isin(*upper) | F.col("Marca").isin(*upper) | F.col("Franja").isin(*values))


def retail_ivr_rows(retail: DataFrame, client_mode: str | None = None, benefit: str | None = None,
                    phone_class: str | None = None, values: list[str] | None = None,
                    lo: int = 1, hi: int = 999999999) -> DataFrame:
    """One row per phone of the retail loans selected by outcome, product/stage/band,
    client class (``Brigada``; ``Honorarios`` = all but Brigada), benefit and fee range."""
    require_columns(retail, RETAIL_COLUMNS, "retail")
    rows = filter_any_column(filter_outcomes(retail), values)
    rows = rows.withColumn("Tipo de Cliente", client_type(F.col("Dias_Mora")))
    if client_mode == "Brigada":
        rows = rows.filter(F.col("Tipo de Cliente") == "Brigada")
    elif client_mode == "Honorarios":
        rows = rows.filter(F.col("Tipo de Cliente") != "Brigada")
    rows = rows.withColumn("Beneficio", F.when(F.col("Tipo de Cliente") == "Brigada", WITH_BENEFIT)
                           .otherwise(WITHOUT_BENEFIT))
    if benefit:
        rows = rows.filter(F.col("Beneficio") == benefit)
    fee = money.parse_decimal(F.col("HONORARIO_REAL"))
    rows = rows.withColumn("_fee", fee).filter(F.col("_fee").between(lo, hi))
    rows = rows.filter(F.col("tipo_pago").isNull() | F.col("tipo_pago").isin(*RETAIL_OPEN_STATES))
    view = rows.select(
        "_fee", "Telefono1", "Telefono2",
        F.col("Identificacion").alias("VENDOR LEAD CODE"), F.col("Marca").alias("SOURCE ID"),
        F.lit("").alias("TITLE"), F.col("Credito").alias("FIRST NAME"), F.lit("").alias("**"),
        F.col("Franja").alias("LAST NAME"), clean_name(F.col("Nombre"), strict=True).alias("NOMBRE"),
        "Tipo de Cliente", "Dias_Mora", "Beneficio", F.col("HONORARIO_REAL").alias("Honorarios"), "Llave")
    attrs = [c for c in RETAIL_IVR_COLUMNS if c != "PHONE NUMBER"]
    contacts = unpivot_contacts(view, ["Telefono1", "Telefono2"], attrs + ["_fee", "Llave"],
                                value_name="PHONE NUMBER", value=F.trim)
    contacts = contacts.filter(phones.phone_class_filter(F.col("PHONE NUMBER"), phone_class))
    order = ["-_fee", "Llave", *attrs]
    return dedup_by_key(contacts, ["PHONE NUMBER"], order, attrs).select(*RETAIL_IVR_COLUMNS)


def retail_ivr_campaign(retail: DataFrame, **options) -> DataFrame:
    """The retail call list ordered by phone, descending, with ``pos``."""
    rows = retail_ivr_rows(retail, **options)
    return with_position(rows, [F.col("PHONE NUMBER").desc()]).select("pos", *RETAIL_IVR_COLUMNS)
