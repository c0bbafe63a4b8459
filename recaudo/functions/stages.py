"""Collection-stage classification, segments, product labels and client types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCES = ["ASCARD", "BSCS", "RR", "SGA"]
STAGES = ["0", "30", "60", "90", "120", "150", "180", "210", "prechurn", "potencial", "castigo"]

# Product label per billing source, for SMS and e-mail lists.
PRODUCT_LABELS = {"BSCS": "Postpago", "ASCARD": "Equipo", "RR": "Hogar", "SGA": "Negocios"}
# Product label per billing source, for voice-bot lists.
BOT_PRODUCT_LABELS = {"BSCS": "Linea Movil", "ASCARD": "Equipo", "RR": "Hogar", "SGA": "Negocios"}

# Campaigns of the feed whose BSCS pre-potential accounts form a stage of their own.
SPECIAL_PREPOTENTIAL_CAMPAIGNS = ["PrePotencial Convergente Masivo_2", "PrePotencial Convergente Pyme_2"]
# Numeric debt ages merged into one stage by the monthly report.
MERGED_AGES = ["120", "150", "180"]
MERGED_AGE_LABEL = "120 - 180"
# Customer types counted as persons by the monthly report.
MONTHLY_PERSON_TYPES = ["81", "84", "87"]


def classify_stage(source: Column, potential: Column, pre_potential: Column,
                   written_off: Column, due_write_off: Column, debt_age: Column) -> Column:
    """Stage of a feed row; the first rule that matches wins.

    Potential flag: Potencial (BSCS), Churn (RR, SGA), Provision (ASCARD); then the
    pre-potential flag: Prepotencial, Prechurn, Preprovision likewise; then written off:
    Castigo; then all three flags ``N`` and due for write-off: Potencial a Castigar;
    otherwise the debt age. Flags match ``Y`` exactly.
    """
    service = source.isin("RR", "SGA")
    return (
        F.when((potential == "Y") & (source == "BSCS"), "Potencial")
        .when((potential == "Y") & service, "Churn")
        .when((potential == "Y") & (source == "ASCARD"), "Provision")
        .when((pre_potential == "Y") & (source == "BSCS"), "Prepotencial")
        .when((pre_potential == "Y") & service, "Prechurn")
        .when((pre_potential == "Y") & (source == "ASCARD"), "Preprovision")
        .when(written_off == "Y", "Castigo")
        .when((potential == "N") & (pre_potential == "N") & (written_off == "N")
              & (due_write_off == "Y"), "Potencial a Castigar")
        .otherwise(debt_age)
    )


def feed_stage(prefix: str = "col_") -> Column:
    """``classify_stage`` over the creditor feed's positional columns."""
    def c(i: int) -> Column:
        return F.col(f"{prefix}{i}")

    return classify_stage(c(3), c(5), c(6), c(7), c(43), c(13))


def refine_stage(stage: Column, source: Column, campaign: Column) -> Column:
    """Monthly refinement: ages 120-180 merge; special BSCS pre-potential campaigns split off."""
    return (
        F.when(stage.isin(*MERGED_AGES), MERGED_AGE_LABEL)
        .when((stage == "Prepotencial") & (source == "BSCS")
              & campaign.isin(*SPECIAL_PREPOTENTIAL_CAMPAIGNS), "Prepotencial Especial")
        .otherwise(stage)
    )


def segment_by_parity(customer_type: Column) -> Column:
    """``Personas`` when the customer type is an even integer, else ``Negocios``."""
    n = F.trim(customer_type).try_cast("long")
    return F.when(F.coalesce(F.pmod(n, F.lit(2)) == 0, F.lit(False)), "Personas").otherwise("Negocios")


def segment_by_list(customer_type: Column) -> Column:
    """Monthly report rule: ``Personas`` for the listed customer types, else ``Negocios``."""
    return F.when(customer_type.isin(*MONTHLY_PERSON_TYPES), "Personas").otherwise("Negocios")


def product_label(source: Column, labels: dict[str, str] | None = None) -> Column:
    """Product label of a billing source; other values pass through."""
    labels = labels or PRODUCT_LABELS
    expr = None
    for key, label in labels.items():
        expr = F.when(source == key, label) if expr is None else expr.when(source == key, label)
    return expr.otherwise(source)


def client_type(days_in_arrears: Column) -> Column:
    """Retail client class by days in arrears: >= 366 Brigada, 361-365 Sin clasificar, else Honorarios."""
    d = F.trim(days_in_arrears).try_cast("int")
    return F.when(d >= 366, "Brigada").when(d >= 361, "Sin clasificar").otherwise("Honorarios")
