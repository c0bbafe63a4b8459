"""Operational feeds: call results, agent logins, account marks, contact reports,
name cleaning and the per-debtor account list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.email import scrub_email
from ..functions.text import clean_account, clean_name
from ..tables import MARKS_COLUMNS, require_columns

# Product titles whose call results are reported.
CALL_PRODUCTS = ["Postpago", "Equipo", "Hogar", "Negocios"]
# Call statuses that count as an effective contact.
EFFECTIVE_STATUSES = ["Mensaje reproducido", "Enrutamiento saliente", "Llamada contestada", "Llamada transferida"]
EFFECTIVE = "Efectivo"
NOT_EFFECTIVE = "No efectivo"

DEFAULT_PERSON_STAGES = ["30", "potencial", "prechurn", "castigo"]


def effectiveness(status: Column) -> Column:
    return F.when(status.isin(*EFFECTIVE_STATUSES), EFFECTIVE).otherwise(NOT_EFFECTIVE)


def call_effectiveness(calls: DataFrame) -> DataFrame:
    """Calls of the four products labelled effective or not; repeated exports stay."""
    rows = calls.filter(F.col("title").isin(*CALL_PRODUCTS))
    return rows.select("call_id", "cuenta", "telefono", "title", "status", "fecha_llamada",
                       effectiveness(F.col("status")).alias("effectiveness"))


def call_effectiveness_summary(calls: DataFrame) -> DataFrame:
    """Distinct calls, effective calls and their rate per (title, day)."""
    rows = call_effectiveness(calls).select(
        "call_id", "title", F.to_date("fecha_llamada").alias("dia"),
        (F.col("effectiveness") == EFFECTIVE).alias("ok"))
    return summarize_calls(rows)


def summarize_calls(rows: DataFrame) -> DataFrame:
    """Per (title, dia): distinct ``call_id``s, those effective, and the rate."""
    agg = rows.groupBy("title", "dia").agg(
        F.count_distinct("call_id").alias("calls"),
        F.count_distinct(F.when(F.col("ok"), F.col("call_id"))).alias("effective"))
    return agg.withColumn("rate", F.col("effective") / F.col("calls"))


def login_log_cleanup(logins: DataFrame) -> DataFrame:
    """Each login row reduced to its first entry and last exit time and the date part of ``fecha``."""
    first = F.trim(F.get(F.split(F.col("usuhoraentrada"), ",", -1), 0))
    exits = F.split(F.col("usuhorasalida"), ",", -1)
    last = F.trim(F.get(exits, F.size(exits) - 1))
    out = logins.withColumn("usuhoraentrada", first).withColumn("usuhorasalida", last)
    out = out.withColumn("fecha", F.split_part(F.col("fecha"), F.lit(" "), F.lit(1)))
    return out.drop("path", "outpath_file")


def marks_extract(marks: DataFrame) -> DataFrame:
    """Account, source, debt age, the three mark flags and type id, as delivered."""
    require_columns(marks, MARKS_COLUMNS, "marks")
    return marks.select(*MARKS_COLUMNS)


def contact_report(portfolio: DataFrame) -> DataFrame:
    """Debtor, cleaned name, three scrubbed e-mail slots and stage of each portfolio row."""
    return portfolio.select(
        "identificacion", "cuenta", clean_name(F.col("nombrecompleto")).alias("nombrecompleto"),
        scrub_email(F.col("email")).alias("email"), scrub_email(F.col("email1")).alias("email1"),
        scrub_email(F.col("email2")).alias("email2"), "marca")


def name_cleaning(portfolio: DataFrame, retail: DataFrame) -> DataFrame:
    """Printed names of portfolio and retail debtors; retail uses the strict variant."""
    p = portfolio.select(F.lit("portfolio").alias("source"), F.col("nombrecompleto").alias("raw"))
    r = retail.select(F.lit("retail").alias("source"), F.col("Nombre").alias("raw"))
    p = p.withColumn("clean", clean_name(F.col("raw")))
    r = r.withColumn("clean", clean_name(F.col("raw"), strict=True))
    return p.unionByName(r)


def accounts_per_person(portfolio: DataFrame, stages: list[str] | None = None) -> DataFrame:
    """Each debtor's distinct accounts in the stages, suffixed '_', sorted and joined by ';'.

    Accounts are made distinct per debtor by a shuffle on (debtor, account) first, so
    the final list holds each account once however many rows repeat it.
    """
    stages = stages or DEFAULT_PERSON_STAGES
    rows = portfolio.filter(F.col("marca").isin(*stages)).select(
        "identificacion", clean_account(F.col("cuenta")).alias("acct"))
    rows = rows.filter(F.col("acct").isNotNull() & (F.col("acct") != "")).distinct()
    listed = rows.groupBy("identificacion").agg(
        F.array_sort(F.collect_list(F.concat(F.col("acct"), F.lit("_")))).alias("_a"))
    return listed.select(F.col("identificacion").alias("Identificacion"),
                         F.array_join("_a", ";").alias("Cuentas"), F.size("_a").cast("int").alias("n_accounts"))
