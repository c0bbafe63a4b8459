"""Row filters of the campaign lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money

OPEN_PAYMENT_STATES = ["", "Pago Parcial"]


def filter_portfolio(df: DataFrame, stages: list[str], sources: list[str]) -> DataFrame:
    """``marca`` in the stages (given lower-cased) and ``origen`` in the sources, exactly."""
    return df.filter(F.col("marca").isin(*stages) & F.col("origen").isin(*sources))


def filter_unpaid(df: DataFrame, open_states: list[str] | None = None, col: str = "tipo_pago") -> DataFrame:
    """Accounts still owed: payment state NULL, empty or one of ``open_states``."""
    states = OPEN_PAYMENT_STATES if open_states is None else open_states
    return df.filter(F.col(col).isNull() | F.col(col).isin(*states))


def resolved_reference(source: Column, account: Column, reference: Column) -> Column:
    """RR accounts pay with their account number; others with their reference."""
    return F.when(source == "RR", account).otherwise(reference)


def filter_discount(df: DataFrame, mode: str | None, flag: str = "has_discount") -> DataFrame:
    if mode == "Con Descuento":
        return df.filter(F.col(flag))
    if mode == "Sin Descuento":
        return df.filter(~F.col(flag))
    return df


def filter_due_date(df: DataFrame, due: date | None, col: str = "fecha_vencimiento") -> DataFrame:
    """Keep one due date (``yyyy-MM-dd`` text); all rows when ``due`` is None."""
    if due is None:
        return df
    return df.filter(F.try_to_date(F.trim(F.col(col)), "yyyy-MM-dd") == F.lit(due))


def with_balance(df: DataFrame, col: str = "Mod_init_cta") -> DataFrame:
    """Adds ``balance`` (exact decimal) and ``DEUDA_REAL`` (truncated long)."""
    bal = money.parse_decimal(F.col(col))
    return df.withColumn("balance", bal).withColumn("DEUDA_REAL", money.truncate_amount(F.col("balance")))
