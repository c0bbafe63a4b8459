"""Campaign results: payments recovered and call effectiveness by collection stage, what each
account still owes, and which call came before each payment.

Both sides are reduced to one row per account before the join (partial aggregation on
each side), so the join itself moves one row per account and per paying or called
account, whatever the number of payments or calls behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..functions.text import clean_account
from ..operators.relational import dedup_by_key
from .operations import EFFECTIVE, call_effectiveness
from .payments import AMOUNT, LEDGER_KEY, account_stem


def portfolio_accounts(portfolio: DataFrame) -> DataFrame:
    """One row per account key (trimmed, without '-'): stage, source and truncated balance
    of the account's highest-balance row (then smallest stage and source)."""
    rows = portfolio.select(
        clean_account(F.trim(F.col("cuenta"))).alias("account"), "marca", "origen",
        money.truncate_amount(money.parse_decimal(F.col("Mod_init_cta"))).alias("debt"))
    rows = rows.filter(F.col("account").isNotNull() & (F.col("account") != ""))
    return dedup_by_key(rows, ["account"], ["-debt", "marca", "origen"], ["marca", "origen", "debt"])


def recovery_by_stage(portfolio: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accounts, assigned debt, paying accounts, amount paid and recovery rate per (marca, origen)."""
    accounts = portfolio_accounts(portfolio)
    paid = (ledger.select(clean_account(F.col("CUENTA")).alias("account"), "PAGO")
            .groupBy("account").agg(F.sum("PAGO").alias("paid")))
    joined = accounts.join(paid, "account", "left")
    out = joined.groupBy("marca", "origen").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("debt"), F.lit(0)).cast("long").alias("debt"),
        F.count("paid").alias("paid_accounts"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(AMOUNT).alias("total_paid"))
    return out.withColumn("recovery_rate", F.when(F.col("debt") > 0,
                                                  F.col("total_paid").cast("double") / F.col("debt")))


def call_effectiveness_by_stage(portfolio: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct calls, effective calls and their rate per (marca, origen) of the called account."""
    labelled = call_effectiveness(calls).select(
        "call_id", clean_account(F.trim(F.col("cuenta"))).alias("account"),
        (F.col("effectiveness") == EFFECTIVE).alias("ok"))
    per_account = labelled.groupBy("account").agg(
        F.count_distinct("call_id").alias("calls"),
        F.count_distinct(F.when(F.col("ok"), F.col("call_id"))).alias("effective"))
    joined = portfolio_accounts(portfolio).join(per_account, "account", "inner")
    out = joined.groupBy("marca", "origen").agg(
        F.count(F.lit(1)).alias("called_accounts"), F.sum("calls").cast("long").alias("calls"),
        F.sum("effective").cast("long").alias("effective"))
    return out.withColumn("rate", F.col("effective") / F.col("calls"))


def balance_after_payments(portfolio: DataFrame, ledger: DataFrame) -> DataFrame:
    """What every account still owes, after the payments since it was assigned.

    An account is known by its number before the check digit and has the values of its row with the
    highest debt. It is assigned on the earliest valid ``fecha_asignacion`` of its rows; payments from before are in
    its balance already. Payments name it with or without hyphen. ``saldo`` is never below 0.
    """
    day, account = F.col("fecha_asignacion"), F.coalesce(F.nullif(F.trim("cuenta"), F.lit("")), F.col("cuenta2"))
    rows = portfolio.select(
        F.coalesce(account_stem(F.col("cuenta")), account_stem(F.col("cuenta2"))).alias("key"), "identificacion", "marca", "origen",
        money.truncate_amount(money.parse_decimal(F.col("Mod_init_cta"))).alias("DEUDA_REAL"),
        F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd")).alias("assigned"),
        clean_account(F.trim(account)).alias("account")).filter(F.col("key").isNotNull())
    accounts = dedup_by_key(rows.drop("assigned", "account"), ["key"], ["-DEUDA_REAL", "identificacion", "marca", "origen"])
    since = rows.groupBy("key").agg(F.min("assigned").alias("assigned"))
    # One row per account and day is enough to tell what was paid since the account was assigned.
    daily = ledger.groupBy(clean_account(F.col("CUENTA")).alias("account"), "FECHA_APLICACION").agg(F.sum("PAGO").alias("paid"))
    counted = rows.select("key", "account").distinct().join(daily, "account").join(since, "key").filter(
        F.col("assigned").isNull() | (F.col("FECHA_APLICACION") >= F.col("assigned")))
    paid = counted.groupBy("key").agg(F.sum("paid").cast(AMOUNT).alias("paid"))
    debt, pagado = F.col("DEUDA_REAL"), F.coalesce("paid", F.lit(0).cast(AMOUNT))
    return accounts.join(paid, "key", "left").select(
        F.col("key").alias("cuenta"), "identificacion", "marca", "origen", "DEUDA_REAL", pagado.alias("pagado"),
        F.when(debt.isNotNull(), F.greatest(debt - pagado, F.lit(0))).cast(AMOUNT).alias("saldo"),
        F.when(pagado <= 0, "Sin Pago").when(pagado >= debt, "Pago Total").otherwise("Pago Parcial").alias("tipo_pago"))


def payments_after_calls(ledger: DataFrame, calls: DataFrame, days: int = 7) -> DataFrame:
    """Every payment of the ledger with the latest effective call to its account on that day or up to ``days`` before.

    Only the last call of each account and day can count, so a payment meets at most one row for each
    of these days, however often the account was called.
    """
    effective = call_effectiveness(calls).filter(F.col("effectiveness") == EFFECTIVE)
    call = F.struct("fecha_llamada", "call_id", "title")
    last = effective.groupBy(account_stem(F.col("cuenta")).alias("key"), F.to_date("fecha_llamada").alias("day")).agg(F.max(call).alias("call"))
    before = F.explode(F.sequence(F.lit(0), F.lit(days)))
    payments = ledger.select(*LEDGER_KEY, account_stem(F.col("CUENTA")).alias("key"), before.alias("dias")).withColumn(
        "day", F.date_sub("FECHA_APLICACION", F.col("dias")))
    found = payments.join(last, ["key", "day"], "left").groupBy(*LEDGER_KEY).agg(F.max("call").alias("call"))
    return found.select(*LEDGER_KEY, "call.call_id", "call.title", "call.fecha_llamada",
                        F.datediff("FECHA_APLICACION", F.to_date("call.fecha_llamada")).alias("dias"))
