"""Voice-bot lists and per-debtor phone lists.

Phones are ranked per account or per debtor with ``row_number() <= k`` over the
distinct (owner, phone) pairs. Spark plans that filter as a window group limit, so
each map task forwards at most ``k`` phones per owner and a debtor holding a large
share of the portfolio never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, phones
from ..functions.stages import BOT_PRODUCT_LABELS, product_label
from ..functions.text import clean_account, clean_name
from ..operators.ordering import with_position
from ..operators.relational import dedup_by_key
from ..operators.reshape import unpivot_contacts
from ..spec import CampaignSpec
from .campaigns import campaign_accounts
from ..tables import PHONE_SLOTS_LANDLINE, PHONE_SLOTS_MOBILE

BOT_SLOTS = PHONE_SLOTS_LANDLINE + PHONE_SLOTS_MOBILE

MULTI_COLUMNS = ["pos", "identificacion", "chunk", "phone_number", "phone_number_2", "phone_number_3",
                 "full_name", "saldo", "fecha_pago", "CUENTA", "PRODUCTO", "Edad_Mora", "DCTO"]

# Attribute columns of an eligible row, in tie-break order after the balance.
_ROW_COLUMNS = ["identificacion", "cuenta", "cuenta2", "nombrecompleto", "marca", "origen", "Mod_init_cta",
                "descuento", "tipo_pago", "referencia", "fecha_asignacion", "fecha_vencimiento",
                "fechapromesa", "fechagestion_contactodirecto", "customer_type_id", "plan"]


def _eligible(portfolio: DataFrame, spec: CampaignSpec) -> DataFrame:
    rows = campaign_accounts(portfolio, spec)
    return rows.withColumn("cuenta_c", clean_account(F.col("cuenta")))


def _reachable(rows: DataFrame, spec: CampaignSpec) -> DataFrame:
    """Rows with an account and a valid phone of the requested class, the ones a bot can call."""
    slots = F.array(*[F.trim(F.col(s)) for s in BOT_SLOTS])
    return rows.filter(F.col("cuenta_c").isNotNull() & F.exists(slots, lambda v: phones.phone_class_filter(v, spec.phone_class)))


def _valid_phones(rows: DataFrame, keys: list[str], spec: CampaignSpec) -> DataFrame:
    """Distinct (keys, phone) pairs of the valid phone slots of ``rows``."""
    slots = unpivot_contacts(rows, BOT_SLOTS, keys, value_name="phone", value=F.trim)
    valid = slots.filter(phones.phone_class_filter(F.col("phone"), spec.phone_class))
    return valid.select(*keys, "phone").distinct()


def _first_k(pairs: DataFrame, owner: list[str], k: int) -> DataFrame:
    """The ``k`` lowest phones of each owner as columns ``p1``..``pk`` (NULL when absent)."""
    rank = F.row_number().over(Window.partitionBy(*owner).orderBy("phone"))
    ranked = pairs.withColumn("_rn", rank).filter(F.col("_rn") <= k)
    return ranked.groupBy(*owner).agg(
        *[F.max(F.when(F.col("_rn") == i, F.col("phone"))).alias(f"p{i}") for i in range(1, k + 1)])


def _best_row(rows: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row with the highest parsed balance, then smallest remaining columns."""
    columns = [c for c in _ROW_COLUMNS if c not in key] + ["balance", "pct"]
    order = ["-balance", *[c for c in _ROW_COLUMNS if c not in key]]
    return dedup_by_key(rows, key, order, columns)


def _multi_rows(attrs: DataFrame, slots: DataFrame, join_key: list[str]) -> DataFrame:
    s = slots.select(*[F.col(k).alias(f"_k_{k}") for k in join_key], *[f"p{i}" for i in range(1, 10)])
    cond = None
    for k in join_key:
        c = attrs[k].eqNullSafe(s[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = attrs.join(s, cond, "inner").drop(*[f"_k_{k}" for k in join_key])
    chunks = F.explode(F.array(*[
        F.struct(F.lit(n).alias("chunk"), F.col(f"p{3 * n - 2}").alias("a"),
                 F.col(f"p{3 * n - 1}").alias("b"), F.col(f"p{3 * n}").alias("c"))
        for n in (1, 2, 3)]))
    out = joined.select("*", chunks.alias("_c")).filter(F.col("_c.a").isNotNull())
    return out.select(
        "identificacion",
        F.col("_c.chunk").cast("int").alias("chunk"),
        F.col("_c.a").alias("phone_number"),
        F.col("_c.b").alias("phone_number_2"),
        F.col("_c.c").alias("phone_number_3"),
        clean_name(F.col("nombrecompleto")).alias("full_name"),
        money.apply_discount(F.col("balance"), F.col("pct")).alias("saldo"),
        F.col("fecha_vencimiento").alias("fecha_pago"),
        F.col("cuenta_c").alias("CUENTA"),
        product_label(F.col("origen"), BOT_PRODUCT_LABELS).alias("PRODUCTO"),
        F.col("marca").alias("Edad_Mora"),
        F.col("descuento").alias("DCTO"),
    )


MULTI_ORDER = ["identificacion", "phone_number", "phone_number_2", "phone_number_3"]


def bot_multi_rows(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """Rows of the multi-phone bot list (without ``pos``) for each debtor's lowest eligible account."""
    spec = (spec or CampaignSpec()).validated()
    rows = _reachable(_eligible(portfolio, spec), spec)
    lowest = rows.groupBy("identificacion").agg(F.min("cuenta_c").alias("cuenta_c"))
    chosen = rows.join(lowest, ["identificacion", "cuenta_c"], "left_semi")
    slots = _first_k(_valid_phones(chosen, ["identificacion", "cuenta_c"], spec), ["identificacion", "cuenta_c"], 9)
    attrs = _best_row(chosen, ["identificacion", "cuenta_c"])
    return _multi_rows(attrs, slots, ["identificacion", "cuenta_c"])


def bot_multi_phone(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """Up to nine phones per debtor in rows of three, for each debtor's lowest eligible account."""
    out = bot_multi_rows(portfolio, spec)
    return with_position(out, [F.col(c) for c in MULTI_ORDER]).select(*MULTI_COLUMNS)


def bot_multi_phone_all_accounts(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """As ``bot_multi_phone`` for every eligible account of each debtor."""
    spec = (spec or CampaignSpec()).validated()
    rows = _reachable(_eligible(portfolio, spec), spec)
    slots = _first_k(_valid_phones(rows, ["cuenta_c"], spec), ["cuenta_c"], 9)
    attrs = _best_row(rows, ["cuenta_c"])
    out = _multi_rows(attrs, slots, ["cuenta_c"])
    order = [F.col(c) for c in ("identificacion", "phone_number", "phone_number_2", "phone_number_3", "CUENTA")]
    return with_position(out, order).select(*MULTI_COLUMNS)


def person_phone_list(portfolio: DataFrame, spec: CampaignSpec | None = None, k: int = 6) -> DataFrame:
    """Every eligible account of a debtor with the debtor's first ``k`` phones across accounts."""
    spec = (spec or CampaignSpec()).validated()
    rows = _eligible(portfolio, spec)
    slots = _first_k(_valid_phones(rows, ["identificacion"], spec), ["identificacion"], k)
    attrs = _best_row(rows, ["identificacion", "cuenta_c"])
    joined = attrs.join(slots, "identificacion", "inner")
    return joined.select(
        "identificacion", F.col("cuenta_c").alias("cuenta"),
        *[F.col(f"p{i}").alias(f"phone{i}") for i in range(1, k + 1)],
        "origen", "marca", money.apply_discount(F.col("balance"), F.col("pct")).alias("saldo"))


SINGLE_COLUMNS = ["NOMBRE CAMPANA", "IDENTIFICACION", "NOMBRE COMPLETO", "APELLIDO COMPLETO", "CELULAR", "MONTO",
                  "VENCIMIENTO", "PRODUCTO", "FIJO", "TELEFONO3", "DEMOGRAFICOS1", "DEMORAFICOS2", "MARCA",
                  "FLP", "Producto_", "cuenta", "DCTO_"]


def bot_single_rows(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """One row per (account, phone) with the bot's blank filler columns."""
    spec = (spec or CampaignSpec()).validated()
    rows = _eligible(portfolio, spec)
    keep = ["cuenta_c", "DEUDA_REAL", *_ROW_COLUMNS, "balance", "pct"]
    contacts = unpivot_contacts(rows, BOT_SLOTS, keep, value_name="phone", value=F.trim)
    contacts = contacts.filter(phones.phone_class_filter(F.col("phone"), spec.phone_class))
    order = ["-DEUDA_REAL", *_ROW_COLUMNS]
    best = dedup_by_key(contacts, ["cuenta_c", "phone"], order, _ROW_COLUMNS + ["DEUDA_REAL", "balance", "pct"])
    blank = F.lit("")
    shaped = best.select(
        F.col("marca").alias("NOMBRE CAMPANA"),
        F.col("identificacion").alias("IDENTIFICACION"),
        clean_name(F.col("nombrecompleto")).alias("NOMBRE COMPLETO"),
        blank.alias("APELLIDO COMPLETO"),
        F.col("phone").alias("CELULAR"),
        money.apply_discount(F.col("balance"), F.col("pct")).alias("MONTO"),
        blank.alias("VENCIMIENTO"), blank.alias("PRODUCTO"), blank.alias("FIJO"), blank.alias("TELEFONO3"),
        blank.alias("DEMOGRAFICOS1"), blank.alias("DEMORAFICOS2"),
        product_label(F.col("origen"), BOT_PRODUCT_LABELS).alias("MARCA"),
        F.col("fecha_vencimiento").alias("FLP"),
        F.col("origen").alias("Producto_"),
        F.col("cuenta_c").alias("cuenta"),
        F.col("descuento").alias("DCTO_"),
    )
    return shaped


SINGLE_ORDER = ["IDENTIFICACION", "cuenta", "CELULAR"]


def bot_single_phone(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """The single-phone bot list ordered by debtor, account and phone, with ``pos``."""
    order_out: list[Column] = [F.col(c) for c in SINGLE_ORDER]
    return with_position(bot_single_rows(portfolio, spec), order_out).select("pos", *SINGLE_COLUMNS)
