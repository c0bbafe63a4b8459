"""Campaign lists of the portfolio: eligibility, SMS, e-mail, automated calls, previews.

Every list starts from the same eligibility rules (``campaign_accounts``): unpaid
accounts in the requested stages and sources, with a payment reference, a balance in
range and the requested discount mode. Per-account columns are derived once, before
the contact slots are unpivoted, so that the expensive text cleaning is not repeated
per phone. Duplicates collapse with ``min_by`` so that hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, phones
from ..functions.dates import send_stamps
from ..functions.email import email_channel, email_rejected, normalize_email
from ..functions.messages import DEFAULT_CONTACT, DEFAULT_SENDER, render_messages
from ..functions.stages import product_label
from ..functions.text import clean_account, clean_name
from ..operators.filters import (
    filter_discount, filter_due_date, filter_portfolio, filter_unpaid, resolved_reference, with_balance,
)
from ..operators.ordering import with_position
from ..operators.relational import anti_join_keys, dedup_by_key
from ..operators.reshape import unpivot_contacts
from ..spec import CampaignSpec
from ..tables import PHONE_SLOTS_LANDLINE, PHONE_SLOTS_MOBILE, PORTFOLIO_COLUMNS, require_columns


def campaign_accounts(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """Portfolio rows eligible for any channel, with ``Referencia``, ``balance``,
    ``DEUDA_REAL``, ``pct`` and ``has_discount`` added. Repeated rows stay."""
    spec = (spec or CampaignSpec()).validated()
    require_columns(portfolio, PORTFOLIO_COLUMNS, "portfolio")
    df = filter_unpaid(portfolio)
    df = filter_portfolio(df, spec.stage_values, list(spec.sources))
    df = df.withColumn("Referencia", resolved_reference(F.col("origen"), F.col("cuenta"), F.col("referencia")))
    df = df.filter(F.col("Referencia").isNotNull() & (F.col("Referencia") != ""))
    df = with_balance(df)
    df = df.filter(F.col("DEUDA_REAL").between(spec.lo, spec.hi))
    df = df.withColumn("pct", money.discount_pct(F.col("descuento")))
    df = df.withColumn("has_discount", F.col("pct").isNotNull())
    df = filter_discount(df, spec.discount_mode)
    if spec.plan is not None:
        df = df.filter(F.col("plan") == spec.plan)
    return filter_due_date(df, spec.due_date)


def sms_campaign_filters(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """The eligible rows in the shape shared by all channels."""
    return campaign_accounts(portfolio, spec).select(
        "identificacion", "cuenta", "marca", "origen", "Referencia", "DEUDA_REAL", "pct", "has_discount")


SMS_HEAD = ["Identificacion", "Cuenta_Next", "Cuenta", "Fecha_Asignacion", "Edad_Mora", "CRM",
            "Saldo_Asignado", "Segmento", "Form_Moneda", "Nombre_Completo", "Rango", "Referencia",
            "Min", "Dato_Contacto", "Canal", "Hora_Envio", "Hora_Real", "Fecha_Envio"]
SMS_COLUMNS = SMS_HEAD + ["DCTO", "DEUDA_REAL", "FLP", "PRODUCTO", "plan", "fechapromesa", "TIPO_PAGO"]
# Account columns of a contact row, in output order (the key and constants excluded).
_ACCOUNT_COLUMNS = ["Identificacion", "Cuenta", "Fecha_Asignacion", "Edad_Mora", "CRM", "Saldo_Asignado",
                    "Segmento", "Form_Moneda", "Nombre_Completo", "Rango", "Referencia", "Min", "DCTO",
                    "FLP", "PRODUCTO", "plan", "fechapromesa", "TIPO_PAGO"]


def _account_view(eligible: DataFrame) -> DataFrame:
    """Per-row derived columns shared by the SMS and e-mail lists."""
    saldo = money.apply_discount(F.col("balance"), F.col("pct"))
    return eligible.select(
        "balance", "pct", "DEUDA_REAL", "Referencia", "plan", "fechapromesa",
        *PHONE_SLOTS_MOBILE, *PHONE_SLOTS_LANDLINE, "email1",
        F.col("identificacion").alias("Identificacion"),
        clean_account(F.col("cuenta")).alias("Cuenta_Next"),
        F.col("cuenta2").alias("Cuenta"),
        F.col("fecha_asignacion").alias("Fecha_Asignacion"),
        F.col("marca").alias("Edad_Mora"),
        F.col("origen").alias("CRM"),
        saldo.alias("Saldo_Asignado"),
        F.col("customer_type_id").alias("Segmento"),
        money.format_money(saldo).alias("Form_Moneda"),
        clean_name(F.col("nombrecompleto")).alias("Nombre_Completo"),
        money.debt_band(saldo).alias("Rango"),
        F.col("min").alias("Min"),
        F.col("descuento").alias("DCTO"),
        F.col("fecha_vencimiento").alias("FLP"),
        product_label(F.col("origen")).alias("PRODUCTO"),
        F.col("tipo_pago").alias("TIPO_PAGO"),
    )


def _dedup_contacts(df: DataFrame, key: list[str], extra: list[str] | None = None) -> DataFrame:
    """One row per ``key``: highest ``DEUDA_REAL``, then smallest remaining columns."""
    rest = _ACCOUNT_COLUMNS + (extra or [])
    columns = rest + ["DEUDA_REAL"]
    return dedup_by_key(df, key, ["-DEUDA_REAL", *rest], columns)


def sms_contacts(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """SMS rows before messages: one per (Cuenta_Next, Dato_Contacto) mobile."""
    spec = (spec or CampaignSpec()).validated()
    view = _account_view(campaign_accounts(portfolio, spec))
    keep = ["Cuenta_Next"] + _ACCOUNT_COLUMNS + ["DEUDA_REAL"]
    contacts = unpivot_contacts(view, PHONE_SLOTS_MOBILE, keep, value=F.trim)
    contacts = contacts.filter(phones.in_range(F.col("Dato_Contacto"), phones.MOBILE_RANGE))
    return _dedup_contacts(contacts, ["Cuenta_Next", "Dato_Contacto"])


def sms_campaign(portfolio: DataFrame, spec: CampaignSpec | None = None,
                 sender: str = DEFAULT_SENDER, contact: str = DEFAULT_CONTACT) -> DataFrame:
    """The SMS send list: one row per account and valid mobile, with 21 messages."""
    spec = (spec or CampaignSpec()).validated()
    rows = sms_contacts(portfolio, spec)
    stamps = send_stamps(spec.as_of)
    fields = {"producto": F.col("PRODUCTO"), "referencia": F.col("Referencia"), "monto": F.col("Form_Moneda"),
              "descuento": F.col("DCTO"), "fecha": F.col("FLP")}
    messages = render_messages(F.col("CRM"), fields, sender, contact)
    constants = {"Canal": F.lit(spec.channel), **stamps}
    cols = [constants[c].alias(c) if c in constants else F.col(c) for c in SMS_COLUMNS]
    return rows.select(*cols, *[m.alias(name) for name, m in messages.items()])


EMAIL_COLUMNS = SMS_HEAD + ["DCTO", "DEUDA_REAL", "FLP"]


def email_contacts(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """E-mail rows before ordering: one per (Cuenta_Next, cleaned address of email1)."""
    spec = (spec or CampaignSpec()).validated()
    view = _account_view(campaign_accounts(portfolio, spec))
    address = normalize_email(F.col("email1"))
    rows = view.withColumn("Dato_Contacto", address).filter(~email_rejected(address, spec.brand))
    rows = rows.withColumn("Canal", email_channel(F.col("Dato_Contacto")))
    return _dedup_contacts(rows, ["Cuenta_Next", "Dato_Contacto"], ["Canal"])


def email_campaign(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """The e-mail send list, ordered by CRM, address, stage and channel, with ``pos``."""
    spec = (spec or CampaignSpec()).validated()
    rows = email_contacts(portfolio, spec)
    stamps = send_stamps(spec.as_of)
    cols = []
    for c in EMAIL_COLUMNS:
        if c in stamps:
            cols.append(stamps[c].alias(c))
        elif c == "DEUDA_REAL":
            cols.append(money.format_thousands(F.col("DEUDA_REAL")).alias("DEUDA_REAL"))
        else:
            cols.append(F.col(c))
    shaped = rows.select(*cols)
    order = [F.col("CRM"), F.col("Dato_Contacto"), F.col("Edad_Mora"), F.col("Canal"), F.col("Cuenta_Next")]
    return with_position(shaped, order).select("pos", *EMAIL_COLUMNS)


IVR_COLUMNS = ["VENDOR LEAD CODE", "SOURCE ID", "PHONE NUMBER", "TITLE", "FIRST NAME", "**", "LAST NAME",
               "FECHA_ASIGNACION", "FECHA_CONTACTO", "MONTO_INICIAL", "DESCUENTO"]
IVR_SLOTS = PHONE_SLOTS_MOBILE + PHONE_SLOTS_LANDLINE + ["min"]


def ivr_rows(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """The automated-call list: one row per phone across all accounts.

    A phone shared by several accounts keeps the account with the highest balance,
    then the lowest account, then the smallest remaining columns. Accounts are not
    cleaned. Ordered by contact date, stage, phone, source and amount, all descending.
    """
    spec = (spec or CampaignSpec()).validated()
    eligible = campaign_accounts(portfolio, spec)
    view = eligible.select(
        "DEUDA_REAL", *IVR_SLOTS,
        F.col("identificacion").alias("VENDOR LEAD CODE"),
        F.col("cuenta").alias("SOURCE ID"),
        F.col("origen").alias("TITLE"),
        F.col("marca").alias("FIRST NAME"),
        F.lit("").alias("**"),
        F.col("fecha_vencimiento").alias("LAST NAME"),
        F.col("fecha_asignacion").alias("FECHA_ASIGNACION"),
        F.coalesce(F.col("fechagestion_contactodirecto"), F.lit("0")).alias("FECHA_CONTACTO"),
        money.apply_discount(F.col("balance"), F.col("pct")).alias("MONTO_INICIAL"),
        F.col("descuento").alias("DESCUENTO"),
    )
    attrs = [c for c in IVR_COLUMNS if c != "PHONE NUMBER"]
    rows = unpivot_contacts(view, IVR_SLOTS, attrs + ["DEUDA_REAL"], value_name="PHONE NUMBER", value=F.trim)
    rows = rows.filter(phones.phone_class_filter(F.col("PHONE NUMBER"), spec.phone_class))
    rest = [c for c in attrs if c != "SOURCE ID"]
    order = ["-DEUDA_REAL", "SOURCE ID", *rest]
    best = dedup_by_key(rows, ["PHONE NUMBER"], order, attrs + ["DEUDA_REAL"])
    return best.select(*IVR_COLUMNS)


def ivr_campaign(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """The automated-call list in export order, with ``pos``."""
    order_out = [F.col("FECHA_CONTACTO").desc(), F.col("FIRST NAME").desc(), F.col("PHONE NUMBER").desc(),
                 F.col("TITLE").desc(), F.col("MONTO_INICIAL").desc()]
    return with_position(ivr_rows(portfolio, spec), order_out).select("pos", *IVR_COLUMNS)


# Older dialer layout: three phone columns, the debtor as ``cc`` and the source as ``CRM Origen``.
IVR_LEGACY_COLUMNS = ["Telefono 1", "Telefono 2", "Telefono 3", "**", "cc", "CRM Origen", "**2", "CUENTA", "MARCA",
                      "FLP", "FECHA_ASIGNACION", "FECHA_CONTACTO", "MONTO_INICIAL", "DESCUENTO"]


def ivr_legacy_layout(ivr: DataFrame) -> DataFrame:
    """The automated-call list (with ``pos``) in the older 14-column dialer layout."""
    blank = F.lit("")
    return ivr.select(
        "pos", F.col("PHONE NUMBER").alias("Telefono 1"), blank.alias("Telefono 2"), blank.alias("Telefono 3"),
        blank.alias("**"), F.col("VENDOR LEAD CODE").alias("cc"), F.col("TITLE").alias("CRM Origen"),
        blank.alias("**2"), F.col("SOURCE ID").alias("CUENTA"), F.col("FIRST NAME").alias("MARCA"),
        F.col("LAST NAME").alias("FLP"), "FECHA_ASIGNACION", "FECHA_CONTACTO", "MONTO_INICIAL", "DESCUENTO")


def campaign_preview(portfolio: DataFrame, n: int = 20, spec: CampaignSpec | None = None) -> DataFrame:
    """The first ``n`` rows of the SMS list in export order (Cuenta_Next, Dato_Contacto)."""
    rows = sms_contacts(portfolio, spec)
    cols = ["Cuenta_Next", "Dato_Contacto", "Identificacion", "Saldo_Asignado", "Rango"]
    top = rows.select(*cols).orderBy("Cuenta_Next", "Dato_Contacto").limit(n)
    pos = F.row_number().over(Window.orderBy("Cuenta_Next", "Dato_Contacto")).cast("long")
    return top.select(pos.alias("pos"), *cols)


def history_keys(history: DataFrame, col: str = "cuenta") -> DataFrame:
    """Comparable account keys of earlier campaign files (``_key``), no NULL or empty key."""
    key = clean_account(F.trim(F.col(col)))
    return history.select(key.alias("_key")).filter(F.col("_key").isNotNull() & (F.col("_key") != ""))


def new_accounts(portfolio: DataFrame, history: DataFrame) -> DataFrame:
    """Current rows whose account (trimmed, without '-') is in no earlier campaign file."""
    require_columns(portfolio, PORTFOLIO_COLUMNS, "portfolio")
    key = clean_account(F.trim(F.col("cuenta")))
    return anti_join_keys(portfolio, key, history_keys(history)).select(*portfolio.columns)


def add_known_accounts(history: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Add the accounts of earlier campaign files to the key table ``table``, stored at ``path``.

    The table is bucketed by account, so ``new_accounts_since`` joins it where it lies. Each month adds only
    the files of that month. The number of buckets holds from the first call on: choose it so that
    a bucket of all accounts fits a task.
    """
    keys = history_keys(history).distinct().repartition(buckets, "_key")
    keys.write.format("parquet").mode("append").option("path", path).bucketBy(buckets, "_key").sortBy("_key").saveAsTable(table)


def new_accounts_since(portfolio: DataFrame, table: str) -> DataFrame:
    """As ``new_accounts``, against the key table ``table``, which is neither shuffled nor made distinct."""
    require_columns(portfolio, PORTFOLIO_COLUMNS, "portfolio")
    keyed = portfolio.withColumn("_key", clean_account(F.trim(F.col("cuenta"))))
    return keyed.join(portfolio.sparkSession.table(table), "_key", "left_anti").select(*portfolio.columns)


def new_accounts_sms(portfolio: DataFrame, history: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """The SMS list restricted to newly assigned accounts."""
    rows = sms_contacts(new_accounts(portfolio, history), spec)
    return rows.select("Cuenta_Next", "Dato_Contacto", "Identificacion", "Saldo_Asignado", "DEUDA_REAL",
                       "Rango", F.lit((spec or CampaignSpec()).channel).alias("Canal"))


