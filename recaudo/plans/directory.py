"""The phone directory: one row per account with its valid phones packed into 13 slots,
its discounted balance and a reachability profile, ordered by reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, phones
from ..functions.text import clean_account, clean_name
from ..operators.ordering import with_position
from ..operators.relational import dedup_by_key
from ..tables import PHONE_SLOTS_LANDLINE, PHONE_SLOTS_MOBILE, PORTFOLIO_COLUMNS, require_columns

SLOTS = 13
DIRECTORY_LANDLINE_RANGE = (6010000000, 6089999999)
HAS = "SI TIENE"
HAS_NOT = "NO TIENE"
DIRECTORY_COLUMNS = (["identificacion", "cuenta", "cuenta2"] + [f"phone{i}" for i in range(1, SLOTS + 1)]
                     + ["marca", "origen", "Mod_init_cta", "nombrecompleto", "referencia", "descuento",
                        "MOVIL", "No.Movil", "FIJO", "No.Fijo"])
_ATTRS = ["identificacion", "cuenta2", "marca", "origen", "nombrecompleto", "referencia", "descuento", "balance", "pct"]


def phone_directory(portfolio: DataFrame) -> DataFrame:
    """Accounts with at least one valid phone; phones ascending in ``phone1``..``phone13``
    ('' when absent); ``MOVIL``/``FIJO`` flags and counts over those slots; ordered by
    mobile count, then landline count (both descending), then account, with ``pos``."""
    require_columns(portfolio, PORTFOLIO_COLUMNS, "portfolio")
    rows = portfolio.select(
        clean_account(F.col("cuenta")).alias("cuenta"), "identificacion", "cuenta2", "marca", "origen",
        clean_name(F.col("nombrecompleto")).alias("nombrecompleto"), "referencia", "descuento",
        money.parse_decimal(F.col("Mod_init_cta")).alias("balance"),
        money.discount_pct(F.col("descuento")).alias("pct"),
        F.array(*[F.trim(F.col(s)) for s in PHONE_SLOTS_MOBILE + PHONE_SLOTS_LANDLINE]).alias("_p"))
    pairs = rows.select("cuenta", F.explode("_p").alias("phone")).filter(
        phones.in_range(F.col("phone"), phones.MOBILE_RANGE)
        | phones.in_range(F.col("phone"), DIRECTORY_LANDLINE_RANGE)).distinct()
    rank = F.row_number().over(Window.partitionBy("cuenta").orderBy("phone"))
    ranked = pairs.withColumn("_rn", rank).filter(F.col("_rn") <= SLOTS)
    slots = ranked.groupBy("cuenta").agg(
        *[F.max(F.when(F.col("_rn") == i, F.col("phone"))).alias(f"phone{i}") for i in range(1, SLOTS + 1)])
    order = ["-balance", *[c for c in _ATTRS if c not in ("balance", "pct")]]
    attrs = dedup_by_key(rows.drop("_p"), ["cuenta"], order, _ATTRS)
    joined = slots.join(attrs, slots["cuenta"].eqNullSafe(attrs["cuenta"])).drop(attrs["cuenta"])
    filled = F.array(*[F.col(f"phone{i}") for i in range(1, SLOTS + 1)])
    n_mobile = F.size(F.filter(filled, lambda v: phones.in_range(v, phones.MOBILE_RANGE)))
    n_land = F.size(F.filter(filled, lambda v: phones.in_range(v, phones.PROFILE_LANDLINE_RANGE)))
    shaped = joined.select(
        "identificacion", "cuenta", "cuenta2",
        *[F.coalesce(F.col(f"phone{i}"), F.lit("")).alias(f"phone{i}") for i in range(1, SLOTS + 1)],
        "marca", "origen", money.apply_discount(F.col("balance"), F.col("pct")).alias("Mod_init_cta"),
        "nombrecompleto", "referencia", "descuento",
        F.when(n_mobile > 0, HAS).otherwise(HAS_NOT).alias("MOVIL"), n_mobile.alias("No.Movil"),
        F.when(n_land > 0, HAS).otherwise(HAS_NOT).alias("FIJO"), n_land.alias("No.Fijo"))
    order_out = [F.col("`No.Movil`").desc(), F.col("`No.Fijo`").desc(), F.col("cuenta")]
    return with_position(shaped, order_out).select("pos", *[f"`{c}`" for c in DIRECTORY_COLUMNS])
