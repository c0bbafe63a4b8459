"""Campaign dashboards: the stage x source grids, subtotals, channel comparison,
debt bands and balance quantiles.

The fixed 11 x 4 grid is a 44-row literal frame whose zeros are added to the campaign's
cells, which are aggregated first (partial aggregation, one shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import money
from ..functions.stages import SOURCES, STAGES
from ..functions.text import clean_account
from ..spec import CampaignSpec
from .bots import bot_single_rows
from ..session import cut_lineage
from .campaigns import campaign_accounts, email_contacts, ivr_rows, sms_contacts

TOTAL = "Total"


def stage_source_grid(spark: SparkSession, stages: list[str] | None = None,
                      sources: list[str] | None = None) -> DataFrame:
    cells = [(s, o) for s in (stages or STAGES) for o in (sources or SOURCES)]
    return spark.createDataFrame(cells, "stage string, source string")


def _filled(cells: DataFrame, grid: DataFrame, values: list[str]) -> DataFrame:
    """``cells`` of the ``grid`` and zeros for the cells that are missing.

    The zeros join as rows and are added up, so nothing is broadcast and no cell is lost.
    """
    zeros = grid.select("*", *[F.lit(0).cast("long").alias(v) for v in values])
    rows = cells.select(*zeros.columns, F.lit(False).alias("wanted")).unionByName(zeros.withColumn("wanted", F.lit(True)))
    summed = rows.groupBy(*grid.columns).agg(*[F.sum(v).cast("long").alias(v) for v in values], F.bool_or("wanted").alias("wanted"))
    return summed.filter("wanted").drop("wanted")


def _grid_and_total(rows: DataFrame, value: str, total) -> DataFrame:
    """``total`` per grid cell and over all ``rows``, from one pass over them."""
    sets = rows.groupingSets([["stage", "source"], []], "stage", "source").agg(
        F.coalesce(total, F.lit(0)).cast("long").alias(value), F.grouping_id("stage", "source").alias("level"))
    all_rows = F.col("level") > 0
    cells = sets.select(*[F.when(all_rows, F.lit(TOTAL)).otherwise(F.col(c)).alias(c) for c in ("stage", "source")], value)
    spark = rows.sparkSession
    grid = stage_source_grid(spark).unionByName(spark.createDataFrame([(TOTAL, TOTAL)], "stage string, source string"))
    return _filled(cells, grid, [value])


def _campaign(portfolio: DataFrame, campaign: DataFrame | None) -> DataFrame:
    return campaign if campaign is not None else sms_contacts(portfolio, CampaignSpec())


def summary_accounts(portfolio: DataFrame, campaign: DataFrame | None = None,
                     account: str = "Cuenta_Next", stage: str = "Edad_Mora", source: str = "CRM") -> DataFrame:
    """Distinct accounts per grid cell, zero-filled, plus a ``Total``/``Total`` row."""
    rows = _campaign(portfolio, campaign).select(
        F.col(account).alias("account"), F.col(stage).alias("stage"), F.col(source).alias("source"))
    return _grid_and_total(rows, "accounts", F.count_distinct("account"))


def summary_debt(portfolio: DataFrame, campaign: DataFrame | None = None,
                 account: str = "Cuenta_Next", stage: str = "Edad_Mora", source: str = "CRM",
                 debt: str = "DEUDA_REAL") -> DataFrame:
    """Pre-discount debt per grid cell, plus the total over all cells, those off the grid too.

    An account counts once in each stage and source that it has, with its largest debt there.
    """
    rows = _campaign(portfolio, campaign).select(
        F.col(account).alias("account"), F.col(stage).alias("stage"), F.col(source).alias("source"),
        F.col(debt).cast("long").alias("debt"))
    per_account = rows.groupBy("account", "stage", "source").agg(F.max("debt").alias("debt"))
    return _grid_and_total(per_account, "debt", F.sum("debt"))


def summary_records(portfolio: DataFrame, campaign: DataFrame | None = None,
                    stage: str = "Edad_Mora", source: str = "CRM") -> DataFrame:
    """Contact rows per (stage, source), stage subtotals (source NULL) and the grand total."""
    rows = _campaign(portfolio, campaign).select(F.col(stage).alias("stage"), F.col(source).alias("source"))
    return rows.rollup("stage", "source").agg(F.count(F.lit(1)).alias("records"))


def campaign_dashboard_all_channels(portfolio: DataFrame, spec: CampaignSpec | None = None) -> DataFrame:
    """Distinct accounts and contact rows per channel on the stage x source grid.

    The eligible portfolio rows are materialised once in the shared checkpoint folder
    and the four channel lists are built from that copy, so the portfolio is scanned
    once rather than once per channel.
    """
    spec = (spec or CampaignSpec()).validated()
    portfolio = cut_lineage(campaign_accounts(portfolio, spec).select(*portfolio.columns))
    sms = sms_contacts(portfolio, spec).select(
        F.lit("SMS").alias("channel"), F.col("Cuenta_Next").alias("account"),
        F.col("Edad_Mora").alias("stage"), F.col("CRM").alias("source"))
    email = email_contacts(portfolio, spec).select(
        F.lit("EMAIL").alias("channel"), F.col("Cuenta_Next").alias("account"),
        F.col("Edad_Mora").alias("stage"), F.col("CRM").alias("source"))
    ivr = ivr_rows(portfolio, spec).select(
        F.lit("IVR").alias("channel"), clean_account(F.col("SOURCE ID")).alias("account"),
        F.col("FIRST NAME").alias("stage"), F.col("TITLE").alias("source"))
    bot = bot_single_rows(portfolio, spec).select(
        F.lit("BOT").alias("channel"), F.col("cuenta").alias("account"),
        F.col("NOMBRE CAMPANA").alias("stage"), F.col("Producto_").alias("source"))
    rows = sms.unionByName(email).unionByName(ivr).unionByName(bot)
    cells = rows.groupBy("channel", "stage", "source").agg(
        F.count_distinct("account").alias("accounts"), F.count(F.lit(1)).alias("contacts"))
    spark = portfolio.sparkSession
    grid = spark.createDataFrame([(c, s, o) for c in ("SMS", "EMAIL", "IVR", "BOT") for s in STAGES for o in SOURCES],
                                 "channel string, stage string, source string")
    return _filled(cells, grid, ["accounts", "contacts"])


def debt_band_distribution(portfolio: DataFrame) -> DataFrame:
    """Rows, distinct accounts and debt per (origen, band) of the discounted balance."""
    bal = money.parse_decimal(F.col("Mod_init_cta"))
    amount = money.apply_discount(bal, money.discount_pct(F.col("descuento")))
    rows = portfolio.select("origen", clean_account(F.col("cuenta")).alias("account"), amount.alias("amount"))
    rows = rows.withColumn("Rango", money.debt_band(F.col("amount")))
    return rows.groupBy("origen", "Rango").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("account").alias("accounts"),
        F.sum("amount").cast("long").alias("debt"))


def approx_balance_quantiles(portfolio: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of truncated balances per origen, with the exact count.

    ``percentile_approx`` keeps a mergeable summary per group; ``accuracy`` 10000 bounds
    the rank error at 1/10000, far inside the one-percentile tolerance.
    """
    bal = money.truncate_amount(money.parse_decimal(F.col("Mod_init_cta")))
    rows = portfolio.select("origen", bal.cast("double").alias("b"))
    q = F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("origen").agg(F.count("b").alias("n"), q.alias("q"))
    return agg.select("origen", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"),
                      F.get("q", 2).alias("p99"))
