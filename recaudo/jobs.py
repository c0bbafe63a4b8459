"""Runnable jobs: each reads the tables it needs from a folder of Parquet tables and
returns its result as a DataFrame. Jobs that write files put them in a fresh folder
under the session's shared checkpoint folder.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds ``<table>.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import publish
from .functions.dates import stamp
from .plans import (bots, campaigns, contacts, directory, feed, lines, operations, payments, performance, retail,
                    snapshots, summaries)
from .session import cut_lineage, work_dir
from .sources import delimited, exports, typed
from .spec import CampaignSpec
from .tables import PORTFOLIO_COLUMNS, SNAPSHOT_COLUMNS, read_table

DEFAULT_PARTS = 3


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# Delivered files ----------------------------------------------------------------

def sms_campaign_file(spark: SparkSession, path: str, root: str, spec: CampaignSpec | None = None) -> DataFrame:
    """The SMS list of a delivered ';' portfolio file, written to a stamped folder under ``root``.

    Columns are found by the file's header; every one is text and an empty field is NULL.
    Returns the list as it was written.
    """
    spec = (spec or CampaignSpec()).validated()
    delivered = delimited.scan_delimited(spark, path, PORTFOLIO_COLUMNS)
    portfolio = delivered.select(*[F.nullif(c, F.lit("")).alias(c) for c in delivered.columns])
    sms = campaigns.sms_campaign(portfolio, spec)
    written = delimited.scan_delimited(spark, publish.publish_sms(sms, root, spec))
    return written.select(*[F.col(c).cast(sms.schema[c].dataType) for c in sms.columns])


def payment_folder(spark: SparkSession, path: str, root: str) -> DataFrame:
    """The payments of a folder of delivered files, also written to one folder per source under ``root``."""
    found = cut_lineage(payments.read_payment_folder(spark, path))
    publish.publish_payments(found, root)
    return found


def typed_tables(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Every folder of delivered files under ``path`` stored as a typed table of its name under ``root``.

    Returns, per table and column, the type found and the values of each kind.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    folders = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hadoop(path))
    names = sorted(f.getPath().getName() for f in folders if f.isDirectory())
    if not names:
        raise ValueError(f"no folder of delivered files in {path}")
    found = [typed.load_typed(spark, f"{path}/{name}", f"{root}/{name}").select(F.lit(name).alias("tabla"), "*") for name in names]
    return reduce(DataFrame.unionByName, found).drop("before", "behind")


def monthly_assignment_files(spark: SparkSession, path: str, root: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Adds the daily ';' files of the folder ``path`` to the store ``root`` and reports its latest month.

    Files that come again replace what they delivered before.
    """
    snapshots.upsert_snapshot_files(delimited.scan_folder(spark, path, SNAPSHOT_COLUMNS, file_column="source_file"), root)
    return snapshots.monthly_assignment(snapshots.read_snapshot_month(spark, root), (spec or CampaignSpec()).as_of)


def daily_presence_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Adds the days of the ';' files in the folder ``path`` to the store ``root`` and marks those of its latest month."""
    snapshots.add_presence_days(delimited.scan_folder(spark, path, SNAPSHOT_COLUMNS, file_column="source_file"), root)
    return snapshots.stored_presence(spark, root)


# Campaign lists ---------------------------------------------------------------

def sms_campaign(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """SMS send list: one row per account and valid mobile, with messages."""
    return campaigns.sms_campaign(_t(spark, base_dir, "portfolio"), spec)


def sms_campaign_filters(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """The portfolio rows every channel may contact, with reference, balance and discount."""
    return campaigns.sms_campaign_filters(_t(spark, base_dir, "portfolio"), spec)


def email_campaign(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """E-mail send list: one row per account and cleaned address, in export order."""
    return campaigns.email_campaign(_t(spark, base_dir, "portfolio"), spec)


def ivr_campaign(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Automated-call list: one row per valid phone across accounts, in dialer order."""
    return campaigns.ivr_campaign(_t(spark, base_dir, "portfolio"), spec)


def campaign_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first rows of the SMS list in export order."""
    return campaigns.campaign_preview(_t(spark, base_dir, "portfolio"))


def new_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio rows whose account is in no earlier campaign file."""
    return campaigns.new_accounts(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "portfolio_history"))


def new_accounts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """``new_accounts`` against a bucketed table of known accounts, to which each month's files were added in turn."""
    history = _t(spark, base_dir, "portfolio_history")
    path = work_dir(spark, "known_accounts")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    # One row per month of campaign files.
    month = F.date_format(F.try_to_date("fecha_asignacion"), "yyyy-MM")
    for row in history.select(month.alias("month")).distinct().orderBy("month").collect():
        campaigns.add_known_accounts(history.filter(month.eqNullSafe(F.lit(row["month"]))), table, path)
    return campaigns.new_accounts_since(_t(spark, base_dir, "portfolio"), table)


def new_accounts_sms(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """SMS list of the newly assigned accounts only."""
    return campaigns.new_accounts_sms(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "portfolio_history"), spec)


def bot_multi_phone(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Voice-bot rows of three phones for each debtor's lowest eligible account."""
    return bots.bot_multi_phone(_t(spark, base_dir, "portfolio"), spec)


def bot_multi_phone_all_accounts(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Voice-bot rows of three phones for every eligible account."""
    return bots.bot_multi_phone_all_accounts(_t(spark, base_dir, "portfolio"), spec)


def bot_single_phone(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Single-phone voice-bot list: one row per eligible account and phone."""
    return bots.bot_single_phone(_t(spark, base_dir, "portfolio"), spec)


def person_phone_list(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Every eligible account with its debtor's first six phones."""
    return bots.person_phone_list(_t(spark, base_dir, "portfolio"), spec)


def bot_campaign(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Both bot layouts from one read of the portfolio, written to ``BOT_<stamp>/<layout>``.

    The eligible portfolio rows are checkpointed once; both layouts are derived from
    that copy and written as range parts of their export order. Returns the row count
    of each written layout, read back from the files.
    """
    spec = (spec or CampaignSpec()).validated()
    portfolio = _t(spark, base_dir, "portfolio")
    base = cut_lineage(campaigns.campaign_accounts(portfolio, spec).select(*portfolio.columns))
    out = f"{work_dir(spark, 'bots')}/BOT_{stamp(spec.as_of)}"
    multi = bots.bot_multi_rows(base, spec)
    single = bots.bot_single_rows(base, spec)
    layouts = (("multi_phone", multi, bots.MULTI_ORDER, bots.MULTI_COLUMNS[1:]),
               ("single_phone", single, bots.SINGLE_ORDER, bots.SINGLE_COLUMNS))
    for layout, rows, order, columns in layouts:
        delimited.write_delimited(rows, f"{out}/{layout}", parts=spec.parts, order=[F.col(c) for c in order],
                                  columns=columns)
    counts = []
    for layout in ("multi_phone", "single_phone"):
        back = delimited.scan_delimited(spark, f"{out}/{layout}")
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layout).alias("layout"), "rows"))
    return counts[0].unionByName(counts[1])


# Contacts ---------------------------------------------------------------------

def top_three_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's three lowest valid mobiles as columns."""
    return contacts.top_three_phones(_t(spark, base_dir, "portfolio"))


def contact_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable phone and address once per account, typed."""
    return contacts.contact_universe(_t(spark, base_dir, "portfolio"))


def shared_phone_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of debtors linked through shared phones."""
    return contacts.shared_phone_groups(_t(spark, base_dir, "portfolio"))


def shared_phone_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phones shared by the most debtors."""
    return contacts.shared_phone_top(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "retail"))


def phone_call_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's phones, the best to call next first."""
    return contacts.phone_call_ranking(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "calls"))


def unmanaged_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that nobody called or reached in the month of the latest call."""
    return contacts.unmanaged_accounts(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "calls"))


def approx_distinct_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct valid mobiles per stage and source."""
    return contacts.approx_distinct_contacts(_t(spark, base_dir, "portfolio"))


# Summaries --------------------------------------------------------------------

def summary_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct SMS-list accounts per stage x source cell, plus the total."""
    return summaries.summary_accounts(_t(spark, base_dir, "portfolio"))


def summary_debt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-discount debt per stage x source cell, each account once, plus the total."""
    return summaries.summary_debt(_t(spark, base_dir, "portfolio"))


def summary_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """SMS-list rows per stage and source with subtotals and total."""
    return summaries.summary_records(_t(spark, base_dir, "portfolio"))


def campaign_dashboard_all_channels(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """Accounts and contacts per channel, stage and source."""
    return summaries.campaign_dashboard_all_channels(_t(spark, base_dir, "portfolio"), spec)


def debt_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, accounts and debt per source and debt band."""
    return summaries.debt_band_distribution(_t(spark, base_dir, "portfolio"))


def approx_balance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate balance median, p90 and p99 per source."""
    return summaries.approx_balance_quantiles(_t(spark, base_dir, "portfolio"))


# Creditor feed ----------------------------------------------------------------

def stage_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage and refined stage of every feed and snapshot row."""
    return feed.stage_classification(_t(spark, base_dir, "assignment"), _t(spark, base_dir, "snapshots"))


def assignment_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classified creditor feed with its upload sheet."""
    return feed.assignment_load(_t(spark, base_dir, "assignment"))


def repair_shifted_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed with shifted records repaired and an accepted flag."""
    return feed.repair_shifted_rows(_t(spark, base_dir, "assignment"))


def upload_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 51-column upload sheet of the accepted repaired feed."""
    return feed.upload_sheet(feed.repair_shifted_rows(_t(spark, base_dir, "assignment")))


def split_packed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed active-lines list and its five pieces."""
    return feed.split_packed_lines(_t(spark, base_dir, "assignment"))


def valid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid phone lines of the feed, one row per account and line."""
    return lines.valid_lines(_t(spark, base_dir, "assignment"))


def repaired_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short landlines of the feed rebuilt to ten digits."""
    return lines.repaired_lines(_t(spark, base_dir, "assignment"))


def line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and repaired lines from one pass, tagged by branch."""
    return lines.line_validation(_t(spark, base_dir, "assignment"))


def delimited_feed_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed written as ';' text and read back losslessly."""
    return exports.roundtrip_delimited(_t(spark, base_dir, "assignment"), work_dir(spark, "feed_roundtrip"))


# Snapshots --------------------------------------------------------------------

def daily_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account of the latest month, its state on each day."""
    return snapshots.daily_presence(_t(spark, base_dir, "snapshots"))


def daily_assigned_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assigned accounts and debt per day, source and refined stage."""
    return snapshots.daily_assigned_counts(_t(spark, base_dir, "snapshots"))


def snapshot_day_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts each day's snapshot file into a fresh table and returns it, one row per account and day."""
    target = work_dir(spark, "snapshot_days")
    files = _t(spark, base_dir, "snapshots").withColumn("source_file", F.translate("col_57", "/", "-"))
    snapshots.upsert_snapshot_files(files, target)
    return snapshots.read_snapshot_table(spark, target)


def stage_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts and debt per source, first stage of the month and stage on its last day."""
    return snapshots.stage_roll_rates(_t(spark, base_dir, "snapshots"))


def stage_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's history of stages, one row per period."""
    return snapshots.stage_periods(_t(spark, base_dir, "snapshots"))


# Payments ---------------------------------------------------------------------

def _payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return payments.consolidate_payments(payments.read_payment_tables(spark, base_dir))


def consolidate_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows of the four layouts in one table."""
    return _payments(spark, base_dir)


def payment_file_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, unusable rows, total and date span per payment file."""
    return payments.payment_file_totals(_payments(spark, base_dir))


def payment_ledger_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upserts every delivered file into a fresh ledger and returns the ledger."""
    ledger_dir = work_dir(spark, "payment_ledger")
    payments.upsert_ledger(_payments(spark, base_dir), ledger_dir)
    return payments.read_ledger(spark, ledger_dir)


def payments_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger payments, total and date span per source and account."""
    return payments.payments_per_account(payments.payment_ledger(_payments(spark, base_dir)))


def unapplied_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments without account, amount or date, or for an unknown account."""
    return payments.unapplied_payments(_payments(spark, base_dir), _t(spark, base_dir, "portfolio"))


def balance_after_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every account of the portfolio still owes after the payments received."""
    return performance.balance_after_payments(_t(spark, base_dir, "portfolio"), payments.payment_ledger(_payments(spark, base_dir)))


def payments_after_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment with the effective call that came before it."""
    return performance.payments_after_calls(payments.payment_ledger(_payments(spark, base_dir)), _t(spark, base_dir, "calls"))


# Operations -------------------------------------------------------------------

def call_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls of the four products labelled effective or not."""
    return operations.call_effectiveness(_t(spark, base_dir, "calls"))


def call_effectiveness_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls, effective calls and rate per product and day."""
    return operations.call_effectiveness_summary(_t(spark, base_dir, "calls"))


def login_log_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agent logins reduced to first entry and last exit."""
    return operations.login_log_cleanup(_t(spark, base_dir, "logins"))


def marks_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account marks feed's seven columns."""
    return operations.marks_extract(_t(spark, base_dir, "marks"))


def contact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debtor, cleaned name, scrubbed e-mails and stage per portfolio row."""
    return operations.contact_report(_t(spark, base_dir, "portfolio"))


def name_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed names of portfolio and retail debtors."""
    return operations.name_cleaning(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "retail"))


def accounts_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each debtor's accounts in the chosen stages as one sorted text."""
    return operations.accounts_per_person(_t(spark, base_dir, "portfolio"))


# Export files -----------------------------------------------------------------

def split_even_parts(spark: SparkSession, base_dir: str, n: int = DEFAULT_PARTS,
                     path: str | None = None) -> DataFrame:
    """The SMS list (Cuenta_Next, Dato_Contacto) split into ``n`` part files in export order."""
    rows = campaigns.sms_contacts(_t(spark, base_dir, "portfolio")).select("Cuenta_Next", "Dato_Contacto")
    order = [F.col("Cuenta_Next"), F.col("Dato_Contacto")]
    return exports.split_even(rows, n, order, path or work_dir(spark, "split_parts"),
                              ["Cuenta_Next", "Dato_Contacto"])


# Streams ----------------------------------------------------------------------

def _any_form(base_dir: str, table: str) -> str:
    """A pattern for a file stream that matches a table stored as one file or as a folder."""
    return f"{base_dir.rstrip('/')}/{table}.parque[t]"


def call_results_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The call summary kept by the streaming job, fed with the calls table's files."""
    from .streaming.calls import run_call_results_stream
    folder = work_dir(spark, "call_stream")
    return run_call_results_stream(spark, _any_form(base_dir, "calls"), f"{folder}/checkpoint", f"{folder}/summary")


def payment_stream_consolidation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger kept by the streaming job, fed with the four payment tables' files."""
    from .streaming.payments import run_payment_stream
    folder = work_dir(spark, "payment_stream")
    sources = {t[0]: (_any_form(base_dir, t[0]), None) for t in payments.PAYMENT_LAYOUTS}
    return run_payment_stream(spark, sources, f"{folder}/checkpoint", f"{folder}/rows")


# Further lists -----------------------------------------------------------------

def retail_ivr_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Automated-call list of the retail portfolio."""
    return retail.retail_ivr_campaign(_t(spark, base_dir, "retail"))


def phone_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account its phones in 13 slots and a reachability profile."""
    return directory.phone_directory(_t(spark, base_dir, "portfolio"))


def monthly_assignment(spark: SparkSession, base_dir: str, spec: CampaignSpec | None = None) -> DataFrame:
    """The latest month's assignment report per account."""
    return snapshots.monthly_assignment(_t(spark, base_dir, "snapshots"), (spec or CampaignSpec()).as_of)


def recovery_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments recovered per stage and source against assigned debt."""
    return performance.recovery_by_stage(_t(spark, base_dir, "portfolio"),
                                         payments.payment_ledger(_payments(spark, base_dir)))


def call_effectiveness_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call effectiveness per stage and source of the called account."""
    return performance.call_effectiveness_by_stage(_t(spark, base_dir, "portfolio"), _t(spark, base_dir, "calls"))
