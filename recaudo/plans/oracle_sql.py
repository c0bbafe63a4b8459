"""Independent SQL statements of what some jobs return, kept beside the plans.

Each statement is in its own ``.sql`` file in this folder, named for what it computes,
and reads the input tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


# Job name -> statement file.
STATEMENTS: dict[str, str] = {
    "sms_campaign_filters": "eligible_accounts",
    "sms_campaign": "sms_send_list",
    "email_campaign": "email_send_list",
    "campaign_preview": "sms_list_preview",
    "split_even_parts": "sms_list_parts",
    "new_accounts": "new_portfolio_rows",
    "new_accounts_by_month": "new_portfolio_rows",
    "new_accounts_sms": "new_accounts_sms_list",
    "summary_accounts": "accounts_per_grid_cell",
    "summary_debt": "debt_per_grid_cell",
    "summary_records": "records_with_subtotals",
    "debt_band_distribution": "debt_band_counts",
    "top_three_phones": "account_top_mobiles",
    "stage_classification": "feed_stages",
    "assignment_load": "assignment_sheets",
    "repair_shifted_rows": "repaired_feed",
    "upload_sheet": "upload_sheet_rows",
    "split_packed_lines": "packed_lines_split",
    "valid_lines": "valid_feed_lines",
    "repaired_lines": "rebuilt_landlines",
    "line_validation": "validated_lines",
    "daily_presence": "presence_by_day",
    "daily_assigned_counts": "daily_account_counts",
    "snapshot_day_upsert": "snapshot_days",
    "consolidate_payments": "payments_all_layouts",
    "payment_file_totals": "payment_totals_per_file",
    "payment_ledger_upsert": "payment_ledger",
    "payments_per_account": "payment_totals_per_account",
    "call_effectiveness": "labelled_calls",
    "call_effectiveness_summary": "call_rates_per_day",
    "call_results_stream": "call_rates_per_day",
    "payment_stream_consolidation": "payment_ledger",
    "ivr_campaign": "dialer_list",
    "bot_single_phone": "single_phone_bot_list",
    "retail_ivr_campaign": "retail_dialer_list",
    "phone_directory": "account_phone_directory",
    "monthly_assignment": "monthly_assignment_report",
    "campaign_dashboard_all_channels": "channel_grid",
    "shared_phone_groups": "debtor_phone_components",
    "recovery_by_stage": "recovery_per_stage",
    "call_effectiveness_by_stage": "call_rates_per_stage",
    "stage_periods": "account_stage_periods",
    "balance_after_payments": "balances_owed",
    "payments_after_calls": "payments_with_calls",
    "login_log_cleanup": "login_first_last",
    "marks_extract": "account_marks",
    "contact_report": "contact_report_rows",
    "name_cleaning": "printed_names",
    "accounts_per_person": "debtor_account_lists",
    "delimited_feed_roundtrip": "feed_as_text",
    "shared_phone_top": "hot_phones",
    "contact_universe": "account_contacts",
    "person_phone_list": "debtor_phone_rows",
    "bot_multi_phone": "bot_rows_lowest_account",
    "bot_multi_phone_all_accounts": "bot_rows_every_account",
}


def statements() -> dict[str, str]:
    return {job: load(file) for job, file in STATEMENTS.items()}
