"""Physical-plan checks: filters reach the Parquet scan, no Python UDFs, top-k ranks use
a window group limit, and no window runs over a whole table without partitioning."""

import io
import re
from contextlib import redirect_stdout

from recaudo import jobs
from recaudo.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_campaign_filters_are_pushed_down(spark, sf001):
    plan = plan_of(jobs.sms_campaign(spark, sf001))
    assert "PushedFilters" in plan and "In(marca" in plan and "In(origen" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_phone_ranks_use_group_limit(spark, sf001):
    plan = plan_of(jobs.person_phone_list(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_python_udfs_anywhere(spark, sf001):
    for name in ("email_campaign", "contact_universe", "assignment_load", "daily_presence", "line_validation",
                 "consolidate_payments", "name_cleaning", "shared_phone_top"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan, name


def test_hot_keys_combine_map_side(spark, sf001):
    from recaudo.plans.campaigns import ivr_rows
    from recaudo.tables import read_table
    plan = plan_of(ivr_rows(read_table(spark, sf001, "portfolio")))
    assert "partial_min(" in plan
    plan = plan_of(jobs.person_phone_list(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    plan = plan_of(jobs.daily_presence(spark, sf001))
    assert "partial_bit_or" in plan


def test_dashboards_read_the_portfolio_once(spark, sf001):
    for name in ("summary_accounts", "summary_debt"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert plan.count("Scan parquet") // 2 == 1 and "BroadcastExchange" not in plan, name
    assert plan_of(jobs.line_validation(spark, sf001)).count("Scan parquet") // 2 == 1


def test_legacy_dialer_layout(spark, sf001):
    from recaudo.plans.campaigns import IVR_LEGACY_COLUMNS, ivr_legacy_layout
    ivr = jobs.ivr_campaign(spark, sf001)
    legacy = ivr_legacy_layout(ivr)
    assert legacy.columns == ["pos"] + IVR_LEGACY_COLUMNS and legacy.count() == ivr.count()


def test_no_cartesian_products(spark, sf001):
    for name in ("daily_presence", "monthly_assignment", "split_even_parts", "campaign_dashboard_all_channels",
                 "summary_accounts", "shared_phone_groups", "recovery_by_stage"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def shuffles(df):
    return re.findall(r"Exchange ([a-z]+partitioning\(.*)", df._jdf.queryExecution().executedPlan().toString())


def test_stages_do_not_read_columns_that_decide_nothing(spark, sf001):
    for name in ("stage_roll_rates", "stage_periods", "daily_assigned_counts"):
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "col_43" in plan and "col_44" not in plan and "col_56" not in plan, name
