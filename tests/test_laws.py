"""Laws the jobs promise, checked on the regular and odd tables."""

import pytest
from pyspark.sql import functions as F

from recaudo import jobs
from recaudo.plans import lines
from recaudo.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_record_subtotals_add_up(spark, request, tables):
    rows = jobs.summary_records(spark, request.getfixturevalue(tables)).collect()
    total = [r["records"] for r in rows if r["stage"] is None and r["source"] is None]
    subtotals = [r["records"] for r in rows if r["stage"] is not None and r["source"] is None]
    cells = [r["records"] for r in rows if r["stage"] is not None and r["source"] is not None]
    assert len(total) == 1 and sum(subtotals) == total[0] == sum(cells)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_presence_states_are_well_formed(spark, request, tables):
    base = request.getfixturevalue(tables)
    for r in jobs.daily_presence(spark, base).collect():
        states = [r[f"Dia_{d}"] for d in range(1, 32)]
        assert set(states) <= {"Asignada", "Retirada", ""}
        withdrawn = [d for d, s in enumerate(states, start=1) if s == "Retirada"]
        if withdrawn:
            assert withdrawn == list(range(withdrawn[0], withdrawn[-1] + 1))
            assert states[withdrawn[0] - 2] == "Asignada"


def test_line_branches_are_disjoint(spark, odd):
    slots = lines._line_slots(read_table(spark, odd, "assignment"))
    valid = lines._valid_range(F.col("value"))
    fixable = F.replace(F.col("value"), F.lit(" "), F.lit(""))
    repair_candidate = fixable.rlike("^[0-9]+$") & ~lines._valid_range(fixable)
    assert slots.filter(valid & repair_candidate).count() == 0


def test_contact_types_never_overlap(spark, odd):
    universe = jobs.contact_universe(spark, odd)
    assert universe.groupBy("cuenta", "contacto").count().filter("count > 1").count() == 0
    assert universe.filter(F.col("contacto") != F.lower(F.col("contacto"))).filter(
        F.col("tipo").isin("EMAIL", "DELIMITAR")).count() == 0


def test_person_phones_shared_by_all_rows_of_a_debtor(spark, odd):
    rows = jobs.person_phone_list(spark, odd)
    phones = [f"phone{i}" for i in range(1, 7)]
    per_debtor = rows.groupBy("identificacion").agg(F.count_distinct(F.struct(*phones)).alias("n"))
    assert per_debtor.filter("n > 1").count() == 0


def test_new_accounts_sms_law(spark, sf001):
    sms = jobs.sms_campaign(spark, sf001)
    history = read_table(spark, sf001, "portfolio_history").select(
        F.translate(F.trim("cuenta"), "-", "").alias("k")).filter("k IS NOT NULL AND k <> ''")
    expected = sms.join(history, sms["Cuenta_Next"] == history["k"], "left_anti").select("Cuenta_Next", "Dato_Contacto")
    got = jobs.new_accounts_sms(spark, sf001).select("Cuenta_Next", "Dato_Contacto")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("name", ["email_campaign", "bot_multi_phone", "shared_phone_groups", "daily_assigned_counts"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    from helpers import rows_of, same_multiset
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, detail = same_multiset(a, b)
    assert ok, detail


def test_invalid_parameters_are_refused(spark, sf001):
    from recaudo.plans import campaigns
    from recaudo.spec import CampaignSpec
    portfolio = read_table(spark, sf001, "portfolio")
    for bad in (CampaignSpec(stages=()), CampaignSpec(sources=()), CampaignSpec(lo=10, hi=5),
                CampaignSpec(discount_mode="Todo"), CampaignSpec(channel="SMS")):
        with pytest.raises(ValueError):
            campaigns.sms_campaign(portfolio, bad)
