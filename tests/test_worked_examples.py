"""Small tables whose results are worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest
from recaudo.plans.summaries import summary_debt


def table(spark, columns, rows):
    full = [tuple(row.get(c) for c in columns) for row in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in columns))


def calls(spark, rows):
    schema = "call_id long, cuenta string, telefono string, title string, status string, fecha_llamada timestamp_ntz, duracion_seg int"
    return spark.createDataFrame([(*r[:5], datetime.fromisoformat(r[5]), 1) for r in rows], schema)


GOOD, BAD = "Llamada contestada", "No contesta"


def snapshot(account, day, age, debt="100.50", **more):
    return {"col_1": "7", "col_2": account, "col_3": "BSCS", "col_9": debt, "col_13": age, "col_57": day, **more}


def test_the_debt_total_is_the_sum_of_all_cells(spark):
    rows = [("A", "30", "RR", 5), ("A", "30", "RR", 9), ("A", "60", "RR", 7), ("B", "30", "SGA", 1), ("C", "other", "RR", 100)]
    campaign = spark.createDataFrame(rows, "Cuenta_Next string, Edad_Mora string, CRM string, DEUDA_REAL long")
    found = {(r.stage, r.source): r.debt for r in summary_debt(campaign, campaign).collect()}
    assert len(found) == 45
    assert {k: v for k, v in found.items() if v} == {("30", "RR"): 9, ("60", "RR"): 7, ("30", "SGA"): 1, ("Total", "Total"): 117}
