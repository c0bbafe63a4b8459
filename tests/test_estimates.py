"""Approximate aggregates against brute-force answers."""

from pyspark.sql import functions as F

from recaudo.functions import money
from recaudo.plans import summaries
from recaudo.tables import read_table


def test_balance_quantiles_within_rank_tolerance(spark, sf001):
    portfolio = read_table(spark, sf001, "portfolio")
    got = {r["origen"]: r for r in summaries.approx_balance_quantiles(portfolio).collect()}
    bal = money.truncate_amount(money.parse_decimal(F.col("Mod_init_cta")))
    values = {}
    for r in portfolio.select("origen", bal.alias("b")).collect():
        values.setdefault(r["origen"], [])
        if r["b"] is not None:
            values[r["origen"]].append(r["b"])
    assert set(got) == set(values)
    for origen, vs in values.items():
        vs.sort()
        assert got[origen]["n"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if not vs:
                assert got[origen][col] is None
                continue
            lo = vs[max(0, int((q - 0.01) * len(vs)) - 1)]
            hi = vs[min(len(vs) - 1, int((q + 0.01) * len(vs)))]
            assert lo <= got[origen][col] <= hi
