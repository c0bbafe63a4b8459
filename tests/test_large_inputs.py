"""Plans that must hold for large inputs: no shuffle of known accounts, no sort of merged files, files of any width."""

import re

from pyspark.sql import functions as F

from recaudo.plans import campaigns, lines
from recaudo.tables import read_table


def test_known_accounts_are_joined_where_they_lie(spark, odd, scratch):
    history, portfolio = read_table(spark, odd, "portfolio_history"), read_table(spark, odd, "portfolio")
    table = "known_accounts_plan_test"
    half = F.pmod(F.xxhash64("cuenta"), F.lit(2)) == 0
    try:
        for part in (half, ~F.coalesce(half, F.lit(False))):
            campaigns.add_known_accounts(history.filter(part), table, f"{scratch}/known", buckets=6)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        new = campaigns.new_accounts_since(portfolio, table)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(_key" in plan
        assert re.search(r"Bucketed: true", plan)
        assert sorted(map(str, new.collect())) == sorted(map(str, campaigns.new_accounts(portfolio, history).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_area_codes_may_be_given(spark):
    names = ["col_1", "col_2", "col_22", *lines.LINE_SLOTS]
    rows = [("1", "10", place, line, *[None] * 9) for place, line in (("ALTO/CENTRO", "1234567"), ("BAJO", "7654321"), ("ALTO", "71234567"), ("BAJO", "81234567"))]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))
    assert sorted(r["dato"] for r in lines.repaired_lines(feed, {"ALTO": "9"}).collect()) == ["6071234567", "6091234567"]
    assert lines.repaired_lines(feed).count() == 0
