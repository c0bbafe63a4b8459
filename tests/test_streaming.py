"""Streaming jobs: files land in waves (with repeated exports, re-deliveries and late
rows); after a stop and a restart on the same checkpoint the result equals the batch
job over everything that landed."""

from pyspark.sql import functions as F

from recaudo.plans import operations
from recaudo.streaming.calls import run_call_results_stream
from recaudo.tables import PAYMENT_LAYOUTS, read_table
from helpers import rows_of, same_multiset


def test_call_stream_restart_late_and_repeated(spark, sf001, scratch):
    calls = read_table(spark, sf001, "calls")
    landing = f"{scratch}/landing"
    early = calls.filter(F.col("call_id") % 3 != 0)
    late = calls.filter(F.col("call_id") % 3 == 0)
    early.write.mode("append").parquet(landing)
    run_call_results_stream(spark, landing, f"{scratch}/ckpt", f"{scratch}/summary")
    # The second wave repeats part of the first and carries the late rows.
    late.unionByName(early.filter(F.col("call_id") % 5 == 0)).write.mode("append").parquet(landing)
    got = run_call_results_stream(spark, landing, f"{scratch}/ckpt", f"{scratch}/summary")
    expected = operations.call_effectiveness_summary(calls)
    ok, detail = same_multiset(rows_of(got), rows_of(expected.select(*got.columns)))
    assert ok, detail
    again = run_call_results_stream(spark, landing, f"{scratch}/ckpt", f"{scratch}/summary")
    assert same_multiset(rows_of(again), rows_of(got))[0]


def test_call_stream_with_a_late_horizon(spark, sf001, scratch):
    calls = read_table(spark, sf001, "calls")
    landing = f"{scratch}/landing"
    calls.write.mode("append").parquet(landing)
    # A horizon longer than the month: no row is late enough to be ignored.
    got = run_call_results_stream(spark, landing, f"{scratch}/ckpt", f"{scratch}/summary", late_horizon="40 days")
    expected = operations.call_effectiveness_summary(calls)
    ok, detail = same_multiset(rows_of(got), rows_of(expected.select(*got.columns)))
    assert ok, detail
