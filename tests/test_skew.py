"""Hot keys: one debtor and one phone holding a large share of the rows. Results are the
same whether or not AQE splits the skewed partitions and coalesces the small ones."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from recaudo.operators import graph
from recaudo.operators.relational import splittable
from recaudo.plans import bots, campaigns
from recaudo.tables import read_table
from helpers import rows_of, same_multiset

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def forced_splits(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture(scope="module")
def skewed(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    portfolio = read_table(spark, base, "portfolio")
    # Made-up hot debtor: a copy of every account moved onto one debtor and one phone,
    # so that debtor holds half of all rows.
    extra = portfolio.withColumn("identificacion", F.lit("860000017")) \
        .withColumn("cuenta", F.concat(F.lit("9"), F.col("cuenta"))).withColumn("celular1", F.lit("3000000099"))
    return portfolio.unionByName(extra)


@pytest.mark.parametrize("build", [bots.person_phone_list, bots.bot_multi_phone, campaigns.ivr_rows,
                                   ])
def test_same_result_with_forced_skew_splits(spark, skewed, build):
    plain = rows_of(build(skewed))
    with forced_splits(spark):
        split = rows_of(build(skewed))
    ok, detail = same_multiset(plain, split)
    assert ok, detail


def least_beside(rows):
    return rows.join(splittable(rows.groupBy("hi").agg(F.min("lo").alias("m"))), "hi")


@pytest.mark.parametrize("build, hot", [(least_beside, "hi"), (graph._large_star, "lo"), (graph._small_star, "hi")])
def test_a_hot_key_is_split(spark, build, hot):
    """One node has half of all links; the joins that bring every link its minimum share it out."""
    spread = F.col("id") + 1_000_000
    ends = {hot: F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(spread), "lo" if hot == "hi" else "hi": spread + 1_000_000}
    links = spark.range(0, 40_000, 1, 8).select(*[end.cast("long").alias(name) for name, end in ends.items()])
    with forced_splits(spark):
        found = build(links)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
