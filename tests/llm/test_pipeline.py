"""The five stages in a row, over small tables with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import ODD


@pytest.fixture()
def tables(spark, docs_of, prose, scratch):
    """A function that stores documents and labels, and returns their folder."""
    def store(rows, extra=False):
        docs = docs_of(rows)
        if extra:
            docs = docs.withColumns({"id": F.lit(1), "text_hash": F.lit("x"), "shard": F.lit(None).cast("int")})
        docs.write.parquet(f"{scratch}/documents.parquet")
        labels = [(r[0], 1, int(r[0] % 2)) for r in rows if r[0] is not None and r[0] >= 100]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return store


def test_toxic_and_repeated_documents_go_and_the_others_are_packed(spark, tables, prose):
    # Odd ids hold a made-up marker of toxic text; ids from 900 on are copies of one clean text.
    copied = prose(60)
    rows = [(k, prose(40) + (" vile awful slur" * 8 if k % 2 else ""), f"s{k % 3}") for k in range(100, 500)]
    rows += [(k, copied, "s0") for k in range(900, 930, 2)]
    packed = corpus_pipeline.run(spark, tables(rows))
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    clean, toxic = {r[0] for r in rows if r[0] < 900 and r[0] % 2 == 0}, {r[0] for r in rows if r[0] % 2}
    assert len(kept & toxic) < 0.1 * len(toxic) and len(kept & clean) > 0.9 * len(clean)
    assert len([k for k in kept if k >= 900]) <= 1


def test_odd_rows_and_extra_columns_pass_through(spark, tables):
    packed = corpus_pipeline.run(spark, tables(ODD, extra=True))
    known = {r[0] for r in ODD}
    assert {r["doc_id"] for r in packed.collect()} <= known


def test_no_documents_give_none(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
