"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, in the columns of
``documents``; the last returns where each text goes in the packed sequences. ``run`` applies
them in order and stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm import mixing, packing, passages, simhash, toxicity
from recaudo.session import work_dir
from recaudo.tables import read_table


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a stage that changes texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, base_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _counted(passages.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _counted(mixing.mix_sources(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, stored = read_table(spark, base_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{stored}/{k}")
        docs = spark.read.parquet(f"{stored}/{k}")
    return docs
