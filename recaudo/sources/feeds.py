"""Readers of the creditor's other delivered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import MARKS_COLUMNS, require_columns
from .delimited import scan_delimited

# Header names of the marks feed as delivered (with spaces) and their column names.
MARKS_HEADER_NAMES = {"CRM Origen": "CRM_Origen", "Edad de Deuda": "Edad_de_Deuda"}


def read_marks_feed(spark: SparkSession, path: str) -> DataFrame:
    """The space-separated marks feed with a header, every column as text."""
    df = scan_delimited(spark, path, sep=" ")
    renamed = df.select(*[F.col(f"`{c}`").alias(MARKS_HEADER_NAMES.get(c, c)) for c in df.columns])
    return require_columns(renamed, MARKS_COLUMNS, path).select(*MARKS_COLUMNS)
