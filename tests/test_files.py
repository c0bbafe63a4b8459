"""Round trips through files: delimited feed, line counting, ledger and snapshot upserts."""

import glob
import os

import pytest


def _write_delimited_file(path, header, rows, sep):
    def cell(v):
        if v is None:
            return ""
        if v == "" or any(ch in v for ch in (sep, '"', "\n")):
            return '"' + v.replace('"', '""') + '"'
        return v
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(sep.join(header) + "\n")
        for r in rows:
            fh.write(sep.join(cell(v) for v in r) + "\n")


def test_marks_feed_space_separated(spark, scratch):
    from recaudo.sources.feeds import read_marks_feed
    path = f"{scratch}/marks.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('CUENTA "CRM Origen" "Edad de Deuda" POTENCIAL_MARK PREPOTENCIAL_MARK WRITE_MARK TYPE_ID\n')
        fh.write('0012 BSCS "120 DIAS" Y N N 81\n')
        fh.write('0013  RR 30 1 0 "" 82\n')
    rows = [tuple(r) for r in read_marks_feed(spark, path).collect()]
    assert rows == [("0012", "BSCS", "120 DIAS", "Y", "N", "N", "81"), ("0013", None, "RR", "30", "1", "0", "")]


def test_open_writers_spare_the_sort_by_folder(spark, scratch):
    from recaudo.session import open_writers
    spark.sql(f"create table by_place (v long, place string) using parquet partitioned by (place) location '{scratch}/t'")

    def sorts():
        return "Sort" in spark.sql("explain insert into by_place select id, if(id % 2 = 0, 'x', 'y') from range(9)").first()[0]

    assert sorts()
    with open_writers(spark, 4):
        assert not sorts()
    assert sorts()
    spark.sql("drop table by_place")
