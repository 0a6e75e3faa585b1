"""CSV reading and writing, and the raw catalog line parser."""

from __future__ import annotations

import math
import os

import pytest

from shoplake import schemas
from shoplake.plans.catalog import gold_from_csv
from shoplake.sources.csv import read_csv_infer, read_csv_typed, read_lines, write_csv

HEADER = ",".join(f.name for f in schemas.PRODUCTS.fields)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_doubled_quotes_stay_one_field(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p.csv")
    _write(path, 'id,title\n1,"Bag 20"", black, big"\n2,NA\n3,\n')
    typed = read_csv_typed(spark, path, "id long, title string", na_tokens=True).orderBy("id").collect()
    assert [r.title for r in typed] == ['Bag 20", black, big', None, None]
    inferred = read_csv_infer(spark, path).orderBy("id").collect()
    assert inferred[0].title == 'Bag 20", black, big'


def test_round_trip_keeps_blanks_quotes_and_line_breaks(spark, scratch_dir):
    rows = [("a", ' lead and trail ', 1.5), ("b", 'two\nlines "quoted"', float("nan")),
            ("c", None, None), ("d", "", 0.0)]
    df = spark.createDataFrame(rows, "k string, t string, x double")
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path)
    back = read_csv_typed(spark, path, "k string, t string, x double", multi_line=True)
    got = sorted(back.collect(), key=lambda r: r.k)
    assert [r.t for r in got] == [' lead and trail ', 'two\nlines "quoted"', None, ""]
    assert got[0].x == 1.5 and math.isnan(got[1].x) and got[2].x is None


def _lines(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, schemas.CATALOG_LINES)


def test_lines_are_numbered_across_the_splits_of_a_file(spark, scratch_dir):
    texts = {"a.csv": [f"line {i} " + "x" * (i % 50) for i in range(3000)], "b.csv": ["", "one", ""], "c.csv": []}
    for name, lines in texts.items():
        _write(os.path.join(scratch_dir, name), "".join(line + "\n" for line in lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_lines(spark, scratch_dir)
        assert got.rdd.getNumPartitions() > 5
        rows = sorted((os.path.basename(r.file), r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == [(name, i, line) for name in sorted(texts) for i, line in enumerate(texts[name])]
