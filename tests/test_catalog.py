"""Catalog and profiling operators on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import catalog as cat
from shoplake.operators import profiling as prof
from shoplake.operators.sampling import sample_exact

NAN = float("nan")


def _products(spark, rows):
    full = [(r + (None,) * 11)[:11] for r in rows]
    return spark.createDataFrame(full, schemas.PRODUCTS)


def test_join_drops_null_and_unknown_and_multiplies_duplicates(spark):
    products = _products(spark, [("a", "t", None, None, 4.0, 1, 9.5, 0.0, 1),
                                 ("b", "t", None, None, 4.0, 1, 9.5, 0.0, None),
                                 ("c", "t", None, None, 4.0, 1, 9.5, 0.0, 99),
                                 ("d", "t", None, None, 4.0, 1, 9.5, 0.0, 2)])
    categories = spark.createDataFrame([(1, "One"), (2, "Two"), (2, "TWO")], schemas.CATEGORIES)
    dim = cat.products_dimension(products, categories)
    assert dim.columns == cat.DIMENSION_COLUMNS
    assert sorted((r.product_id, r.category) for r in dim.collect()) == [
        ("a", "One"), ("d", "TWO"), ("d", "Two")]


def test_string_keys_that_do_not_convert_drop_their_row(spark):
    products = spark.createDataFrame([("a", "1"), ("b", "x1")], "asin string, category_id string")
    categories = spark.createDataFrame([(1, "One")], "cat_id bigint, category string")
    out = cat.inner_join(products, categories).collect()
    assert [r.asin for r in out] == ["a"]


def test_missing_counts_nan_and_null_not_zero(spark):
    df = spark.createDataFrame([(1.0,), (NAN,), (None,), (0.0,)], "x double")
    row = prof.missing_values({"t": df}).first()
    assert (row.missing, row.missing_pct) == (2, 50.0)


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (None, None), (None, None), (None, "a")], "x long, y string")
    assert prof.duplicate_rows({"t": df}).first().duplicate_rows == 1


def test_empty_table_has_zero_duplicates_and_null_ratio(spark):
    df = spark.createDataFrame([], "x long, y string")
    assert prof.duplicate_rows({"t": df}).first().duplicate_rows == 0
    assert prof.missing_cell_ratio(df).first().missing_pct is None


def test_numeric_summary_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (NAN,), (None,)], "x double")
    r = prof.numeric_summary(df).first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert math.isclose(r["std"], 4.0824829, rel_tol=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def test_booleans_are_neither_numeric_nor_text(spark):
    df = spark.createDataFrame([(1, "a", True)], "n long, s string, b boolean")
    assert prof.select_by_type(df, "numeric").columns == ["n"]
    assert prof.select_by_type(df, "string").columns == ["s"]


@pytest.mark.parametrize("distinct,expected", [(10, 5), (11, 3)])
def test_top_values_width_depends_on_distinct_values(spark, distinct, expected):
    rows = [(f"v{i:02d}",) for i in range(distinct) for _ in range(distinct - i)]
    rows += [("v00",)]
    df = spark.createDataFrame(rows, "s string")
    out = prof.top_values(df).orderBy("rank").collect()
    assert len(out) == expected
    assert [r.value for r in out][:2] == ["v00", "v01"]


def test_top_values_break_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "s string")
    assert [r.value for r in prof.top_values(df).orderBy("rank").collect()] == ["c", "a", "b"]


def test_link_candidates_by_name(spark):
    left = spark.createDataFrame([], "category_id long, location string, price double")
    right = spark.createDataFrame([], "id long, category_name string")
    assert prof.link_candidates(left, right) == [("category_id", "name_hint"), ("location", "name_hint")]


def test_sample_is_exact_and_ignores_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") % 300).alias("k"))
    a = sorted(r.k for r in sample_exact(df, 100).collect())
    b = sorted(r.k for r in sample_exact(df.repartition(7), 100).collect())
    assert a == b and len(a) == 100
    counts = {}
    for k in a:
        counts[k] = counts.get(k, 0) + 1
    assert max(counts.values()) <= 4
    assert sample_exact(df, 5000).count() == 1000


def test_duplicate_titles_ignore_case_and_blanks(spark):
    products = _products(spark, [("a", " Mug "), ("b", "mug"), ("c", "MUG"), ("c", "Mug"),
                                 ("d", "   "), ("e", None)])
    out = cat.duplicate_titles(products).collect()
    assert [(r.title_key, r.asin_count, list(r.asins)) for r in out] == [("mug", 3, ["a", "b", "c"])]


def test_sample_with_a_row_repeated_a_third_of_the_time(spark):
    hot = spark.range(0, 300).select(F.lit(-1).cast("long").alias("k"))
    rest = spark.range(0, 600).select(F.col("id").alias("k"))
    df = hot.unionByName(rest)
    a = sorted(r.k for r in sample_exact(df, 450).collect())
    b = sorted(r.k for r in sample_exact(df.repartition(5, "k"), 450).collect())
    assert a == b and len(a) == 450
    assert a.count(-1) <= 300 and len(set(x for x in a if x >= 0)) == sum(1 for x in a if x >= 0)
