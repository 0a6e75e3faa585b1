"""Profiling jobs over the catalog tables (products and categories)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.operators import profiling as prof
from shoplake.operators.sampling import sample_exact
from shoplake.session import fresh_dir
from shoplake.sources.csv import read_csv_typed, write_csv
from shoplake.sources.tables import read_table, table_path

SAMPLE_ROWS = 100_000
SAMPLE_SEED = 42


def catalog_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"products": read_table(spark, tables_dir, "products"),
            "categories": read_table(spark, tables_dir, "categories")}


def table_shape(spark, tables_dir):
    return prof.table_shape(catalog_tables(spark, tables_dir))


def column_types(spark, tables_dir):
    """Types as the files themselves declare them, so that a changed table shows."""
    stored = {name: spark.read.parquet(table_path(tables_dir, name)) for name in catalog_tables(spark, tables_dir)}
    return prof.column_types(spark, stored)


def table_size(spark, tables_dir):
    return prof.table_size(catalog_tables(spark, tables_dir))


def missing_values(spark, tables_dir):
    return prof.missing_values(catalog_tables(spark, tables_dir))


def duplicate_rows(spark, tables_dir):
    return prof.duplicate_rows(catalog_tables(spark, tables_dir))


def value_counts(spark, tables_dir):
    return prof.value_counts(catalog_tables(spark, tables_dir))


def missing_cell_ratio(spark, tables_dir):
    return prof.missing_cell_ratio(read_table(spark, tables_dir, "products"))


def numeric_summary(spark, tables_dir):
    return prof.numeric_summary(read_table(spark, tables_dir, "products"))


def distinct_counts(spark, tables_dir):
    return prof.distinct_counts(read_table(spark, tables_dir, "products"))


def approx_distinct_counts(spark, tables_dir):
    return prof.approx_distinct_counts(read_table(spark, tables_dir, "products"))


def top_values(spark, tables_dir):
    return prof.top_values(read_table(spark, tables_dir, "products"))


def dataset_scorecard(spark, tables_dir):
    t = catalog_tables(spark, tables_dir)
    return prof.dataset_scorecard(t["products"], t["categories"])


def link_discovery(spark, tables_dir):
    t = catalog_tables(spark, tables_dir)
    return prof.link_discovery(t["products"], t["categories"])


def export_dev_sample(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> dict[str, str]:
    """Write the development sample of products and all categories as headed CSV."""
    t = catalog_tables(spark, tables_dir)
    out_dir = out_dir or fresh_dir(spark, "dev_sample")
    paths = {"products": f"{out_dir}/products_sample", "categories": f"{out_dir}/categories"}
    write_csv(sample_exact(t["products"], n, seed), paths["products"])
    write_csv(t["categories"], paths["categories"])
    return paths


def dev_sample_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sample and return it as read back from the written CSV files."""
    paths = export_dev_sample(spark, tables_dir)
    return read_csv_typed(spark, paths["products"], schemas.PRODUCTS, multi_line=True)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile both catalog tables and export the development sample alongside."""
    export_dev_sample(spark, tables_dir)
    return prof.dataset_profile(catalog_tables(spark, tables_dir))


# Result SQL (DuckDB dialect) over views named after the input tables,
# generated from the declared schemas. Tests compare the jobs with these.

_CATALOG = {"products": schemas.PRODUCTS, "categories": schemas.CATEGORIES}


def _q(name: str) -> str:
    return f'"{name}"'


def _kind_of(dtype) -> str:
    return prof.column_kind(dtype)


def _missing_sql(field) -> str:
    if field.dataType.simpleString() == "double":
        return f"({_q(field.name)} IS NULL OR (CAST({_q(field.name)} AS VARCHAR) = 'nan'))"
    return f"({_q(field.name)} IS NULL)"


def _bytes_sql(field) -> str:
    c = _q(field.name)
    t = field.dataType.simpleString()
    width = {"string": f"strlen({c})", "boolean": "1"}.get(t, "8")
    return f"(CASE WHEN {c} IS NULL THEN 0 ELSE {width} END)"


def _text_sql(field) -> str:
    c = _q(field.name)
    if field.dataType.simpleString() == "double":
        return f"CASE WHEN (CAST({c} AS VARCHAR) = 'nan') THEN NULL ELSE CAST({c} + 0.0 AS VARCHAR) END"
    return f"CAST({c} AS VARCHAR)"


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST({len(s.fields)} AS BIGINT) AS column_count FROM {t}" for t, s in _CATALOG.items())

COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, '{_kind_of(f.dataType)}' AS kind"
    for t, s in _CATALOG.items() for i, f in enumerate(s.fields))

TABLE_SIZE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COALESCE(SUM({' + '.join(_bytes_sql(f) for f in s.fields)}), 0)"
    f" AS BIGINT) AS bytes, round(COALESCE(SUM({' + '.join(_bytes_sql(f) for f in s.fields)}), 0)"
    f" / 1048576.0, 6) AS size_mib FROM {t}" for t, s in _CATALOG.items())

_PER_COLUMN_MISSING = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {_missing_sql(f)}) AS BIGINT) AS missing, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}" for t, s in _CATALOG.items() for f in s.fields)

MISSING_VALUES_SQL = f"""
SELECT table_name, column_name, missing, round(100.0 * missing / row_count, 6) AS missing_pct
FROM ({_PER_COLUMN_MISSING}) m WHERE missing > 0
"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) - "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows"
    for t in _CATALOG)

_NUMERIC = [f for f in schemas.PRODUCTS.fields if _kind_of(f.dataType) == "numeric"]
_STRINGS = [f for f in schemas.PRODUCTS.fields if _kind_of(f.dataType) == "string"]


def _summary_sql(f) -> str:
    v = f'CAST({_q(f.name)} AS DOUBLE)'
    v = f"CASE WHEN (CAST({v} AS VARCHAR) = 'nan') THEN NULL ELSE {v} END"
    return (f"SELECT '{f.name}' AS column_name, CAST(COUNT(v) AS BIGINT) AS count, AVG(v) AS mean, "
            f"stddev_samp(v) AS std, MIN(v) AS min, quantile_cont(v, 0.25) AS q25, "
            f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, MAX(v) AS max "
            f"FROM (SELECT {v} AS v FROM products)")


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(_summary_sql(f) for f in _NUMERIC)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, CAST(COUNT(DISTINCT {_q(f.name)}) AS BIGINT) AS distinct_count "
    f"FROM products" for f in _STRINGS)

_TEXT_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {_q(f.name)} AS value FROM {t} "
    f"WHERE {_q(f.name)} IS NOT NULL"
    for t, s in _CATALOG.items() for f in s.fields if _kind_of(f.dataType) == "string")

VALUE_COUNTS_SQL = f"""
SELECT table_name, column_name, value, CAST(COUNT(*) AS BIGINT) AS count
FROM ({_TEXT_VALUES}) v GROUP BY ALL
"""

TOP_VALUES_SQL = f"""
WITH f AS (SELECT column_name, value, COUNT(*) AS count
           FROM ({_TEXT_VALUES}) v WHERE table_name = 'products' GROUP BY ALL),
d AS (SELECT column_name, COUNT(*) AS d FROM f GROUP BY column_name),
r AS (SELECT f.*, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank
      FROM f)
SELECT r.column_name, CAST(r.rank AS INTEGER) AS rank, r.value, CAST(r.count AS BIGINT) AS count
FROM r JOIN d USING (column_name)
WHERE r.rank <= CASE WHEN d.d <= 10 THEN 5 ELSE 3 END
"""

MISSING_CELL_RATIO_SQL = f"""
SELECT CAST(m AS BIGINT) AS missing_cells, CAST(n AS BIGINT) AS total_cells,
       CASE WHEN n = 0 THEN NULL ELSE round(100.0 * m / n, 6) END AS missing_pct
FROM (SELECT COALESCE(SUM({' + '.join(f'CAST({_missing_sql(f)} AS INTEGER)' for f in schemas.PRODUCTS.fields)}), 0) AS m,
             COUNT(*) * {len(schemas.PRODUCTS.fields)} AS n FROM products)
"""

DATASET_SCORECARD_SQL = f"""
SELECT (SELECT round(SUM(size_mib), 6) FROM ({TABLE_SIZE_SQL})) AS volume_mib,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS product_count,
       CAST({len({f.dataType.simpleString() for s in _CATALOG.values() for f in s.fields})} AS BIGINT) AS variety,
       (SELECT missing_pct FROM ({MISSING_CELL_RATIO_SQL})) AS missing_pct
"""

_ALL_VALUES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {_text_sql(f)} AS value FROM {t}"
    for t, s in _CATALOG.items() for f in s.fields)

_TYPES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type"
    for t, s in _CATALOG.items() for f in s.fields)

DATASET_PROFILE_SQL = f"""
WITH m AS ({_PER_COLUMN_MISSING}),
d AS (SELECT table_name, column_name, COUNT(DISTINCT value) AS distinct_count
      FROM ({_ALL_VALUES}) v GROUP BY ALL),
t AS ({_TYPES})
SELECT m.table_name, m.column_name, t.data_type, m.row_count, m.missing,
       round(100.0 * m.missing / m.row_count, 6) AS missing_pct,
       CAST(d.distinct_count AS BIGINT) AS distinct_count
FROM m JOIN t USING (table_name, column_name) JOIN d USING (table_name, column_name)
"""

LINK_DISCOVERY_SQL = """
WITH ids AS (SELECT DISTINCT CAST(id AS VARCHAR) AS k FROM categories WHERE id IS NOT NULL),
v AS (SELECT CAST(category_id AS VARCHAR) AS v FROM products)
SELECT 'category_id' AS column_name, 'name_hint' AS reason,
       CAST(COUNT(*) FILTER (WHERE v IN (SELECT k FROM ids)) AS BIGINT) AS matched,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND v NOT IN (SELECT k FROM ids)) AS BIGINT) AS unmatched,
       CAST(COUNT(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls
FROM v
"""
