"""Jobs over raw catalog files and the product topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import csv_records
from shoplake.session import work_dir
from shoplake.sources.sinks import publish
from shoplake.sources.tables import read_table

PRODUCT_TOPIC = "products"


def catalog_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.catalog_csv_load(read_table(spark, tables_dir, "catalog_lines"))


def catalog_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.catalog_csv_quarantine(read_table(spark, tables_dir, "catalog_lines"))


def product_messages(products: DataFrame) -> DataFrame:
    """One message per product row: key = asin bytes, value = JSON object bytes.

    NaN becomes null first, and null fields are left out of the JSON.
    """
    cols = []
    for f in products.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType | T.FloatType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return products.select(F.encode("asin", "UTF-8").alias("key"),
                           F.encode(F.to_json(F.struct(*cols)), "UTF-8").alias("value"))


def table_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the product table to the product topic and return the messages."""
    out = product_messages(read_table(spark, tables_dir, "products"))
    publish(out, PRODUCT_TOPIC, path=f"{work_dir(spark)}/topics/{PRODUCT_TOPIC}")
    return out


# Result SQL (DuckDB dialect) over views named after the input tables. It reads
# each file as one text: a record is a list of fields that ends with its line,
# or else, when a quote is never closed, a single line.

_INSIDE = r'(?:[^"\\]|""|\\+"|\\+[^"\\])*'
_FIELD = rf'(?:"{_INSIDE}"(?:[^",\n][^,\n]*)?|(?:[^",\n][^,\n]*)?)'
_RECORD = rf'(?:{_FIELD},)*{_FIELD}\n|[^\n]*\n'
_SPLIT = rf',("{_INSIDE}"(?:[^",][^,]*)?|"(?s:.*)|[^",][^,]*|)'


def _field_sql(i: int, name: str, kind: str) -> tuple[str, str]:
    """(value, convertible) expressions of field ``i`` of the split record."""
    raw = f"fs[{i + 1}]"
    inner = f"""regexp_extract({raw}, '^"({_INSIDE})"(?:[^"]|$)', 1)"""
    unq = (f"""CASE WHEN regexp_matches({raw}, '^"{_INSIDE}"(?:[^"]|$)') """
           f"""THEN regexp_replace({inner}, '""|\\\\"', '"', 'g') || substr({raw}, length({inner}) + 3) """
           f"ELSE {raw} END")
    if kind == "string":
        return f"CASE WHEN ({unq}) IN ('', 'NA') THEN NULL ELSE ({unq}) END", "true"
    t = f"trim({unq})"
    present = f"({t} NOT IN ('', 'NA'))"
    if kind == "double":
        good = (f"(regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                f"OR lower({t}) = 'nan')")
        value = f"CASE WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) ELSE TRY_CAST({t} AS DOUBLE) END"
    elif kind == "bigint":
        good = f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"
        value = f"TRY_CAST({t} AS BIGINT)"
    else:
        good = f"(lower({t}) IN ('true', 'false'))"
        value = f"(lower({t}) = 'true')"
    return f"CASE WHEN {present} AND {good} THEN {value} END", f"(NOT {present} OR {good})"


_FIELDS = [(i, f.name, f.dataType.simpleString())
           for i, f in enumerate(csv_records.schemas.PRODUCTS.fields)]
_TYPED = [_field_sql(i, name, kind) for i, name, kind in _FIELDS]


def records_sql(table: str, first: str = "") -> str:
    """Parsed records of ``table``; ``first`` names a column to take from a record's first line."""
    nos = f"list({first} ORDER BY line_no)" if first else "NULL"
    return f"""
WITH t AS (SELECT file, string_agg(COALESCE(line, '') || chr(10), '' ORDER BY line_no) AS body,
                  list(line_no ORDER BY line_no) AS nos, {nos} AS firsts
           FROM {table} WHERE line_no >= 1 GROUP BY file),
r AS (SELECT file, nos, firsts, unnest(regexp_extract_all(body, '{_RECORD}')) AS record,
             generate_subscripts(regexp_extract_all(body, '{_RECORD}'), 1) AS k FROM t),
n AS (SELECT *, length(record) - length(replace(record, chr(10), '')) AS n_lines FROM r),
g AS (SELECT *, CAST(SUM(n_lines) OVER (PARTITION BY file ORDER BY k) - n_lines + 1 AS BIGINT) AS nth FROM n),
f AS (SELECT file, nos[nth] AS line_no, firsts[nth] AS first_value, record[:-2] AS record,
             regexp_extract_all(',' || record[:-2], '{_SPLIT}', 1) AS fs
      FROM g WHERE NOT regexp_full_match(record, '\\s*'))
SELECT file, line_no, record, first_value,
       CASE WHEN len(fs) <> {len(_FIELDS)} THEN 'field_count'
            WHEN NOT ({' AND '.join(ok for _, ok in _TYPED)}) THEN 'bad_value' END AS reason,
       {', '.join(f'{value} AS {name}' for (value, _), (_, name, _) in zip(_TYPED, _FIELDS))}
FROM f
"""


CSV_RECORDS_SQL = records_sql("catalog_lines")

CATALOG_CSV_LOAD_SQL = f"""
SELECT file, line_no, {', '.join(name for _, name, _ in _FIELDS)}
FROM ({CSV_RECORDS_SQL}) r WHERE reason IS NULL
"""

CATALOG_CSV_QUARANTINE_SQL = f"""
SELECT file, line_no, record, reason FROM ({CSV_RECORDS_SQL}) r WHERE reason IS NOT NULL
"""
