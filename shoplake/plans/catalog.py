"""Catalog jobs: the gold product dimension and reports around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas
from shoplake.operators import catalog as cat
from shoplake.operators import csv_records, families, similar
from shoplake.session import fresh_dir, work_dir
from shoplake.sources.csv import read_csv_typed, read_lines
from shoplake.sources.sinks import read_current, replace_table
from shoplake.sources.tables import read_table, written


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "categories")


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension computed from the source tables (not stored)."""
    return cat.products_dimension(*_inputs(spark, tables_dir))


def build_gold_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Replace gold table ``name`` below the work folder with ``df`` and read it back.

    ``fmt`` is the table's format; ``delta`` needs that library on the cluster.
    """
    path = f"{work_dir(spark)}/gold/{name}"
    for _ in range(3):
        try:
            replace_table(df, path, fmt=fmt)
            break
        except Exception as error:
            if "already exists" not in str(error).lower():
                raise
    return read_current(spark, path, fmt=fmt)


def products_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the gold product table, replacing the previous version atomically."""
    return build_gold_table(spark, dimension(spark, tables_dir), "products_dimension")


def gold_from_csv(spark: SparkSession, product_files: str | list[str], category_file: str,
                  fmt: str = "parquet") -> DataFrame:
    """Build the gold product table from the paths of raw product and category CSV files.

    Malformed product records go to the table ``csv_quarantine`` with their file,
    first line number and raw text. Both tables are replaced as a whole, so a failed run, for
    instance on a missing file, leaves the previous ones readable.
    """
    lines = read_lines(spark, product_files)
    categories = read_csv_typed(spark, category_file, schemas.CATEGORIES, multi_line=True)
    parsed = written(csv_records.parse_records(csv_records.records(lines)), "csv_records")
    build_gold_table(spark, parsed.where("reason is not null").select("file", "line_no", "record", "reason"),
                     "csv_quarantine", fmt)
    return build_gold_table(spark, cat.products_dimension(parsed.where("reason is null"), categories),
                            "products_dimension", fmt)


def product_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The family of near-identical listings that each product belongs to."""
    return families.product_families(read_table(spark, tables_dir, "products"))


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most similar titles, for each product."""
    return similar.similar_products(read_table(spark, tables_dir, "products"))


def gold_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-category figures of the dimension, stored as a replaced gold table."""
    return build_gold_table(spark, cat.gold_category_stats(dimension(spark, tables_dir)),
                            "category_stats")


def dimension_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.dimension_preview(dimension(spark, tables_dir))


def orphan_category_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.orphan_category_products(*_inputs(spark, tables_dir))


def empty_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.empty_categories(*_inputs(spark, tables_dir))


def duplicate_asins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_asins(read_table(spark, tables_dir, "products"))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_titles(read_table(spark, tables_dir, "products"))


def discount_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.discount_products(read_table(spark, tables_dir, "products"))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "price_quartiles")
    cat.price_quartiles(dimension(spark, tables_dir)).write.parquet(path)
    return cat.price_outliers(dimension(spark, tables_dir), spark.read.parquet(path))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.approx_price_quantiles(dimension(spark, tables_dir))


# Result SQL (DuckDB dialect) stating what each job returns, over views
# named after the input tables. Tests compare the jobs with these.

PRODUCTS_DIMENSION_SQL = """
SELECT p.asin AS product_id, p.title, p.price, p.stars, p.reviews, p.isBestSeller,
       p.boughtInLastMonth, c.category_name AS category
FROM products p JOIN categories c ON p.category_id = c.id
"""

DIMENSION_PREVIEW_SQL = f"""
SELECT * FROM ({PRODUCTS_DIMENSION_SQL}) d
ORDER BY product_id ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST,
         title ASC NULLS LAST, stars ASC NULLS LAST, reviews ASC NULLS LAST,
         isBestSeller ASC NULLS LAST, boughtInLastMonth ASC NULLS LAST
LIMIT 5
"""

ORPHAN_CATEGORY_PRODUCTS_SQL = """
SELECT asin, category_id,
       CASE WHEN category_id IS NULL THEN 'null_category' ELSE 'unknown_category' END AS reason
FROM products
WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
"""

EMPTY_CATEGORIES_SQL = """
SELECT id, category_name FROM categories c
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.category_id = c.id)
"""

DUPLICATE_ASINS_SQL = """
WITH rows_ AS (
  SELECT asin, title, imgUrl, productURL, stars, reviews, price, listPrice, category_id,
         isBestSeller, boughtInLastMonth, COUNT(*) AS n
  FROM products GROUP BY ALL)
SELECT asin, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       MIN(CASE WHEN (CAST(price AS VARCHAR) = 'nan') THEN NULL ELSE price END) AS min_price,
       MAX(CASE WHEN (CAST(price AS VARCHAR) = 'nan') THEN NULL ELSE price END) AS max_price
FROM rows_ GROUP BY asin HAVING SUM(n) >= 2
"""

DUPLICATE_TITLES_SQL = """
WITH keyed AS (
  SELECT DISTINCT lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS title_key, asin
  FROM products WHERE title IS NOT NULL)
SELECT title_key, CAST(COUNT(*) AS BIGINT) AS asin_count, list_sort(list(asin)) AS asins
FROM keyed WHERE title_key <> '' GROUP BY title_key HAVING COUNT(*) >= 2
"""

DISCOUNT_PRODUCTS_SQL = """
SELECT asin, price, listPrice, round(100.0 * (listPrice - price) / listPrice, 2) AS discount_pct
FROM products
WHERE price IS NOT NULL AND listPrice IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan') AND NOT (CAST(listPrice AS VARCHAR) = 'nan')
  AND price > 0 AND listPrice > price
"""

GOLD_CATEGORY_STATS_SQL = f"""
SELECT category, CAST(COUNT(*) AS BIGINT) AS product_count,
       AVG(CASE WHEN (CAST(price AS VARCHAR) = 'nan') THEN NULL ELSE price END) AS avg_price,
       AVG(CASE WHEN (CAST(stars AS VARCHAR) = 'nan') THEN NULL ELSE stars END) AS avg_stars,
       CAST(SUM(reviews) AS BIGINT) AS total_reviews,
       CAST(COUNT(*) FILTER (WHERE isBestSeller) AS BIGINT) AS bestseller_count,
       CAST(SUM(boughtInLastMonth) AS BIGINT) AS total_bought_last_month
FROM ({PRODUCTS_DIMENSION_SQL}) d GROUP BY category
"""

PRICE_OUTLIERS_SQL = f"""
WITH d AS (SELECT * FROM ({PRODUCTS_DIMENSION_SQL}) x
           WHERE price IS NOT NULL AND NOT (CAST(price AS VARCHAR) = 'nan') AND price <> 0),
q AS (SELECT category, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM d GROUP BY category)
SELECT d.product_id, d.category, d.price, q.q1, q.q3
FROM d JOIN q ON d.category IS NOT DISTINCT FROM q.category
WHERE d.price > q.q3 + 3 * (q.q3 - q.q1) OR d.price < q.q1 - 3 * (q.q3 - q.q1)
"""

SIMILAR_PRODUCTS_SQL = r"""
WITH w AS MATERIALIZED (
  SELECT DISTINCT asin, word FROM (
    SELECT asin, unnest(string_split_regex(lower(title), '[\x09-\x0D\x20-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]+')) AS word
    FROM products) x WHERE word <> ''),
v AS MATERIALIZED (
  SELECT asin, word, pow(ln((SELECT COUNT(DISTINCT asin) FROM w) / COUNT(*) OVER (PARTITION BY word)), 2) AS weight FROM w),
s AS MATERIALIZED (SELECT asin, SUM(weight) AS size FROM v GROUP BY asin HAVING SUM(weight) > 0),
p AS (SELECT a.asin, b.asin AS other, SUM(a.weight) AS shared FROM v a JOIN v b USING (word)
      WHERE a.asin <> b.asin GROUP BY ALL),
r AS (SELECT p.asin, other, round(shared / sqrt(s.size * o.size), 6) AS similarity
      FROM p JOIN s ON s.asin = p.asin JOIN s o ON o.asin = p.other)
SELECT asin AS product_id, CAST(ROW_NUMBER() OVER (PARTITION BY asin ORDER BY similarity DESC, other) AS INT) AS rank,
       other AS other_product_id, similarity
FROM r WHERE similarity >= 0.5 QUALIFY rank <= 10
"""
