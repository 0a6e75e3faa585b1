"""The product catalog: the gold product dimension and reports around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplake.operators.joins import broadcast_if_small

DIMENSION_COLUMNS = ["product_id", "title", "price", "stars", "reviews", "isBestSeller",
                     "boughtInLastMonth", "category"]


def project_alias(products: DataFrame) -> DataFrame:
    """Keep the dimension's product columns and the join key; asin becomes product_id."""
    return products.select(F.col("asin").alias("product_id"), "title", "price", "stars",
                           "reviews", "category_id", "isBestSeller", "boughtInLastMonth")


def rename_columns(categories: DataFrame) -> DataFrame:
    """Category columns renamed for the join: id -> cat_id, category_name -> category."""
    return categories.withColumnsRenamed({"id": "cat_id", "category_name": "category"})


def _numeric_key(c: Column) -> Column:
    # A key read as text (schema inference) is converted leniently, so a
    # malformed id drops its row instead of failing the job.
    return c.try_cast("bigint")


def inner_join(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Equi-join products to categories; null and unmatched keys drop out.

    The category list is small and is broadcast after a size check, so the
    product side is never shuffled for this join.
    """
    left_key = products["category_id"]
    right_key = categories["cat_id"]
    if isinstance(products.schema["category_id"].dataType, StringType):
        left_key = _numeric_key(left_key)
    if isinstance(categories.schema["cat_id"].dataType, StringType):
        right_key = _numeric_key(right_key)
    return products.join(broadcast_if_small(categories), left_key == right_key, "inner")


def drop_columns(joined: DataFrame) -> DataFrame:
    """Remove both join keys."""
    return joined.drop("cat_id", "category_id")


def products_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product row paired with each category row of its id.

    Duplicated category ids multiply their products; repeated product rows stay
    repeated; values are copied unchanged.
    """
    joined = inner_join(project_alias(products), rename_columns(categories))
    return drop_columns(joined).select(*DIMENSION_COLUMNS)


def dimension_preview(dimension: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` dimension rows in a defined order (a top-n, not a scan).

    Rows are ordered by product_id, category, price and title; the remaining
    columns break ties so that the result is the same on every run.
    """
    keys = ["product_id", "category", "price", "title"]
    keys += [c for c in dimension.columns if c not in keys]
    order = [F.col(c).asc_nulls_last() for c in keys]
    return dimension.orderBy(*order).limit(n)


def orphan_category_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product rows that the dimension drops, with the reason."""
    ids = broadcast_if_small(categories.select(F.col("id").alias("_cat_id")).distinct())
    unknown = products.where(F.col("category_id").isNotNull()).join(
        ids, F.col("category_id") == F.col("_cat_id"), "left_anti")
    nulls = products.where(F.col("category_id").isNull())
    return (nulls.select("asin", "category_id", F.lit("null_category").alias("reason"))
            .unionByName(unknown.select("asin", "category_id",
                                        F.lit("unknown_category").alias("reason"))))


def empty_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category rows whose id no product refers to.

    The product side is first reduced to its distinct ids (a partial
    aggregation), so only that small set meets the category list.
    """
    used = products.where(F.col("category_id").isNotNull()).select("category_id").distinct()
    return categories.join(used, categories["id"] == used["category_id"], "left_anti").select(
        "id", "category_name")


def _finite(c: str) -> Column:
    """The column's value, or null when it is NaN."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def discount_products(products: DataFrame) -> DataFrame:
    """Rows sold below their list price, with the discount in percent."""
    price, lst = F.col("price"), F.col("listPrice")
    cond = (price.isNotNull() & lst.isNotNull() & ~F.isnan(price) & ~F.isnan(lst)
            & (price > 0) & (lst > price))
    return products.where(cond).select(
        "asin", "price", "listPrice",
        F.round(F.lit(100.0) * (lst - price) / lst, 2).alias("discount_pct"))


def duplicate_asins(products: DataFrame) -> DataFrame:
    """Asins listed more than once, with their distinct listings and price range.

    Two aggregations, each combined on the map side: by whole rows (repeated
    rows collapse before the shuffle, and the distinct rows of one asin spread
    over partitions because the hash covers every column), then by asin, whose
    shuffle carries one partial row per asin and partition. A hot asin is
    never gathered into one task.
    """
    cols = products.columns
    by_row = products.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (by_row.groupBy("asin").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(_finite("price")).alias("min_price"),
        F.max(_finite("price")).alias("max_price"))
        .where(F.col("row_count") >= 2))


# White-space characters removed around text keys: ASCII and Unicode spaces,
# line and paragraph separators, and the ASCII separator controls.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def text_key(c: Column | str) -> Column:
    """Text with surrounding white space removed, then lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(col, F.lit(WHITE_SPACE)))


def duplicate_titles(products: DataFrame) -> DataFrame:
    """Title keys (case and surrounding blanks ignored) held by two or more asins."""
    keyed = (products.where(F.col("title").isNotNull())
             .select(text_key("title").alias("title_key"), "asin")
             .where(F.col("title_key") != ""))
    pairs = keyed.distinct()
    return (pairs.groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("asin_count"),
                 F.sort_array(F.collect_list("asin")).alias("asins"))
            .where(F.col("asin_count") >= 2))


def gold_category_stats(dimension: DataFrame) -> DataFrame:
    """Per-category business figures of the product dimension."""
    return dimension.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg(_finite("price")).alias("avg_price"),
        F.avg(_finite("stars")).alias("avg_stars"),
        F.sum("reviews").alias("total_reviews"),
        F.count(F.when(F.col("isBestSeller"), 1)).alias("bestseller_count"),
        F.sum("boughtInLastMonth").alias("total_bought_last_month"))


def _priced(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") != 0))


def price_quartiles(dimension: DataFrame) -> DataFrame:
    """Exact (interpolated) first and third price quartile per category."""
    counted = _priced(dimension).groupBy("category", "price").agg(F.count(F.lit(1)).alias("_n"))
    quart = counted.groupBy("category").agg(
        F.percentile("price", F.array(F.lit(0.25), F.lit(0.75)), F.col("_n")).alias("_q"))
    return quart.select("category", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def price_outliers(dimension: DataFrame, quartiles: DataFrame, k: float = 3.0) -> DataFrame:
    """Rows whose price lies more than ``k`` inter-quartile ranges outside q1..q3.

    Pass ``quartiles`` as a stored table: its real size then decides whether it
    is broadcast, and a category with very many products is not shuffled.
    """
    quart = quartiles.withColumnRenamed("category", "_cat")
    joined = _priced(dimension).join(broadcast_if_small(quart), F.col("category").eqNullSafe(F.col("_cat")))
    iqr = F.col("q3") - F.col("q1")
    return joined.where((F.col("price") > F.col("q3") + k * iqr)
                        | (F.col("price") < F.col("q1") - k * iqr)).select(
        "product_id", "category", "price", "q1", "q3")


def approx_price_quantiles(dimension: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-category price quartiles from a mergeable sketch.

    ``percentile_approx`` returns values of the data whose rank error is at
    most 1/accuracy of the group's rows; 10000 bounds it to 0.01%.
    """
    priced = dimension.where(F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("category").agg(q.alias("_q")).select(
        "category", F.col("_q")[0].alias("q25_est"), F.col("_q")[1].alias("q50_est"),
        F.col("_q")[2].alias("q75_est"))


def rank_within(df: DataFrame, group: list[str], order: list[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group (gap-free row numbers).

    Spark plans ``row_number() <= n`` with a per-partition group limit before
    the shuffle, so each group sends at most n rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
