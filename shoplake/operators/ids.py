"""Distributed dense numbering: 0, 1, 2, ... in a given order, without a global window.

Rows are split into ranges of the order key by approximate quantiles, each
range is numbered by its own window, and ranges are shifted by the running
total of the rows before them. Only the range boundaries (a bounded number
of values) and per-range counts reach the driver; no task sees more than about
one range of rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import broadcast_if_small


def _with_range(df: DataFrame, order_col: str, bounds: list) -> DataFrame:
    """Add ``_range``: the index of the range holding the row (binary search in the JVM)."""
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    keyed = df.withColumn("_key", F.col(order_col).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(keyed)
    return ranged.withColumn("_range", F.col("_range").cast("int")).drop("_key")


def dense_number(df: DataFrame, order_col: str, out_col: str, start: int = 0,
                 rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order_col`` (unique, non-null).

    The order column must be numeric (exact as a double, below 2^53) or, for
    a single range, any orderable type.
    """
    total = df.count()
    ranges = max(1, -(-total // rows_per_range))
    bounds: list = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        row = df.agg(F.percentile_approx(order_col, probs, 10000).alias("_b")).first()
        bounds = sorted(set(row["_b"] or []))
    ranged = _with_range(df, order_col, bounds)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_range", "_before")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return (ranged.join(broadcast_if_small(offsets), "_range")
            .withColumn(out_col, (F.lit(start) + F.col("_before") + within - 1).cast("bigint"))
            .drop("_range", "_before"))


def dense_index(df: DataFrame, key_col: str, out_col: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``out_col`` = 0, 1, 2, ... over the distinct values of ``key_col``, in no
    particular order (for model ids): ranges are hash buckets of the key."""
    total = df.count()
    ranges = max(1, -(-total // rows_per_range))
    ranged = df.withColumn("_range", F.pmod(F.xxhash64(key_col), F.lit(ranges)).cast("int"))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_range", "_before")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key_col))
    return (ranged.join(broadcast_if_small(offsets), "_range")
            .withColumn(out_col, (F.col("_before") + within - 1).cast("bigint"))
            .drop("_range", "_before"))
