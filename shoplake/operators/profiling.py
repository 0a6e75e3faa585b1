"""Distributed profiling of tables: one fused aggregation per question.

Every statistic is an aggregation that Spark computes partially on each
partition and merges after a small shuffle; no table is collected. Missing
means null, or NaN in a floating column. Text compares exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.catalog import rank_within
from shoplake.operators.joins import broadcast_if_small

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)
_MIB = 1048576.0


# ---------------------------------------------------------------- column kinds

def column_kind(dtype: T.DataType) -> str:
    """'numeric' for integer and floating types, 'string' for text, else 'other'."""
    if isinstance(dtype, _INTEGRAL + _FLOATING):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """The columns of ``df`` of one kind ('numeric' or 'string'); booleans are in neither."""
    return df.select(*[f.name for f in df.schema.fields if column_kind(f.dataType) == kind])


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    return [f.name for f in df.schema.fields if column_kind(f.dataType) == kind]


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _cell_bytes(df: DataFrame, name: str) -> Column:
    """Logical size of a cell: UTF-8 bytes of text, type width otherwise, 0 for null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        size = F.octet_length(c)
    elif isinstance(dtype, T.BinaryType):
        size = F.length(c)
    elif isinstance(dtype, T.BooleanType | T.ByteType):
        size = F.lit(1)
    elif isinstance(dtype, T.ShortType):
        size = F.lit(2)
    elif isinstance(dtype, T.IntegerType | T.FloatType | T.DateType):
        size = F.lit(4)
    else:
        size = F.lit(8)
    return F.when(c.isNotNull(), size).otherwise(F.lit(0)).cast("bigint")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ schema questions

def column_types(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: table, name, 1-based position, Spark type name and kind.

    Built from the schemas alone; no data is read.
    """
    rows = [(table, f.name, i + 1, f.dataType.simpleString(), column_kind(f.dataType))
            for table, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, column_name string, position int, data_type string, kind string"
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------- one-pass table totals

def _table_totals(df: DataFrame) -> DataFrame:
    """One row: rows, and per column its missing count and logical bytes."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in df.columns:
        aggs.append(F.count_if(is_missing(df, name)).alias(f"m::{name}"))
        aggs.append(F.sum(_cell_bytes(df, name)).alias(f"b::{name}"))
    return df.agg(*aggs)


def _per_column(df: DataFrame, table: str) -> DataFrame:
    """Per column: table_name, column_name, position, data_type, row_count, missing, bytes."""
    totals = _table_totals(df)
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
                        F.col(f"m::{name}").alias("missing"),
                        F.coalesce(F.col(f"b::{name}"), F.lit(0)).cast("bigint").alias("bytes"))
               for i, name in enumerate(df.columns)]
    return totals.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                         F.explode(F.array(*entries)).alias("_c")).select(
        "table_name", "_c.column_name", "_c.position", "_c.data_type", "row_count",
        "_c.missing", "_c.bytes")


def _pct(num: Column, den: Column) -> Column:
    return F.round(F.try_divide(F.lit(100.0) * num, den), 6)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns of each table."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"))
        for t, df in tables.items()])


def table_size(tables: dict[str, DataFrame]) -> DataFrame:
    """Logical bytes of each table and the same in mebibytes (6 decimals)."""
    frames = []
    for t, df in tables.items():
        total = reduce(lambda a, b: a + b, [_cell_bytes(df, c) for c in df.columns])
        frames.append(df.agg(F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("bytes"))
                      .select(F.lit(t).alias("table_name"), "bytes",
                              F.round(F.col("bytes") / F.lit(_MIB), 6).alias("size_mib")))
    return _union_all(frames)


def missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with missing cells: how many and what percent of the table's rows."""
    per_col = _union_all([_per_column(df, t) for t, df in tables.items()])
    return per_col.where(F.col("missing") > 0).select(
        "table_name", "column_name", "missing",
        _pct(F.col("missing"), F.col("row_count")).alias("missing_pct"))


def missing_cell_ratio(df: DataFrame) -> DataFrame:
    """Missing cells over all cells of one table; the percent is null when it is empty."""
    missing = reduce(lambda a, b: a + b,
                     [F.count_if(is_missing(df, c)) for c in df.columns])
    return df.agg(missing.cast("bigint").alias("missing_cells"),
                  (F.count(F.lit(1)) * F.lit(len(df.columns))).cast("bigint").alias("total_cells")
                  ).select("missing_cells", "total_cells",
                           _pct(F.col("missing_cells"), F.col("total_cells")).alias("missing_pct"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct rows of each table (null equals null, NaN equals NaN)."""
    frames = []
    for t, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                                 .alias("duplicate_rows"))
                      .select(F.lit(t).alias("table_name"), "duplicate_rows"))
    return _union_all(frames)


def dataset_scorecard(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row: volume in MiB of both tables, product rows, type variety, missing percent."""
    sizes = table_size({"products": products, "categories": categories})
    volume = sizes.agg(F.round(F.sum("size_mib"), 6).alias("volume_mib"))
    ratio = missing_cell_ratio(products)
    count = products.agg(F.count(F.lit(1)).alias("product_count"))
    types = {f.dataType.simpleString() for df in (products, categories) for f in df.schema.fields}
    one = F.lit(0).alias("_g")
    return (volume.select("*", one).join(count.select("*", one), "_g")
            .join(ratio.select("missing_pct", one), "_g")
            .select("volume_mib", "product_count",
                    F.lit(len(types)).cast("bigint").alias("variety"), "missing_pct"))


# ------------------------------------------------------------ numeric summary

def numeric_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Null and NaN are ignored. All columns are summarised in one aggregation.
    """
    columns = columns or columns_of_kind(df, "numeric")
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n::{c}"), F.avg(v).alias(f"mean::{c}"),
                 F.stddev_samp(v).alias(f"std::{c}"), F.min(v).alias(f"min::{c}"),
                 F.max(v).alias(f"max::{c}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n::{c}").alias("count"),
                        F.col(f"mean::{c}").alias("mean"), F.col(f"std::{c}").alias("std"),
                        F.col(f"min::{c}").alias("min"), F.col(f"max::{c}").alias("max")) for c in columns]
    summary = wide.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")
    quartiles = exact_quantiles(df, columns, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def exact_quantiles(df: DataFrame, columns: list[str], probs: dict[str, float], ranges: int = 256) -> DataFrame:
    """column_name and one column for each of ``probs``: interpolated quantiles of numeric columns.

    Null and NaN are ignored. Each distinct value is counted once. Approximate quantiles
    cut a column's values into ranges, whose totals tell which few of them hold a
    wanted rank; only those are sorted, so no task holds all values of a column.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("double") + 0.0).alias("value"))
                      for c in columns])
    values = df.select(F.inline(cells)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    bounds = values.groupBy("column_name").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10000).alias("bounds"),
        (F.count("*") - 1).alias("last"))
    ranged = values.groupBy("column_name", "value").agg(F.count("*").alias("n")).join(
        broadcast_if_small(bounds), "column_name").select(
        "column_name", "value", "n", "last", F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("range"))

    def rank(p: float, side: Callable[[Column], Column]) -> Column:
        return side(F.col("last") * F.lit(p)).cast("bigint")

    ranks = F.array(*[rank(p, side) for p in probs.values() for side in (F.floor, F.ceil)])
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (ranged.groupBy("column_name", "range").agg(F.sum("n").alias("rows"), F.any_value("last").alias("last"))
              .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .where(F.exists(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("rows"))))
              .select("column_name", "range", "before"))
    so_far = Window.partitionBy("column_name", "range").orderBy("value")
    near = ranged.join(broadcast_if_small(wanted), ["column_name", "range"]).withColumn(
        "end", F.col("before") + F.sum("n").over(so_far))

    def at(r: Column) -> Column:
        return F.max(F.when((r >= F.col("end") - F.col("n")) & (r < F.col("end")), F.col("value")))

    found = near.groupBy("column_name").agg(F.any_value("last").alias("last"), *[
        at(rank(p, side)).alias(f"{name}{end}") for name, p in probs.items()
        for side, end in ((F.floor, "_low"), (F.ceil, "_high"))])
    return found.select("column_name", *[
        F.when(F.col(f"{name}_low") == F.col(f"{name}_high"), F.col(f"{name}_low")).otherwise(
            F.col(f"{name}_low") * (rank(p, F.ceil) - F.col("last") * F.lit(p))
            + F.col(f"{name}_high") * (F.col("last") * F.lit(p) - rank(p, F.floor))).alias(name)
        for name, p in probs.items()])


# ------------------------------------------------------- value frequencies

def _as_text(df: DataFrame, name: str) -> Column:
    """A cell as text for exact value comparison; missing cells become null.

    Floating values get +0.0 first so that -0.0 and 0.0 are one value.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, _FLOATING):
        return F.when(~F.isnan(c), (c + F.lit(0.0)).cast("string"))
    return c.cast("string")


def long_values(df: DataFrame, columns: list[str], table: str | None = None) -> DataFrame:
    """Unpivot ``columns`` into (table_name, column_name, value) rows, missing cells dropped."""
    entries = [F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value"))
               for c in columns]
    out = df.select(F.explode(F.array(*entries)).alias("_v")).select("_v.column_name", "_v.value")
    out = out.where(F.col("value").isNotNull())
    if table is not None:
        out = out.select(F.lit(table).alias("table_name"), "column_name", "value")
    return out


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Frequency of every non-null value of every text column."""
    frames = [long_values(df, columns_of_kind(df, "string"), t)
              for t, df in tables.items() if columns_of_kind(df, "string")]
    return _union_all(frames).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column, from one value-frequency shuffle."""
    columns = columns or columns_of_kind(df, "string")
    freq = long_values(df, columns).groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    counted = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Distinct estimates per column from sketches of 2^``lg_k`` registers (0.8% standard error at 14)."""
    columns = columns or columns_of_kind(df, "string")
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).alias(c) for c in columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit(0)).cast("bigint").alias("distinct_est"))
               for c in columns]
    return wide.select(F.explode(F.array(*entries)).alias("_d")).select("_d.*")


def top_values(df: DataFrame, columns: list[str] | None = None, small_k: int = 5,
               large_k: int = 3, small_limit: int = 10) -> DataFrame:
    """Most frequent values per column: ``small_k`` when it has at most
    ``small_limit`` distinct values, else ``large_k``; ties by value."""
    columns = columns or columns_of_kind(df, "string")
    freq = long_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    distinct = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("_d"))
    ranked = rank_within(freq, ["column_name"], [F.col("count").desc(), F.col("value").asc()],
                         max(small_k, large_k))
    keep = F.when(F.col("_d") <= small_limit, F.lit(small_k)).otherwise(F.lit(large_k))
    return (ranked.join(broadcast_if_small(distinct), "column_name")
            .where(F.col("rank") <= keep)
            .select("column_name", "rank", "value", "count"))


# --------------------------------------------------------------- full profile

def dataset_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: type, rows, missing cells and percent, exact distinct values."""
    frames = []
    for t, df in tables.items():
        per_col = _per_column(df, t)
        freq = long_values(df, df.columns).groupBy("column_name", "value").agg(F.lit(1).alias("_o"))
        distinct = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        frames.append(per_col.join(broadcast_if_small(distinct), "column_name", "left").select(
            "table_name", "column_name", "data_type", "row_count", "missing",
            _pct(F.col("missing"), F.col("row_count")).alias("missing_pct"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))
    return _union_all(frames)


# ------------------------------------------------------------- link discovery

def link_candidates(left: DataFrame, right: DataFrame, hint: str = "cat") -> list[tuple[str, str]]:
    """(column, reason) for columns of ``left`` that may refer to ``right``.

    'shared_name' if the name also occurs in ``right``, else 'name_hint' if the
    lower-cased name contains ``hint``. Decided from the schemas.
    """
    shared = set(right.columns)
    out = []
    for c in left.columns:
        if c in shared:
            out.append((c, "shared_name"))
        elif hint in c.lower():
            out.append((c, "name_hint"))
    return out


def link_discovery(left: DataFrame, right: DataFrame, key: str = "id",
                   hint: str = "cat") -> DataFrame:
    """Score each candidate column by containment of its values in ``right[key]``.

    Values compare as their decimal text. All candidates are scored in one
    scan of ``left``: unpivoted, joined to the distinct key values of the
    right side, and counted.
    """
    spark = left.sparkSession
    candidates = link_candidates(left, right, hint)
    schema = "column_name string, reason string, matched bigint, unmatched bigint, nulls bigint"
    if not candidates:
        return spark.createDataFrame([], schema)
    keys = broadcast_if_small(right.select(F.col(key).cast("string").alias("_k"))
                              .where(F.col("_k").isNotNull()).distinct())
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("_v"))
               for c, _ in candidates]
    vals = left.select(F.explode(F.array(*entries)).alias("_e")).select("_e.column_name", "_e._v")
    scored = vals.join(keys, vals["_v"] == keys["_k"], "left").groupBy("column_name").agg(
        F.count_if(F.col("_k").isNotNull()).alias("matched"),
        F.count_if(F.col("_v").isNotNull() & F.col("_k").isNull()).alias("unmatched"),
        F.count_if(F.col("_v").isNull()).alias("nulls"))
    reasons = spark.createDataFrame(candidates, "column_name string, reason string")
    return reasons.join(scored, "column_name", "left").select(
        "column_name", "reason",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matched", "unmatched", "nulls")])
