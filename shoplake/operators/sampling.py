"""Reproducible exact-size sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_64 = 18446744073709551616.0


def _unit_hash(h: Column) -> Column:
    """A signed 64-bit hash mapped to [0, 1)."""
    return h.cast("double") / F.lit(_TWO_64) + F.lit(0.5)


def sample_exact(df: DataFrame, n: int, seed: int = 42, oversample: float = 1.25) -> DataFrame:
    """Exactly min(n, rows) rows of ``df`` drawn without replacement.

    Identical rows are first merged into one row with its number of copies (a
    partial aggregation, so a row repeated a great many times never gathers
    in one task). Distinct rows are ranked by a hash of the seed and their
    values (ties by a digest of the values), so the sample is the same however
    the input is partitioned or ordered; a row contributes at most as many
    copies as it has.

    For scale, distinct rows are first filtered to a hash range expected to
    hold about ``oversample * n`` rows (widened until it holds enough), so
    the final ordering and running count only ever see about that many rows.
    """
    cols = df.columns
    values = [F.col(c) for c in cols]
    rows = (df.groupBy(*values).agg(F.count(F.lit(1)).alias("_c"))
            .withColumn("_h", F.xxhash64(F.lit(seed), *values)))
    total = df.count()
    frac = 1.0 if total <= n else min(1.0, oversample * n / total + 1e-9)
    while True:
        chosen = rows.where(_unit_hash(F.col("_h")) < F.lit(frac)) if frac < 1.0 else rows
        if frac >= 1.0 or (chosen.agg(F.sum("_c")).first()[0] or 0) >= n:
            break
        frac = min(1.0, frac * 2)
    ordered = chosen.withColumn("_t", F.sha2(F.to_json(F.struct(*values)), 256))
    running = F.sum("_c").over(Window.orderBy("_h", "_t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    ranked = ordered.withColumn("_before", running - F.col("_c"))
    take = F.least(F.col("_c"), F.lit(n) - F.col("_before"))
    kept = ranked.where(F.col("_before") < F.lit(n)).withColumn("_take", take)
    return kept.select(*values, F.explode(F.sequence(F.lit(1), F.col("_take").cast("int"))).alias("_k")
                       ).drop("_k")
