"""Jobs without exact SQL: error bounds of estimates, sampling, messages, models."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import events as ev
from shoplake.operators.profiling import distinct_counts
from shoplake.plans import catalog, events, files, profile
from shoplake.sources.tables import read_table
from tests.conftest import tables

SF = "sf0.01"


def test_approx_distinct_counts_within_five_percent(spark):
    d = tables(SF)
    exact = {r.column_name: r.distinct_count
             for r in distinct_counts(read_table(spark, d, "products")).collect()}
    for r in profile.approx_distinct_counts(spark, d).collect():
        assert abs(r.distinct_est - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_approx_daily_active_users_within_five_percent(spark):
    d = tables(SF)
    exact = {r.event_date: r.active_users for r in events.daily_active_users(spark, d).collect()}
    est = {r.event_date: r.active_users_est for r in events.approx_daily_active_users(spark, d).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_approx_price_quantiles_rank_error(spark):
    d = tables(SF)
    dim = catalog.dimension(spark, d).where(F.col("price").isNotNull() & ~F.isnan("price"))
    prices = {}
    for r in dim.select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in catalog.approx_price_quantiles(spark, d).collect():
        values = sorted(prices[r.category])
        n = len(values)
        for q, est in ((0.25, r.q25_est), (0.5, r.q50_est), (0.75, r.q75_est)):
            assert est in values
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_products_bounds(spark):
    d = tables(SF)
    clean = events.clean(spark, d, columns=["product_id", "event_type"])
    views = clean.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    total = sum(exact.values())
    got = {r.product_id: r.views_est for r in events.approx_top_products(spark, d).collect()}
    assert len(got) <= 20
    for p, n in exact.items():
        if n > total / 100:
            assert p in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= total / 1000


def test_dev_sample_is_exact_and_round_trips(spark):
    d = tables(SF)
    products = read_table(spark, d, "products")
    sample = profile.dev_sample_export(spark, d)
    n = products.count()
    assert sample.count() == min(100_000, n)
    assert sample.schema == schemas.PRODUCTS
    assert sample.exceptAll(products).count() == 0


def test_product_messages_parse_back_to_rows(spark):
    d = tables(SF)
    products = read_table(spark, d, "products")
    msgs = files.product_messages(products)
    back = msgs.select(F.from_json(F.col("value").cast("string"), schemas.PRODUCTS).alias("p")).select("p.*")
    nan_as_null = products.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t == "double" else F.col(c)
                                    for c, t in products.dtypes])
    assert back.exceptAll(nan_as_null).count() == 0 and nan_as_null.exceptAll(back).count() == 0
    assert msgs.where(F.col("key") != F.encode(F.lit(""), "UTF-8")).count() == products.count()


def test_purchase_propensity_ranks_buyers(spark):
    from shoplake.plans import models
    scored = models.purchase_propensity(spark, tables("sf0.1")).toPandas().set_index("user_id").probability
    assert scored.between(0, 1).all() and scored.index.is_unique
    clean = ev.clean_events(spark.read.parquet(os.path.join(tables("sf0.1"), "event_messages.parquet"))).toPandas()
    day = clean.event_time.dt.normalize()
    target = day.max() - pd.Timedelta(days=6)
    counts = clean[day < target].groupby("user_id").size()
    buyers = set(clean[(day >= target) & (clean.event_type == "purchase")].user_id)
    assert set(counts.index) == set(scored.index)

    def auc(score):
        ranks, bought = score.rank(), score.index.isin(buyers)
        n = bought.sum()
        return (ranks[bought].sum() - n * (n + 1) / 2) / (n * (len(score) - n))
    assert auc(scored) >= auc(counts) - 0.03
