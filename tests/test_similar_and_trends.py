"""Similar products, trend scores and audiences on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shoplake.operators.audiences import audience_overlap, daily_audiences
from shoplake.operators.trends import interest, trend_scores
from shoplake.plans import events
from tests.compare import duck
from tests.conftest import tables

CLEAN = "user_id string, product_id string, event_type string, event_time timestamp"


def test_trends_do_not_depend_on_batches(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [("u", f"p{i % 3}" if i % 7 else None, ["view", "purchase", "scroll"][i % 3 - i % 2], start + dt.timedelta(hours=5 * i))
            for i in range(40)]
    latest, weights = rows[-1][3], {"view": 1, "purchase": 5}
    expected = {}
    for _, product, kind, at in rows:
        if product and kind in weights:
            expected[product] = expected.get(product, 0) + weights[kind] * 2 ** (-(latest - at).total_seconds() / 86400)
    for cuts in ([0, 40], [0, 3, 20, 40], [0, 0, 39, 40]):
        parts = [interest(spark.createDataFrame(rows[a:b], CLEAN)) for a, b in zip(cuts, cuts[1:])]
        together = parts[-1]
        for part in parts[:-1]:
            together = together.union(part)
        got = {r.product_id: r.score for r in trend_scores(together).collect()}
        assert got == pytest.approx(expected)


def test_audiences_of_any_range_of_dates(spark):
    day = lambda n: dt.datetime(2024, 5, n, 12)
    clean = spark.createDataFrame(
        [(f"u{i}", "mug", "view", day(1 + i % 2)) for i in range(100)] * 2 + [(f"u{i}", "lamp", "view", day(3)) for i in range(60, 90)]
        + [("x", "pen", "view", day(3)), ("y", None, "view", day(3))], CLEAN)
    dimension = spark.createDataFrame([("mug", "kitchen"), ("lamp", "light"), ("pen", "office"), ("pen", None)],
                                      "product_id string, category string")
    daily = daily_audiences(clean, dimension)
    whole = {(r.category_a, r.category_b): (r.users_a, r.users_b, r.shared_users) for r in audience_overlap(daily, F.lit(1)).collect()}
    assert whole == {("kitchen", "light"): (100, 30, 30), ("kitchen", "office"): (100, 1, 0), ("light", "office"): (30, 1, 0)}
    odd_days = daily.where("day != date'2024-05-01'")
    assert {r.shared_users for r in audience_overlap(odd_days, F.lit(1)).where("category_b = 'light'").collect()} == {15}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audience_estimates_are_near_the_exact_figures(spark, scale):
    exact = {r[:3]: r[3:] for r in duck(tables(scale)).execute(events.AUDIENCE_OVERLAP_SQL).fetchall()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in events.audience_overlap(spark, tables(scale)).collect()}
    assert got.keys() == exact.keys()
    for key, (a, b, shared) in exact.items():
        users_a, users_b, both = got[key]
        assert abs(users_a - a) <= 0.05 * a and abs(users_b - b) <= 0.05 * b
        assert abs(both - shared) <= 0.05 * (a + b - shared)
