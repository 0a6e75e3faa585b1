"""Physical plans: broadcasts, pruning, one JSON parse, no Python in the hot path."""

from __future__ import annotations

import pytest

from shoplake.plans import catalog, events, profile, users
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_broadcasts_categories_and_prunes_columns(spark):
    plan = _plan(catalog.dimension(spark, tables("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "imgUrl" not in plan and "productURL" not in plan and "listPrice" not in plan


def test_json_is_parsed_once(spark):
    plan = _plan(events.daily_event_counts(spark, tables("sf0.01")))
    assert plan.count("from_json") == 1


def test_filters_reach_the_scan(spark):
    plan = _plan(profile.missing_cell_ratio(spark, tables("sf0.01")))
    assert "FileScan parquet" in plan
    plan = _plan(catalog.discount_products(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(listPrice)" in plan


@pytest.mark.parametrize("job", [
    catalog.products_dimension, catalog.price_outliers, profile.dataset_profile,
    profile.top_values, events.user_sessions, events.also_viewed, events.popular_products,
    users.register_users, users.notification_reconcile])
def test_no_python_udfs(spark, job):
    plan = _plan(job(spark, tables("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_broadcast_only_below_the_size_limit(spark):
    from shoplake.operators.joins import broadcast_if_small
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # the planner adds none of its own
    try:
        small = spark.range(10)
        assert "BroadcastHashJoin" not in _plan(spark.range(1000).join(broadcast_if_small(small, limit=1), "id"))
        assert "BroadcastHashJoin" in _plan(spark.range(1000).join(broadcast_if_small(small), "id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_co_views_scan_the_log_at_most_twice(spark):
    plan = _plan(events.also_viewed(spark, tables("sf0.01")))
    assert plan.count("event_messages.parquet") <= 2


def test_price_quartiles_are_broadcast(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(catalog.price_outliers(spark, tables("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
