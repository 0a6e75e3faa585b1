"""Moves within sessions and the products suggested after them."""

from __future__ import annotations

import logging
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplake.operators import next_moves
from shoplake.plans import events, models
from tests.conftest import tables


def _moves(spark, folder):
    """Every event with a product, and the product before it in its session, by a plain loop."""
    rows = events.clean(spark, folder, columns=["partition", "offset", "user_id", "product_id", "event_type", "event_time"])
    users = defaultdict(list)
    usable = rows.filter("user_id is not null and event_time is not null")
    for r in usable.withColumn("day", F.to_date("event_time")).collect():
        users[r.user_id].append((r.event_time, r.partition, r.offset, r.product_id, r.day))
    found = {}
    for own in users.values():
        before, product = None, None
        for time, partition, offset, asin, day in sorted(own, key=lambda e: e[:3]):
            if before is None or (time - before).total_seconds() >= 1800:
                product = None
            before = time
            if asin is not None:
                found[partition, offset] = (day, product, asin)
                product = asin
    return rows, found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_follow_the_moves_of_the_last_week(spark, scale, caplog):
    rows, expected = _moves(spark, tables(scale))
    got = next_moves.session_moves(rows).collect()
    assert {(r.partition, r.offset): (r.day, r.previous, r.product_id) for r in got} == expected
    with caplog.at_level(logging.INFO, logger=models.__name__):
        out = models.next_product(spark, tables(scale)).collect()
    report = caplog.records[-1].args
    days = sorted({day for day, _, _ in expected.values()})
    recent = {k: v for k, v in expected.items() if (days[-1] - v[0]).days < 7 and v[1] not in (None, v[2])}
    known = {v[2] for v in expected.values() if (days[-1] - v[0]).days >= 7}
    lists = defaultdict(dict)
    for r in out:
        lists[r.partition, r.offset][r.rank] = r.product_id
    assert lists.keys() == recent.keys()
    for move, ranked in lists.items():
        assert sorted(ranked) == list(range(1, 11)) and len(set(ranked.values())) == 10
        assert set(ranked.values()) <= known - {recent[move][1]}
    hits = sum(recent[move][2] in ranked.values() for move, ranked in lists.items())
    assert report["moves"] == len(recent) and report["hit_rate"] == pytest.approx(hits / max(len(recent), 1))
    assert report["hit_rate"] >= report["popular_hit_rate"] - 0.01
