"""Trend scores that halve with time and can be added up across batches.

A batch's scores hold for its latest event. To add scores of several batches,
each is first aged to the latest event of them all, so neither the order of
the events nor their split into batches matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.events import INTERACTION_WEIGHTS

HALF_LIFE_S = 86_400


def _aged(micros: Column, half_life_s: float) -> Column:
    return F.pow(F.lit(2.0), -micros / F.lit(half_life_s * 1e6))


def interest(clean: DataFrame, half_life_s: float = HALF_LIFE_S) -> DataFrame:
    """(product_id, score, as_of): the interest in each product at the latest event of ``clean``.

    ``as_of`` is in microseconds since the epoch. Events that show no interest in a product are one row without a
    product, since the latest event may be among them.
    """
    latest = clean.agg(F.unix_micros(F.max("event_time"))).first()[0]
    weight = F.lit(0)
    for event_type, value in INTERACTION_WEIGHTS.items():
        weight = F.when(F.col("event_type") == event_type, value).otherwise(weight)
    as_of = F.lit(latest).cast("bigint")
    return clean.groupBy(F.when(weight > 0, F.col("product_id")).alias("product_id")).agg(
        F.sum(weight * _aged(as_of - F.unix_micros("event_time"), half_life_s)).alias("score")).withColumn("as_of", as_of)


def trend_scores(scores: DataFrame, half_life_s: float = HALF_LIFE_S) -> DataFrame:
    """(product_id, score) at the latest event of all batches of ``interest``."""
    latest = F.lit(scores.agg(F.max("as_of")).first()[0]).cast("bigint")
    return scores.where("product_id is not null").groupBy("product_id").agg(
        F.sum(F.col("score") * _aged(latest - F.col("as_of"), half_life_s)).alias("score"))
