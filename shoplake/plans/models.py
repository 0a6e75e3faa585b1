"""Model jobs: train, store the model with its parameters, report its quality."""

from __future__ import annotations

import json
import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import ml, next_moves
from shoplake.plans.events import clean, interaction_strengths
from shoplake.session import fresh_dir
from shoplake.sources.fs import write_text
from shoplake.sources.tables import read_table, written

log = logging.getLogger(__name__)


def bestseller_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-seller probability for every test row; model and test AUC stored."""
    base = fresh_dir(spark, "models/bestseller")
    model, scored, auc = ml.train_bestseller(read_table(spark, tables_dir, "products"))
    model.save(f"{base}/model")
    write_text(spark, f"{base}/report.json", json.dumps({"test_auc": auc}))
    return scored


def product_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means segment of every product row; the fitted pipeline is stored."""
    base = fresh_dir(spark, "models/segments")
    model, out = ml.segment_products(read_table(spark, tables_dir, "products"))
    model.save(f"{base}/model")
    return out.select("asin", "segment")


def recommend_products(spark: SparkSession, tables_dir: str, evaluate: bool = True) -> DataFrame:
    """Ten recommendations per active user from implicit ALS.

    The model is stored with its parameters; with ``evaluate`` the hold-out
    hit rate of the model and of the popularity list is written beside it.
    """
    base = fresh_dir(spark, "models/recommend")
    strengths = interaction_strengths(spark, tables_dir).checkpoint(eager=True)
    model, recs = ml.recommend(strengths)
    model.save(f"{base}/model")
    if evaluate:
        report = ml.holdout_hit_rates(strengths).first().asDict()
        log.info("recommendation hold-out: %s", report)
        write_text(spark, f"{base}/holdout.json", json.dumps(report))
    return recs


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's probability to buy within the target week; model and AUC stored."""
    base = fresh_dir(spark, "models/propensity")
    events = written(clean(spark, tables_dir, columns=["user_id", "product_id", "event_type", "event_time"]), "clean_events")
    model, scored, auc = ml.purchase_propensity(events)
    if model is not None:
        model.save(f"{base}/model")
    write_text(spark, f"{base}/report.json", json.dumps({"target_week_auc": auc}))
    return scored


def next_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten suggestions for every move of the last seven days, learned from the days before.

    The suggestions after each product are stored as the model, with the learned
    weight and the hit rates of the model and of the popularity list beside them.
    """
    base = fresh_dir(spark, "models/next_product")
    events = written(clean(spark, tables_dir, columns=[
        "partition", "offset", "user_id", "product_id", "event_type", "event_time"]), "clean_events")
    moves = written(next_moves.session_moves(events), "session_moves")
    last = events.agg(F.to_date(F.max("event_time")).alias("day")).first().day
    start = last - timedelta(days=6) if last else None
    history = moves.filter(F.col("day") < F.lit(start))
    target = moves.filter((F.col("day") >= F.lit(start)) & (F.col("previous") != F.col("product_id")))
    weight = next_moves.learn_weight(moves, start) if start else next_moves.WEIGHTS[-1]
    model = written(next_moves.rank_next(history, target, (weight,)), "next_products", f"{base}/model")
    found = target.join(model, "previous")
    report = {"weight": weight, **next_moves.hit_rates(found, history)}
    log.info("next product: %s", report)
    write_text(spark, f"{base}/report.json", json.dumps(report))
    return found.select("partition", "offset", F.posexplode("suggested").alias("rank", "product_id")).withColumn(
        "rank", F.col("rank") + 1)
