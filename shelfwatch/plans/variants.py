"""Queries for score variants: sell-out corrected demand, popularity weights, product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import timeline as TL
from shelfwatch.operators import variants as V
from shelfwatch.plans.availability import scoring
from shelfwatch.plans.scoring import Scoring
from shelfwatch.schemas import KEY
from shelfwatch.sources import tables


def demand_censoring_correction(spark: SparkSession, tables_dir: str, floor: float = 0.1) -> DataFrame:
    """Scores next to scores with demand corrected for sell-outs."""
    return V.censoring_corrected(scoring(spark, tables_dir).timeline(), floor)


def popularity_weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores next to scores in which each product counts by the units sold across the network that week."""
    sc = scoring(spark, tables_dir)
    weighted_stock = V.with_weights(sc.stock, V.product_popularity(tables.product_sales(spark, tables_dir)))
    weighted = TL.score(TL.timeline(weighted_stock, sc.demand, sc.keys, weight="weight"), sc.keys)
    return sc.scores().join(weighted.withColumnRenamed("qos", "weighted_qos"), KEY).select(
        *KEY, "qos", "weighted_qos"
    )


def category_scores(sc: Scoring, categories: DataFrame, category_curves: DataFrame) -> DataFrame:
    """Score per location-week and product category, each against its own demand curve.

    A category without a sound curve of its own is scored against the location's demand curve;
    ``own_curve`` tells which.
    """
    key = [*KEY, "category"]
    stock = V.with_categories(sc.scored_stock(), categories)
    keys = stock.select(*key).distinct()
    own = V.category_demand(category_curves).join(keys, key, "left_semi")
    common = sc.scored_demand().select(*KEY, "knots").join(keys, KEY).join(own.select(*key), key, "left_anti")
    demand = own.withColumn("own_curve", F.lit(True)).unionByName(common.withColumn("own_curve", F.lit(False)))
    scores = TL.score(TL.timeline(stock, demand, keys, key=key), keys, key)
    return scores.join(TL.products_per_key(stock, key), key).join(demand.select(*key, "own_curve"), key).select(*key, "products", "own_curve", "qos")


def category_profile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per product category of every scored location-week."""
    return category_scores(scoring(spark, tables_dir), tables.product_categories(spark, tables_dir), tables.category_curves(spark, tables_dir))
