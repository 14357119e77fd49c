"""Variants of the score: demand corrected for sell-outs, weighted products, per-category scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import arrays as A
from shelfwatch.operators.inputs import canonical_name
from shelfwatch.schemas import KEY

#: Category of products that the category table does not list.
UNLISTED = "uncategorised"


def censoring_corrected(tl: DataFrame, floor: float = 0.1) -> DataFrame:
    """Score with demand corrected for sell-outs, per location-week.

    Observed demand in an interval where only a share r of the products was
    available is taken to be r times what customers wanted, so it is divided
    by r (at least ``floor``, at most 1), and the week's corrected demand is
    scaled back to the observed total, since the curve is a share of the
    week's purchases.  ``demand_moved`` is the share of the week's demand that
    the correction moves between intervals.
    """
    ratio = F.coalesce(F.col("ratio"), F.lit(0.0))
    raised = tl.select(
        *KEY, ratio.alias("r"), "demand",
        (F.col("demand") / F.least(F.greatest(ratio, F.lit(floor)), F.lit(1.0))).alias("raised"),
    )
    totals = raised.groupBy(*KEY).agg(
        F.sum("demand").alias("total"),
        F.sum("raised").alias("raised_total"),
        F.sum(F.col("r") * F.col("demand")).alias("qos"),
        F.sum(F.col("r") * F.col("raised")).alias("raised_qos"),
    )
    scale = F.try_divide(F.col("total"), F.col("raised_total"))
    moved = raised.join(totals.select(*KEY, "total", "raised_total"), KEY).groupBy(*KEY).agg(
        (F.sum(F.abs(F.col("raised") * F.try_divide(F.col("total"), F.col("raised_total")) - F.col("demand")))
         / 2.0).alias("moved")
    )
    return totals.join(moved, KEY).select(
        *KEY,
        "qos",
        F.coalesce(F.col("raised_qos") * scale, F.lit(0.0)).alias("corrected_qos"),
        F.col("total").alias("total_demand"),
        F.coalesce(F.try_divide(F.col("moved"), F.col("total")), F.lit(0.0)).alias("demand_moved"),
    )


def product_popularity(sales: DataFrame) -> DataFrame:
    """(week_start, product, weight): units of the product sold across the network in each week.

    A single location's sales would say little of products that were sold out there.  Spellings that
    differ only in case or outer white space are one product, and records without units are ignored.
    """
    known = sales.where("product is not null and week_start is not null and units_sold is not null")
    return known.groupBy("week_start", canonical_name("product").alias("product")).agg(F.sum("units_sold").cast("double").alias("weight"))


def with_weights(stock: DataFrame, weights: DataFrame) -> DataFrame:
    """Stock curves with their product's weight for the week.

    A product without one weighs as much as the week's average product, and 1 in a week without weights.
    One product can be on nearly every menu, so weights meet slim rows without arrays first and reach
    the curves by location and curve id.
    """
    curve = [*KEY, "product", "inventory_curve_id"]
    weights = weights.select("week_start", canonical_name("product").alias("name"), "weight")
    average = weights.groupBy("week_start").agg(F.avg("weight").alias("average"))
    slim = stock.select(*curve).where("product is not null").distinct().withColumn("name", canonical_name("product"))
    weighted = slim.join(weights, ["week_start", "name"]).select(*curve, "weight")
    return stock.join(weighted, curve, "left").join(average, "week_start", "left").withColumn(
        "weight", F.coalesce("weight", "average", F.lit(1.0))
    ).drop("average")


def with_categories(stock: DataFrame, categories: DataFrame) -> DataFrame:
    """Stock curves with the ``category`` of their product.

    A product in several categories counts in the first by code point; one that is not listed in any
    spelling is ``UNLISTED``.
    """
    first = categories.where("product is not null").groupBy(canonical_name("product").alias("name")).agg(F.min("category").alias("category"))
    named = stock.withColumn("name", canonical_name("product")).join(first, "name", "left")
    return named.withColumn("category", F.coalesce("category", F.lit(UNLISTED))).drop("name")


def category_demand(curves: DataFrame) -> DataFrame:
    """(location, week_start, category, knots): the demand curve of each category.

    Damaged curves are left out: those that do not span the week, repeat a minute, have arrays of
    different lengths or lack an end value.  Of several sound ones the one with the smallest id counts.
    """
    damaged = A.bad_endpoints("x") | (A.size0("x") != A.size0("y")) | (A.repeated_minutes("x") > 0) | A.missing_end_value("x", "y")
    sound = curves.where(~F.coalesce(damaged, F.lit(True)))
    return sound.groupBy(*KEY, "category").agg(F.min_by(A.clean_knots("x", "y"), "category_curve_id").alias("knots"))
