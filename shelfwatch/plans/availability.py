"""Queries over the availability of scored location-weeks.

Each function takes a Spark session and the folder of the menu and curves
tables and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import availability as AV
from shelfwatch.operators import shapes
from shelfwatch.operators import timeline as TL
from shelfwatch.plans.scoring import Scoring
from shelfwatch.schemas import DAY_MINUTES, DEMAND_TOTAL_HIGH, DEMAND_TOTAL_LOW, HOUR_MINUTES, KEY
from shelfwatch.sources import tables


def scoring(spark: SparkSession, tables_dir: str) -> Scoring:
    return Scoring(tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir))


def inventory_breakpoint_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock curve's level at every stock breakpoint of its scored location-week."""
    return AV.inventory_breakpoint_grid(scoring(spark, tables_dir).scored_stock())


def in_stock_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock curves in stock at each stock breakpoint of a scored location-week."""
    return AV.in_stock_counts(scoring(spark, tables_dir).scored_stock())


def availability_breakpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability of each scored location-week as a compact step function."""
    return AV.availability_breakpoints(scoring(spark, tables_dir).scored_stock())


def minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,080 minute rows per scored location-week."""
    return AV.minute_grid(scoring(spark, tables_dir).scored_demand())


def consumption_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of every scored location-week interpolated to each minute."""
    return AV.consumption_minutes(scoring(spark, tables_dir).scored_demand())


def availability_ratio_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of products in stock at each minute of every scored location-week."""
    sc = scoring(spark, tables_dir)
    return AV.availability_ratio_minutes(sc.scored_stock(), sc.scored_demand())


def score_from_minute_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores computed the dense way, from availability and demand at every minute.

    The two minute tables are matched by location-week and minute: the ratios of a week wait as one
    array, in which each minute of demand finds its own.
    """
    sc = scoring(spark, tables_dir)
    ratios = AV.availability_ratio_minutes(sc.scored_stock(), sc.scored_demand(), packed=True)
    return AV.score_from_minutes(AV.consumption_minutes(ratios, "pa_ratio"))


def consumption_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly demand total per scored location-week, flagged when outside the accepted band."""
    totals = AV.weekly_demand_totals(scoring(spark, tables_dir).scored_demand())
    return totals.withColumn("within", F.col("total").between(DEMAND_TOTAL_LOW, DEMAND_TOTAL_HIGH))


def normalized_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score divided by the week's total demand."""
    sc = scoring(spark, tables_dir)
    totals = AV.weekly_demand_totals(sc.scored_demand()).select(*KEY, F.col("total").alias("total_demand"))
    return sc.scores().join(totals, KEY).select(
        *KEY,
        "qos",
        "total_demand",
        F.try_divide(F.col("qos"), F.nullif("total_demand", F.lit(0.0))).alias("normalized_qos"),
    )


def daily_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored location-week's score split into its seven days."""
    sc = scoring(spark, tables_dir)
    return AV.daily_scores(sc.timeline(extra_points=AV.boundaries(sc.keys, DAY_MINUTES)))


def hourly_availability_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-hour mean availability and demand of each scored location-week."""
    sc = scoring(spark, tables_dir)
    return AV.hourly_profile(sc.timeline(extra_points=AV.boundaries(sc.keys, HOUR_MINUTES)))


def empty_fridge_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of minutes with nothing in stock, for location-weeks with stock curves."""
    sc = scoring(spark, tables_dir)
    with_stock = sc.scored_stock().select(*KEY).distinct()
    return AV.empty_fridge_intervals(sc.timeline().join(with_stock, KEY, "left_semi"))


def _curve_runs(sc: Scoring) -> tuple[DataFrame, DataFrame]:
    """In-stock and out-of-stock runs of every scored stock curve, with their demand."""
    runs = AV.stock_runs(sc.scored_stock())
    tl = sc.timeline(extra_points=AV.run_points(runs))
    return runs, AV.runs_with_demand(runs, tl)


def stockout_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every out-of-stock run of every scored stock curve and the demand that fell in it."""
    _, runs = _curve_runs(scoring(spark, tables_dir))
    return runs.where(~F.col("in_stock")).select(
        *AV.CURVE,
        "start_minute",
        "end_minute",
        (F.col("end_minute") - F.col("start_minute")).alias("minutes"),
        "demand_share",
    ).select(
        "location", "week_start", "product", "inventory_curve_id", "start_minute", "end_minute", "minutes",
        "demand_share",
    )


def product_availability_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in stock and demand covered for each scored stock curve."""
    sc = scoring(spark, tables_dir)
    _, runs = _curve_runs(sc)
    inside = runs.where(F.col("in_stock")).groupBy("inventory_curve_id", *KEY).agg(
        F.sum(F.col("end_minute") - F.col("start_minute")).cast("int").alias("minutes_in_stock"),
        F.sum("demand_share").alias("demand_in_stock"),
    )
    return (
        sc.scored_stock()
        .select(*AV.CURVE)
        .join(inside, ["inventory_curve_id", *KEY], "left")
        .select(
            "location",
            "week_start",
            "product",
            "inventory_curve_id",
            F.coalesce("minutes_in_stock", F.lit(0)).alias("minutes_in_stock"),
            F.coalesce("demand_in_stock", F.lit(0.0)).alias("demand_in_stock"),
        )
    )


def products_never_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored stock curves that are in stock at no minute, with the week's demand they missed."""
    sc = scoring(spark, tables_dir)
    never = sc.scored_stock().where(F.size(F.expr(
        "filter(knots, k -> k.y >= 1)")) == 0).select(*AV.CURVE)
    totals = AV.weekly_demand_totals(sc.scored_demand()).select(*KEY, F.col("total").alias("missed_demand"))
    return never.join(totals, KEY).select(
        "location", "week_start", "product", "inventory_curve_id", "missed_demand"
    )


def restock_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rises of stock level between consecutive knots of scored stock curves."""
    return AV.restock_events(scoring(spark, tables_dir).scored_stock()).select(
        "location", "week_start", "product", "inventory_curve_id", "x", "from_level", "to_level"
    )


def availability_by_demand_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability at each percentile of the week's cumulative demand."""
    # Without a stock curve there is no number of products, not even 0.
    return AV.demand_percentiles(scoring(spark, tables_dir).timeline().where("products is not null"))


def demand_shape_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-weeks in six groups by the times at which their customers buy."""
    return shapes.demand_groups(availability_by_demand_percentile(spark, tables_dir))


def curve_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The availability timeline of every scored location-week (intervals of constant availability)."""
    return scoring(spark, tables_dir).timeline()


