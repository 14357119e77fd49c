"""Queries over the inputs, the fresh scores and the published score table.

Each function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import levels
from shelfwatch.operators import checks, inputs, menu, results
from shelfwatch.plans.scoring import location_week_scores
from shelfwatch.sources import tables


def _menu_curves(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir)


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_week_scores(*_menu_curves(spark, tables_dir))


# Inputs -------------------------------------------------------------------

def menu_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct weekly assignments of the menu."""
    return menu.menu_assignments(tables.menu_days(spark, tables_dir))


def attach_inventory_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock curves with the location, product and profile id of their assignments."""
    return menu.attach_inventory_curves(*_menu_curves(spark, tables_dir))


def attach_consumption_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand curves with the locations that name them."""
    return menu.attach_consumption_curves(*_menu_curves(spark, tables_dir))


def curve_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per knot of every well-formed curve."""
    return inputs.curve_knots(tables.curves(spark, tables_dir))


def input_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of locations in the menu and of weeks in the curves."""
    return inputs.input_profile(*_menu_curves(spark, tables_dir))


def check_curve_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached curves that do not span the whole week."""
    return checks.check_curve_endpoints(*_menu_curves(spark, tables_dir))


def check_array_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curves whose two arrays differ in length."""
    return checks.check_array_lengths(tables.curves(spark, tables_dir))


def check_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that should be unique but are not."""
    return checks.check_key_cardinality(*_menu_curves(spark, tables_dir))


def knot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curves with missing values, repeated minutes or unsorted knots."""
    return checks.knot_quality_report(tables.curves(spark, tables_dir))


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curve ids that the menu names without a curve, and curves nobody names."""
    return checks.orphan_report(*_menu_curves(spark, tables_dir))


def ignored_curve_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curve types the scoring job ignores, with their row counts."""
    return checks.ignored_curve_types(tables.curves(spark, tables_dir))


def products_per_location_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products with a stock curve per location-week."""
    return checks.products_per_location_week(*_menu_curves(spark, tables_dir))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names that differ only by case or surrounding spaces."""
    return inputs.product_name_variants(tables.menu_days(spark, tables_dir))


def menu_dates_outside_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu rows dated outside the week of their demand curve."""
    return inputs.menu_dates_outside_week(*_menu_curves(spark, tables_dir))


def workload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curves, knots and breakpoints per location-week."""
    return inputs.workload_profile(*_menu_curves(spark, tables_dir))


def distinct_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per menu week."""
    return inputs.distinct_products_approx(tables.menu_days(spark, tables_dir))


# Fresh scores -------------------------------------------------------------

def good_service_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with a good-service flag."""
    return results.good_service_flags(_scores(spark, tables_dir))


def weekly_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-week spread of scores across the network."""
    return results.weekly_network_summary(_scores(spark, tables_dir))


def score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score quantiles per week."""
    return results.score_quantiles_approx(_scores(spark, tables_dir))


def worst_locations_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten lowest-scoring locations of each week."""
    return results.worst_locations_per_week(_scores(spark, tables_dir))


def location_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score change of each location from one week to the next."""
    return results.location_week_over_week(_scores(spark, tables_dir))


# Published scores ---------------------------------------------------------

def results_read_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored score, typed."""
    return tables.published_scores(spark, tables_dir).select("location", "week_start", "qos")


def results_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored score as a JSON object."""
    return results.as_json(tables.published_scores(spark, tables_dir))


def results_by_location(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Stored scores of one location; by default the first stored location name in code-point order."""
    published = tables.published_scores(spark, tables_dir)
    if location is None:
        location = published.select(F.min("location")).scalar()
    return results.by_location(published, location)


def results_by_week(spark: SparkSession, tables_dir: str, week=None) -> DataFrame:
    """Stored scores of one week (a date or dd.MM.yyyy text); by default the latest stored week."""
    published = tables.published_scores(spark, tables_dir)
    if week is None:
        week = published.select(F.max("week_start")).scalar()
    return results.by_week(published, week)


def results_by_location_week(
    spark: SparkSession, tables_dir: str, location: str | None = None, week=None
) -> DataFrame:
    """Stored scores of one location in one week; by default the first location and its latest week."""
    published = tables.published_scores(spark, tables_dir)
    if location is None:
        location = published.select(F.min("location")).scalar()
    if week is None:
        week = published.where(F.col("location") == location).select(F.max("week_start")).scalar()
    return results.by_location_week(published, location, week)


def published_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended score table collapsed to its latest row per key."""
    return results.latest_per_key(tables.published_scores(spark, tables_dir))


def published_vs_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published scores audited against a fresh computation."""
    return results.published_vs_recomputed(tables.published_scores(spark, tables_dir), _scores(spark, tables_dir))


def location_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score per location-week: fresh where available, else the latest published."""
    return results.location_score_history(tables.published_scores(spark, tables_dir), _scores(spark, tables_dir))


def compact_curves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock curves without redundant knots, written as a new curve table and read back."""
    from shelfwatch.session import run_folder

    out_dir = out_dir or run_folder(spark, "compact_curves")
    compacted = inputs.compact_curves(tables.curves(spark, tables_dir))
    compacted.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(compacted.schema).parquet(out_dir)


def score_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks in which each location's service changed for good."""
    return levels.level_shifts(location_score_history(spark, tables_dir))
