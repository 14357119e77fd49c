"""The curve feed: text deliveries of curve versions that correct or complete the curve table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import lists as L
from shelfwatch.operators.menu import location_profiles, menu_assignments
from shelfwatch.operators.timeline import keyed
from shelfwatch.schemas import CONSUMPTION, CURVES, INVENTORY, KEY

FEED_COLUMNS = ["curve_id", "curve_type", "week_start", "x", "y", "loaded_at"]
VERSION_COLUMNS = ["curve_id", "curve_type", "week_start", "x", "y", "loaded_at"]


def decoded(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with their decoded fields and the first failing field, if any."""
    week = L.decode_week(F.col("week_start"))
    xs = L.decode_minutes(F.col("x"))
    ys = L.decode_values(F.col("y"))
    return (
        feed.select(*FEED_COLUMNS)
        .distinct()
        .select(
            "curve_id",
            "curve_type",
            "loaded_at",
            week.alias("week"),
            xs.alias("xs"),
            ys.alias("ys"),
        )
        .withColumn(
            "reason",
            F.when(F.col("week").isNull(), "bad_week_start")
            .when(F.col("xs").isNull(), "bad_x")
            .when(F.col("ys").isNull(), "bad_y"),
        )
    )


def ingest(feed: DataFrame) -> DataFrame:
    """Typed curve versions of the feed rows that decode in all three fields."""
    return decoded(feed).where(F.col("reason").isNull()).select(
        "curve_id",
        "curve_type",
        F.col("week").alias("week_start"),
        F.col("xs").alias("x"),
        F.col("ys").alias("y"),
        "loaded_at",
    )


def decode_failures(feed: DataFrame) -> DataFrame:
    """Feed rows that do not decode, with the first failing field."""
    return decoded(feed).where(F.col("reason").isNotNull()).select("curve_id", "loaded_at", "reason")


def decode_form(feed: DataFrame, form: str) -> DataFrame:
    """Rows whose minute text uses ``form`` ('bracket' or 'brace'), decoded in that form only."""
    return feed.where(L.list_form(F.col("x")) == form).select(
        "curve_id",
        "loaded_at",
        L.decode_minutes(F.col("x"), (form,)).alias("x"),
        L.decode_values(F.col("y"), (form,)).alias("y"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The current version per curve id: its latest load, unless that load holds differing versions.

    Two aggregates, both combined partially before their shuffle, so an id
    delivered very many times is never gathered into one task: per (id,
    load) the smallest and largest content, then per id the largest load
    with those two.  The latest load holds one version exactly when its
    smallest and largest content are equal.
    """
    content = F.struct("curve_type", "week_start", "x", "y")
    per_load = (
        versions.where(F.col("loaded_at").isNotNull())
        .groupBy("curve_id", "loaded_at")
        .agg(F.min(content).alias("lo"), F.max(content).alias("hi"))
    )
    latest = per_load.groupBy("curve_id").agg(F.max(F.struct("loaded_at", "lo", "hi")).alias("v"))
    return latest.where(F.col("v.lo").eqNullSafe(F.col("v.hi"))).select(
        "curve_id",
        F.col("v.lo.curve_type").alias("curve_type"),
        F.col("v.lo.week_start").alias("week_start"),
        F.col("v.lo.x").alias("x"),
        F.col("v.lo.y").alias("y"),
        F.col("v.loaded_at").alias("loaded_at"),
    )


def merge_versions(curves: DataFrame, latest: DataFrame) -> DataFrame:
    """Curve table with every curves row of a delivered id replaced by its current version."""
    kept = curves.join(latest.select("curve_id"), "curve_id", "left_anti")
    return kept.select(*CURVES.fieldNames()).unionByName(latest.select(*CURVES.fieldNames()))


def touched_keys(menu: DataFrame, curves_before: DataFrame, curves_after: DataFrame, ids: DataFrame) -> DataFrame:
    """Location-weeks to which a curve of ``ids`` attaches before or after a merge."""
    rows = (
        curves_before.join(ids.select("curve_id"), "curve_id", "left_semi")
        .unionByName(curves_after.join(ids.select("curve_id"), "curve_id", "left_semi"))
        .select("curve_id", "curve_type", "week_start")
        .distinct()
    )
    stock = (
        menu_assignments(menu)
        .where(F.col("inventory_curve_id").isNotNull())
        .select("location", F.col("inventory_curve_id").alias("curve_id"))
        .join(rows.where(F.col("curve_type") == INVENTORY), "curve_id")
    )
    demand = (
        location_profiles(menu)
        .select("location", F.col("consumption_profile_curve_id").alias("curve_id"))
        .join(rows.where(F.col("curve_type") == CONSUMPTION), "curve_id")
    )
    return keyed(stock.select(*KEY).unionByName(demand.select(*KEY))).distinct()
