"""Input checks: each returns a DataFrame of violations instead of stopping a run.

The checks work on curve-level facts (flags computed inside each curve row,
then aggregated per curve id and week), so no knot is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import arrays as A
from shelfwatch.operators.menu import (
    ASSIGNMENT_COLUMNS,
    attach_consumption_curves,
    attach_inventory_curves,
    curves_of_type,
    location_profiles,
    menu_assignments,
)
from shelfwatch.schemas import CONSUMPTION, INVENTORY, KEY, require_columns

# Reasons for which the scoring job sets a location-week aside.
REASONS = (
    "endpoint",
    "length",
    "repeated_minute",
    "missing_demand_endpoint",
    "duplicate_curve_id",
    "inventory_id_reused",
    "profile_shared",
    "two_profiles",
)


def curve_facts(curves: DataFrame) -> DataFrame:
    """Per (curve_type, curve_id, week_start): number of rows and whether any row is damaged."""
    flagged = curves.select(
        "curve_type",
        "curve_id",
        "week_start",
        A.bad_endpoints("x").alias("bad_endpoint"),
        (A.size0("x") != A.size0("y")).alias("bad_length"),
        F.coalesce(A.repeated_minutes("x") > 0, F.lit(False)).alias("repeated"),
        A.missing_end_value("x", "y").alias("missing_end"),
    )
    return flagged.groupBy("curve_type", "curve_id", "week_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("bad_endpoint").alias("bad_endpoint"),
        F.max("bad_length").alias("bad_length"),
        F.max("repeated").alias("repeated"),
        F.max("missing_end").alias("missing_end"),
    )


def _reasons(*pairs) -> F.Column:
    """Array of the reason names whose condition holds."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda r: r.isNotNull()
    )


def quarantine_report(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """One row per location-week and reason for which the scoring job sets it aside."""
    require_columns(menu, ASSIGNMENT_COLUMNS, "menu")
    require_columns(curves, ["curve_id", "curve_type", "week_start", "x", "y"], "curves")
    facts = curve_facts(curves)
    assignments = menu_assignments(menu).where(F.col("inventory_curve_id").isNotNull())
    reuse = assignments.groupBy("inventory_curve_id").agg(F.count(F.lit(1)).alias("assignments"))
    stock = (
        assignments.select("location", "inventory_curve_id")
        .join(
            facts.where(F.col("curve_type") == INVENTORY).withColumnRenamed("curve_id", "inventory_curve_id"),
            "inventory_curve_id",
        )
        .join(reuse, "inventory_curve_id")
        .select(
            *KEY,
            F.explode(
                _reasons(
                    ("endpoint", F.col("bad_endpoint")),
                    ("length", F.col("bad_length")),
                    ("repeated_minute", F.col("repeated")),
                    ("duplicate_curve_id", F.col("rows") >= 2),
                    ("inventory_id_reused", F.col("assignments") >= 2),
                )
            ).alias("reason"),
        )
    )
    profiles = location_profiles(menu)
    sharing = profiles.groupBy("consumption_profile_curve_id").agg(F.count(F.lit(1)).alias("locations"))
    demand_curves = (
        profiles.join(
            facts.where(F.col("curve_type") == CONSUMPTION).withColumnRenamed(
                "curve_id", "consumption_profile_curve_id"
            ),
            "consumption_profile_curve_id",
        )
        .join(sharing, "consumption_profile_curve_id")
    )
    demand = demand_curves.select(
        *KEY,
        F.explode(
            _reasons(
                ("endpoint", F.col("bad_endpoint")),
                ("length", F.col("bad_length")),
                ("repeated_minute", F.col("repeated")),
                ("missing_demand_endpoint", F.col("missing_end")),
                ("duplicate_curve_id", F.col("rows") >= 2),
                ("profile_shared", F.col("locations") >= 2),
            )
        ).alias("reason"),
    )
    doubled = (
        demand_curves.groupBy(*KEY)
        .agg(F.count_distinct("consumption_profile_curve_id").alias("profiles"))
        .where(F.col("profiles") >= 2)
        .select(*KEY, F.lit("two_profiles").alias("reason"))
    )
    return (
        stock.unionByName(demand)
        .unionByName(doubled)
        .where(F.col("location").isNotNull() & F.col("week_start").isNotNull())
        .distinct()
    )


def attached_curve_rows(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """The curves rows that attach to the menu: inventory ids and profile ids it names."""
    stock_ids = (
        menu.where(F.col("inventory_curve_id").isNotNull())
        .select(F.col("inventory_curve_id").alias("curve_id"))
        .distinct()
    )
    profile_ids = (
        menu.where(F.col("consumption_profile_curve_id").isNotNull())
        .select(F.col("consumption_profile_curve_id").alias("curve_id"))
        .distinct()
    )
    return curves_of_type(curves, INVENTORY).join(stock_ids, "curve_id", "left_semi").unionByName(
        curves_of_type(curves, CONSUMPTION).join(profile_ids, "curve_id", "left_semi")
    )


def check_curve_endpoints(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Attached curves that do not run from minute 0 to the last minute of the week."""
    return (
        attached_curve_rows(menu, curves)
        .where(A.bad_endpoints("x"))
        .select(
            "curve_id",
            "curve_type",
            "week_start",
            F.array_min("x").alias("min_x"),
            F.array_max("x").alias("max_x"),
        )
        .distinct()
    )


def check_array_lengths(curves: DataFrame) -> DataFrame:
    """Curves whose minute and value arrays differ in length (a null array has size 0)."""
    return (
        curves.select(
            "curve_id",
            "curve_type",
            "week_start",
            A.size0("x").alias("x_size"),
            A.size0("y").alias("y_size"),
        )
        .where(F.col("x_size") != F.col("y_size"))
        .distinct()
    )


def check_key_cardinality(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Every key that should be unique but is not, one row per distinct violation."""
    cols = ["check", "id", "location", "week_start", "n"]
    null_str = F.lit(None).cast("string")
    null_date = F.lit(None).cast("date")
    null_id = F.lit(None).cast("bigint")
    repeated_ids = (
        curves.groupBy("curve_type", "curve_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("curve_id_repeated").alias("check"), F.col("curve_id").alias("id"),
                null_str.alias("location"), null_date.alias("week_start"), "n")
    )
    reused = (
        menu_assignments(menu)
        .where(F.col("inventory_curve_id").isNotNull())
        .groupBy("inventory_curve_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("inventory_id_reused").alias("check"), F.col("inventory_curve_id").alias("id"),
                null_str.alias("location"), null_date.alias("week_start"), "n")
    )
    shared = (
        location_profiles(menu)
        .where(F.col("consumption_profile_curve_id").isNotNull())
        .groupBy("consumption_profile_curve_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("profile_shared").alias("check"), F.col("consumption_profile_curve_id").alias("id"),
                null_str.alias("location"), null_date.alias("week_start"), "n")
    )
    doubled = (
        attach_consumption_curves(menu, curves, "curve_type")
        .groupBy(*KEY)
        .agg(F.count_distinct("consumption_profile_curve_id").alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit("two_profiles").alias("check"), null_id.alias("id"), *KEY, "n")
    )
    minutes = (
        curves.where(F.col("x").isNotNull())
        .select("curve_id", A.values_repeated("x").cast("bigint").alias("n"))
        .where(F.col("n") >= 1)
        .select(F.lit("repeated_minute").alias("check"), F.col("curve_id").alias("id"),
                null_str.alias("location"), null_date.alias("week_start"), "n")
    )
    return (
        repeated_ids.unionByName(reused)
        .unionByName(shared)
        .unionByName(doubled)
        .unionByName(minutes)
        .select(*cols)
        .distinct()
    )


def knot_quality_report(curves: DataFrame) -> DataFrame:
    """Curves with missing values, repeated minutes or knots out of order."""
    return (
        curves.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .distinct()
        .select(
            "curve_id",
            "curve_type",
            "week_start",
            F.size("x").alias("knots"),
            A.missing_values("y").alias("missing_values"),
            A.repeated_minutes("x").alias("repeated_minutes"),
            A.is_unsorted("x").alias("unsorted"),
        )
        .where(
            (F.col("missing_values") > 0) | (F.col("repeated_minutes") > 0) | F.col("unsorted")
        )
    )


def orphan_report(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Menu curve ids with no curve, and curves that no menu row names."""
    stock_ids = menu.where(F.col("inventory_curve_id").isNotNull()).select(
        F.col("inventory_curve_id").alias("curve_id")
    ).distinct()
    profile_ids = menu.where(F.col("consumption_profile_curve_id").isNotNull()).select(
        F.col("consumption_profile_curve_id").alias("curve_id")
    ).distinct()
    stock_curves = curves_of_type(curves, INVENTORY).select("curve_id").distinct()
    demand_curves = curves_of_type(curves, CONSUMPTION).select("curve_id").distinct()

    def kind(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("kind"), "curve_id")

    return (
        kind(stock_ids.join(stock_curves, "curve_id", "left_anti"), "inventory_id_without_curve")
        .unionByName(kind(profile_ids.join(demand_curves, "curve_id", "left_anti"), "profile_id_without_curve"))
        .unionByName(kind(stock_curves.join(stock_ids, "curve_id", "left_anti"), "inventory_curve_without_menu"))
        .unionByName(kind(demand_curves.join(profile_ids, "curve_id", "left_anti"), "profile_curve_without_menu"))
    )


def ignored_curve_types(curves: DataFrame) -> DataFrame:
    """Number of curves rows per curve type the scoring job does not recognise."""
    return (
        curves.where(~F.col("curve_type").isin(INVENTORY, CONSUMPTION))
        .groupBy("curve_type")
        .agg(F.count(F.lit(1)).alias("curves"))
    )


def products_per_location_week(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Distinct non-null products with a stock curve per location-week."""
    return (
        attach_inventory_curves(menu, curves, "curve_type")
        .where(F.col("location").isNotNull() & F.col("week_start").isNotNull())
        .groupBy(*KEY)
        .agg(F.count_distinct("product").alias("products"))
    )
