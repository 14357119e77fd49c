"""From the daily menu to curves attached to location-weeks.

A menu row says that a product is on a location's menu on a day, and names
the stock curve of that product and the demand curve of that location for the
week.  The day itself does not matter: a product counts for the whole week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import CONSUMPTION, INVENTORY, require_columns

ASSIGNMENT_COLUMNS = ["location", "product", "inventory_curve_id", "consumption_profile_curve_id"]


def menu_assignments(menu: DataFrame) -> DataFrame:
    """Distinct weekly assignments: the menu without its date, nulls kept as values."""
    return menu.select(*ASSIGNMENT_COLUMNS).distinct()


def curves_of_type(curves: DataFrame, curve_type: str) -> DataFrame:
    """Curves whose type equals ``curve_type`` exactly; other types are ignored."""
    return curves.where(F.col("curve_type") == F.lit(curve_type))


def attach_inventory_curves(menu: DataFrame, curves: DataFrame, *curve_columns: str) -> DataFrame:
    """Pair each assignment with every ``inventory`` curve of its stock curve id.

    Returns the assignment's four columns plus the curve's ``week_start`` and
    ``curve_columns`` (default ``x`` and ``y``).
    """
    cols = list(curve_columns) or ["x", "y"]
    require_columns(menu, ASSIGNMENT_COLUMNS, "menu")
    require_columns(curves, ["curve_id", "curve_type", "week_start", *cols], "curves")
    assignments = menu_assignments(menu).where(F.col("inventory_curve_id").isNotNull())
    stock = curves_of_type(curves, INVENTORY).select(
        F.col("curve_id").alias("inventory_curve_id"), "week_start", *cols
    )
    return assignments.join(stock, "inventory_curve_id").select(*ASSIGNMENT_COLUMNS, "week_start", *cols)


def location_profiles(menu: DataFrame) -> DataFrame:
    """Distinct (location, demand curve id) pairs of the menu, nulls kept."""
    return menu.select("location", "consumption_profile_curve_id").distinct()


def attach_consumption_curves(menu: DataFrame, curves: DataFrame, *curve_columns: str) -> DataFrame:
    """Pair each (location, profile id) of the menu with every ``consumption_profile`` curve of that id."""
    cols = list(curve_columns) or ["x", "y"]
    require_columns(menu, ["location", "consumption_profile_curve_id"], "menu")
    require_columns(curves, ["curve_id", "curve_type", "week_start", *cols], "curves")
    demand = curves_of_type(curves, CONSUMPTION).select(
        F.col("curve_id").alias("consumption_profile_curve_id"), "week_start", *cols
    )
    return location_profiles(menu).join(demand, "consumption_profile_curve_id").select(
        "location", "consumption_profile_curve_id", "week_start", *cols
    )
