"""Faults of menus and curves that can be mended without guessing, with a log of every repair.

Names that differ only in case or outer white space are spelled alike, nulls take the one value that
the other rows of their stock curve hold, and knots and curves that are there twice count once.  A
repaired table needs no further repair, and the order of rows does not matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.inputs import canonical_name
from shelfwatch.schemas import CURVES, MENU_DAYS

#: Menu columns that follow from the stock curve id.
FILLED = ("location", "product", "consumption_profile_curve_id")


def _log(df: DataFrame, kind: str, curve_id: Column, old: Column, new: Column, rows: Column) -> DataFrame:
    """Rows of the log: what was mended, at which curve id (null for names), and how many rows it changed."""
    return df.select(
        F.lit(kind).alias("kind"),
        curve_id.cast("bigint").alias("curve_id"),
        old.cast("string").alias("old_value"),
        new.cast("string").alias("new_value"),
        rows.cast("bigint").alias("rows"),
    )


def odd_spellings(menu: DataFrame, column: str) -> DataFrame:
    """``spelling``, ``usual`` and ``rows`` of each name that is mostly spelled otherwise.

    The usual spelling stands on most rows; of equally common ones it is the smallest by code point.
    """
    counts = menu.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("canonical", canonical_name("spelling"))
    usual = counts.groupBy("canonical").agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("usual"))
    return counts.join(usual, "canonical").where("spelling <> usual").select("spelling", "usual", "rows")


def spelled_alike(menu: DataFrame, column: str, odd: DataFrame) -> DataFrame:
    """``menu`` with the usual spelling in place of each odd one."""
    names = odd.select(F.col("spelling").alias(column), "usual")
    return menu.join(names, column, "left").withColumn(column, F.coalesce("usual", column)).select(MENU_DAYS.fieldNames())


def missing_values(menu: DataFrame) -> DataFrame:
    """For each stock curve id with nulls that can be filled: how many, and the value to fill in, by column.

    That is the case if the other rows of the id hold exactly one value.
    """
    only = [F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in FILLED]
    nulls = [F.count_if(F.col(name).isNull()).alias(f"{name}_nulls") for name in FILLED]
    found = menu.where("inventory_curve_id is not null").groupBy("inventory_curve_id").agg(*only, *nulls)
    return found.where(reduce(Column.__or__, (F.col(name).isNotNull() & (F.col(f"{name}_nulls") > 0) for name in FILLED)))


def filled(menu: DataFrame, values: DataFrame) -> DataFrame:
    """``menu`` with the given values in place of nulls."""
    known = values.select("inventory_curve_id", *(F.col(name).alias(f"known_{name}") for name in FILLED))
    whole = {name: F.coalesce(name, f"known_{name}") for name in FILLED}
    return menu.join(known, "inventory_curve_id", "left").withColumns(whole).select(MENU_DAYS.fieldNames())


def repair_menu(menu: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired menu and the log of its repairs."""
    logs = []
    spelled = menu
    for column in ("location", "product"):
        odd = odd_spellings(menu, column)
        spelled = spelled_alike(spelled, column, odd)
        logs.append(_log(odd, f"{column}_spelling", F.lit(None), F.col("spelling"), F.col("usual"), F.col("rows")))
    values = missing_values(spelled)
    for name in FILLED:
        some = values.where(F.col(name).isNotNull() & (F.col(f"{name}_nulls") > 0))
        logs.append(_log(some, f"{name}_missing", F.col("inventory_curve_id"), F.lit(None), F.col(name), F.col(f"{name}_nulls")))
    return filled(spelled, values), reduce(DataFrame.unionByName, logs)


def repair_curves(curves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired curves and the log of their repairs.

    Null equals null and NaN equals NaN.  Only curves that repeat a minute are searched for equal knots.
    """
    columns = CURVES.fieldNames()
    doubtful = (F.size("x") == F.size("y")) & (F.size(F.array_distinct("x")) < F.size("x"))
    single = curves.withColumn("knots", F.when(doubtful, F.array_distinct(F.arrays_zip("x", "y"))))
    fewer = _log(
        single.where(F.size("knots") < F.size("x")).groupBy("curve_id", F.size("x").alias("before"), F.size("knots").alias("after")).count(),
        "repeated_knots", F.col("curve_id"), F.col("before"), F.col("after"), F.col("count"),
    )
    single = single.withColumns({
        "x": F.coalesce(F.transform("knots", lambda k: k["x"]), "x"),
        "y": F.coalesce(F.transform("knots", lambda k: k["y"]), "y"),
    })
    counted = single.groupBy(*columns).count()
    once = _log(counted.where("count > 1"), "repeated_curve", F.col("curve_id"), F.col("count"), F.lit(1), F.col("count") - 1)
    return counted.select(*columns), fewer.unionByName(once)
