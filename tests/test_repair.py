"""Repairs of menus and curves: single cases, laws, and scores against DuckDB."""

import math

import pytest

from builders import WEEK, curves, data_dir, flat_demand, menu, scores_of, stock
from compare import duckdb_rows, spark_rows
from shelfwatch.operators import repair
from shelfwatch.plans import reference_sql
from shelfwatch.plans import repair as plan
from shelfwatch.schemas import CURVES, MENU_DAYS


def log_of(log):
    return sorted((r.kind, r.curve_id, r.old_value, r.new_value, r.rows) for r in log.collect())


def test_names_are_spelled_as_on_most_rows(spark):
    rows = [("Süd", "P", 1, 9)] * 2 + [(" süd ", "P", 2, 9), ("b", "P", 3, 8), ("B", "P", 4, 8), (None, "P", None, 8)]
    fixed, log = repair.repair_menu(menu(spark, rows))
    assert sorted((r.location or "", r.inventory_curve_id or 0) for r in fixed.collect()) == [("", 0), ("B", 3), ("B", 4), ("Süd", 1), ("Süd", 1), ("Süd", 2)]
    assert log_of(log) == [("location_spelling", None, " süd ", "Süd", 1), ("location_spelling", None, "b", "B", 1)]


def test_nulls_take_the_only_value_of_their_stock_curve(spark):
    rows = [("A", None, 1, 9), (None, "P", 1, None), ("a", "P", 1, 9), ("A", "P", 2, 9), ("A", "Q", 2, 9), ("A", None, 2, 9), ("A", None, 3, 9)]
    fixed, log = repair.repair_menu(menu(spark, rows))
    got = sorted((r.inventory_curve_id, r.location, r["product"] or "", r.consumption_profile_curve_id) for r in fixed.collect())
    assert got == [(1, "A", "P", 9)] * 3 + [(2, "A", "", 9), (2, "A", "P", 9), (2, "A", "Q", 9), (3, "A", "", 9)]
    assert [r[:2] for r in log_of(log)] == [("consumption_profile_curve_id_missing", 1), ("location_missing", 1), ("location_spelling", None), ("product_missing", 1)]


def test_equal_knots_and_curves_count_once(spark):
    nan = math.nan
    rows = [
        (1, "inventory", [0, 5, 5, 9], [1.0, 2.0, 2.0, 3.0]),
        (1, "inventory", [0, 5, 9], [1.0, 2.0, 3.0]),
        (2, "inventory", [0, 0, 7, 7, None, None], [nan, nan, None, None, 1.0, 1.0]),
        (3, "inventory", [0, 0], [1.0, 2.0]),
        (4, "inventory", [0, 0], [1.0]),
        (5, "inventory", None, None),
        (5, "inventory", None, None),
    ]
    fixed, log = repair.repair_curves(curves(spark, rows))
    got = {r.curve_id: (r.x, r.y) for r in fixed.collect()}
    assert fixed.count() == 5
    assert got[1] == ([0, 5, 9], [1.0, 2.0, 3.0])
    assert got[2][0] == [0, 7, None] and math.isnan(got[2][1][0]) and got[2][1][1:] == [None, 1.0]
    assert (got[3], got[4], got[5]) == (([0, 0], [1.0, 2.0]), ([0, 0], [1.0]), (None, None))
    assert log_of(log) == [
        ("repeated_curve", 1, "2", "1", 1), ("repeated_curve", 5, "2", "1", 1),
        ("repeated_knots", 1, "4", "3", 1), ("repeated_knots", 2, "6", "3", 1),
    ]


def test_rescued_scores_and_written_tables(spark, scratch_dir):
    rows = [("A", "P", 1, 100), ("A ", "P", 1, 100), ("A", "P", 1, 100), ("B", "P", 2, 200)]
    all_curves = [stock(1, {0: 1}), stock(1, {0: 1}), flat_demand(100), stock(2, {0: 1, 5040: 0}), flat_demand(200), ]
    found = plan.run_repair_and_score(spark, menu(spark, rows), curves(spark, all_curves), scratch_dir)
    assert scores_of(found) == {("A", WEEK): pytest.approx(1), ("B", WEEK): pytest.approx(0.5)}
    assert {r.location: r.rescued for r in found.collect()} == {"A": True, "B": False}
    assert spark.read.parquet(f"{scratch_dir}/repairs").count() == 2
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairs_of_given_tables(spark, scratch_dir, scale):
    folder = data_dir(scale)
    found = plan.repair_and_score(spark, folder, scratch_dir)
    assert spark_rows(found) == duckdb_rows(folder, reference_sql("repaired_scores"), found.columns)
    # Repairing repaired tables, in another order, changes nothing.
    for name, schema, mend in (("menu_days", MENU_DAYS, repair.repair_menu), ("curves", CURVES, repair.repair_curves)):
        once = spark.read.schema(schema).parquet(f"{scratch_dir}/{name}")
        twice, log = mend(once.orderBy("inventory_curve_id" if name == "menu_days" else "week_start"))
        assert log.count() == 0 and spark_rows(twice) == spark_rows(once)
