"""Queries against DuckDB statements of what they return, on the given tables."""

import pytest

from compare import duckdb_rows, spark_rows
from builders import data_dir
from shelfwatch.plans import availability, reference_sql, reports, scoring

CASES = [
    ("menu_assignments", reports.menu_assignments),
    ("input_profile", reports.input_profile),
    ("ignored_curve_types", reports.ignored_curve_types),
    ("check_array_lengths", reports.check_array_lengths),
    ("orphan_report", reports.orphan_report),
    ("products_per_location_week", reports.products_per_location_week),
    ("published_latest_scores", reports.published_latest_scores),
    ("knot_quality_report", reports.knot_quality_report),
    ("workload_profile", reports.workload_profile),
    ("location_week_reasons", scoring.quarantine_report),
    ("good_service_flags", reports.good_service_flags),
    ("weekly_network_summary", reports.weekly_network_summary),
    ("location_week_over_week", reports.location_week_over_week),
    ("worst_locations_per_week", reports.worst_locations_per_week),
    ("published_vs_recomputed", reports.published_vs_recomputed),
    ("location_score_history", reports.location_score_history),
    ("results_read_all", reports.results_read_all),
    ("check_curve_endpoints", reports.check_curve_endpoints),
    ("check_key_cardinality", reports.check_key_cardinality),
    ("menu_dates_outside_week", reports.menu_dates_outside_week),
    ("inventory_breakpoint_grid", availability.inventory_breakpoint_grid),
    ("in_stock_counts", availability.in_stock_counts),
    ("availability_breakpoints", availability.availability_breakpoints),
    ("restock_events", availability.restock_events),
    ("location_week_scores", lambda spark, d: scoring.location_week_scores(
        *(reports._menu_curves(spark, d)))),
]


def test_scores_match_reference_sql_at_larger_scale(spark):
    folder = data_dir("sf0.01")
    result = scoring.location_week_scores(*reports._menu_curves(spark, folder))
    assert spark_rows(result) == duckdb_rows(folder, reference_sql("location_week_scores"), result.columns)
