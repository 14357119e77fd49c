"""Maintaining the stored result table: append, upsert by key, and a resumable weekly backfill."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import results
from shelfwatch.operators.menu import ASSIGNMENT_COLUMNS, curves_of_type, menu_assignments
from shelfwatch.plans import scoring
from shelfwatch.schemas import CONSUMPTION, CURVES, INVENTORY, KEY, PUBLISHED_SCORES, SCORES
from shelfwatch.session import run_folder
from shelfwatch.sources import storage, tables
from shelfwatch.plans import io_jobs

NAMES = PUBLISHED_SCORES.fieldNames()


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCORES).parquet(path).select(*NAMES)


def start_table(spark: SparkSession, initial: DataFrame, path: str) -> None:
    """Create the result table from ``initial`` unless it already exists."""
    if not storage.committed(spark, path):
        initial.select(*NAMES).write.mode("overwrite").partitionBy("week_start").parquet(path)


def run_stamp(existing: DataFrame, now: _dt.datetime) -> F.Column:
    """One written_at for a run: its start time, and after every stored row in any case."""
    latest = existing.select(F.max("written_at")).scalar()
    return F.greatest(
        F.lit(now).cast("timestamp_ntz"), F.coalesce(latest + F.expr("INTERVAL 1 SECOND"), F.lit(now).cast("timestamp_ntz"))
    )


def append_scores(spark: SparkSession, scores: DataFrame, path: str, now: _dt.datetime | None = None) -> DataFrame:
    """Append scores to the table at ``path``, all with one written_at; existing rows are never rewritten."""
    now = now or _dt.datetime.now()
    existing = read_results(spark, path)
    stamped = scores.select(*KEY, "qos", run_stamp(existing, now).alias("written_at"))
    stamped.select(*NAMES).write.mode("append").partitionBy("week_start").parquet(path)
    return read_results(spark, path)


def upsert_scores(
    spark: SparkSession, scores: DataFrame, path: str, staging: str, now: _dt.datetime | None = None
) -> DataFrame:
    """Merge scores into the table at ``path`` by (location, week_start); one row per key afterwards.

    The merged table is staged first and then swapped in week by week with
    dynamic partition overwrite, so a restart recomputes the same table.
    """
    now = now or _dt.datetime.now()
    existing = read_results(spark, path)
    latest_kept = results.latest_per_key(existing).join(scores.select(*KEY), KEY, "left_anti")
    fresh = scores.select(*KEY, "qos", run_stamp(existing, now).alias("written_at"))
    latest_kept.select(*NAMES).unionByName(fresh.select(*NAMES)).write.mode("overwrite").parquet(staging)
    read_results(spark, staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "week_start"
    ).parquet(path)
    return read_results(spark, path)


def results_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published table with this run's scores appended."""
    out_dir = out_dir or run_folder(spark, "results_append")
    menu, curves = tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir)
    start_table(spark, tables.published_scores(spark, tables_dir), f"{out_dir}/results")
    return append_scores(spark, scoring.location_week_scores(menu, curves), f"{out_dir}/results")


def results_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published table with this run's scores merged in by key."""
    out_dir = out_dir or run_folder(spark, "results_upsert")
    menu, curves = tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir)
    start_table(spark, tables.published_scores(spark, tables_dir), f"{out_dir}/results")
    return upsert_scores(
        spark, scoring.location_week_scores(menu, curves), f"{out_dir}/results", f"{out_dir}/staging"
    )


def csv_results_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published scores exported as a time-stamped CSV folder and read back."""
    out_dir = out_dir or run_folder(spark, "csv_results_export")
    return io_jobs.csv_results_export(spark, tables.published_scores(spark, tables_dir), out_dir)


def weeks_of(curves: DataFrame) -> list:
    """Distinct non-null weeks of the curves, ascending (one small row per week)."""
    return [r.week_start for r in curves.where(F.col("week_start").isNotNull()).select("week_start").distinct().orderBy("week_start").collect()]


def stage_by_week(spark: SparkSession, menu: DataFrame, curves: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Menu assignments and curves stored by week at ``path``, unless they are there already.

    An assignment is stored for each week in which one of its ids has a curve, so every use of an id is
    found in the weeks of its curves.
    """
    named = {INVENTORY: "inventory_curve_id", CONSUMPTION: "consumption_profile_curve_id"}
    dated = curves.where(F.col("week_start").isNotNull())
    if not storage.committed(spark, f"{path}/menu"):  # written last
        dated.select(*CURVES.fieldNames()).hint("rebalance", "week_start").write.mode("overwrite").partitionBy("week_start").parquet(f"{path}/curves")
        weeks = [curves_of_type(dated, kind).select(F.col("curve_id").alias(name), "week_start").distinct() for kind, name in named.items()]
        assignments = menu_assignments(menu)
        rows = [assignments.join(ids, name).select(*ASSIGNMENT_COLUMNS, "week_start") for ids, name in zip(weeks, named.values(), strict=True)]
        both = rows[0].unionByName(rows[1]).distinct()
        both.hint("rebalance", "week_start").write.mode("overwrite").partitionBy("week_start").parquet(f"{path}/menu")
    menu_schema = menu.select(*ASSIGNMENT_COLUMNS).schema.add("week_start", "date")
    return spark.read.schema(menu_schema).parquet(f"{path}/menu"), spark.read.schema(CURVES).parquet(f"{path}/curves")


def run_weekly_backfill(spark: SparkSession, menu: DataFrame, curves: DataFrame, out_dir: str, stop_after: int | None = None) -> DataFrame:
    """Score week by week into ``<out_dir>/scores``, committing each week with a marker file.

    The inputs are stored by week in ``<out_dir>/inputs`` first, so each week reads only its own part; a
    restart goes on with them.  A week's scores replace its partition (dynamic partition overwrite), and
    only then is ``<out_dir>/committed/<week>`` written; a restart skips committed weeks and redoes any
    other, so no location-week appears twice.  ``stop_after`` ends the run after that many weeks, as an
    interrupted run would.
    """
    menu, curves = stage_by_week(spark, menu, curves, f"{out_dir}/inputs")
    table = f"{out_dir}/scores"
    done = 0
    for week in weeks_of(curves):
        marker = f"{out_dir}/committed/{week.isoformat()}"
        if storage.exists(spark, marker):
            continue
        if stop_after is not None and done >= stop_after:
            break
        week_menu, week_curves = (rows.where(F.col("week_start") == F.lit(week)) for rows in (menu, curves))
        scores = scoring.location_week_scores(week_menu.drop("week_start"), week_curves)
        scores.select(*SCORES.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "week_start"
        ).parquet(table)
        storage.write_marker(spark, marker, week.isoformat())
        done += 1
    if not storage.exists(spark, table):
        return spark.createDataFrame([], SCORES)
    return scoring.read_scores(spark, table)


def weekly_backfill_resumable(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of all weeks, produced one committed week at a time."""
    out_dir = out_dir or run_folder(spark, "weekly_backfill")
    return run_weekly_backfill(spark, tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir), out_dir)
