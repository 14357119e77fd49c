"""The scoring job: score every valid location-week and set the rest aside.

A location-week (location, curve week) is scored when it has a demand curve
and no reason of the quarantine report applies.  Its score is the sum over the
week's minutes of availability times demand, not clamped and not normalised.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import checks
from shelfwatch.operators import timeline as TL
from shelfwatch.schemas import KEY, QUARANTINE, SCORES
from shelfwatch.session import run_folder
from shelfwatch.sources import tables

_log = logging.getLogger(__name__)


def demand_keys(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Location-weeks that have at least one attached demand curve."""
    return TL.keyed(
        checks.attach_consumption_curves(menu, curves, "curve_type")
    ).select(*KEY).distinct()


def scored_keys(menu: DataFrame, curves: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Location-weeks the job scores: with a demand curve and not set aside."""
    if quarantine is None:
        quarantine = checks.quarantine_report(menu, curves)
    return demand_keys(menu, curves).join(quarantine.select(*KEY), KEY, "left_anti")


class Scoring:
    """The shared pieces of one scoring run over (menu, curves).

    Building them once lets several outputs of a run (scores, per-interval
    reports) share one plan for attaching curves and validating keys.
    """

    def __init__(
        self,
        menu: DataFrame,
        curves: DataFrame,
        quarantine: DataFrame | None = None,
        only: DataFrame | None = None,
        store_keys: bool = True,
    ):
        """``only`` (location, week_start) limits the run to those location-weeks.

        The checks still see the whole input, since some of them (a shared
        profile, a reused stock curve id) span location-weeks.

        With ``store_keys`` the scored location-weeks are computed once and
        stored.  They are one small row per location-week, but their plan
        holds every input check; each output of the run joins them several
        times, and without a stored copy that whole plan would be repeated at
        every join.  They are read back as Parquet, so the planner knows their
        size and chooses the joins by it.
        """
        self.menu = menu
        self.curves = curves
        self.quarantine = quarantine if quarantine is not None else checks.quarantine_report(menu, curves)
        self.keys = scored_keys(menu, curves, self.quarantine)
        self.stock = TL.stock_curves(menu, curves)
        self.demand = TL.demand_curves(menu, curves)
        if only is not None:
            self.keys = self.keys.join(only.select(*KEY), KEY, "left_semi")
        if store_keys:
            spark = self.keys.sparkSession
            path = run_folder(spark, "scored_keys")
            schema = self.keys.schema
            self.keys.write.parquet(path)
            self.keys = spark.read.schema(schema).parquet(path)

    def timeline(self, extra_points: DataFrame | None = None, all_breakpoints: bool = False) -> DataFrame:
        # Curves of location-weeks that are set aside are dropped before they are expanded.
        return TL.timeline(self.stock, self.demand, self.keys, extra_points, all_breakpoints)

    def scores(self) -> DataFrame:
        return TL.score(self.timeline(), self.keys)

    def scored_stock(self) -> DataFrame:
        """Stock curves of scored location-weeks."""
        return TL.spread_of(self.stock, self.keys)

    def scored_demand(self) -> DataFrame:
        """The demand curve of each scored location-week."""
        return TL.spread_of(self.demand, self.keys)


def location_week_scores(
    menu: DataFrame, curves: DataFrame, quarantine: DataFrame | None = None, only: DataFrame | None = None
) -> DataFrame:
    """(location, week_start, qos) for every scored location-week (of ``only``, if given)."""
    return Scoring(menu, curves, quarantine, only).scores()


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.select(*QUARANTINE.fieldNames()).write.mode("overwrite").parquet(path)


def write_scores(scores: DataFrame, path: str) -> None:
    """Replace the result table at ``path``, partitioned by week for pruned lookups.

    Rows are rebalanced by week first, so a week is a few files of even size
    and not one from every task.
    """
    scores.select(*SCORES.fieldNames()).hint("rebalance", "week_start").write.mode("overwrite").partitionBy("week_start").parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORES).parquet(path).select(*SCORES.fieldNames())


def run_score_job(
    spark: SparkSession, menu: DataFrame, curves: DataFrame, out_dir: str
) -> DataFrame:
    """Write ``<out_dir>/quarantine`` and ``<out_dir>/scores``; return the written scores.

    The quarantine is written first and read back, so the scoring plan starts
    from a stored table rather than recomputing the checks.  Both writes
    replace their table, so a rerun or a restart leaves each location-week once.
    """
    quarantine_path = f"{out_dir}/quarantine"
    scores_path = f"{out_dir}/scores"
    write_quarantine(checks.quarantine_report(menu, curves), quarantine_path)
    quarantine = spark.read.schema(QUARANTINE).parquet(quarantine_path)
    write_scores(location_week_scores(menu, curves, quarantine), scores_path)
    return read_scores(spark, scores_path)


def score_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the menu and curves tables of ``tables_dir``; write quarantine and scores."""
    out_dir = out_dir or run_folder(spark, "score_job")
    return run_score_job(
        spark, tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir), out_dir
    )


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set-aside location-week with its reasons."""
    return checks.quarantine_report(tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir))


class InvalidInputError(ValueError):
    """Raised by the strict job when any input check finds a violation."""


def run_strict_score_job(spark: SparkSession, menu: DataFrame, curves: DataFrame, out_dir: str) -> DataFrame:
    """All-or-nothing variant: fail before any write if any check finds a violation.

    Both checks run in one action (a union with a tag column), and the job
    raises naming the first check in order that found a row.
    """
    quarantine = checks.quarantine_report(menu, curves).select(F.lit(1).alias("check_order"))
    cardinality = checks.check_key_cardinality(menu, curves).select(F.lit(2).alias("check_order"))
    found = quarantine.limit(1).unionByName(cardinality.limit(1)).distinct().collect()
    if found:
        first = min(r["check_order"] for r in found)
        name = "quarantine_report" if first == 1 else "check_key_cardinality"
        raise InvalidInputError(f"input check {name} found violations; nothing was written")
    return run_score_job(spark, menu, curves, out_dir)


def score_job_strict(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, raise_on_invalid: bool = True
) -> DataFrame:
    """Strict scoring job over the tables of ``tables_dir``.

    When a check fails nothing is written and the error is raised; without
    ``raise_on_invalid`` it is logged instead and the result has no rows.
    """
    out_dir = out_dir or run_folder(spark, "score_job_strict")
    try:
        return run_strict_score_job(
            spark, tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir), out_dir
        )
    except InvalidInputError as error:
        if raise_on_invalid:
            raise
        _log.error("%s", error)
        return spark.createDataFrame([], SCORES)
