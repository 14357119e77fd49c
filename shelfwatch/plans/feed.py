"""Jobs over the curve feed: ingest, merge into the curve table, and rescore what changed.

Result tables are stored as Parquet partitioned by week.  Updates replace only
the week partitions that hold a touched location-week (dynamic partition
overwrite), from a staged copy, so a table is never read and overwritten by
the same job and a restarted update gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import checks
from shelfwatch.operators import feed as FD
from shelfwatch.operators import versions
from shelfwatch.plans import scoring
from shelfwatch.schemas import CURVES, KEY, MENU_DAYS, QUARANTINE, SCORES
from shelfwatch.session import run_folder
from shelfwatch.sources import tables

VERSIONS_SCHEMA = "curve_id bigint, curve_type string, week_start date, x array<int>, y array<double>, loaded_at timestamp_ntz"
FAILURES_SCHEMA = "curve_id bigint, loaded_at timestamp_ntz, reason string"


def decode_bracket_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows in bracket list form, decoded."""
    return FD.decode_form(tables.curve_feed(spark, tables_dir), "bracket")


def decode_brace_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows in brace list form, decoded."""
    return FD.decode_form(tables.curve_feed(spark, tables_dir), "brace")


def feed_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that do not decode, with the first failing field."""
    return FD.decode_failures(tables.curve_feed(spark, tables_dir))


def run_feed_ingest(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/failures`` and ``<out_dir>/versions``; return the stored versions.

    Decoded rows are staged in ``<out_dir>/decoded``, so the feed is parsed once for both.
    """
    FD.decoded(feed).write.mode("overwrite").parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded")
    decoded.where(F.col("reason").isNotNull()).select("curve_id", "loaded_at", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/failures")
    decoded.where(F.col("reason").isNull()).select(
        "curve_id", "curve_type", F.col("week").alias("week_start"), F.col("xs").alias("x"),
        F.col("ys").alias("y"), "loaded_at",
    ).write.mode("overwrite").parquet(f"{out_dir}/versions")
    return spark.read.schema(VERSIONS_SCHEMA).parquet(f"{out_dir}/versions")


def feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the feed into typed versions, setting aside rows that fail."""
    return run_feed_ingest(spark, tables.curve_feed(spark, tables_dir), out_dir or run_folder(spark, "feed_ingest"))


def feed_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each delivered curve."""
    return FD.latest_versions(FD.ingest(tables.curve_feed(spark, tables_dir)))


def write_curves(curves: DataFrame, path: str) -> None:
    curves.select(*CURVES.fieldNames()).write.mode("overwrite").parquet(path)


def run_curve_merge(
    spark: SparkSession, curves: DataFrame, feed: DataFrame, path: str, latest: DataFrame | None = None
) -> DataFrame:
    """Write the merged curve table to ``path`` and return it.

    ``latest`` is the feed's current versions when they are already stored;
    otherwise they are derived from ``feed``.
    """
    if latest is None:
        latest = FD.latest_versions(FD.ingest(feed))
    write_curves(FD.merge_versions(curves, latest), path)
    return spark.read.schema(CURVES).parquet(path)


def curve_corrections_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The curve table with the feed's current versions merged in, written and read back."""
    out_dir = out_dir or run_folder(spark, "curve_corrections_merge")
    return run_curve_merge(
        spark, tables.curves(spark, tables_dir), tables.curve_feed(spark, tables_dir), f"{out_dir}/curves"
    )


def replace_keys(
    spark: SparkSession, path: str, fresh: DataFrame, touched: DataFrame, schema, staging: str
) -> None:
    """Replace the rows of ``touched`` location-weeks in the week-partitioned table at ``path``.

    The new content of every week holding a touched key (untouched rows of
    that week plus ``fresh``) is staged first, then swapped in by dynamic
    partition overwrite; other weeks are not rewritten.  A touched week that
    is left without rows is overwritten by an empty partition.
    """
    current = spark.read.schema(schema).parquet(path)
    weeks = touched.select("week_start").distinct()
    kept = current.join(weeks, "week_start", "left_semi").join(touched.select(*KEY), KEY, "left_anti")
    names = schema.fieldNames()
    kept.select(*names).unionByName(fresh.select(*names)).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(schema).parquet(staging).select(*names)
    # Read before the swap, one row a week.
    stored = current.join(weeks, "week_start", "left_semi").select("week_start").distinct()
    emptied = stored.join(staged, "week_start", "left_anti").collect()
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week_start").parquet(path)
    for row in emptied:
        nothing = spark.createDataFrame([], schema).drop("week_start")
        nothing.write.mode("overwrite").parquet(f"{path}/week_start={row.week_start}")


def affected_menu(menu: DataFrame, touched: DataFrame, path: str) -> DataFrame:
    """The menu rows that decide the checks and scores of ``touched`` location-weeks, stored at ``path``.

    These are every menu row that names a curve of a touched location: some checks look for other uses of
    an id.  Curves meet these rows by their id, so the curve table needs no filter of its own, for which
    all knots would be moved.
    """
    own = menu.join(touched.select("location").distinct(), "location", "left_semi")
    ids = own.select(F.explode(F.array("inventory_curve_id", "consumption_profile_curve_id")).alias("curve_id"))
    ids = ids.where("curve_id is not null").distinct()
    stock = ids.withColumnRenamed("curve_id", "inventory_curve_id").withColumn("of_stock", F.lit(True))
    demand = ids.withColumnRenamed("curve_id", "consumption_profile_curve_id").withColumn("of_demand", F.lit(True))
    marked = menu.join(stock, "inventory_curve_id", "left").join(demand, "consumption_profile_curve_id", "left")
    marked.where("of_stock or of_demand").select(menu.columns).write.mode("overwrite").parquet(path)
    return menu.sparkSession.read.schema(MENU_DAYS).parquet(path)


def rescore_touched(
    spark: SparkSession, menu: DataFrame, merged: DataFrame, touched: DataFrame, out_dir: str, step: str
) -> None:
    """Rescore ``touched`` on ``merged`` curves and replace their rows in scores and quarantine.

    Checks and scores read only the menu rows that name curves of touched
    locations.  The checks' result is staged and read back for both
    replacements.  ``merged`` is read several times and should be stored.
    """
    menu = affected_menu(menu, touched, f"{out_dir}/staging/{step}/menu")
    staged = f"{out_dir}/staging/{step}/checks"
    checks.quarantine_report(menu, merged).select(*QUARANTINE.fieldNames()).write.mode("overwrite").parquet(staged)
    quarantine = spark.read.schema(QUARANTINE).parquet(staged)
    fresh_quarantine = quarantine.join(touched, KEY, "left_semi")
    fresh_scores = scoring.location_week_scores(menu, merged, quarantine, only=touched)
    replace_keys(spark, f"{out_dir}/scores", fresh_scores, touched, SCORES, f"{out_dir}/staging/{step}/scores")
    replace_keys(
        spark, f"{out_dir}/quarantine_by_week", fresh_quarantine, touched, QUARANTINE,
        f"{out_dir}/staging/{step}/quarantine",
    )


def run_incremental_rescore(
    spark: SparkSession, menu: DataFrame, curves: DataFrame, feed: DataFrame, out_dir: str
) -> DataFrame:
    """Score once, merge the feed, then rescore only the location-weeks the changed curves touch."""
    checks.quarantine_report(menu, curves).select(*QUARANTINE.fieldNames()).write.mode(
        "overwrite"
    ).partitionBy("week_start").parquet(f"{out_dir}/quarantine_by_week")
    quarantine = spark.read.schema(QUARANTINE).parquet(f"{out_dir}/quarantine_by_week")
    scoring.write_scores(scoring.location_week_scores(menu, curves, quarantine), f"{out_dir}/scores")
    FD.latest_versions(FD.ingest(feed)).write.mode("overwrite").parquet(f"{out_dir}/latest")
    latest = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{out_dir}/latest")
    merged = run_curve_merge(spark, curves, feed, f"{out_dir}/curves", latest)
    touched_path = f"{out_dir}/touched"
    FD.touched_keys(menu, curves, merged, latest).write.mode("overwrite").parquet(touched_path)
    touched = spark.read.schema("location string, week_start date").parquet(touched_path)
    rescore_touched(spark, menu, merged, touched, out_dir, "merge")
    return scoring.read_scores(spark, f"{out_dir}/scores")


def incremental_rescore(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The result table after merging the feed and rescoring only touched location-weeks."""
    return run_incremental_rescore(
        spark,
        tables.menu_days(spark, tables_dir),
        tables.curves(spark, tables_dir),
        tables.curve_feed(spark, tables_dir),
        out_dir or run_folder(spark, "incremental_rescore"),
    )


def corrections_impact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score before and after the feed's corrections for every touched location-week.

    Current versions, merged curves and touched location-weeks are stored first, since both scores need them.
    """
    out_dir = out_dir or run_folder(spark, "corrections_impact")
    menu = tables.menu_days(spark, tables_dir)
    curves = tables.curves(spark, tables_dir)
    feed = tables.curve_feed(spark, tables_dir)
    FD.latest_versions(FD.ingest(feed)).write.mode("overwrite").parquet(f"{out_dir}/latest")
    latest = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{out_dir}/latest")
    merged = run_curve_merge(spark, curves, feed, f"{out_dir}/curves", latest)
    FD.touched_keys(menu, curves, merged, latest).write.mode("overwrite").parquet(f"{out_dir}/touched")
    touched = spark.read.schema("location string, week_start date").parquet(f"{out_dir}/touched")
    menu = affected_menu(menu, touched, f"{out_dir}/menu")
    before = scoring.location_week_scores(menu, curves, only=touched).withColumnRenamed("qos", "qos_before")
    after = scoring.location_week_scores(menu, merged, only=touched).withColumnRenamed("qos", "qos_after")
    return before.join(after, KEY, "full").select(*KEY, "qos_before", "qos_after")


def score_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every score that the deliveries of the feed made known, with the load times at which it was current."""
    stored = run_feed_ingest(spark, tables.curve_feed(spark, tables_dir), out_dir or run_folder(spark, "score_versions"))
    return versions.score_versions(tables.menu_days(spark, tables_dir), tables.curves(spark, tables_dir), stored)
