"""Reports and lookups over score tables: fresh scores and the appended published table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.schemas import GOOD_SERVICE_LEVEL, KEY

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def good_service_flags(scores: DataFrame) -> DataFrame:
    """Scores flagged good when they reach the good-service level."""
    return scores.select(*KEY, "qos", (F.col("qos") >= GOOD_SERVICE_LEVEL).alias("good"))


def weekly_network_summary(scores: DataFrame) -> DataFrame:
    """Per week: locations scored, mean / least / greatest score and the share with good service."""
    return scores.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("locations"),
        F.avg("qos").alias("mean_qos"),
        F.min("qos").alias("min_qos"),
        F.max("qos").alias("max_qos"),
        F.avg((F.col("qos") >= GOOD_SERVICE_LEVEL).cast("double")).alias("good_share"),
    )


def score_quantiles_approx(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each week's scores (mergeable sketches, so no week is gathered whole)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return (
        scores.groupBy("week_start")
        .agg(F.percentile_approx("qos", list(QUANTILES), accuracy).alias("values"))
        .select("week_start", F.inline(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("qos"))))
    )


def lowest_per_group(df: DataFrame, group: str, order: list[Column], k: int, buckets: int = 64) -> DataFrame:
    """The k first rows of each group in ``order``, with ``rank`` 1..k.

    Two rounds: the k first rows of each (group, hash bucket) and then of each
    group, so no task sorts a whole group however large it is.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    final = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
        .withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
    )


def worst_locations_per_week(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest-scoring locations of each week, ties broken by location."""
    return lowest_per_group(scores, "week_start", [F.col("qos").asc(), F.col("location").asc()], k).select(
        "week_start", F.col("rank").cast("int").alias("rank"), "location", "qos"
    )


def location_week_over_week(scores: DataFrame) -> DataFrame:
    """Each location's score next to its score of the week before."""
    previous = scores.select(
        "location",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("qos").alias("previous_qos"),
    )
    return scores.join(previous, KEY).select(
        *KEY, "qos", "previous_qos", (F.col("qos") - F.col("previous_qos")).alias("change")
    )


def latest_per_key(published: DataFrame) -> DataFrame:
    """One row per (location, week): the latest written, the greatest score among ties."""
    return (
        published.groupBy(*KEY)
        .agg(F.max(F.struct("written_at", "qos")).alias("latest"))
        .select(*KEY, F.col("latest.qos").alias("qos"), F.col("latest.written_at").alias("written_at"))
    )


def published_vs_recomputed(published: DataFrame, scores: DataFrame) -> DataFrame:
    """Latest published score against a fresh score, for keys present in both."""
    latest = latest_per_key(published).select(*KEY, F.col("qos").alias("published_qos"))
    return latest.join(scores.select(*KEY, F.col("qos").alias("recomputed_qos")), KEY).select(
        *KEY,
        "published_qos",
        "recomputed_qos",
        (F.col("recomputed_qos") - F.col("published_qos")).alias("change"),
    )


def location_score_history(published: DataFrame, scores: DataFrame) -> DataFrame:
    """Fresh scores where present, otherwise the latest published ones."""
    latest = latest_per_key(published).select(*KEY, F.col("qos").alias("published_qos"))
    fresh = scores.select(*KEY, F.col("qos").alias("fresh_qos"))
    return latest.join(fresh, KEY, "full").select(
        *KEY,
        F.coalesce("fresh_qos", "published_qos").alias("qos"),
        F.when(F.col("fresh_qos").isNotNull(), F.lit("recomputed")).otherwise(F.lit("published")).alias("source"),
    )


def as_week(value) -> Column:
    """A week given as a date or as dd.MM.yyyy text."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        return F.lit(value if not isinstance(value, _dt.datetime) else value.date()).cast("date")
    text = str(value)
    if len(text) == 10 and text[2] == "." and text[5] == ".":
        return F.to_date(F.lit(text), "dd.MM.yyyy")
    return F.lit(text).cast("date")


def by_location(results: DataFrame, location) -> DataFrame:
    """Rows whose location equals ``location`` exactly."""
    value = location if isinstance(location, Column) else F.lit(location)
    return results.where(F.col("location") == value).select(*KEY, "qos")


def by_week(results: DataFrame, week) -> DataFrame:
    """Rows of one week; on a week-partitioned table only that week's files are read."""
    value = week if isinstance(week, Column) else as_week(week)
    return results.where(F.col("week_start") == value).select(*KEY, "qos")


def by_location_week(results: DataFrame, location, week) -> DataFrame:
    """Rows of one location in one week."""
    loc = location if isinstance(location, Column) else F.lit(location)
    wk = week if isinstance(week, Column) else as_week(week)
    return results.where((F.col("location") == loc) & (F.col("week_start") == wk)).select(*KEY, "qos")


def as_json(results: DataFrame) -> DataFrame:
    """Each row as a JSON object with keys location, week_start (yyyy-MM-dd) and qos."""
    return results.select(
        F.to_json(
            F.struct("location", F.date_format("week_start", "yyyy-MM-dd").alias("week_start"), "qos")
        ).alias("json")
    )
