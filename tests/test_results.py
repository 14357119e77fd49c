"""Stored result tables: latest per key, append, upsert, lookups, JSON, CSV export, weekly backfill."""

import datetime as dt
import json
import os

import pytest

from builders import data_dir, scores_of
from shelfwatch.operators import results as R
from shelfwatch.plans import results_jobs, scoring
from shelfwatch.schemas import PUBLISHED_SCORES, SCORES
from shelfwatch.sources import tables

W1 = dt.date(2025, 3, 3)
W2 = dt.date(2025, 3, 10)
T = dt.datetime(2025, 3, 17, 6, 0)

# Locations here are made up for the tests, including awkward spellings.
PUBLISHED = [
    ("Loc A", W1, 0.5, T),
    ("Loc A", W1, 0.7, T),
    ("Loc A", W1, 0.9, T - dt.timedelta(days=1)),
    ("Loc A ", W1, 0.2, T),
    ("Côte, \"Nord\"", W2, 0.8, T),
    ("Côte, \"Nord\"", W2, 0.8, T),
]


@pytest.fixture()
def published(spark):
    return spark.createDataFrame(PUBLISHED, PUBLISHED_SCORES)


def test_latest_per_key(published):
    latest = {(r.location, r.week_start): r.qos for r in R.latest_per_key(published).collect()}
    assert latest == {("Loc A", W1): 0.7, ("Loc A ", W1): 0.2, ("Côte, \"Nord\"", W2): 0.8}


def test_lookups_are_exact(published):
    assert sorted(r.qos for r in R.by_location(published, "Loc A").collect()) == [0.5, 0.7, 0.9]
    assert R.by_location(published, "loc a").count() == 0
    assert R.by_week(published, "10.03.2025").count() == 2
    assert R.by_week(published, W2).count() == 2
    assert R.by_location_week(published, "Loc A ", W1).count() == 1
    assert R.by_location_week(published, "Nowhere", W1).count() == 0


def test_json_round_trip(published):
    parsed = [json.loads(r.json) for r in R.as_json(published).collect()]
    assert sorted((p["location"], p["week_start"], p["qos"]) for p in parsed) == sorted(
        (loc, w.isoformat(), q) for loc, w, q, _ in PUBLISHED
    )
    assert all(set(p) == {"location", "week_start", "qos"} for p in parsed)


def test_week_lookup_reads_one_partition(spark, scratch_dir, published):
    path = os.path.join(scratch_dir, "scores")
    published.select("location", "week_start", "qos").write.partitionBy("week_start").parquet(path)
    lookup = R.by_week(spark.read.schema(SCORES).parquet(path), W2)
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_start" in plan and "week_start" in plan
    assert lookup.count() == 2


def test_append_and_upsert(spark, scratch_dir, published):
    scores = spark.createDataFrame([("Loc A", W1, 0.1), ("Loc B", W2, 0.3)], SCORES)
    path = os.path.join(scratch_dir, "appended")
    results_jobs.start_table(spark, published, path)
    appended = results_jobs.append_scores(spark, scores, path).collect()
    assert len(appended) == len(PUBLISHED) + 2
    new = [r for r in appended if r.written_at > T]
    assert len(new) == 2 and len({r.written_at for r in new}) == 1
    path = os.path.join(scratch_dir, "upserted")
    results_jobs.start_table(spark, published, path)
    first = results_jobs.upsert_scores(spark, scores, path, os.path.join(scratch_dir, "s1"))
    one = {(r.location, r.week_start): r.qos for r in first.collect()}
    second = results_jobs.upsert_scores(spark, scores, path, os.path.join(scratch_dir, "s2"))
    two = {(r.location, r.week_start): r.qos for r in second.collect()}
    assert one == two == {("Loc A", W1): 0.1, ("Loc A ", W1): 0.2, ("Côte, \"Nord\"", W2): 0.8, ("Loc B", W2): 0.3}
    assert second.count() == 4


def test_backfill_resumes_after_a_stop(spark, scratch_dir):
    folder = data_dir("sf0.001")
    menu, curves = tables.menu_days(spark, folder), tables.curves(spark, folder)
    out = os.path.join(scratch_dir, "backfill")
    partial = results_jobs.run_weekly_backfill(spark, menu, curves, out, stop_after=2)
    assert partial.select("week_start").distinct().count() <= 2
    full = results_jobs.run_weekly_backfill(spark, menu, curves, out)
    expected = scores_of(scoring.location_week_scores(menu, curves))
    assert full.count() == len(expected)
    assert scores_of(full) == pytest.approx(expected, abs=1e-12)
