"""Curve feed: decoding grammar, current versions, merge, incremental and streamed rescoring."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import WEEK, curves, data_dir, flat_demand, menu, scores_of, stock
from compare import spark_rows
from shelfwatch.functions import lists as L
from shelfwatch.operators import feed as FD
from shelfwatch.plans import feed as P
from shelfwatch.plans.scoring import location_week_scores
from shelfwatch.schemas import CURVE_FEED
from shelfwatch.sources import tables
from shelfwatch.streaming import feed_stream as S

MINUTES = [
    ("[0, 500, 10079]", [0, 500, 10079]),
    ("{0,500,10079}", [0, 500, 10079]),
    (" [ 1 , 2.0 ] ", [1, 2]),
    ("[]", []),
    ("{}", []),
    ("[1,,2]", None),
    ("[1, 2", None),
    ("{0,500]", None),
    ("{1.5}", None),
    ("[1e3]", None),
    ("[NULL]", None),
    ("[0, 3000000000]", None),
    ("junk", None),
    (None, None),
]
VALUES = [
    ("[0.0, 2, 1e-5, nan, None]", [0.0, 2.0, 1e-5, None, None]),
    ("{0.1,NULL,3.5E-7}", [0.1, None, 3.5e-7]),
    ("[.5, 5.]", [0.5, 5.0]),
    ("{ 1 , NaN }", [1.0, None]),
    ("[abc]", None),
    ("[inf]", None),
    ("[1, 2,]", None),
]


def test_minute_and_value_grammar(spark):
    df = spark.createDataFrame([(t,) for t, _ in MINUTES], "t string")
    got = [r.x for r in df.select(L.decode_minutes(F.col("t")).alias("x")).collect()]
    assert got == [want for _, want in MINUTES]
    df = spark.createDataFrame([(t,) for t, _ in VALUES], "t string")
    got = [r.y for r in df.select(L.decode_values(F.col("t")).alias("y")).collect()]
    assert got == [want for _, want in VALUES]


def test_forms_are_exclusive(spark):
    df = spark.createDataFrame([("[1, 2]",), ("{1,2}",)], "t string")
    rows = df.select(L.decode_minutes(F.col("t"), ("brace",)).alias("b"), L.decode_minutes(F.col("t"), ("bracket",)).alias("k")).collect()
    assert [(r.b, r.k) for r in rows] == [(None, [1, 2]), ([1, 2], None)]


def test_list_text_is_split_once(spark):
    df = spark.createDataFrame([("[0, 5]",)], "t string").repartition(1)
    for column in (L.decode_minutes(F.col("t"), allow_missing=True), L.decode_values(F.col("t")), L.decode_values(F.col("t"), keep_nan=True)):
        plan = df.select(column.alias("v"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1


def test_week_text(spark):
    df = spark.createDataFrame([("03.03.2025",), ("31.02.2025",), ("3.3.2025",), ("2025-03-03",)], "t string")
    assert [r.w for r in df.select(L.decode_week(F.col("t")).alias("w")).collect()] == [dt.date(2025, 3, 3), None, None, None]


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, CURVE_FEED)


T1 = dt.datetime(2025, 3, 10, 8, 0)
T2 = dt.datetime(2025, 3, 11, 8, 0)


def test_latest_version_rules(spark):
    rows = [
        (1, "inventory", "03.03.2025", "[0, 10079]", "[1, 1]", T1),
        (1, "inventory", "03.03.2025", "[0, 10079]", "[2, 2]", T2),
        (2, "inventory", "03.03.2025", "[0, 10079]", "[1, 1]", T2),
        (2, "inventory", "03.03.2025", "[0, 10079]", "[3, 3]", T2),
        (2, "inventory", "03.03.2025", "[0, 10079]", "[5, 5]", T1),
        (3, "inventory", "03.03.2025", "[0, 10079]", "[1, 1]", T1),
        (3, "inventory", "03.03.2025", "[0, 10079]", "[1.0, 1.0]", T1),
        (4, "inventory", "03.03.2025", "[0, 10079]", "[1, 1]", T1),
        (4, "inventory", "31.02.2025", "[0, 10079]", "[9, 9]", T2),
        (5, "inventory", "03.03.2025", "[0, 10079]", "[1, nan]", T1),
        (5, "inventory", "03.03.2025", "{0,10079}", "{1,NULL}", T1),
        (6, "inventory", "03.03.2025", "[0, 10079]", "[1, 1]", T1),
        (6, "inventory", "10.03.2025", "[0, 10079]", "[1, 1]", T1),
    ]
    latest = {r.curve_id: r.y for r in FD.latest_versions(FD.ingest(feed_rows(spark, rows))).collect()}
    assert latest == {1: [2.0, 2.0], 3: [1.0, 1.0], 4: [1.0, 1.0], 5: [1.0, None]}
    failures = {(r.curve_id, r.reason) for r in FD.decode_failures(feed_rows(spark, rows)).collect()}
    assert failures == {(4, "bad_week_start")}


def test_merge_is_idempotent_and_incremental_equals_full(spark, scratch_dir):
    folder = data_dir("sf0.001")
    curves = tables.curves(spark, folder)
    feed = tables.curve_feed(spark, folder)
    once = P.run_curve_merge(spark, curves, feed, os.path.join(scratch_dir, "m1"))
    twice = P.run_curve_merge(spark, once, feed, os.path.join(scratch_dir, "m2"))
    assert spark_rows(once) == spark_rows(twice)
    menu = tables.menu_days(spark, folder)
    incremental = P.run_incremental_rescore(spark, menu, curves, feed, os.path.join(scratch_dir, "inc"))
    assert scores_of(incremental) == pytest.approx(scores_of(location_week_scores(menu, once)), abs=1e-12)


def _split_feed(spark, folder, target, parts=4):
    feed = tables.curve_feed(spark, folder).withColumn("k", F.pmod(F.xxhash64("curve_id", "x", "loaded_at"), F.lit(parts)))
    for i in reversed(range(parts)):
        feed.where(F.col("k") == i).drop("k").coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    flat = os.path.join(target, "flat")
    os.makedirs(flat)
    n = 0
    for i in reversed(range(parts)):
        for name in sorted(os.listdir(os.path.join(target, f"part{i}"))):
            if name.endswith(".parquet"):
                os.link(os.path.join(target, f"part{i}", name), os.path.join(flat, f"f{n:03d}.parquet"))
                n += 1
    return flat


def test_stream_rescore_equals_full_rescore(spark, scratch_dir):
    folder = data_dir("sf0.001")
    menu = tables.menu_days(spark, folder)
    curves = tables.curves(spark, folder)
    merged = P.run_curve_merge(spark, curves, tables.curve_feed(spark, folder), os.path.join(scratch_dir, "merge"))
    source = _split_feed(spark, folder, os.path.join(scratch_dir, "feed"), parts=2)
    result = S.run_rescore_stream(spark, menu, curves, source, os.path.join(scratch_dir, "rs"), max_files_per_trigger=1)
    assert scores_of(result) == pytest.approx(scores_of(location_week_scores(menu, merged)), abs=1e-12)


@pytest.mark.parametrize("repaired", [False, True])
def test_merge_that_empties_a_week_leaves_no_stale_row(spark, scratch_dir, repaired):
    """The only location of a week loses its score, or its quarantine row, with a correction."""
    good, bad = "[0, 10079]", "[5, 10079]"
    m = menu(spark, [("A", "p", 1, 100)])
    new = good if repaired else bad
    first = stock(1, {5: 1} if repaired else {0: 1})
    c = curves(spark, [first, flat_demand(100)])
    correction = feed_rows(spark, [(1, "inventory", "03.03.2025", new, "[1, 1]", T1)])
    result = scores_of(P.run_incremental_rescore(spark, m, c, correction, scratch_dir))
    assert list(result) == ([("A", WEEK)] if repaired else [])
    assert spark.read.parquet(f"{scratch_dir}/quarantine_by_week").count() == (0 if repaired else 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corrections_impact_equals_two_full_scores(spark, scale):
    folder = data_dir(scale)
    menu_days, old = tables.menu_days(spark, folder), tables.curves(spark, folder)
    latest = FD.latest_versions(FD.ingest(tables.curve_feed(spark, folder)))
    new = FD.merge_versions(old, latest)
    touched = {(r.location, r.week_start) for r in FD.touched_keys(menu_days, old, new, latest).collect()}
    before, after = (scores_of(location_week_scores(menu_days, state)) for state in (old, new))
    want = {key: (before.get(key), after.get(key)) for key in touched if key in before or key in after}
    found = {(r.location, r.week_start): (r.qos_before, r.qos_after) for r in P.corrections_impact(spark, folder).collect()}
    assert found.keys() == want.keys() and len(want) > 0
    for key, pair in want.items():
        assert found[key] == tuple(None if value is None else pytest.approx(value) for value in pair)


def test_menu_rows_that_decide_a_touched_location(spark, scratch_dir):
    """B names a stock curve of A, which the checks must see; C has nothing in common with A."""
    m = menu(spark, [("A", "p", 1, 100), ("B", "q", 1, 200), ("C", "r", 3, 300)])
    touched = spark.createDataFrame([("A", WEEK)], "location string, week_start date")
    assert {r.location for r in P.affected_menu(m, touched, f"{scratch_dir}/menu").collect()} == {"A", "B"}


def test_rescoring_stores_the_menu_rows_it_needs_once(spark, scratch_dir):
    m = menu(spark, [("A", "p", 1, 100), ("C", "r", 3, 300)])
    c = curves(spark, [stock(1, {0: 1}), stock(3, {0: 1}), flat_demand(100), flat_demand(300)])
    correction = feed_rows(spark, [(1, "inventory", "03.03.2025", "[0, 10079]", "[0, 0]", T1)])
    found = scores_of(P.run_incremental_rescore(spark, m, c, correction, scratch_dir))
    assert found == pytest.approx({("A", WEEK): 0.0, ("C", WEEK): 1.0})
    assert [r.location for r in spark.read.parquet(f"{scratch_dir}/staging/merge/menu").collect()] == ["A"]


def test_a_batch_stores_the_current_curves_before_rescoring(spark, scratch_dir):
    m = menu(spark, [("A", "p", 1, 100)])
    c = curves(spark, [stock(1, {0: 1}), flat_demand(100)])
    applier = S.FeedApplier(spark, c, scratch_dir, m)
    applier.start_scores()
    applier(feed_rows(spark, [(1, "inventory", "03.03.2025", "[0, 10079]", "[0, 0]", T1)]), 0)
    stored = {r.curve_id: r.y for r in spark.read.parquet(f"{scratch_dir}/staging/batch=0/curves").collect()}
    assert set(stored) == {1, 100} and stored[1] == [0.0, 0.0]
    assert scores_of(spark.read.parquet(f"{scratch_dir}/scores")) == {("A", WEEK): 0.0}
