"""Curves are brought together before they are expanded, so that no task moves, sorts or gathers minute rows."""

import re

import pytest

from builders import WEEK, curves, flat_demand, menu, stock
from shelfwatch.operators import availability as AV
from shelfwatch.operators import timeline as TL
from shelfwatch.operators import variants as V
from shelfwatch.plans import availability as P
from shelfwatch.plans.scoring import Scoring
from shelfwatch.schemas import LAST_MINUTE


@pytest.fixture(scope="module")
def sc(spark):
    made = [stock(1, {0: 0, 10: 2}), stock(2, {0: 1, 5: None, 20: 0}), flat_demand(100), flat_demand(200)]
    return Scoring(menu(spark, [("A", "p", 1, 100), ("A", "q", 2, 100), ("B", "p", None, 200)]), curves(spark, made))


def after_expansion(df) -> str:
    """The steps of a plan that follow the last expansion of arrays to rows."""
    return df._jdf.queryExecution().executedPlan().toString().split("Generate")[0]


def test_stock_events_stay_where_they_are_made(sc):
    assert "Exchange" not in after_expansion(AV.in_stock_counts(sc.scored_stock()))


def test_breakpoint_grid_rows_are_neither_sorted_nor_moved(sc):
    steps = after_expansion(AV.inventory_breakpoint_grid(sc.scored_stock()))
    assert "Sort" not in steps and "Exchange" not in steps
    found = {(r.inventory_curve_id, r.x): r.y for r in AV.inventory_breakpoint_grid(sc.scored_stock()).collect()}
    levels = {1: [0.0, 0.0, 2.0, 2.0, 2.0], 2: [1.0, 1.0, 1.0, 0.0, 0.0]}
    assert found == {(i, x): y for i in levels for x, y in zip([0, 5, 10, 20, LAST_MINUTE], levels[i])}


def test_steps_of_availability_are_found_once(sc):
    plan = AV.availability_ratio_minutes(sc.scored_stock(), sc.scored_demand())._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bWindow\b", plan)) == 1


def test_dense_score_gathers_no_minutes(sc, monkeypatch, spark):
    monkeypatch.setattr(P, "scoring", lambda *_: sc)
    scores = P.score_from_minute_tables(spark, "")
    assert not re.search(r"Aggregate\(keys=\[[^\]]*\bx#", after_expansion(scores))
    found = {(r.location, r.week_start): r.qos for r in scores.collect()}
    expected = {(r.location, r.week_start): r.qos for r in sc.scores().collect()}
    assert set(found) == {("A", WEEK), ("B", WEEK)} and found == pytest.approx(expected, abs=1e-12)


def test_minute_grid_spreads_curves_first(spark):
    demand = spark.createDataFrame([("A", 100, WEEK)], "location string, consumption_profile_curve_id bigint, week_start date")
    assert "Exchange hashpartitioning(location" in AV.minute_grid(demand)._jdf.queryExecution().executedPlan().toString()


def test_timeline_moves_curves_but_no_changes_of_stock(sc):
    assert "Exchange" not in after_expansion(sc.timeline())


def test_steps_of_availability_are_made_in_the_given_number_of_parts(sc):
    assert "REPARTITION_BY_NUM" in AV.availability_breakpoints(sc.scored_stock())._jdf.queryExecution().executedPlan().toString()


def test_curves_keep_the_given_number_of_parts_without_broadcast(sc, spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [df.rdd.getNumPartitions() for df in (sc.timeline(), sc.scored_stock(), sc.scored_demand())] == [8, 8, 8]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_percentiles_are_found_where_demand_is(sc):
    per_week = AV.demand_percentiles(sc.timeline()).groupBy("location", "week_start").count()
    assert "Exchange" not in after_expansion(per_week)


def test_weighted_timeline_moves_no_changes_of_stock(sc, spark):
    weights = spark.createDataFrame([(WEEK, "p", 2.0)], "week_start date, product string, weight double")
    weighted = TL.timeline(V.with_weights(sc.stock, weights), sc.demand, sc.keys, weight="weight")
    assert "Exchange" not in after_expansion(weighted)


def test_timeline_by_category_moves_no_changes_of_stock(sc, spark):
    stock = V.with_categories(sc.stock, spark.createDataFrame([("p", "hot")], "product string, category string"))
    key = ["location", "week_start", "category"]
    keys = stock.select(*key).distinct()
    demand = sc.demand.join(keys, key[:2])
    assert "Exchange" not in after_expansion(TL.timeline(stock, demand, keys, key=key))
