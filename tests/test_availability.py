"""Availability views: laws that tie them to the score, and brute-force checks per minute."""

import numpy as np
import pandas as pd
import pytest

from builders import WEEK, curves, data_dir, flat_demand, menu, stock
from shelfwatch.operators import availability as AV
from shelfwatch.plans import availability as P
from shelfwatch.plans.scoring import Scoring
from shelfwatch.schemas import LAST_MINUTE, WEEK_MINUTES

KEY = ["location", "week_start"]


@pytest.fixture(scope="module")
def small(spark):
    folder = data_dir("sf0.001")
    sc = P.scoring(spark, folder)
    demand = sc.scored_demand()
    stock_ = sc.scored_stock()
    minutes = AV.consumption_minutes(demand).toPandas()
    ratios = AV.availability_ratio_minutes(stock_, demand).toPandas()
    return {
        "folder": folder,
        "scores": sc.scores().toPandas(),
        "minutes": minutes.merge(ratios, on=[*KEY, "x", "consumption_profile_curve_id"]).sort_values([*KEY, "x"]),
        "stock": stock_.select(*KEY, "inventory_curve_id", "product", "knots").toPandas(),
    }


def test_minute_tables_cover_every_minute(small):
    counts = small["minutes"].groupby(KEY).x.agg(["count", "min", "max"])
    assert (counts["count"] == WEEK_MINUTES).all()
    assert (counts["min"] == 0).all() and (counts["max"] == LAST_MINUTE).all()


def test_dense_route_equals_interval_score(spark, small):
    dense = P.score_from_minute_tables(spark, small["folder"]).toPandas()
    both = dense.merge(small["scores"], on=KEY, suffixes=("_dense", ""))
    assert len(both) == len(small["scores"])
    assert np.allclose(both.qos_dense, both.qos, atol=1e-12)


def test_daily_and_hourly_sums(spark, small):
    daily = P.daily_scores(spark, small["folder"]).toPandas()
    assert (daily.groupby(KEY).day.nunique() == 7).all()
    total = daily.groupby(KEY).day_qos.sum().reset_index().merge(small["scores"], on=KEY)
    assert np.allclose(total.day_qos, total.qos, atol=1e-12)
    hourly = P.hourly_availability_profile(spark, small["folder"]).toPandas()
    m = small["minutes"].copy()
    m["hour"] = m.x // 60
    brute = m.groupby([*KEY, "hour"]).agg(mean_ratio=("pa_ratio", "mean"), demand=("consumption_y", "sum")).reset_index()
    joined = hourly.merge(brute, on=[*KEY, "hour"], suffixes=("", "_brute"))
    assert len(joined) == len(hourly) == len(brute)
    assert np.allclose(joined.demand, joined.demand_brute, atol=1e-13)
    assert np.allclose(joined.mean_ratio, joined.mean_ratio_brute, atol=1e-12, equal_nan=True)


def _stock_per_minute(knots):
    level = np.full(WEEK_MINUTES, np.nan)
    for k in sorted(knots, key=lambda k: k["x"]):
        level[k["x"]:] = k["y"]
    return level >= 1


def test_stockouts_and_shares_by_brute_force(spark, small):
    stockouts = P.stockout_intervals(spark, small["folder"]).toPandas()
    shares = P.product_availability_share(spark, small["folder"]).toPandas().set_index("inventory_curve_id")
    demand = {k: g.consumption_y.to_numpy() for k, g in small["minutes"].groupby(KEY)}
    checked = 0
    for row in small["stock"].itertuples():
        d = demand[(row.location, row.week_start)]
        inside = _stock_per_minute(row.knots)
        runs = stockouts[stockouts.inventory_curve_id == row.inventory_curve_id].sort_values("start_minute")
        out = np.zeros(WEEK_MINUTES, dtype=bool)
        for r in runs.itertuples():
            out[r.start_minute:r.end_minute] = True
            assert r.demand_share == pytest.approx(d[r.start_minute:r.end_minute].sum(), abs=1e-13)
        assert (out == ~inside).all()
        share = shares.loc[row.inventory_curve_id]
        assert share.minutes_in_stock == inside.sum()
        assert share.demand_in_stock == pytest.approx(d[inside].sum(), abs=1e-13)
        checked += 1
    assert checked == len(small["stock"]) > 0


def test_demand_percentiles_by_brute_force(spark, small):
    got = P.availability_by_demand_percentile(spark, small["folder"]).toPandas().set_index([*KEY, "percentile"])
    n = 0
    for key, g in small["minutes"].groupby(KEY):
        if g.pa_ratio.isna().all():
            continue
        cumulative = g.consumption_y.cumsum().to_numpy()
        total = g.consumption_y.sum()
        for p in range(1, 101):
            t = int(np.argmax(cumulative >= p / 100 * total * (1 - 1e-12)))
            row = got.loc[key + (p,)]
            assert row.minute == t
            assert row.ratio == pytest.approx(g.pa_ratio.to_numpy()[t], abs=1e-12)
            n += 1
    assert n == len(got) > 0


def test_breakpoint_grid_and_counts(spark):
    m = menu(spark, [("Loc A", "Apple", 1, 100), ("Loc A", "Pear", 2, 100)])
    c = curves(spark, [
        (1, "inventory", [0, 10, LAST_MINUTE], [0.0, 2.0, 2.0], WEEK),
        (2, "inventory", [0, 5, 20, LAST_MINUTE], [1.0, None, 0.0, 0.0], WEEK),
        flat_demand(100),
    ])
    sc = Scoring(m, c)
    grid = {(r.inventory_curve_id, r.x): r.y for r in AV.inventory_breakpoint_grid(sc.scored_stock()).collect()}
    assert grid[(1, 5)] == 0.0 and grid[(1, 10)] == 2.0 and grid[(2, 5)] == 1.0 and grid[(2, 20)] == 0.0
    assert len(grid) == 2 * 5
    counts = {r.x: r.in_stock for r in AV.in_stock_counts(sc.scored_stock()).collect()}
    assert counts == {0: 1, 5: 1, 10: 2, 20: 1, LAST_MINUTE: 1}
    steps = {r.x_from: (r.x_to, r.ratio) for r in AV.availability_breakpoints(sc.scored_stock()).collect()}
    assert steps[20] == (LAST_MINUTE, 0.5) and steps[LAST_MINUTE] == (WEEK_MINUTES, 0.5)


def test_restocks_and_empty_fridge(spark):
    m = menu(spark, [("Loc A", "Apple", 1, 100)])
    c = curves(spark, [stock(1, {0: 2, 100: 0, 200: 3, 300: 1, 400: 0, 500: 5}), flat_demand(100)])
    sc = Scoring(m, c)
    restocks = sorted((r.x, r.from_level, r.to_level) for r in AV.restock_events(sc.scored_stock()).collect())
    assert restocks == [(200, 0.0, 3.0), (500, 0.0, 5.0)]
    empty = sorted((r.start_minute, r.end_minute) for r in AV.empty_fridge_intervals(sc.timeline()).collect())
    assert empty == [(100, 200), (400, 500)]
