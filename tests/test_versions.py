"""Scores as known at past times against a full rescore of the feed cut at each time."""

import datetime as dt

import pytest

from builders import WEEK, curves, data_dir, flat_demand, menu, stock
from shelfwatch.operators import feed, versions
from shelfwatch.plans.scoring import location_week_scores
from shelfwatch.sources import tables

HOUR = [dt.datetime(2025, 4, 1, hour) for hour in range(24)]
NEXT = WEEK + dt.timedelta(days=7)


def known_at(found, time):
    rows = [r for r in found if (r.known_from is None or r.known_from <= time) and (r.known_to is None or time < r.known_to)]
    assert len({(r.location, r.week_start) for r in rows}) == len(rows)
    return {(r.location, r.week_start): r.qos for r in rows}


def rescored_at(menu_days, all_curves, decoded, time):
    merged = feed.merge_versions(all_curves, feed.latest_versions(decoded.where(decoded.loaded_at <= time)))
    return {(r.location, r.week_start): r.qos for r in location_week_scores(menu_days, merged).collect()}


def same_as_rescoring(menu_days, all_curves, decoded, times):
    found = versions.score_versions(menu_days, all_curves, decoded).collect()
    for time in times:
        assert known_at(found, time) == pytest.approx(rescored_at(menu_days, all_curves, decoded, time), abs=1e-9)
    return found


def test_made_up_deliveries(spark):
    """Corrections, a broken version, a conflict, a curve that moves to another week, and late curves."""
    rows = [("A", "P", 1, 100), ("A", "Q", 2, 100), ("B", "P", 3, 200), ("C", "P", 4, 300), ("C", "P", 4, 300)]
    all_curves = curves(spark, [stock(1, {0: 1}), stock(2, {0: 0}), flat_demand(100), stock(3, {0: 1}), stock(4, {0: 1, 5040: 0}), flat_demand(300)])

    def version(curve, hour):
        return (curve[0], curve[1], curve[4], curve[2], curve[3], HOUR[hour])

    half = stock(2, {0: 1, 5040: 0})
    deliveries = [
        version(half, 2),
        version(stock(2, {0: 1, 5040: 0, 9000: 0}), 3),  # another curve with the same score
        version((1, "inventory", [0, 5], [1.0, 1.0], WEEK), 4),  # ends too early
        version(stock(1, {0: 1}), 6),
        version(stock(2, {0: 5}), 7), version(half, 7),  # a conflict, so the first curve counts again
        version(flat_demand(200), 5),
        version(stock(4, {0: 1}, NEXT), 8),
        version(flat_demand(300, week=NEXT), 9),
        version(flat_demand(300, week=NEXT), 9),
    ]
    decoded = spark.createDataFrame(deliveries, "curve_id bigint, curve_type string, week_start date, x array<int>, y array<double>, loaded_at timestamp_ntz")
    found = same_as_rescoring(menu(spark, rows), all_curves, decoded, HOUR[:11])
    spans = sorted((r.known_from or HOUR[0], round(r.qos, 6), r.known_to) for r in found if r.location == "A")
    assert spans == [(HOUR[0], 0.5, HOUR[2]), (HOUR[2], 0.75, HOUR[4]), (HOUR[6], 0.75, HOUR[7]), (HOUR[7], 0.5, None)]
    assert {r.week_start for r in found if r.location == "C"} == {WEEK, NEXT}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_deliveries(spark, scale):
    folder = data_dir(scale)
    decoded = feed.ingest(tables.curve_feed(spark, folder))
    loads = sorted(r.loaded_at for r in decoded.select("loaded_at").distinct().collect())
    same_as_rescoring(tables.menu_days(spark, folder), tables.curves(spark, folder), decoded, [loads[0] - dt.timedelta(1), loads[len(loads) // 2], loads[-1]])
