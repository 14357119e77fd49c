"""Groups of demand shapes: planted groups, the rules for members, and independence of row order."""

import datetime as dt

import numpy as np
import pytest

from builders import WEEK
from shelfwatch.operators import shapes


def table(spark, found):
    rows = [(f"L{i}", WEEK + dt.timedelta(weeks=i % 3), p + 1, int(minute)) for i, shape in enumerate(found) for p, minute in enumerate([*shape, 10079])]
    return spark.createDataFrame(rows, "location string, week_start date, percentile int, minute int")


def groups(df):
    return {int(r.location[1:]): (r.group_id, r.distance) for r in df.collect()}


def test_planted_groups(spark):
    """Seven kinds of weeks, two of them nearly alike, so that six groups are best."""
    draw = np.random.default_rng(8)
    kinds = np.sort(draw.integers(0, 10_000, (7, 99)), axis=1)
    kinds[6] = np.clip(kinds[5] + 20, 0, 10_079)
    kind = np.repeat(np.arange(7), [90, 70, 60, 50, 40, 12, 13])
    found = np.clip(kinds[kind] + draw.integers(-30, 31, (len(kind), 99)), 0, 10_079)
    df = table(spark, found)
    got = groups(shapes.demand_groups(df, sample=100))
    want = np.array([1, 2, 3, 4, 5, 6, 6])[kind]
    assert [got[i][0] for i in range(len(kind))] == want.tolist()
    for i, (group, distance) in got.items():
        assert distance == pytest.approx(np.sqrt(((found[i] - found[want == group].mean(axis=0)) ** 2).mean()))
    assert groups(shapes.demand_groups(df.orderBy("minute").repartition(7), sample=100)) == got


def test_members_are_near_their_own_centre(spark):
    """Shapes without clear groups need several passes over all of them."""
    draw = np.random.default_rng(5)
    found = np.sort(draw.integers(0, 10_080, (600, 99)) * draw.random((600, 1)), axis=1).astype(int)
    got = groups(shapes.demand_groups(table(spark, found), sample=30))
    own = np.array([got[i][0] for i in range(600)])
    centres = np.array([found[own == group].mean(axis=0) for group in range(1, 7)])
    away = shapes.distances(found, centres)
    assert (away[np.arange(600), own - 1] <= 1.01 * away.min(axis=1) + 1e-9).all()
    sizes = np.bincount(own)[1:]
    assert len(sizes) == 6 and (np.diff(sizes) <= 0).all()
    best = (shapes.distances(found, shapes.first_centres(found, 6, starts=60, seed=7)).min(axis=1) ** 2).sum()
    assert (away[np.arange(600), own - 1] ** 2).sum() <= 1.2 * best


def test_few_or_no_shapes(spark):
    few = np.array([[1] * 99, [5] * 99, [5] * 99])
    assert groups(shapes.demand_groups(table(spark, few))) == {0: (2, 0.0), 1: (1, 0.0), 2: (1, 0.0)}
    assert shapes.demand_groups(table(spark, few).where("false")).count() == 0
