"""Delivery plans against all plans of a short week, and against scores of refilled curves."""

import datetime as dt
import itertools

import numpy as np
import pytest

from builders import WEEK, curves, flat_demand, menu, scores_of, stock
from shelfwatch.operators import restocking
from shelfwatch.plans.scoring import Scoring


def gain_of(plan, starts, ends, weeks, demand):
    total = 0.0
    for start, end, week in zip(starts, ends, weeks, strict=True):
        first = min((minute for minute in plan if start <= minute < end), default=end)
        total += demand[week, first:end].sum()
    return total


@pytest.mark.parametrize("least", [0.0, -0.5])
def test_equals_exhaustive_search(least):
    draw = np.random.default_rng(6)
    for _ in range(25):
        demand = draw.uniform(least, 1, (3, 14))
        starts = draw.integers(0, 13, draw.integers(0, 9))
        ends, weeks = np.minimum(starts + draw.integers(1, 9, len(starts)), 14), draw.integers(0, 3, len(starts))
        served = np.concatenate([np.zeros((3, 1)), np.cumsum(demand, axis=1)], axis=1)
        plans = restocking.best_plans(starts, ends, weeks, served, 3)
        for most, (gain, plan) in enumerate(plans, 1):
            every = (gain_of(p, starts, ends, weeks, demand) for size in range(most + 1) for p in itertools.combinations(range(14), size))
            assert gain == pytest.approx(max(every)) == pytest.approx(gain_of(plan, starts, ends, weeks, demand))
            assert len(plan) <= most and plan == sorted(plan)


def test_gain_is_that_of_refilled_curves(spark):
    """A's products run out on two days of one week and on one of the next; B has no counted product."""
    late = WEEK + dt.timedelta(weeks=1)
    rows = [("A", "p", 1, 100), ("A", "q", 2, 100), ("A", "p", 3, 101), ("B", None, 4, 200), ("C", "p", 5, 300)]
    levels = {1: {0: 1, 1000: 0, 3000: 1}, 2: {0: 1, 2000: 0, 4000: 2, 7000: 0, 8000: 1}, 3: {0: 0}, 4: {0: 0}, 5: {0: 1}}
    made = [stock(i, steps, late if i == 3 else WEEK) for i, steps in levels.items()]
    made += [flat_demand(100), flat_demand(101, week=late), flat_demand(200), flat_demand(300)]
    sc = Scoring(menu(spark, rows), curves(spark, made))
    found = {(r.location, r.deliveries): r for r in restocking.restock_plans(sc.scored_stock(), sc.scored_demand(), sc.scores()).collect()}
    assert found.keys() == {(place, count) for place in "AC" for count in (1, 2, 3)}
    assert (found["C", 3].gain, found["C", 3].minutes) == (0, [])
    before = scores_of(sc.scores())
    for count in (1, 2, 3):
        row = found["A", count]
        refilled = []
        for curve, steps in levels.items():
            steps = dict(steps)
            for minute in row.minutes:
                last = max(x for x in sorted(steps) if x <= minute)
                if steps[last] < 1:
                    steps[minute] = 1
            refilled.append(stock(curve, steps, late if curve == 3 else WEEK))
        after = scores_of(Scoring(menu(spark, rows), curves(spark, refilled + made[5:])).scores())
        gain = sum(after[key] - before[key] for key in before if key[0] == "A") / 2
        assert (row.weeks, row.mean_qos) == (2, pytest.approx((before["A", WEEK] + before["A", late]) / 2))
        assert row.gain == pytest.approx(gain, abs=1e-8) and gain > 0
