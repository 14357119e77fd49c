"""Level shifts against all ways to cut short histories."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from builders import WEEK
from shelfwatch.operators import levels


def all_cuts(values, price):
    """The best ends of runs by trying every cutting."""
    best = None
    for size in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), size):
            ends = [*cuts, len(values)]
            parts = [values[a:b] for a, b in zip([0, *ends], ends)]
            cost = sum(((np.array(part) - np.mean(part)) ** 2).sum() for part in parts) + price * len(parts)
            if best is None or cost < best[0] - 1e-12 or (abs(cost - best[0]) <= 1e-12 and (len(ends), ends) < (len(best[1]), best[1])):
                best = (cost, ends)
    return best[1]


def test_equals_exhaustive_search():
    """Values on a coarse grid, so that many cuttings cost the same."""
    draw = random.Random(2)
    for _ in range(300):
        values = np.array([draw.randrange(4) / 4 for _ in range(draw.randint(1, 9))])
        price = draw.choice([0.05, 0.03125, 0.125])
        assert levels.best_runs(values, price) == all_cuts(values, price)
        assert levels.best_runs(values + 7.0, price) == levels.best_runs(values, price)


def test_runs_of_locations(spark):
    low, high = [0.4, 0.42, 0.38, 0.4], [0.8, 0.82, 0.8]
    rows = [("A", WEEK + dt.timedelta(weeks=i + (i > 4)), q) for i, q in enumerate([*low, *high])]
    rows += [("A", WEEK + dt.timedelta(weeks=90), math.nan), ("A", WEEK + dt.timedelta(weeks=91), math.inf), ("B", WEEK, 0.5), ("C", WEEK, None)]
    history = spark.createDataFrame(rows, "location string, week_start date, qos double").orderBy("qos")
    found = sorted(map(tuple, levels.level_shifts(history).collect()))
    change = pytest.approx(np.mean(high) - np.mean(low))
    assert found == [
        ("A", rows[0][1], rows[3][1], 4, pytest.approx(0.4), None),
        ("A", rows[4][1], rows[6][1], 3, pytest.approx(np.mean(high)), change),
        ("B", WEEK, WEEK, 1, 0.5, None),
    ]
