"""The minute grid and unpacked knots, row by row."""

import math

from builders import WEEK, curves, flat_demand, menu, stock
from shelfwatch.operators.availability import minute_grid
from shelfwatch.plans.scoring import Scoring
from shelfwatch.schemas import WEEK_MINUTES


def test_every_minute_of_each_scored_demand_curve(spark):
    """B has two demand curves and C none, so only A is scored."""
    rows = [("A", "p", 1, 100), ("B", "p", 2, 200), ("B", "q", 3, 201), ("C", "p", 4, 300)]
    made = [stock(i, {0: 1}) for i in range(1, 5)] + [flat_demand(i) for i in (100, 200, 201)]
    sc = Scoring(menu(spark, rows), curves(spark, made))
    found = sorted(map(tuple, minute_grid(sc.scored_demand()).collect()))
    assert found == [("A", 100, WEEK, minute) for minute in range(WEEK_MINUTES)]
