"""Demand behind sell-outs and substitution, against plain minute-by-minute versions on made-up curves."""

import datetime as dt
import random
import re

import numpy as np
import pytest

from builders import WEEK, curves, menu, stock
from shelfwatch.operators import buying
from shelfwatch.plans.scoring import Scoring
from shelfwatch.schemas import LAST_MINUTE, WEEK_MINUTES

DRAW = random.Random(3)
DEMAND = ([0, 2000, 5000, LAST_MINUTE], [2e-4, 0.0, 3e-4, 1e-5])


def steps():
    return {0: DRAW.randrange(4), **{DRAW.randrange(1, LAST_MINUTE): DRAW.randrange(5) for _ in range(25)}}


#: (location, week, product): levels by minute of each curve.  B's product p never sells out.
STOCK = {
    ("A", 0, "p"): [steps(), steps()], ("A", 0, "q"): [steps()], ("A", 0, "r"): [{0: 0}],
    ("A", 1, "p"): [steps()], ("A", 1, "s"): [steps()], ("A", 0, None): [steps()],
    ("B", 0, "p"): [{0: 900, 130: 896, 5000: 895, 5010: 893}], ("C", 0, None): [steps()],
}


@pytest.fixture(scope="module")
def scored(spark):
    rows, made, number = [], [], 0
    for (location, week, product), own in STOCK.items():
        profile = 1000 + 10 * ord(location) + week
        date = WEEK + dt.timedelta(weeks=week)
        for levels in own:
            number += 1
            rows.append((location, product, number, profile))
            made.append(stock(number, levels, date))
        made.append((profile, "consumption_profile", *DEMAND, date))
    return Scoring(menu(spark, rows), curves(spark, made).distinct())


def level(levels, minute):
    return levels[max(x for x in levels if x <= minute)]


def minute_table(own):
    """In stock or not, and units sold, at each minute."""
    stocked = [any(level(levels, t) >= 1 for levels in own) for t in range(WEEK_MINUTES)]
    sold = [sum(max(level(levels, t - 1) - level(levels, t), 0) for levels in own) if t else 0 for t in range(WEEK_MINUTES)]
    return np.array(stocked), np.array(sold, dtype=float)


def test_substitutions_equal_counting_minutes(scored):
    wanted = np.interp(range(WEEK_MINUTES), *DEMAND)
    want = {}
    for (location, week, missing), own in STOCK.items():
        for (other, same, bought), curves_of in STOCK.items():
            if (location, week) != (other, same) or None in (missing, bought) or missing == bought:
                continue
            out, (stocked, sold) = ~minute_table(own)[0], minute_table(curves_of)
            if (whole := wanted[stocked].sum()) > 0:
                seen = want.setdefault((missing, bought), [0, 0.0, 0.0])
                seen[0] += 1
                seen[1] += sold[out].sum()
                seen[2] += sold.sum() * wanted[stocked & out].sum() / whole
    found = {(r.missing, r.bought): r for r in buying.substitutions(scored.scored_stock(), scored.scored_demand()).collect()}
    assert found.keys() == want.keys() and len(want) > 5
    for pair, (weeks, units, expected) in want.items():
        row = found[pair]
        assert (row.weeks, row.units) == (weeks, pytest.approx(units)) and row.expected == pytest.approx(expected, abs=2e-6)
        assert row.lift is None if expected < 1 else row.lift == pytest.approx(units / expected)


def test_curves_of_a_week_are_not_turned_into_pandas_rows(scored):
    plan = buying.substitutions(scored.scored_stock(), scored.scored_demand())._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan


def test_weeks_of_a_quarter_are_handed_over_together(scored):
    plan = buying.substitutions(scored.scored_stock(), scored.scored_demand())._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"FlatMapCoGroupsInArrow \[location#\d+, quarter#\d+\]", plan)


def test_latent_demand(scored):
    found = {}
    for row in buying.latent_demand(scored.scored_stock(), scored.keys).collect():
        found.setdefault(row.location, {})[row.hour] = (row.units_taken, row.share)
    assert {name: len(hours) for name, hours in found.items()} == {"A": 168, "B": 168, "C": 168}
    # Always in stock: shares follow the sales.
    taken = {2: 4, 83: 3}
    for hour, (units, share) in found["B"].items():
        assert units == taken.get(hour, 0) and share == pytest.approx((units + 0.01) / (7 + 1.68), rel=1e-9)
    assert [share for _, share in found["C"].values()] == pytest.approx([1 / 168] * 168)
    # At the maximum, each hour's purchases equal what rates and shares predict.
    units, exposure = {"": np.full(168, 0.01)}, {"": np.full(168, 60.0)}
    for (location, _, product), own in STOCK.items():
        if location == "A" and product:
            stocked, sold = minute_table(own)
            units[product] = units.get(product, 0) + sold.reshape(168, 60).sum(axis=1)
            exposure[product] = exposure.get(product, 0) + (stocked | (sold > 0)).reshape(168, 60).sum(axis=1)
    share = np.array([found["A"][hour][1] for hour in range(168)])
    predicted = sum(units[p].sum() * share * exposure[p] / max(share @ exposure[p], 1e-300) for p in units)
    assert share.sum() == pytest.approx(1) and predicted == pytest.approx(sum(units.values()), rel=1e-6, abs=1e-9)


def test_known_demand_is_recovered_from_sell_outs():
    """Products that sell out at some hours hide the demand there, but the estimate finds it."""
    draw = np.random.default_rng(4)
    share = draw.dirichlet(np.full(168, 3.0))
    exposure = np.where(draw.random((60, 168)) < 0.5 * share / share.max() + 0.2, 5.0, 60.0)
    units = draw.poisson(draw.uniform(50, 500, (60, 1)) * share * exposure).astype(float)
    found = buying.demand_shares(units, exposure)
    plain = units.sum(axis=0) / units.sum()
    assert np.abs(found - share).sum() < 0.02 < 0.1 < np.abs(plain - share).sum()
