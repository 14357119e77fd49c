"""Minutes of the week at which extra deliveries would raise a location's score most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.availability import stock_runs
from shelfwatch.operators.timeline import products_per_key
from shelfwatch.schemas import KEY, WEEK_MINUTES

MOST_DELIVERIES = 3


def best_plans(starts: np.ndarray, ends: np.ndarray, weeks: np.ndarray, served: np.ndarray, most: int) -> list[tuple[float, list[int]]]:
    """Greatest gain of up to 1, 2, ... ``most`` deliveries, and minutes that reach it.

    A run is out of stock from ``starts`` to before ``ends`` in week number ``weeks``.  ``served`` holds for
    each week the worth of having the run's curve in stock in all minutes before each minute.  Only the first
    delivery in a run counts, so what a delivery adds depends on the one before it alone: it refills the
    runs around it that began since.  The best plan ending at each minute follows from the best shorter ones.
    """
    order = np.argsort(starts, kind="stable")
    starts, ends, weeks = starts[order], ends[order], weeks[order]
    # With demand never negative, it is best to deliver as soon as some run begins.
    minutes = np.unique(starts) if (np.diff(served, axis=1) >= 0).all() else np.arange(served.shape[1] - 1)
    since = np.searchsorted(starts, minutes, side="right")
    worth = served[weeks, ends]
    gains = np.full((most, len(minutes)), -np.inf)
    before = np.zeros((most, len(minutes)), dtype=int)
    for i, minute in enumerate(minutes):
        added = np.where((starts <= minute) & (minute < ends), worth - served[weeks, minute], 0.0)
        later = np.append(np.cumsum(added[::-1])[::-1], 0.0)  # by runs that begin at or after each
        gains[0, i] = later[0]
        for count in range(1, most if i else 1):
            total = gains[count - 1, :i] + later[since[:i]]
            before[count, i] = np.argmax(total)
            gains[count, i] = total[before[count, i]]
    plans, best = [], (0.0, [])
    for count in range(most):
        if len(minutes) and gains[count].max() > best[0]:
            at = int(np.argmax(gains[count]))
            best = (float(gains[count, at]), [int(minutes[at])])
            for step in range(count, 0, -1):
                at = before[step, at]
                best[1].insert(0, int(minutes[at]))
        plans.append(best)
    return plans


def restock_plans(stock: DataFrame, demand: DataFrame, scores: DataFrame) -> DataFrame:
    """The best plan of up to 1, 2 and 3 weekly deliveries for each location, the same for all its weeks.

    A delivery refills every curve that is out of stock, until its next own delivery.  ``gain`` is what
    the plan adds to the mean score ``mean_qos``.  Location-weeks without a counted product are left out.
    """
    counted = products_per_key(stock).where("products > 0")
    curve = demand.select(*KEY, F.transform("knots", lambda k: k["x"]).alias("x"), F.transform("knots", lambda k: k["y"]).alias("y"))
    weeks = scores.join(counted, KEY).join(curve, KEY).select(*(F.col(name).alias(name) for name in (*KEY, "qos", "products", "x", "y")))
    empty = stock_runs(stock).where("not in_stock").select(*(F.col(name).alias(name) for name in (*KEY, "start_minute", "end_minute")))

    def plan(weeks: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        if weeks.empty:
            return pd.DataFrame({"location": [], "deliveries": [], "weeks": [], "mean_qos": [], "gain": [], "minutes": []}, dtype=object)
        demand = np.array([np.interp(np.arange(WEEK_MINUTES), x, y) / n for x, y, n in zip(weeks["x"], weeks["y"], weeks["products"], strict=True)])
        served = np.concatenate([np.zeros((len(weeks), 1)), np.cumsum(demand, axis=1)], axis=1) / len(weeks)
        number = {week: i for i, week in enumerate(weeks["week_start"])}
        runs = runs[runs["week_start"].isin(number)]
        places = np.array([number[week] for week in runs["week_start"]], dtype=int)
        plans = best_plans(runs["start_minute"].to_numpy(int), runs["end_minute"].to_numpy(int), places, served, MOST_DELIVERIES)
        return pd.DataFrame(
            {
                "location": weeks["location"].iloc[0],
                "deliveries": range(1, MOST_DELIVERIES + 1),
                "weeks": len(weeks),
                "mean_qos": weeks["qos"].mean(),
                "gain": [round(gain, 9) for gain, _ in plans],
                "minutes": [minutes for _, minutes in plans],
            }
        )

    both = weeks.groupBy("location").cogroup(empty.groupBy("location"))
    return both.applyInPandas(plan, "location string, deliveries int, weeks bigint, mean_qos double, gain double, minutes array<int>")
