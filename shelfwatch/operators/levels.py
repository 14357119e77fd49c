"""Weeks in which a location's score changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Costs that differ by less are equal.
TIE = 1e-12


def best_runs(values: np.ndarray, price: float) -> list[int]:
    """Ends of the runs that cut ``values`` at the least cost.

    The cost is the squared distance of each value from the mean of its run, plus ``price`` per run.  Of
    equal costs, fewer runs win, then the cutting whose first differing run ends earlier.  The best way
    to cut what follows each place is found from the last place to the first.
    """
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    size = len(values)
    cost, runs, ends = np.zeros(size + 1), np.zeros(size + 1, dtype=int), np.zeros(size + 1, dtype=int)
    for start in range(size - 1, -1, -1):
        to = np.arange(start + 1, size + 1)
        total = squares[to] - squares[start] - (sums[to] - sums[start]) ** 2 / (to - start) + price + cost[to]
        equal = to[total < total.min() + TIE]
        end = equal[np.argmin(runs[equal])]
        cost[start], runs[start], ends[start] = total[end - start - 1], runs[end] + 1, end
    found, at = [], 0
    while at < size:
        at = int(ends[at])
        found.append(at)
    return found


def level_shifts(history: DataFrame, price: float = 0.05) -> DataFrame:
    """Runs of weeks with a steady score, per location.

    ``history`` needs ``location``, ``week_start`` and ``qos``, one row per location and week; weeks may be
    missing, and scores that are null or not finite are ignored.  A location's weeks are cut in one task.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week_start")
        ends = best_runs(rows["qos"].to_numpy(), price)
        parts = [rows.iloc[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        levels = [part["qos"].mean() for part in parts]
        return pd.DataFrame(
            {
                "location": rows["location"].iloc[0],
                "first_week": [part["week_start"].iloc[0] for part in parts],
                "last_week": [part["week_start"].iloc[-1] for part in parts],
                "weeks": [len(part) for part in parts],
                "level": levels,
                "change": [None, *np.diff(levels)],
            }
        )

    finite = history.select("location", "week_start", "qos").where("abs(qos) < double('infinity')")
    return finite.groupBy("location").applyInPandas(cut, "location string, first_week date, last_week date, weeks bigint, level double, change double")
