"""When customers would buy if nothing sold out, and what they buy instead of a product that has.

Both need every minute of the week for each product of a location, which is at most 10,080 values for a
product and week.  Spark brings the curves of a location, or of one week of it, together; they are then
handled as arrays of minutes.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.schemas import HOUR_MINUTES, KEY, WEEK_MINUTES

HOURS = WEEK_MINUTES // HOUR_MINUTES

#: Purchases per hour of an imagined product that is always in stock.  It links hours in which different
#: products were in stock, and gives every hour some demand.
PRIOR_UNITS = 0.01


def minutes_of(curves: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """In stock or not at each minute for the curves of one product, and the minutes and units of its sales.

    A curve is an array of knots (minute, level) in order; it is in stock at a level of 1 or more, and each
    fall of its level is a sale at the later knot.
    """
    stocked = np.zeros(WEEK_MINUTES, dtype=bool)
    minutes, units = [np.empty(0, dtype=np.int64)], [np.empty(0)]
    for knots in curves:
        if not len(knots):
            continue
        x, y = knots[:, 0].astype(np.int64), knots[:, 1]
        stocked[x[0] :] |= np.repeat(y >= 1, np.diff(x, append=WEEK_MINUTES))
        fallen = y[:-1] - y[1:]
        minutes.append(x[1:][fallen > 0])
        units.append(fallen[fallen > 0])
    return stocked, np.concatenate(minutes), np.concatenate(units)


def demand_shares(units: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Share of demand in each hour, from the ``units`` and ``exposure`` of each product (rows) and hour.

    Purchases are taken as Poisson numbers with mean rate(product) * share(hour) * exposure.  For given
    shares the best rates are known, and the likelihood left is concave in the logarithms of the shares,
    so Newton steps lead to its only maximum.
    """
    sold, hourly = units.sum(axis=1), units.sum(axis=0)

    def likelihood(logs: np.ndarray) -> float:
        return hourly @ logs - sold @ np.log(exposure @ np.exp(logs))

    exposure, sold = exposure[sold > 0], sold[sold > 0]
    logs = np.log(hourly / hourly.sum())
    for _ in range(200):
        expected = exposure * np.exp(logs)
        expected /= expected.sum(axis=1, keepdims=True)
        mean = sold @ expected
        slope = hourly - mean
        if np.abs(slope).max() <= 1e-12 * sold.sum():
            break
        # Adding one number to all logarithms changes nothing; the constant fixes their mean.
        bend = np.diag(mean) - expected.T @ (sold[:, None] * expected) + mean.mean()
        step = np.linalg.solve(bend, slope)
        size, now = 1.0, likelihood(logs)
        while size > 1e-9 and not likelihood(logs + size * step) >= now + 1e-4 * size * (slope @ step):
            size /= 2
        if size <= 1e-9:
            break  # as close as rounding allows
        logs = logs + size * step
        logs -= logs.max()
    shares = np.exp(logs)
    return shares / shares.sum()


def latent_demand(stock: DataFrame, keys: DataFrame) -> DataFrame:
    """``units_taken`` and the estimated ``share`` of demand in each ``hour`` of the week, per location.

    ``stock`` holds the stock curves of the location-weeks ``keys``, with their clean ``knots``.  The
    share is of the demand that there would be if no product ever sold out.
    """

    def estimate(curves: pd.DataFrame) -> pd.DataFrame:
        location = curves["location"].iloc[0]
        products = curves.dropna(subset=["product"])
        number = {name: i for i, name in enumerate(sorted(products["product"].unique()))}
        units, exposure = np.full((len(number) + 1, HOURS), PRIOR_UNITS), np.full((len(number) + 1, HOURS), float(HOUR_MINUTES))
        units[:-1], exposure[:-1] = 0, 0
        for (name, _), group in products.groupby(["product", "week_start"]):
            stocked, minutes, sold = minutes_of(map(_knots, group["x"], group["y"]))
            stocked[minutes] = True  # the last unit is sold in the minute in which stock ends
            np.add.at(units[number[name]], minutes // HOUR_MINUTES, sold)
            exposure[number[name]] += stocked.reshape(HOURS, HOUR_MINUTES).sum(axis=1)
        return pd.DataFrame({"location": location, "hour": np.arange(HOURS, dtype=np.int32), "units_taken": units[:-1].sum(axis=0), "share": demand_shares(units, exposure)})

    # A location without curves of a product has a row of its own, so that it is not left out.
    curves = _flat(stock, "product").unionByName(keys.select("location").distinct(), allowMissingColumns=True)
    return curves.groupBy("location").applyInPandas(estimate, "location string, hour int, units_taken double, share double")


def _flat(curves: DataFrame, *columns: str) -> DataFrame:
    """Curves with knots as two arrays.  Columns are named anew, as tables made from the same one can't be grouped together."""
    return curves.select(*(F.col(name).alias(name) for name in (*KEY, *columns)), F.transform("knots", lambda k: k["x"]).alias("x"), F.transform("knots", lambda k: k["y"]).alias("y"))


def _knots(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.column_stack([x, y]).astype(float)


def _all_knots(curves: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minutes and levels of all rows of a table whose columns x and y are lists, and the place after each row's last knot."""
    x, y = (curves[name].combine_chunks() for name in "xy")
    ends = np.cumsum(x.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return x.flatten().to_numpy(), y.flatten().to_numpy(), ends


def units_meanwhile(product: np.ndarray, first: np.ndarray, x: np.ndarray, y: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """For ``count`` products of one week: which ones (missing, bought) can be compared, and the units and expected units of each.

    The curves are given knot by knot: the number of the product, whether a curve begins there, minute and
    level.  ``wanted`` is the demand of each minute.  It is summed over the stretches in which no curve
    enters or leaves stock.
    """
    before = np.where(first, 0.0, np.roll(y, 1))
    turn = (y >= 1).astype(float) - (before >= 1)
    starts = np.unique(np.append(0, x[turn != 0]))
    place = np.searchsorted(starts, x, side="right") - 1
    curves, sold = np.zeros((2, count, len(starts)))
    np.add.at(curves, (product, place), turn)
    np.add.at(sold, (product, place), np.where(first, 0.0, np.maximum(before - y, 0.0)))
    held, amounts = (curves.cumsum(axis=1) > 0).astype(float), np.add.reduceat(wanted, starts)
    whole, part, taken = held @ amounts, ((1 - held) * amounts) @ held.T, (1 - held) @ sold.T
    missing, bought = np.nonzero(~np.eye(count, dtype=bool) & (whole > 0))
    return missing, bought, taken[missing, bought], sold.sum(axis=1)[bought] * part[missing, bought] / whole[bought]


def substitutions(stock: DataFrame, demand: DataFrame) -> DataFrame:
    """How much more of a product ``bought`` is sold while another product ``missing`` is out of stock.

    ``expected`` are the units that would be bought in that time if customers bought ``bought`` at the
    same rate, per demand that meets it in stock, whether ``missing`` is in stock or not.  ``lift`` is
    the ratio of ``units`` to them, null if fewer than 1 was expected.  Products of null are left out.

    Handing over a group takes longer than the work on one week, so a location's weeks of a quarter go together.
    """

    result = pa.schema([("missing", pa.string()), ("bought", pa.string()), ("units", pa.float64()), ("expected", pa.float64())])

    def pairs(curves: pa.Table, profiles: pa.Table) -> pa.Table:
        if not curves.num_rows or not profiles.num_rows:
            return result.empty_table()
        curves = curves.take(pa.array(np.argsort(_days(curves), kind="stable")))
        products, days = curves["product"].combine_chunks().dictionary_encode(), _days(curves)
        number, (x, y, ends) = products.indices.to_numpy(), _all_knots(curves)
        begins = np.append(0, ends[:-1])
        row = np.repeat(np.arange(len(ends)), ends - begins)
        first = np.append(True, row[1:] != row[:-1])[: len(row)]
        demand_x, demand_y, demand_ends = _all_knots(profiles)
        found = []
        for day, i in zip(*np.unique(_days(profiles), return_index=True)):
            low, high = np.searchsorted(days, [day, day + 1])
            if low == high:
                continue
            own, product = np.unique(number[low:high], return_inverse=True)
            knots, points = slice(begins[low], ends[high - 1]), slice(demand_ends[i - 1] if i else 0, demand_ends[i])
            wanted = np.interp(np.arange(WEEK_MINUTES), demand_x[points], demand_y[points])
            missing, bought, *units = units_meanwhile(product[row[knots] - low], first[knots], x[knots], y[knots], wanted, len(own))
            found.append((own[missing], own[bought], *units))
        if not found:
            return result.empty_table()
        missing, bought, units, expected = map(np.concatenate, zip(*found))
        names = [products.dictionary.take(pa.array(side)) for side in (missing, bought)]
        return pa.Table.from_arrays([*names, pa.array(units), pa.array(expected)], schema=result)

    quarter = F.trunc("week_start", "quarter")
    weeks = [_flat(curves, *more).withColumn("quarter", quarter).groupBy("location", "quarter") for curves, more in ((stock.where("product is not null"), ["product"]), (demand, []))]
    found = weeks[0].cogroup(weeks[1]).applyInArrow(pairs, "missing string, bought string, units double, expected double")
    sums = found.groupBy("missing", "bought").agg(F.count("*").alias("weeks"), F.sum("units").alias("units"), F.sum("expected").alias("sum"))
    lift = F.when(F.col("sum") >= 1, F.col("units") / F.col("sum"))
    return sums.select("missing", "bought", "weeks", "units", F.round("sum", 6).alias("expected"), lift.alias("lift"))


def _days(curves: pa.Table) -> np.ndarray:
    """The first day of each row's week as a number."""
    return curves["week_start"].cast(pa.int32()).to_numpy()
