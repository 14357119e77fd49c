"""Small hand-built menus and curves for tests.

Every location and product name here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from shelfwatch.schemas import CURVES, LAST_MINUTE, MENU_DAYS, WEEK_MINUTES

WEEK = dt.date(2025, 3, 3)
FLAT = 1.0 / WEEK_MINUTES


def menu(spark, rows):
    """rows: (location, product, inventory_curve_id, consumption_profile_curve_id[, date])."""
    full = [(r[4] if len(r) > 4 else WEEK, r[0], r[1], r[2], r[3]) for r in rows]
    return spark.createDataFrame(full, MENU_DAYS)


def curves(spark, rows):
    """rows: (curve_id, curve_type, x, y[, week_start])."""
    full = [(r[0], r[1], r[4] if len(r) > 4 else WEEK, r[2], r[3]) for r in rows]
    return spark.createDataFrame(full, CURVES)


def stock(curve_id, steps, week=WEEK):
    """An inventory curve from ``{minute: level}``, repeating the last level at the last minute."""
    xs = sorted(steps)
    ys = [None if steps[x] is None else float(steps[x]) for x in xs]
    if xs[-1] != LAST_MINUTE:
        xs.append(LAST_MINUTE)
        ys.append(ys[-1])
    return (curve_id, "inventory", xs, ys, week)


def flat_demand(curve_id, scale=1.0, week=WEEK):
    return (curve_id, "consumption_profile", [0, LAST_MINUTE], [FLAT * scale, FLAT * scale], week)


def scores_of(df):
    """{(location, week_start): qos} of a score DataFrame."""
    return {(r["location"], r["week_start"]): r["qos"] for r in df.collect()}


def data_dir(sf: str) -> str:
    """Folder of one scale of the given tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
