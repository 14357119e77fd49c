"""Availability views of scored location-weeks: breakpoints, minutes and intervals.

All of them derive from the stock and demand curves of the location-weeks a
``Scoring`` run scores, so they agree with the score by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import arrays as A
from shelfwatch.operators import timeline as TL
from shelfwatch.schemas import DAY_MINUTES, HOUR_MINUTES, KEY, LAST_MINUTE, WEEK_MINUTES

CURVE = [*KEY, "product", "inventory_curve_id"]


def stock_steps(stock: DataFrame) -> DataFrame:
    """(location, week_start, x, x_to, in_stock) at every stock breakpoint, missing values included.

    Curves are distributed by location-week as arrays and only then expanded, so no event row moves.
    """
    events = F.expr(
        "concat(transform(coalesce(turns, array()), (t, i) -> named_struct('x', t, 'd', IF(i % 2 = 0, 1, -1))), "
        "transform(array_distinct(array_compact(x)), t -> named_struct('x', t, 'd', 0)))"
    )
    curves = TL.spread(stock.select(*KEY, "turns", "x"))
    # All events of a minute count at once; the last row of a minute stands for it.
    ordered = Window.partitionBy(*KEY).orderBy("x")
    return curves.select(*KEY, F.inline(events)).select(
        *KEY,
        "x",
        F.lead("x", 1, WEEK_MINUTES).over(ordered).alias("x_to"),
        F.sum("d").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint")
        .alias("in_stock"),
    ).where("x <> x_to")


def in_stock_counts(stock: DataFrame) -> DataFrame:
    """Stock curves in stock at each stock breakpoint of a location-week."""
    return stock_steps(stock).select(*KEY, "x", "in_stock")


def availability_breakpoints(stock: DataFrame) -> DataFrame:
    """Availability as a step function: ratio from each stock breakpoint to the next."""
    counted = TL.products_per_key(stock)
    return stock_steps(stock).join(counted, KEY).select(
        *KEY,
        F.col("x").alias("x_from"),
        "x_to",
        "in_stock",
        "products",
        F.try_divide(F.col("in_stock").cast("double"), F.nullif("products", F.lit(0))).alias("ratio"),
    )


def inventory_breakpoint_grid(stock: DataFrame) -> DataFrame:
    """Every stock curve's level at every stock breakpoint of its location-week.

    The breakpoints of a key (at most 10,080 distinct minutes) are joined to
    each of its curves as one array.  A curve's levels are laid out by minute
    inside its row, so each breakpoint finds its level by position: the work
    is bounded by the minutes of the week for each curve, and no output row is
    sorted or moved between tasks.
    """
    curve = [*KEY, "inventory_curve_id", "product", "consumption_profile_curve_id"]
    points = stock.select(*KEY, F.array_distinct("x").alias("x")).repartition(*KEY).select(*KEY, F.explode("x").alias("x"))
    breakpoints = points.where(F.col("x").isNotNull()).distinct().groupBy(*KEY).agg(F.collect_list("x").alias("points"))
    levels = stock.select(*curve, "knots").repartition(*KEY).join(breakpoints, KEY).select(
        *curve, "points", A.minute_levels("knots").alias("levels")
    )
    return levels.select(*curve, "levels", F.explode("points").alias("x")).select(
        *KEY, "x", "inventory_curve_id", "product", "consumption_profile_curve_id", F.get("levels", F.col("x")).alias("y")
    )


def minute_grid(demand: DataFrame) -> DataFrame:
    """One row per minute of the week for every scored demand curve, distributed by location-week."""
    curves = demand.select("location", "consumption_profile_curve_id", "week_start").repartition(*KEY)
    return curves.select("*", F.explode(A.week_minutes()).alias("x"))


def consumption_minutes(demand: DataFrame, *kept: str) -> DataFrame:
    """Demand interpolated linearly to every minute between the curve's knots.

    The curves are distributed by location-week before they are expanded, so
    each minute row is made in its location-week's partition and per-key work
    on the minute table needs no shuffle of minute rows.

    ``kept`` names arrays with a value for each minute of the week, such as a
    packed ``availability_ratio_minutes``; each row gets the value of its
    minute.  Such curves are already distributed and stay where they are.
    """
    pieces = F.expr(
        "transform(knots, (k, i) -> named_struct('x0', k.x, 'y0', k.y, "
        f"'x1', coalesce(get(knots, i + 1).x, {WEEK_MINUTES}), 'y1', get(knots, i + 1).y))"
    )
    curve = ["location", "consumption_profile_curve_id", "week_start"]
    placed = demand if kept else demand.repartition(*KEY)
    exploded = placed.select(*curve, *kept, F.explode(pieces).alias("p")).select(
        *curve, *kept, "p", F.explode(F.sequence(F.col("p.x0"), F.col("p.x1") - 1)).alias("x")
    )
    value = F.when(F.col("p.y1").isNull(), F.col("p.y0")).otherwise(
        F.col("p.y0")
        + (F.col("p.y1") - F.col("p.y0")) * (F.col("x") - F.col("p.x0")) / (F.col("p.x1") - F.col("p.x0"))
    )
    return exploded.where(F.col("x").between(0, LAST_MINUTE)).select(
        *curve, "x", value.alias("consumption_y"), *(F.get(name, F.col("x")).alias(name) for name in kept)
    )


def availability_ratio_minutes(stock: DataFrame, demand: DataFrame, packed: bool = False) -> DataFrame:
    """Share of products in stock at every minute; null without a stock curve or a counted product.

    As in ``consumption_minutes``, the steps are distributed by location-week
    before they are expanded to minutes.  With ``packed`` the rows are those of
    ``demand``, and ``pa_ratio`` is an array of the ratios of all minutes.
    """
    steps = availability_breakpoints(stock).groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("x_from").alias("x"), F.col("ratio").alias("y")))).alias("steps")
    )
    curves = demand.repartition(*KEY).join(steps, KEY, "left")
    ratios = F.coalesce(A.minute_levels("steps"), F.array_repeat(F.lit(None).cast("double"), WEEK_MINUTES))
    if packed:
        return curves.select(*demand.columns, ratios.alias("pa_ratio"))
    return curves.select("location", "consumption_profile_curve_id", "week_start", F.posexplode(ratios).alias("x", "pa_ratio"))


def score_from_minutes(minutes: DataFrame) -> DataFrame:
    """The dense route to the score: the sum of ratio times demand over the minutes of each location-week."""
    return minutes.groupBy(*KEY).agg(
        F.coalesce(F.sum(F.coalesce("pa_ratio", F.lit(0.0)) * F.col("consumption_y")), F.lit(0.0)).alias("qos")
    )


def weekly_demand_totals(demand: DataFrame) -> DataFrame:
    """(location, week_start, consumption_profile_curve_id, total): a curve's demand over the week.

    Summed piece by piece inside the curve row, with no shuffle.
    """
    total = F.expr(
        "aggregate(transform(knots, (k, i) -> named_struct('x0', k.x, 'y0', k.y, "
        f"'x1', coalesce(get(knots, i + 1).x, {WEEK_MINUTES}), 'y1', coalesce(get(knots, i + 1).y, k.y))), "
        "CAST(0 AS DOUBLE), (acc, p) -> acc + (p.x1 - p.x0) * p.y0 "
        "+ IF(p.x1 - p.x0 > 1, (p.y1 - p.y0) / (p.x1 - p.x0) * (p.x1 - p.x0) * (p.x1 - p.x0 - 1) / 2, 0))"
    )
    return demand.select(*KEY, "consumption_profile_curve_id", total.alias("total"))


def boundaries(keys: DataFrame, step: int) -> DataFrame:
    """(location, week_start, x) at every multiple of ``step`` minutes."""
    return keys.select(*KEY, F.explode(F.sequence(F.lit(0), F.lit(LAST_MINUTE), F.lit(step))).alias("x"))


def daily_scores(tl_days: DataFrame) -> DataFrame:
    """Score and demand per day, from a timeline split at day starts."""
    return tl_days.groupBy(*KEY, F.floor(F.col("x") / DAY_MINUTES).cast("int").alias("day")).agg(
        F.sum(F.coalesce("ratio", F.lit(0.0)) * F.col("demand")).alias("day_qos"),
        F.sum("demand").alias("day_demand"),
    )


def hourly_profile(tl_hours: DataFrame) -> DataFrame:
    """Mean availability and demand per hour, from a timeline split at hour starts."""
    minutes = F.col("x_to") - F.col("x")
    return tl_hours.groupBy(*KEY, F.floor(F.col("x") / HOUR_MINUTES).cast("int").alias("hour")).agg(
        (F.sum(F.col("ratio") * minutes) / HOUR_MINUTES).alias("mean_ratio"),
        F.sum("demand").alias("demand"),
    )


def empty_fridge_intervals(tl: DataFrame) -> DataFrame:
    """Maximal runs of minutes with no stock curve in stock, and the demand in them."""
    ordered = Window.partitionBy(*KEY).orderBy("x")
    empty = F.col("in_stock") == 0
    runs = tl.withColumn(
        "run",
        F.sum(F.when(empty != F.coalesce(F.lag(empty).over(ordered), F.lit(False)), 1).otherwise(0)).over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return (
        runs.where(empty)
        .groupBy(*KEY, "run")
        .agg(
            F.min("x").alias("start_minute"),
            F.max("x_to").alias("end_minute"),
            F.sum("demand").alias("demand_share"),
        )
        .select(
            *KEY,
            "start_minute",
            "end_minute",
            (F.col("end_minute") - F.col("start_minute")).alias("minutes"),
            "demand_share",
        )
    )


def stock_runs(stock: DataFrame) -> DataFrame:
    """Maximal in-stock and out-of-stock runs of each stock curve over the week.

    Columns: location, week_start, product, inventory_curve_id, in_stock
    (boolean), start_minute, end_minute.  Built inside each curve row from its
    transitions: the curve is out of stock until its first +1.
    """
    runs = F.expr(
        "filter(transform(concat(array(named_struct('x', 0, 'd', -1)), transitions), (e, i) -> "
        "named_struct('in_stock', e.d > 0, 'start_minute', e.x, "
        f"'end_minute', coalesce(get(concat(array(named_struct('x', 0, 'd', -1)), transitions), i + 1).x, {WEEK_MINUTES}))), "
        "r -> r.start_minute < r.end_minute)"
    )
    return stock.select(*CURVE, A.stock_transitions("knots").alias("transitions")).select(
        *CURVE, F.inline(runs)
    )


def runs_with_demand(runs: DataFrame, tl: DataFrame) -> DataFrame:
    """Adds ``demand_share``: demand over each run's minutes, from a timeline split at the runs' ends."""
    clock = TL.demand_clock(tl)
    start = clock.select(*KEY, F.col("x").alias("start_minute"), F.col("cum").alias("cum_start"))
    end = clock.select(*KEY, F.col("x").alias("end_minute"), F.col("cum").alias("cum_end"))
    return (
        runs.join(start, [*KEY, "start_minute"])
        .join(end, [*KEY, "end_minute"])
        .withColumn("demand_share", F.col("cum_end") - F.col("cum_start"))
        .drop("cum_start", "cum_end")
    )


def run_points(runs: DataFrame) -> DataFrame:
    """Run boundaries as timeline split points."""
    return runs.select(*KEY, F.col("start_minute").alias("x")).unionByName(
        runs.select(*KEY, F.col("end_minute").alias("x"))
    ).where(F.col("x") < WEEK_MINUTES)


def restock_events(stock: DataFrame) -> DataFrame:
    """Knots whose level is above the level of the knot before them."""
    rises = F.expr(
        "filter(transform(knots, (k, i) -> named_struct('x', k.x, "
        "'from_level', IF(i = 0, CAST(NULL AS DOUBLE), get(knots, i - 1).y), 'to_level', k.y)), "
        "e -> e.from_level IS NOT NULL AND e.to_level > e.from_level)"
    )
    return stock.select(*CURVE, F.inline(rises))


def demand_percentiles(tl: DataFrame) -> DataFrame:
    """For p = 1..100, the first minute by which p% of the week's demand has fallen, and availability then.

    Each interval of the timeline finds the percentiles that are reached in it: those above all demand
    before it and not above the demand through its end.  The minute inside the interval is solved from the
    arithmetic series.  All of it happens where the week's intervals are.
    """
    ordered = Window.partitionBy(*KEY).orderBy("x")
    before = F.max("cum_to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    reached = TL.with_cumulative_demand(tl).select(
        "*", F.coalesce(before, F.lit(float("-inf"))).alias("before"), F.max("cum_to").over(Window.partitionBy(*KEY)).alias("total")
    ).where("total > 0 and cum_to > before")
    # A little more than the percentiles between the two ends; the exact level decides.
    first = F.greatest(F.lit(1), F.floor(100 * F.greatest("before", F.lit(0.0)) / F.col("total")).cast("int"))
    final = F.least(F.lit(100), F.ceil(100 * F.col("cum_to") / F.col("total")).cast("int") + 1)
    found = reached.where(first <= final).select(
        *KEY, F.struct("x", "x_to", "c", "m", "cum", "ratio").alias("piece"), "before", "cum_to", "total",
        F.explode(F.sequence(first, final)).alias("percentile"),
    ).withColumn("level", F.col("percentile") / 100.0 * F.col("total") * (1 - 1e-12)).where("before < level and level <= cum_to")
    # Smallest u >= 1 with u * c + m * u * (u - 1) / 2 >= rest, where rest is
    # the demand still needed inside the interval; the minute is x + u - 1.
    rest = F.col("level") - F.col("piece.cum")
    c = F.col("piece.c")
    m = F.col("piece.m")
    linear = c - m / 2.0
    disc = F.sqrt(F.greatest(linear * linear + 2.0 * m * rest, F.lit(0.0)))
    root = (
        F.when(rest <= 0, F.lit(1.0))
        .when(linear > 0, 2.0 * rest / (linear + disc))
        .otherwise(F.try_divide(disc - linear, m))
    )
    guess = F.greatest(
        F.lit(1), F.least(F.ceil(F.coalesce(root, F.lit(1.0))), F.col("piece.x_to") - F.col("piece.x"))
    )
    solved = found.withColumn("u0", guess.cast("long"))

    def reaches(u):
        return F.col("piece.cum") + (u * c + m * u * (u - 1) / 2.0) >= F.col("level")

    n = F.col("piece.x_to") - F.col("piece.x")
    u = F.col("u0")
    best = (
        F.when((u - 2 >= 1) & reaches(u - 2), u - 2)
        .when((u - 1 >= 1) & reaches(u - 1), u - 1)
        .when(reaches(u), u)
        .when((u + 1 <= n), u + 1)
        .otherwise(u)
    )
    return solved.select(
        *KEY,
        "percentile",
        (F.col("piece.x") + best - 1).cast("int").alias("minute"),
        F.col("piece.ratio").alias("ratio"),
    )
