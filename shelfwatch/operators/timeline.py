"""The availability timeline: the scoring core.

For a location-week, availability (the share of products in stock) only
changes where some stock curve crosses the in-stock level, and demand is linear
between the knots of its demand curve.  So the week splits into intervals
``[x, x_to)`` on which availability is constant and demand is ``c + m * j`` for
the j-th minute.  Demand over an interval of n minutes is then exactly
``n * c + m * n * (n - 1) / 2``, and the score is the sum over intervals of
``ratio * demand``: the same as the sum over all 10,080 minutes, in work
proportional to the number of knots.

Plan shape: the minutes at which a curve enters or leaves stock are found
inside each curve row, before curves meet the menu.  Curves are then moved once
to the task of their location-week, still as arrays, and only there expanded to
one row per change for one ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import arrays as A
from shelfwatch.operators.menu import attach_consumption_curves, attach_inventory_curves
from shelfwatch.schemas import KEY, WEEK_MINUTES, require_columns


def keyed(df: DataFrame) -> DataFrame:
    """Rows with a non-null location and week_start."""
    return df.where(F.col("location").isNotNull() & F.col("week_start").isNotNull())


def stock_curves(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Attached stock curves with their clean knots: one row per curve and location-week.

    ``turns`` holds the minutes at which the curve enters and leaves stock.  They are found before the
    curves are attached, so a query that needs only them moves no knots.
    """
    turned = curves.withColumn("knots", A.clean_knots("x", "y")).withColumn("turns", A.stock_turns("knots"))
    return keyed(attach_inventory_curves(menu, turned, "x", "y", "turns")).select(
        *KEY,
        "inventory_curve_id",
        "product",
        "consumption_profile_curve_id",
        "x",
        "turns",
        A.clean_knots("x", "y").alias("knots"),
    )


def demand_curves(menu: DataFrame, curves: DataFrame) -> DataFrame:
    """Attached demand curves with their clean knots."""
    return keyed(attach_consumption_curves(menu, curves)).select(
        *KEY, "consumption_profile_curve_id", A.clean_knots("x", "y").alias("knots")
    )


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` moved to the task of their key (location and week), in as many parts as the session shuffles to.

    Arrays are small until they are expanded.  The given number keeps Spark from merging parts by the
    small size, which would give the tasks that expand them too much to hold.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *(key or KEY))


def spread_of(rows: DataFrame, keys: DataFrame, *key: str) -> DataFrame:
    """The rows of ``keys``, spread as by ``spread``.

    Spark looks for the keys before it moves the rows.  If there are too many keys to send to all tasks,
    that search decides the number of parts, so the keys are given the same one.
    """
    key = key or KEY
    return spread(rows, *key).join(spread(keys.select(*key), *key), [*key], "left_semi")


def products_per_key(stock: DataFrame, key: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Distinct non-null products of each location-week's stock curves (their total weight, if weighted)."""
    key = key or KEY
    counted = F.count("product") if weight is None else F.sum(F.when(F.col("product").isNotNull(), F.col(weight))).cast("double")
    distinct = stock.select(*key, "product", *([weight] if weight else [])).repartition(*key).distinct()
    return distinct.groupBy(*key).agg(counted.alias("products"))


def _changes(weight: str | None) -> Column:
    """Changes of a distributed row, whichever kind of row it is: ``array<struct<x, d, y0, m, units>>``."""
    step = "IF(i % 2 = 0, 1, -1)" + (f" * {weight}" if weight else "")
    none = "CAST(NULL AS DOUBLE)"
    return F.expr(
        "CASE WHEN turns IS NOT NULL THEN "
        f"transform(turns, (x, i) -> named_struct('x', x, 'd', {step}, 'y0', {none}, 'm', {none}, 'units', {none})) "
        "WHEN levels IS NOT NULL THEN "
        f"transform(minutes, (x, i) -> named_struct('x', x, 'd', NULL, 'y0', get(levels, i), 'm', coalesce(try_divide("
        f"get(levels, i + 1) - get(levels, i), CAST(get(minutes, i + 1) - x AS DOUBLE)), 0D), 'units', {none})) "
        "ELSE "
        f"transform(minutes, (x, i) -> named_struct('x', x, 'd', NULL, 'y0', {none}, 'm', {none}, 'units', get(units, i))) END"
    )


def timeline(
    stock: DataFrame,
    demand: DataFrame,
    keys: DataFrame,
    extra_points: DataFrame | None = None,
    all_breakpoints: bool = False,
    key: list[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Intervals of constant availability and linear demand for every key in ``keys``.

    Columns: location, week_start, x, x_to, in_stock, products, ratio, c, m,
    demand.  ``ratio`` is null when the key has no counted product; ``c`` is
    demand at minute x and ``m`` its slope; ``demand`` is the sum over the
    interval's minutes.  ``extra_points`` (location, week_start, x) adds
    interval boundaries, for example at day starts; x is a minute or an array
    of minutes.  If it has ``units`` of the same form, the timeline has a
    column ``units`` with their sum up to and including minute x.  With
    ``all_breakpoints`` every knot of a stock curve is a boundary.

    ``key`` extends the location-week with further columns present in
    ``stock``, ``demand`` and ``keys`` (for example a product category), and
    ``weight`` names a stock column by which each curve counts instead of 1.
    ``stock`` and ``demand`` may hold other keys too, which are left out.
    """
    key = key or KEY
    weights = [weight] if weight else []
    require_columns(stock, [*key, "x", "product", "turns", *weights], "stock curves")
    require_columns(demand, [*key, "knots"], "demand curves")
    require_columns(keys, key, "keys")
    rows = stock.select(*key, *weights, "turns").where(F.size("turns") > 0).unionByName(
        demand.select(
            *key, F.transform("knots", lambda k: k["x"]).alias("minutes"), F.transform("knots", lambda k: k["y"]).alias("levels")
        ),
        allowMissingColumns=True,
    )
    points = [] if extra_points is None else [extra_points]
    if all_breakpoints:
        points.append(stock.select(*key, F.array_compact("x").alias("x")))
    summed = extra_points is not None and "units" in extra_points.columns
    for more in points:
        lists = dict(more.dtypes)["x"].startswith("array")
        columns = {"minutes": "x", "units": "units"} if "units" in more.columns else {"minutes": "x"}
        more = more.select(*key, *((F.col(c) if lists else F.array(c)).alias(name) for name, c in columns.items()))
        rows = rows.unionByName(more, allowMissingColumns=True)
    if not summed:
        rows = rows.withColumn("units", F.lit(None).cast("array<double>"))
    placed = spread_of(rows, keys, *key)
    changes = placed.select(*key, F.inline(_changes(weight)))
    # All changes of a minute count at once; the last row of a minute stands for it.
    ordered = Window.partitionBy(*key).orderBy("x")
    through = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_stock = F.coalesce(F.sum("d").over(through), F.lit(0))
    steps = changes.select(
        *key,
        "x",
        F.lead("x", 1, WEEK_MINUTES).over(ordered).alias("x_to"),
        (in_stock.cast("double") if weight else in_stock.cast("bigint")).alias("in_stock"),
        F.last(F.when(F.col("y0").isNotNull(), F.struct("x", "y0", "m")), ignorenulls=True).over(through).alias("seg"),
        *([F.coalesce(F.sum("units").over(through), F.lit(0.0)).alias("units")] if summed else []),
    ).where(F.col("seg").isNotNull() & (F.col("x") >= 0) & (F.col("x") < F.col("x_to")) & (F.col("x") < WEEK_MINUTES))
    n = F.col("x_to") - F.col("x")
    c = F.col("seg.y0") + F.col("seg.m") * (F.col("x") - F.col("seg.x"))
    return steps.join(products_per_key(stock, key, weight), key, "left").select(
        *key,
        "x",
        "x_to",
        "in_stock",
        "products",
        F.try_divide(F.col("in_stock").cast("double"), F.nullif(F.col("products"), F.lit(0))).alias("ratio"),
        c.alias("c"),
        F.col("seg.m").alias("m"),
        A.segment_sum(n, c, F.col("seg.m")).alias("demand"),
        *(["units"] if summed else []),
    )


def with_cumulative_demand(tl: DataFrame) -> DataFrame:
    """Adds ``cum``, demand over all minutes before the interval, and ``cum_to``, through its end."""
    ordered = Window.partitionBy(*KEY).orderBy("x")
    through = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return tl.withColumn("cum_to", F.sum("demand").over(through)).withColumn(
        "cum", F.coalesce(F.lag("cum_to").over(ordered), F.lit(0.0))
    )


def demand_clock(tl: DataFrame) -> DataFrame:
    """(location, week_start, x, cum): demand before minute x at each interval start and at the week's end."""
    cumulative = with_cumulative_demand(tl)
    starts = cumulative.select(*KEY, "x", "cum")
    ends = cumulative.where(F.col("x_to") == WEEK_MINUTES).select(
        *KEY, F.col("x_to").alias("x"), F.col("cum_to").alias("cum")
    )
    return starts.unionByName(ends)


def score(tl: DataFrame, keys: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Demand-weighted availability per key; 0.0 where no product is in the timeline."""
    key = key or KEY
    require_columns(tl, [*key, "ratio", "demand"], "timeline")
    sums = tl.groupBy(*key).agg(
        F.sum(F.coalesce(F.col("ratio"), F.lit(0.0)) * F.col("demand")).alias("qos")
    )
    return keys.select(*key).join(sums, key, "left").select(
        *key, F.coalesce(F.col("qos"), F.lit(0.0)).alias("qos")
    )
