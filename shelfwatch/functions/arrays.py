"""Column expressions over curves stored as parallel ``x`` / ``y`` arrays.

All of them are native Spark SQL (higher-order functions over arrays), so a
curve is processed inside its own row: no shuffle and no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.schemas import LAST_MINUTE, WEEK_MINUTES


def _sql(text: str) -> Column:
    return F.expr(text)


def size0(col: str) -> Column:
    """Array size with a null array counting as 0."""
    return _sql(f"IF({col} IS NULL, 0, size({col}))")


def missing_values(col: str = "y") -> Column:
    """Number of null or NaN elements."""
    return _sql(f"size(filter({col}, v -> v IS NULL OR isnan(v)))")


def repeated_minutes(col: str = "x") -> Column:
    """Size of the array minus its number of distinct values."""
    return _sql(f"size({col}) - size(array_distinct({col}))")


def values_repeated(col: str = "x") -> Column:
    """Number of distinct values occurring more than once: one pass over the sorted array."""
    return _sql(
        f"aggregate(sort_array({col}), named_struct('p', CAST(NULL AS INT), 'c', false, 'n', 0), "
        "(acc, v) -> IF(v = acc.p, named_struct('p', v, 'c', true, 'n', acc.n + IF(acc.c, 0, 1)), "
        "named_struct('p', v, 'c', false, 'n', acc.n)), acc -> acc.n)"
    )


def is_unsorted(col: str = "x") -> Column:
    """True when some element is smaller than the one before it."""
    return _sql(
        f"coalesce(exists(sequence(1, greatest(size({col}) - 1, 1)), "
        f"i -> i < size({col}) AND get({col}, i) < get({col}, i - 1)), false)"
    )


def bad_endpoints(col: str = "x") -> Column:
    """True unless the minutes span the whole week: least 0 and greatest LAST_MINUTE."""
    return _sql(
        f"coalesce(size({col}), 0) = 0 OR NOT (array_min({col}) <=> 0) "
        f"OR NOT (array_max({col}) <=> {LAST_MINUTE})"
    )


def missing_end_value(x: str = "x", y: str = "y") -> Column:
    """True when a knot at minute 0 or LAST_MINUTE has a null or NaN value.

    A knot exists at position i only where both arrays have an element.
    """
    return _sql(
        f"{x} IS NOT NULL AND {y} IS NOT NULL AND "
        f"coalesce(exists(sequence(0, greatest(least(size({x}), size({y})) - 1, 0)), "
        f"i -> i < least(size({x}), size({y})) AND get({x}, i) IN (0, {LAST_MINUTE}) "
        f"AND (get({y}, i) IS NULL OR isnan(get({y}, i)))), false)"
    )


def clean_knots(x: str = "x", y: str = "y") -> Column:
    """Knots with a value, ordered by minute: ``array<struct<x:int, y:double>>``.

    Knots whose value is null or NaN are dropped; an unequal tail is dropped
    with them, as it has no value.
    """
    return _sql(
        f"sort_array(filter(arrays_zip({x}, {y}), "
        f"k -> k.{x} IS NOT NULL AND k.{y} IS NOT NULL AND NOT isnan(k.{y})))"
    )


def stock_transitions(knots: str = "knots") -> Column:
    """Minutes at which a stock step function enters (+1) or leaves (-1) stock.

    ``knots`` must be clean knots.  In stock means a level of at least 1, and a
    curve is out of stock before its first knot.
    """
    return _sql(
        f"filter(transform({knots}, (k, i) -> named_struct('x', k.x, 'd', "
        f"CAST(k.y >= 1 AS INT) - IF(i = 0, 0, CAST(get({knots}, i - 1).y >= 1 AS INT)))), "
        f"e -> e.d <> 0)"
    )


def stock_turns(knots: str = "knots") -> Column:
    """Minutes at which a stock step function enters stock, leaves it, enters it again and so on.

    The minutes of ``stock_transitions`` alone: the first turn is into stock, and directions alternate.
    """
    return _sql(
        f"transform(filter({knots}, (k, i) -> (k.y >= 1) <> (i > 0 AND get({knots}, i - 1).y >= 1)), k -> k.x)"
    )


def minute_levels(knots: str = "knots") -> Column:
    """Value of a step function at each minute of the week: null before the first knot, then that of the last one.

    ``knots`` are structs of ``x`` and ``y`` in order of x, within the week.
    """
    steps = f"concat(array(named_struct('x', 0, 'y', CAST(NULL AS DOUBLE))), {knots})"
    return _sql(
        f"flatten(transform({steps}, (k, i) -> "
        f"array_repeat(k.y, coalesce(get({knots}, i).x, {WEEK_MINUTES}) - k.x)))"
    )


def segment_sum(n: Column, c: Column, m: Column) -> Column:
    """Sum of ``c + m * j`` for j = 0 .. n - 1: demand over n whole minutes."""
    return n * c + m * n * (n - 1) / 2.0


def week_minutes() -> Column:
    """The array 0 .. LAST_MINUTE."""
    return F.sequence(F.lit(0), F.lit(WEEK_MINUTES - 1))
