"""Column expressions on whole texts, all run by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def covered(starts: Column, length: int) -> Column:
    """Places covered by spans of one length, given their starts in ascending order."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        starts,
        nothing,
        lambda seen, at: F.struct((at + length).alias("end"), (seen.n + at + length - F.greatest(seen.end, at)).alias("n")),
        lambda seen: seen.n,
    )


def scan(values: Column, zero: Column, op: Callable[[Column, Column], Column]) -> Column:
    """What ``op`` makes of all values before each one, from ``zero`` on.

    Values are taken in blocks, since a growing array is copied with each value added to it.
    """
    block = 256

    def before(part: Column, first: Column) -> Column:
        every = F.aggregate(part, F.array(first), lambda seen, x: F.concat(seen, F.array(op(F.element_at(seen, -1), x))))
        return F.slice(every, 1, F.size(part))

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda part: F.aggregate(part, zero, op))
        return let(before(totals, zero), lambda firsts: F.flatten(F.transform(blocks, lambda part, i: before(part, F.get(firsts, i)))))

    cut = let(values, lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int")), lambda i: F.slice(v, i * block + 1, block)))
    return let(cut, joined)


def matches(text: Column, pattern: str, around: int = 40) -> Column:
    """Non-overlapping matches of a pattern from the left: ``start``, ``end``, ``found``, ``before``, ``after``.

    Places count code points from 0, ``end`` is exclusive.  ``before`` and ``after`` hold up to
    ``around`` characters next to the match.
    """

    def placed(found: Column, gaps: Column) -> Column:
        sizes = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: (F.length(m) + F.length(gap)).cast("bigint"))

        def rows(starts: Column) -> Column:
            return F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(starts, i) + F.length(F.get(gaps, i))).alias("start"),
                    (F.get(starts, i) + F.length(F.get(gaps, i)) + F.length(m)).alias("end"),
                    m.alias("found"),
                    F.right(F.get(gaps, i), F.lit(around)).alias("before"),
                    F.left(F.get(gaps, i + 1), F.lit(around)).alias("after"),
                ),
            )

        return let(scan(sizes, F.lit(0).cast("bigint"), lambda a, b: a + b), rows)

    none = "array<struct<start:bigint,end:bigint,found:string,before:string,after:string>>"
    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(every, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda gaps: placed(m, gaps))).otherwise(F.array().cast(none)))
