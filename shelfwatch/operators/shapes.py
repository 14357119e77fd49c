"""Groups of location-weeks whose customers buy at similar times.

A location-week is described by the minutes at which each percentile of its demand has fallen.  The
distance of two descriptions is then the least average time by which purchases would have to move to turn
one week's demand into the other's (for squared times), whatever the scale of the demand.  Groups are found
by k-means: a bounded sample gives the first centres, all location-weeks the final ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.schemas import KEY
from shelfwatch.session import ensure_checkpoint_dir

PERCENTILES = 99
#: Members may be this much farther from their own centre than from the nearest.
SLACK = 1.01


def distances(shapes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Root of the mean squared difference of each shape to each centre."""
    return np.stack([np.sqrt(((shapes - centre) ** 2).mean(axis=1)) for centre in centres], axis=1)


def first_centres(sample: np.ndarray, count: int, starts: int = 20, seed: int = 1) -> np.ndarray:
    """The best of several k-means runs over a sample with at least ``count`` different shapes."""
    draw = np.random.default_rng(seed)
    best, least = None, np.inf
    for _ in range(starts):
        centres = sample[draw.integers(len(sample), size=1)].astype(float)
        while len(centres) < count:  # far shapes are likelier to be the next centre
            far = distances(sample, centres).min(axis=1) ** 2
            centres = np.vstack([centres, sample[draw.choice(len(sample), p=far / far.sum())]])
        for _ in range(100):
            found = distances(sample, centres)
            group = found.argmin(axis=1)
            new = np.array([sample[group == i].mean(axis=0) if (group == i).any() else sample[found.min(axis=1).argmax()] for i in range(count)])
            if np.array_equal(new, centres):
                break
            centres = new
        cost = (distances(sample, centres).min(axis=1) ** 2).sum()
        if cost < least:
            best, least = centres, cost
    return best


def demand_groups(percentiles: DataFrame, count: int = 6, sample: int = 2000) -> DataFrame:
    """``group_id`` (1 for the largest group) and ``distance`` to the group's mean for every location-week.

    ``percentiles`` needs ``location``, ``week_start``, ``percentile`` and ``minute``.  There are fewer than
    ``count`` groups if there are fewer different descriptions.  The order of rows does not matter: the
    sample is taken by hash, and sums of whole minutes are exact.
    """
    ensure_checkpoint_dir(percentiles.sparkSession)
    points = percentiles.where(F.col("percentile") <= PERCENTILES).groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("percentile", "minute"))).alias("points"))
    weeks = points.select(*KEY, F.transform("points", lambda p: p["minute"]).alias("shape")).checkpoint()
    different = [row["shape"] for row in weeks.select("shape").distinct().orderBy(F.xxhash64("shape")).limit(count).collect()]
    if not different:
        return weeks.select(*KEY, F.lit(None).cast("int").alias("group_id"), F.lit(None).cast("double").alias("distance"))
    some = [row["shape"] for row in weeks.orderBy(F.xxhash64("shape", *KEY)).limit(sample).collect()]
    now = first_centres(np.array(different + some), len(different))
    before = now
    means = F.array(*(F.avg(F.get("shape", F.lit(i))) for i in range(PERCENTILES)))
    while True:
        placed = _placed(weeks, before, now)
        rows = placed.groupBy("nearest").agg(means.alias("mean"), F.max("ratio").alias("ratio"), F.max(F.struct("least", "shape")).alias("far")).collect()
        if before is not now and max(row["ratio"] for row in rows) <= SLACK:
            break
        new = np.tile(np.array(max(row["far"] for row in rows)["shape"], dtype=float), (len(now), 1))  # for groups left empty
        for row in rows:
            new[row["nearest"]] = row["mean"]
        before, now = now, new
    sizes = placed.groupBy("own").agg(F.count("*").alias("size"))
    ranks = sizes.select("own", F.row_number().over(Window.orderBy(F.col("size").desc(), "own")).alias("group_id"))  # one row per group
    return placed.join(ranks, "own").select(*KEY, "group_id", "distance")


def _placed(weeks: DataFrame, before: np.ndarray, now: np.ndarray) -> DataFrame:
    """Each location-week with its group by the centres ``before`` and its distances to the centres ``now``.

    ``now`` are the means of the groups by ``before``, so ``own`` and ``distance`` are final once no
    ``ratio`` of the own to the least distance is above the slack.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            shapes = batch.column("shape").flatten().to_numpy().reshape(batch.num_rows, PERCENTILES)
            own, found = distances(shapes, before).argmin(axis=1), distances(shapes, now)
            distance, least = found[np.arange(len(own)), own], found.min(axis=1)
            ratio = np.divide(distance, least, out=np.where(distance > 0, np.inf, 1.0), where=least > 0)
            columns = [pa.array(own.astype(np.int32)), pa.array(found.argmin(axis=1).astype(np.int32)), *map(pa.array, (distance, least, ratio))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "own", "nearest", "distance", "least", "ratio"])

    return weeks.mapInArrow(place, "location string, week_start date, shape array<int>, own int, nearest int, distance double, least double, ratio double")
