"""Documents drawn at random, those that resemble a target set more often.

Words, and runs of them, fall into buckets by their hash.  The gain of a bucket says how much more
common it is in the target than in the corpus, and a document weighs as much as the gains of all its
features.  The highest sums of weight and Gumbel noise are a draw without replacement in which chances
grow with the exponential of the weights.

The draw does not sort the corpus.  A quickselect finds the last key drawn: some random keys of the rows
still in question are pivots, Spark counts the rows below, at and above each, and only the gap that
holds the wanted key goes on.  Only the rows drawn are sorted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import plain_words, slices
from shelfwatch.session import ensure_checkpoint_dir


def feature_buckets(text: bytes | None, run: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of the features, for each piece of a text.

    Features are all runs of 1 to ``run`` neighbouring words, joined by one space.
    """
    before: list[bytes] = []
    for words in plain_words(text):
        found = [np.fromiter(map(crc32, words), np.int64, len(words))]
        for size in range(2, run + 1):
            row = before[1 - size :] + words
            found.append(np.fromiter(map(crc32, map(b" ".join, zip(*(row[i:] for i in range(size)), strict=False))), np.int64))
        before = (before + words)[1 - run :] if run > 1 else []
        yield len(words), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, run: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket.  The driver gets one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                found = [places for text in part.column("text").cast(pa.binary()) for _, places in feature_buckets(text.as_py(), run, buckets)]
                if found:
                    total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, dtype=np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares in target and corpus, smoothed by one feature."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel(seed: int, key: Column) -> Column:
    """Thousandths of Gumbel noise that depends on ``seed`` and ``key`` alone."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))


def kth_key(keys: DataFrame, k: int, pivots: int = 32) -> tuple[int, ...]:
    """The ``k``-th of all rows of ``keys`` (bigint columns), in ascending order; 1 is the first.

    Each round leaves about one of ``pivots`` rows in question.
    """

    def fixed(values: tuple[int, ...]) -> Column:
        return F.struct(*(F.lit(value).cast("bigint").alias(name) for name, value in zip(keys.columns, values, strict=True)))

    low = high = None
    turn = 0
    while True:
        rest = keys.select(F.struct(*keys.columns).alias("key"))
        rest = rest.where(F.col("key") > fixed(low)) if low else rest
        rest = rest.where(F.col("key") < fixed(high)) if high else rest
        chosen = sorted({tuple(row.key) for row in rest.orderBy(F.xxhash64("key", F.lit(turn))).limit(pivots).collect()})
        points = F.array(*map(fixed, chosen))
        below = F.size(F.filter(points, lambda point: point < F.col("key")))
        counts = rest.groupBy(below.alias("below"), F.array_contains(points, F.col("key")).alias("at")).count().collect()
        sizes = {(row["below"], row["at"]): row["count"] for row in counts}
        for place, point in enumerate(chosen):
            between, same = sizes.get((place, False), 0), sizes.get((place, True), 0)
            if k <= between:
                high = point
                break
            if k <= between + same:
                return point
            k -= between + same
            low = point
        turn += 1


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` by the columns ``order``, sorted in ranges and not in one task."""
    ensure_checkpoint_dir(rows.sparkSession)
    # The id holds the number of the range and the place in it, from its 34th bit on and below.
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("range", F.shiftright("id", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = placed.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(before, "range").select(*rows.columns, (F.col("before") + place + 1).alias("rank"))


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, run: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more words, those like ``target`` more often.

    Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.  ``docs``
    needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored.  A null or
    empty text has no features and weighs 0.  Each row is a document, also if it repeats another;
    rows without an id are left out.  Equal scores go to smaller ids first.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn) of all.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    goal = target.select(F.col("text").cast("string"))
    gains = bucket_gains(bucket_counts(texts, run, buckets), bucket_counts(goal, run, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                found = [(words, len(places), int(gains[places].sum())) for words, places in feature_buckets(text.as_py(), run, buckets)]
                rows.append(tuple(map(sum, zip(*found, strict=True))) or (0, 0, 0))
            columns = [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*rows, strict=True))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = weighed.withColumn("loss", -F.col("weight") - gumbel(seed, F.col("doc_id"))).checkpoint()
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    shown = ["doc_id", "n_features", "weight", (-F.col("loss")).alias("score")]
    if not drawn:
        return scored.select(*shown, F.lit(None).cast("bigint").alias("rank"))
    loss, doc_id = kth_key(scored.where(able).select("loss", "doc_id"), drawn)
    won = able & ((F.col("loss") < loss) | (F.col("loss") == loss) & (F.col("doc_id") <= doc_id))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")  # rows that repeat the last one are too many
    winners = ranked(scored.where(won), ["loss", "doc_id"]).select(*shown, rank)
    return winners.unionByName(scored.where(~won).select(*shown, F.lit(None).cast("bigint").alias("rank")))
