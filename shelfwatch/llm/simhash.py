"""Near duplicates by SimHash fingerprints, found with a hierarchical index in Gray order.

A fingerprint has 64 bits: a bit is 1 if it is 1 in more than half of the text's shingle hashes.
Two texts are linked if their fingerprints differ in at most ``max_bits`` bits.

The index has three levels.  Its upper nodes hold the fingerprints that share one masked bit
pattern: the bits are cut into ``2 * max_bits`` blocks, and as ``max_bits`` differences leave at
least half of the blocks alike, two linked fingerprints meet in a node that fixes half of the
blocks.  Inside a node, fingerprints stand in Gray order, where neighbours have most bits in
common, and every 16 of them form a lower node with the pattern of bits they all share.  A search
adds up differences from node to node and leaves a whole group as soon as they exceed the limit.

Equal fingerprints are one entry of the index, so exact copies cost nothing there.  A node of
more than ``NODE_LIMIT`` entries is divided again by the same rule over its free bits; each such
step fixes half of them, so no task ever holds an unbounded node and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.session import ensure_checkpoint_dir

NODE_LIMIT = 2048
_LOWER = 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Fingerprint of one whole text; 0 if it has no words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a shingle is
    ``shingle_words`` words joined by one space, hashed with XXH64.  A text of fewer words is
    one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[shingle_words - 1 :], strict=False) if len(words) >= shingle_words else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray code order of all 64-bit values."""
    rank = fingerprints.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed bigint) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, fp bigint")


def near_pairs(node: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in one node that differ in at most ``max_bits`` bits.

    ``node`` numbers the upper node of each fingerprint; both arrays are sorted by node and, in
    it, by Gray rank.
    """
    n = len(fps)
    at = np.arange(n)
    first = np.searchsorted(node, node, side="left")
    lower = np.flatnonzero((at - first) % _LOWER == 0)  # where lower nodes start
    ends = np.append(lower[1:], n)
    every = np.bitwise_and.reduceat(fps, lower)
    none = np.bitwise_and.reduceat(~fps, lower)
    shared = every | none
    # Each fingerprint is a query to its own lower node and the later ones of its upper node.
    own = np.searchsorted(lower, at, side="right") - 1
    last = np.searchsorted(lower, np.searchsorted(node, node, side="right"), side="left")
    left, right = [], []
    step = max(1, (1 << 20) // max(1, int((last - own).max(initial=1))))
    for a in range(0, n, step):
        count = (last - own)[a : a + step]
        query = np.repeat(at[a : a + step], count)
        group = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + own[query]
        near = np.bitwise_count((fps[query] ^ every[group]) & shared[group]) <= max_bits
        query, group = query[near], group[near]
        for place in range(_LOWER):
            other = lower[group] + place
            ok = (other < ends[group]) & (other > query)
            q, o = query[ok], other[ok]
            close = np.bitwise_count(fps[q] ^ fps[o]) <= max_bits
            left.append(q[close])
            right.append(o[close])
    return np.concatenate(left), np.concatenate(right)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Label of each of ``n`` places: the smallest place that the pairs connect it with."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search(max_bits: int):
    """Links found in complete upper nodes, read from rows sorted by node and Gray rank."""

    def links(node: np.ndarray, fps: np.ndarray, reps: np.ndarray) -> pa.RecordBatch:
        label = spanning_links(*near_pairs(node, fps, max_bits), len(fps))
        linked = label != np.arange(len(fps))
        return pa.RecordBatch.from_arrays([pa.array(reps[linked]), pa.array(reps[label[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = np.stack([batch.column(name).to_numpy() for name in ("mask", "value", "fp", "rep")])
            held = table if held is None else np.concatenate([held, table], axis=1)
            if held.shape[1] == 0:
                continue
            cut = int(np.argmax((held[:2] == held[:2, -1:]).all(axis=0)))  # the last node may go on
            if cut:
                yield from emit(held[:, :cut])
                held = held[:, cut:]
        if held is not None and held.shape[1]:
            yield from emit(held)

    def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        node = np.concatenate([[0], np.cumsum((np.diff(rows[:2], axis=1) != 0).any(axis=0))])
        fps = np.ascontiguousarray(rows[2]).view(np.uint64)
        order = np.lexsort((gray_rank(fps), node))
        yield links(node[order], fps[order], rows[3][order])

    return run


def masks(fixed: int, max_bits: int) -> list[int]:
    """Patterns that fix half of the free bits beside ``fixed``; any ``max_bits`` differences miss one."""
    free = [i for i in range(64) if not fixed >> i & 1]
    blocks = [part.tolist() for part in np.array_split(free, 2 * max_bits)]
    found = {(fixed & 0xFFFFFFFFFFFFFFFF) | sum(1 << i for block in chosen for i in block) for chosen in combinations(blocks, max_bits)}
    return sorted(m - (1 << 64) if m >> 63 else m for m in found)


def near_links(entries: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all entries (``fp``, ``rep``) within ``max_bits`` bits.

    Of the links in one node only as many are returned as keep its members connected.
    """
    spark = entries.sparkSession
    found = spark.createDataFrame([], "a bigint, b bigint")
    level, fixed = entries.withColumn("fixed", F.lit(0).cast("bigint")), [0]
    while max_bits and fixed:
        choices = [(f, m) for f in fixed for m in masks(f, max_bits)]
        # At most 20, 400 and 8,000 rows for three bits, whatever the number of texts.
        patterns = F.broadcast(spark.createDataFrame(choices, "fixed bigint, mask bigint"))
        nodes = level.join(patterns, "fixed").select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("value"), "fp", "rep")
        sizes = nodes.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
        nodes = nodes.join(sizes, ["mask", "value"]).checkpoint()
        small = nodes.where(F.col("size") <= NODE_LIMIT).select("mask", "value", "fp", "rep")
        small = small.repartition("mask", "value").sortWithinPartitions("mask", "value")
        found = found.unionByName(small.mapInArrow(_search(max_bits), "a bigint, b bigint"))
        large = nodes.where(F.col("size") > NODE_LIMIT)
        fixed = [row.mask for row in large.select("mask").distinct().collect()]
        level = large.select(F.col("mask").alias("fixed"), "fp", "rep")
    return found


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint of every text and the smallest ``doc_id`` that links lead to from it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows stay repeated.  A row with a null
    id has the component of its fingerprint, which is null if no linked row has an id.

    Returns ``doc_id``, ``fp`` (bigint), ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    entries = prints.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    entries = entries.where("rep is not null")
    reached = connected_components(near_links(entries, max_bits)).withColumnRenamed("node", "rep")
    classes = entries.join(reached, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(classes, "fp", "left").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``.

    Rows without an id are kept.  Ids are meant to be unique: rows that repeat the smallest id of
    a component stay together.
    """
    classes = simhash_components(docs, shingle_words, max_bits).where("doc_id <> component_id")
    return docs.join(classes.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
