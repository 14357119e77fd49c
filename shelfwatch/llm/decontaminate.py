"""Benchmark passages in documents, found by winnowing.

Of every ``window - gram + 1`` neighbouring runs of ``gram`` words, which span ``window`` words, the
one with the smallest hash is kept as a fingerprint.  Any passage of ``window`` words that a document
shares with a benchmark item therefore has a fingerprint in common with it.  Fingerprints of the
documents are held against those of the benchmark, and each hit is extended to the windows around
it, which are joined with the items' windows word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.bitmap import key_bitmap, may_contain
from shelfwatch.llm.tokens import ALNUM, LOWER, Words, sequence_hashes, slices

_FOUND = "doc_id bigint, n_words bigint, start int, length int, print bigint, words string"


def winnow(words: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Fingerprint of each window of ``length`` word hashes: its smallest hash of ``gram`` words."""
    grams = sequence_hashes(words, min(gram, length))
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    least = grams[:count].copy()
    for i in range(1, length - min(gram, length) + 1):
        np.minimum(least, grams[i : i + count], out=least)
    return least


def item_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """``item_id``, ``length``, ``print``, ``words`` of each window; a shorter item is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"), ALNUM, LOWER)
            hashes = words.hashes()
            rows = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.offsets, words.offsets[1:], strict=False):
                length = min(window, b - a)
                if length:
                    prints = winnow(hashes[a:b], length, gram if length == window else length).view(np.int64)
                    rows += [(item, int(length), int(p), words.bytes_of(a + i, length).lower().decode()) for i, p in enumerate(prints)]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["item_id", "length", "print", "words"])

    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null")
    return texts.mapInArrow(run, "item_id string, length int, print bigint, words string").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5, filter_bits: int = 24) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item.

    Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.  A
    passage is ``window`` neighbouring words of an item, or all words of a shorter one.  ``docs``
    needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  A null or empty text has no words.  Rows that repeat a document id give one row;
    documents and items without an id are left out.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words in passages), ``spans`` (array of start and
    length in words, by start) and ``items`` (sorted array of the item ids found).
    """
    windows = item_windows(items, window, gram)
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())  # at most ``window``
    known = docs.sparkSession.sparkContext.broadcast(key_bitmap(windows, "print", filter_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), ALNUM, LOWER)
                hashes, text, ids = words.hashes(), words.text_of, part.column("doc_id").to_numpy()
                # One row for each document; its key has no words and meets no item.
                rows = [(ids, np.diff(words.offsets), np.full(len(ids), -1), np.zeros(len(ids), np.int64), ids, [None] * len(ids))]
                for length in lengths:
                    prints = winnow(hashes, length, gram if length == window else length)
                    at = np.flatnonzero(may_contain(known.value, prints) & (text[: len(prints)] == text[length - 1 :]))
                    passages = [words.bytes_of(i, length).lower().decode() for i in at]
                    rows.append((ids[text[at]], np.zeros(len(at), np.int64), at - words.offsets[text[at]], np.full(len(at), length), prints[at].view(np.int64), passages))
                *numbers, passages = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
                arrays = [pa.array(np.concatenate(column), kind) for column, kind in zip(numbers, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([p for some in passages for p in some], pa.string())], names=["doc_id", "n_words", "start", "length", "print", "words"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    found = texts.mapInArrow(run, _FOUND).join(windows.select("print", "words", "item_id"), ["print", "words"], "left")
    span = F.when(F.col("item_id").isNotNull(), F.struct("start", "length"))
    each = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set(span)).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("hit")),
        lambda seen, s: F.struct(
            F.greatest(seen.end, s.start + s.length).alias("end"),
            (seen.hit + F.greatest(F.lit(0), s.start + s.length - F.greatest(seen.end, s.start))).alias("hit"),
        ),
        lambda seen: seen.hit,
    )
    return each.select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5, filter_bits: int = 24) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = contamination(docs, items, window, gram, filter_bits).where("n_hit > 0")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
