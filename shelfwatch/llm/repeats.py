"""Long passages that repeat across documents, found by recompression and removed.

Every text is parsed in rounds: runs of one symbol become one symbol, and so does a pair of
symbols of which the first is a *left* and the second a *right* one.  A symbol's name is a hash of
what it stands for and its side is a bit of the name, so all tasks name alike and equal passages
get the same symbols inside, wherever they stand; only symbols at the edges may differ.

Each window of ``window`` words is known by the widest symbol whose making depends on words of the
window alone.  Spark counts these symbols over all documents.  A window whose symbol stands in one
place only cannot repeat elsewhere and needs no further look; that leaves a small part of the
corpus.  The windows left are compared by a 64-bit hash of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.bitmap import key_bitmap, may_contain
from shelfwatch.llm.tokens import NOT_SPACE, Words, mix, sequence_hashes, slices

_RUN, _LEFT, _RIGHT = (np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))

#: Bits of a symbol that are counted; symbols only choose windows, so few bits may do.
_SYMBOL_BITS = 40


class Symbols:
    """Symbols of one parse: names, widths in words, and the words [low, high) that decide each.

    Both bounds rise from symbol to symbol.  A bound outside the text marks a symbol that the
    text's edge has a part in.
    """

    def __init__(self, name: np.ndarray, width: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.name, self.width, self.text, self.low, self.high = name, width, text, low, high

    def join_runs(self, words: np.ndarray) -> Symbols:
        """Make each run of one name one symbol; both neighbours decide where it ends.

        A neighbour that differs in the word next to the run has another name.  Only if that word is
        as in the run's own symbol, all that decides the neighbour decides the run too.
        """
        new = np.append(True, (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1]))
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(new)))
        last = first + count - 1
        name = np.where(count > 1, mix(self.name[first] + count.astype(np.uint64) * _RUN), self.name[first])
        width = np.add.reduceat(self.width, first)
        end = np.cumsum(width)
        begin = end - width
        low, high = self.low[first] - 1, self.high[last] + 1
        # Places between two runs of one text whose words leave it open if the names are equal.
        inner = self.text[first[1:]] == self.text[last[:-1]]
        after = np.flatnonzero(inner & (words[begin[1:]] == words[begin[:-1]]))
        before = np.flatnonzero(inner & (words[end[:-1] - 1] == words[end[1:] - 1])) + 1
        high[after] = np.maximum(high[after], self.high[first[after + 1]])
        low[before] = np.minimum(low[before], self.low[last[before - 1]])
        return Symbols(name, width, self.text[first], low, high)

    def join_pairs(self, round_: int) -> Symbols:
        """Make each left symbol and the right one after it one symbol."""
        right = (self.name >> np.uint64(round_)) & np.uint64(1) == 1
        same = self.text[1:] == self.text[:-1]
        opens = np.append(~right[:-1] & right[1:] & same, False)
        closes = np.append(False, opens[:-1])
        # An unpaired symbol depends on the neighbour that it could have joined.
        after, before = np.append(self.high[1:], 0), np.append(0, self.low[:-1])
        after = np.where(np.append(same, False), after, self.high + 1)
        before = np.where(np.append(False, same), before, self.low - 1)
        low, high = np.where(right & ~closes, before, self.low), np.where(right, self.high, after)
        at = np.flatnonzero(~closes)
        second = np.minimum(at + 1, len(right) - 1)
        paired = opens[at]
        name = np.where(paired, mix(self.name[at] * _LEFT + self.name[second] * _RIGHT), self.name[at])
        return Symbols(name, self.width[at] + np.where(paired, self.width[second], 0), self.text[at], low[at], high[at])


def window_symbols(words: np.ndarray, text: np.ndarray, window: int, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hash and symbol of each window of the word hashes, by the window's first word.

    ``text`` numbers the text of each word; places whose window would leave its text are not
    meaningful.  Two windows of equal words have equal hashes and equal symbols.
    """
    whole = sequence_hashes(words, window)
    if not len(whole):
        return whole, whole
    at = np.arange(len(words))
    symbols = Symbols(words, np.ones(len(words), dtype=np.int64), text, at, at + 1)
    for round_ in range(rounds):
        symbols = symbols.join_runs(words).join_pairs(round_)
    # Each round made a symbol depend on a word more at either side; these make its name rarer.
    name, start = symbols.name, np.cumsum(symbols.width) - symbols.width
    for i in range(rounds):
        name = mix(name * _LEFT + words[np.maximum(start - 1 - i, 0)])
        name = mix(name * _RIGHT + words[np.minimum(start + symbols.width + i, len(words) - 1)])
    # Lowest key first: the widest symbol, then the smallest name.
    wide = np.uint64(7) - np.minimum(symbols.width, 7).astype(np.uint64)
    least = [(name >> np.uint64(3)) | (wide << np.uint64(61))]
    while 2 ** len(least) <= window:
        half = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1], np.append(least[-1][half:], np.full(min(half, len(least[-1])), ~np.uint64(0)))))
    first = np.searchsorted(symbols.low, at[: len(whole)], side="left")
    count = np.searchsorted(symbols.high, at[: len(whole)] + window, side="right") - first
    inside = count > 0
    level = np.frexp(np.maximum(count, 1))[1] - 1
    table = np.stack(least)
    first = np.minimum(first, len(symbols.name) - 1)
    end = np.maximum(first + count - 2**level, 0)
    found = np.minimum(table[level, first], table[level, end])
    return whole, np.where(inside, mix(found), whole)


def _document_windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, symbol, document id and first word (counted in its text) of all windows."""
    words = Words(batch.column("text"), NOT_SPACE)
    text = words.text_of
    whole, symbol = window_symbols(words.hashes(), text, window)
    inside = np.flatnonzero(text[: len(whole)] == text[window - 1 :])
    ids = batch.column("doc_id").to_numpy()
    return whole[inside], symbol[inside], ids[text[inside]], inside - words.offsets[text[inside]]


def repeated_windows(docs: DataFrame, window: int = 13, filter_bits: int = 27) -> DataFrame:
    """``doc_id``, ``start`` of each window that also starts in a document with a smaller id."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null and text is not null")

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, symbol, ids, _ = _document_windows(part, window)
                new = np.append(True, (symbol[1:] != symbol[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
                short = (symbol[new] & np.uint64((1 << _SYMBOL_BITS) - 1)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(short)], names=["symbol"])

    # A symbol that only one document repeats is counted too; its windows then find no partner.
    counts = texts.mapInArrow(symbols, "symbol bigint").groupBy("symbol").count()
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(counts.where("count > 1"), "symbol", filter_bits))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                whole, symbol, ids, start = _document_windows(part, window)
                hit = may_contain(shared.value, symbol)
                yield pa.RecordBatch.from_arrays([pa.array(whole[hit].view(np.int64)), pa.array(ids[hit]), pa.array(start[hit].astype(np.int32))], names=["words", "doc_id", "start"])

    found = texts.mapInArrow(windows, "words bigint, doc_id bigint, start int")
    firsts = found.groupBy("words").agg(F.min("doc_id").alias("first"))
    return found.join(firsts, "words").where("doc_id > first").select("doc_id", "start")


def remove_repeats(docs: DataFrame, window: int = 13, filter_bits: int = 27) -> DataFrame:
    """Remove every word that stands in a window repeated from a document with a smaller id.

    Words are runs of anything but ASCII white space, compared as they are.  Windows are judged on
    the texts given, not on what is left of them.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  A null text has no words, and a row with a null id keeps all of its own.
    Rows that repeat an id are treated as one document for finding repeats.

    Returns ``doc_id``, ``text`` (the words kept, joined by one space), ``n_words``, ``n_removed``.
    """
    starts = repeated_windows(docs, window, filter_bits).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, counts, removed = [], [], []
                for text, starts in zip(part.column("text"), part.column("starts"), strict=True):
                    words = (text.as_py() or "").encode().split()
                    counts.append(len(words))
                    gone = 0
                    if starts.is_valid:
                        edges = np.zeros(len(words) + 1, dtype=np.int64)
                        at = np.unique(starts.values.to_numpy())
                        at = at[at + window <= len(words)]
                        edges[at] += 1
                        edges[at + window] -= 1
                        stays = np.cumsum(edges[:-1]) == 0
                        gone = len(words) - int(stays.sum())
                        words = [word for word, stay in zip(words, stays.tolist(), strict=True) if stay]
                    removed.append(gone)
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return texts.join(starts, "doc_id", "left").mapInArrow(cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")
