"""Byte-level BPE tokens of whole texts, encoded half by half, and the way back.

A text is split into words by a fixed pattern, and the bytes of each word are merged to tokens.  Both
steps are done as a tree: the halves of a text, or of a long word, are encoded on their own and then
joined.  A join encodes a window around the cut anew and widens it until nothing outside can change:

* Words: the pattern looks at most ``_AHEAD`` characters past the end of a word and never back.  A word
  of the left half that ends further from the cut is final, and so is every word of the right half from
  the first place on where a word of the window starts as well.
* Tokens: a row of tokens is what merging gives if each neighbouring pair is.  The first merge across a
  border of two tokens would need only these two, so it would also happen in the pair alone.  A window
  whose first and last token come out as they were thus fits the tokens outside it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import slices

#: How the vocabularies were trained to split texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_AHEAD = 2

#: Characters of a text, bytes of a word and tokens that are handled in one piece.  Powers of two, so
#: that runs of one character are cut where their tokens end.
_TEXT = 1 << 13
_WORD = 1 << 8
_TOKENS = 1 << 16
_NONE = 1 << 32  # above all ranks


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a token in base64 and its id in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _half(size: int) -> int:
    """The greatest power of two below ``size``."""
    return 1 << ((size - 1).bit_length() - 1)


class Tokenizer:
    """Encodes texts to packed ids (little-endian unsigned 32-bit integers) and decodes them.

    Ids of up to ``remembered`` words are kept between texts.
    """

    def __init__(self, ranks: dict[bytes, int], remembered: int = 1 << 20):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(PATTERN)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """Tokens of ``data``: the neighbours that form the token of lowest rank are merged, leftmost first."""
        ranks, size = self.ranks, len(data)
        if size > _WORD:
            return self.merge_long(data)
        parts = [data[i : i + 1] for i in range(size)]
        joined = [ranks.get(data[i : i + 2], _NONE) for i in range(size - 1)]
        while joined and (least := min(joined)) != _NONE:
            i = joined.index(least)
            parts[i] += parts.pop(i + 1)
            del joined[i]
            if i < len(joined):
                joined[i] = ranks.get(parts[i] + parts[i + 1], _NONE)
            if i:
                joined[i - 1] = ranks.get(parts[i - 1] + parts[i], _NONE)
        return [ranks[part] for part in parts]

    def merge_long(self, data: bytes) -> list[int]:
        """The same with a heap, whose time hardly grows faster than ``data``."""
        ranks, size = self.ranks, len(data)
        after = list(range(1, size + 1))  # where the part that starts here ends
        before = list(range(-1, size))  # where the part that ends here starts
        heap = [(ranks[data[i : i + 2]], i, i + 2) for i in range(size - 1) if data[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            if not 0 < middle < end or after[middle] != end:
                continue  # one of the two has been merged since
            after[start], after[middle], before[end] = end, 0, start
            if start and (rank := ranks.get(data[before[start] : end])) is not None:
                heappush(heap, (rank, before[start], end))
            if end < size and (rank := ranks.get(data[start : after[end]])) is not None:
                heappush(heap, (rank, start, after[end]))
        out, at = [], 0
        while at < size:
            out.append(ranks[data[at : after[at]]])
            at = after[at]
        return out

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring parts of a word, from the tokens of each."""
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            new = self.merge(b"".join(map(self.tokens.__getitem__, a + b)))
            if (len(a) == len(left) or new[0] == a[0]) and (len(b) == len(right) or new[-1] == b[-1]):
                return left[: len(left) - len(a)] + new + right[len(b) :]
            width *= 2

    def merge_halves(self, data: bytes) -> list[int]:
        if len(data) <= _WORD:
            return self.merge(data)
        half = _half(len(data))
        return self.join(self.merge_halves(data[:half]), self.merge_halves(data[half:]))

    def encode_word(self, word: str) -> bytes:
        ids = np.array(self.merge_halves(word.encode()), dtype="<u4").tobytes()
        if len(word) <= _WORD:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode_halves(self, text: str) -> tuple[list[str], list[bytes]]:
        """Words of a text and the packed ids of each."""
        if len(text) > _TEXT:
            half = _half(len(text))
            return self.join_texts(self.encode_halves(text[:half]), self.encode_halves(text[half:]))
        words = self.words.findall(text)
        known = self.known.get
        return words, [known(word) or self.encode_word(word) for word in words]

    def join_texts(self, left: tuple[list[str], list[bytes]], right: tuple[list[str], list[bytes]]) -> tuple[list[str], list[bytes]]:
        """Words and ids of two neighbouring parts of a text, from those of each."""
        (words, ids), (more, more_ids) = left, right
        kept, tail = len(words), ""
        while kept and len(tail) < _AHEAD:
            kept -= 1
            tail = words[kept] + tail
        width, found = 1, None
        while not found:
            window = tail + "".join(more[:width])
            new = self.words.findall(window)
            final = len(window) - (_AHEAD if width < len(more) else 0)
            starts = {at: count for count, at in enumerate(accumulate(map(len, new), initial=0)) if at <= final}
            places = enumerate(accumulate(map(len, more[:width]), initial=len(tail)))
            found = next(((starts[at], count) for count, at in places if at in starts), None)
            width *= 2
        new, rest = new[: found[0]], found[1]
        if new and words and more and new[-1] == words[-1] + more[0]:
            both = self.join(*(np.frombuffer(x, dtype="<u4").tolist() for x in (ids[-1], more_ids[0])))
            new_ids = [*map(self.encode_word, new[:-1]), np.array(both, dtype="<u4").tobytes()]
        else:
            new_ids = list(map(self.encode_word, new))
        return words[:kept] + new + more[rest:], ids[:kept] + new_ids + more_ids[rest:]

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for null."""
        return b"".join(self.encode_halves(text or "")[1])

    def decode(self, ids: bytes | None) -> bytes:
        """Bytes of packed ids, the halves put together."""
        ids = ids or b""
        if len(ids) > 4 * _TOKENS:
            half = _half(len(ids))
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens of every text: ``doc_id`` and ``ids``, packed little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text has no
    tokens.  Each row gives one row, also if its id is null or repeated.  Strings of special tokens
    are ordinary text.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = [tokenizer.value.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, ids binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every row with their ``text`` as UTF-8 bytes; null ids give no bytes."""
    tokenizer = encoded.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [tokenizer.value.decode(ids.as_py()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text binary")
