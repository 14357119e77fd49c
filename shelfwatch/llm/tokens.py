"""Words of whole texts as arrays of 64-bit hashes, computed for many texts at once.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes of one class, so a class
may name ASCII characters and treat all others alike.  Work is done on slices of about
``SLICE_BYTES``, which bounds the memory of a task whatever the number of texts; one text longer
than that is a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Every byte but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits and every byte of a non-ASCII character.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

AS_IS = np.arange(256)
LOWER = AS_IS + 32 * ((AS_IS >= 0x41) & (AS_IS <= 0x5A))

#: Turns A-Z to a-z and ASCII characters other than letters and digits to spaces.
_PLAIN = np.where(ALNUM, LOWER, 0x20).astype(np.uint8).tobytes()

_BYTE_VALUES = np.random.default_rng(20250303).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def plain_words(text: bytes | None) -> Iterator[list[bytes]]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters of a UTF-8 text.

    They come in lists of about ``SLICE_BYTES``; a null or empty text gives none.
    """
    text = (text or b"").translate(_PLAIN)
    at = 0
    while at < len(text):
        to = text.find(b" ", at + SLICE_BYTES)
        to = len(text) if to < 0 else to
        words = text[at:to].split()
        if words:
            yield words
        at = to


class Words:
    """Words of several texts: byte spans in ``data`` and, per text, the range of its words."""

    def __init__(self, texts: pa.Array, in_word: np.ndarray, fold: np.ndarray = AS_IS):
        texts = pc.fill_null(texts, "").cast(pa.binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        self.data = np.frombuffer(b" ".join(texts.to_pylist()), dtype=np.uint8)
        edges = np.zeros(len(self.data) + 2, dtype=np.int8)
        edges[1:-1] = in_word[self.data]
        edges = np.flatnonzero(np.diff(edges))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.texts = np.concatenate([[0], ends])
        self.offsets = np.searchsorted(self.starts, self.texts)
        self._fold = fold

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def text_of(self) -> np.ndarray:
        """The number of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def bytes_of(self, word: int, count: int = 1) -> bytes:
        """``count`` words from ``word`` on, as they are, joined by one space."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[word : word + count], self.ends[word : word + count], strict=True))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        out = np.empty(len(self), dtype=np.uint64)
        values = _BYTE_VALUES[self._fold]
        at = 0
        while at < len(self):
            first = self.starts[at]
            to = int(np.searchsorted(self.ends, first + SLICE_BYTES, side="right"))
            if to <= at:  # one word longer than a slice
                word = self._fold[self.data[first : self.ends[at]]].astype(np.uint8).tobytes()
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            piece = values[self.data[first : self.ends[to - 1]]]
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(piece * _POWERS[: len(piece)], out=sums[1:])
            a, b = self.starts[at:to] - first, self.ends[at:to] - first
            out[at:to] = (sums[b] - sums[a]) * _INVERSE[a]
            at = to
        return mix(out)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring word hashes, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_BASE)
        out += words[i : i + count]
    return mix(out)


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts take about ``SLICE_BYTES`` together."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)
