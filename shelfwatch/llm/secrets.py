"""Secrets in texts: known forms, and strings of high entropy.

Beside assignments, access keys and hex keys of a fixed form, every long run of key-like characters is
searched with a sliding window.  Counts of the characters in the window are updated as it moves, and
with them its Shannon entropy; the limit depends on the classes of characters that occur.  Strings
that look random but are public, such as UUIDs or checksums named as such, are on an allow-list.
Long runs of letters count only if their letters are not as frequent as those of words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Order of kinds at one start.
KINDS = ("assign", "access", "hex", "entropy")

_LETTERS = re.compile(r"[A-Za-z]{20,}")

#: Bits per character that a window must reach, by the classes of characters in the run.
LIMITS = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[a-z]+|[A-Z]+"), 3.2), (re.compile(r"[A-Za-z]+"), 3.6), (re.compile(r"[0-9a-fA-F]+"), 3.0), (re.compile(r"[0-9a-z_=-]+|[0-9A-Z_=-]+"), 3.6), (re.compile(r".+"), 3.8))

#: Public strings of high entropy: the string itself, or the text just before it.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:[0-9]+[-_/])+[0-9]+|(?:[A-Za-z]*[-_/=+])*[A-Za-z]*[0-9]{0,4}")
ALLOWED_AFTER = re.compile(r"(?:sha(?:1|256|384|512)|md5|commit|checksum|digest|etag|integrity)[\x20:=\"'-]{0,4}$", re.IGNORECASE)


_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

#: About how many of 1,000 letters of European prose are an a, a b and so on.
_FREQUENT = dict(zip(_ALPHABET, (80, 15, 32, 42, 140, 14, 20, 30, 75, 3, 8, 42, 28, 80, 62, 22, 3, 68, 68, 75, 42, 12, 12, 2, 10, 6), strict=True))


def like_words(letters: str) -> bool:
    """Whether letters are more likely from words than drawn at random; the alphabet counts as words."""
    letters = letters.lower()
    return letters in _ALPHABET * 3 or sum(math.log(_FREQUENT[c] * 26 / 1000) for c in letters) > 0


def random_spans(run: str, window: int = 20) -> list[tuple[int, int]]:
    """Parts of a run that windows of high entropy cover."""
    limit = next(limit for form, limit in LIMITS if form.fullmatch(run))
    if limit == math.inf:
        return []
    weight = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        total += weight[c + 1] - weight[c] if c < window else 0.0
        counts[char] = c + 1
        if i >= window - 1:
            start = i - window + 1
            if math.log2(window) - total / window >= limit:
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], i + 1)
                else:
                    spans.append((start, i + 1))
            c = counts[run[start]]
            total -= weight[c] - weight[c - 1]
            counts[run[start]] = c - 1
    return spans


def free_runs(text: str, taken: list[tuple[int, int]]) -> Iterator[re.Match[str]]:
    """Runs of key-like characters in the parts of a text that the spans ``taken`` leave over."""
    at = 0
    for start, end in [*sorted(taken), (len(text), len(text))]:
        if start > at:
            yield from _RUN.finditer(text, at, start)
        at = max(at, end)


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a text, sorted; kinds are places in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for run in free_runs(text, [(a, b) for a, _, b in found]):
        if ALLOWED_AFTER.search(text, max(0, run.start() - 24), run.start()):
            continue
        parts = [(run.start(), run[0])]
        if ALLOWED.fullmatch(run[0]):
            parts = [(m.start(), m[0]) for m in _LETTERS.finditer(text, run.start(), run.end()) if not like_words(m[0])]
        found += [(start + a, 3, start + b) for start, part in parts for a, b in random_spans(part)]
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of ``kind``, ``start``, ``end``, by start and kind) of every row.

    Places count code points from 0 and ``end`` is exclusive.  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.  A null or empty text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets_in(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>")
