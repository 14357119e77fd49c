"""Best documents for each query, from posting lists in blocks of similar documents.

Documents are scored by the terms they share with a query: rare terms count more, further occurrences
and occurrences in long documents count less.  All of it is integer arithmetic.

Every task takes its documents in segments.  In a segment, each term has a posting list, which is cut to
blocks of similar documents.  A block keeps the greatest score that any of its documents gets from each
term, so the sum over the terms of a query bounds the scores in the block, and the block is skipped only
if that is less than the query's worst result so far.  The results of all tasks are then ranked.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import plain_words
from shelfwatch.operators.results import lowest_per_group
from shelfwatch.session import ensure_checkpoint_dir

#: Documents in a block, on average, and cells (documents times terms) in a segment.
_BLOCK = 16
_CELLS = 1 << 22


class Queries:
    """Terms of some queries, by number."""

    def __init__(self, texts: list[tuple[str, bytes | None]]):
        terms: dict[str, set[bytes]] = defaultdict(set)
        for name, text in texts:
            terms[name].update(word for words in plain_words(text) for word in words)
        self.names = sorted(terms)
        self.terms = sorted(set().union(*terms.values()))
        self.number = {term: i for i, term in enumerate(self.terms)}
        self.asked = [np.array(sorted(self.number[term] for term in terms[name]), dtype=np.int64) for name in self.names]
        holders: list[list[int]] = [[] for _ in self.terms]
        for query, found in enumerate(self.asked):
            for term in found.tolist():
                holders[term].append(query)
        self.holders = [tuple(held) for held in holders]
        self.unions: dict[tuple[int, ...], np.ndarray] = {}

    def beside(self, term: int) -> np.ndarray:
        """Terms of all queries that have ``term``; only these matter in its posting list."""
        held = self.holders[term]
        if held not in self.unions:
            self.unions[held] = reduce(np.union1d, (self.asked[query] for query in held))
        return self.unions[held]


class Segment:
    """Posting lists of some documents, whose ``impacts`` (document by term) are whole numbers."""

    def __init__(self, queries: Queries, ids: np.ndarray, impacts: np.ndarray):
        self.queries, self.ids, self.impacts = queries, ids, impacts
        self.most = impacts.max(axis=0)
        self.made: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list by block, the sizes of its blocks, and the greatest impacts in each."""
        if term not in self.made:
            rows = np.flatnonzero(self.impacts[:, term])
            vectors = self.impacts[np.ix_(rows, self.queries.beside(term))]
            heads = vectors[::_BLOCK]
            near = (vectors @ (heads / np.linalg.norm(heads, axis=1, keepdims=True)).T).argmax(axis=1)
            order = np.argsort(near, kind="stable")
            starts = np.flatnonzero(np.diff(near[order], prepend=-1))
            self.made[term] = rows[order], np.diff(starts, append=len(rows)), np.maximum.reduceat(vectors[order], starts, axis=0)
        return self.made[term]

    def search(self, query: int, scores: np.ndarray, docs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and their documents, given those of earlier segments."""
        terms = self.queries.asked[query]
        terms = terms[np.argsort(-self.most[terms], kind="stable")]
        left = np.cumsum(self.most[terms][::-1])[::-1]
        done = np.zeros(len(self.ids), dtype=bool)
        for i, term in enumerate(terms.tolist()):
            least = scores[-1] if len(scores) == k else 1
            if left[i] < least:
                break  # no document without the earlier terms reaches that
            rows, sizes, tops = self.blocks(term)
            # Documents with an earlier term are done, so only the other terms add to the bound.
            bounds = tops[:, np.searchsorted(self.queries.beside(term), terms[i:])].sum(axis=1)
            new = rows[np.repeat(bounds >= least, sizes)]
            new = new[~done[new]]
            done[rows] = True
            if len(new):
                scores = np.concatenate([scores, self.impacts[np.ix_(new, terms)].sum(axis=1)])
                docs = np.concatenate([docs, self.ids[new]])
                best = np.lexsort((docs, -scores))[:k]
                scores, docs = scores[best], docs[best]
        return scores, docs


def term_counts(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id``, ``n_terms`` with repeats, and numbers and counts of the terms that queries have."""
    number = queries.number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts, offsets = [], [], [], [0]
            for text in batch.column("text").cast(pa.binary()):
                length, found = 0, Counter()
                for words in plain_words(text.as_py()):
                    length += len(words)
                    found.update(map(number.get, words))
                found.pop(None, None)
                lengths.append(length)
                terms += found.keys()
                counts += found.values()
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    return texts.mapInArrow(count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    queries = Queries([(row[0], row[1]) for row in items.collect()])
    ensure_checkpoint_dir(spark)
    counted = term_counts(docs, queries).checkpoint()  # keeps as many parts as the texts have
    total = counted.where("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
    holding = np.zeros(len(queries.terms), dtype=np.int64)
    rows = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row per term asked
    holding[rows["term"].to_numpy()] = rows["count"].to_numpy()
    weights = np.array([floor(1000 * log((2 * total.docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    shared = spark.sparkContext.broadcast(queries)  # at most one batch of queries

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found = [(np.empty(0), np.empty(0, dtype=np.int64)) for _ in queries.names]
        size = max(1, _CELLS // max(1, len(queries.terms)))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                terms, counts = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                if not len(terms):
                    continue
                # Python's integers, as lengths times all documents may need more than 64 bits.
                length = np.array([50 + 50 * n * total.docs // total.terms for n in part.column("n_terms").to_pylist()], dtype=np.int64)
                impacts = np.zeros((part.num_rows, len(queries.terms)))
                impacts[row, terms] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[row]))
                segment = Segment(queries, part.column("doc_id").to_numpy(), impacts)
                found = [segment.search(query, *results, k) for query, results in enumerate(found)]
        names = np.repeat(np.arange(len(found)), [len(scores) for scores, _ in found])
        columns = [pa.array(queries.names, pa.string()).take(pa.array(names)), pa.array(np.concatenate([docs for _, docs in found] or [[]]), pa.int64())]
        scores = np.concatenate([scores for scores, _ in found] or [[]])
        yield pa.RecordBatch.from_arrays([*columns, pa.array(scores.astype(np.int64))], names=["item_id", "doc_id", "score"])

    return counted.where("size(terms) > 0").select("doc_id", "n_terms", "terms", "counts").mapInArrow(best, "item_id string, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, batch: int = 1000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item; equal scores by smaller id.

    Terms are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.  A term in
    few documents weighs more.  ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored.  A null or empty text has no terms.  Each row of ``docs``
    is a document, also if it repeats an id; rows of ``items`` that repeat an id are one query with the
    terms of all.  Rows without an id are left out.  Items are looked up in batches of about ``batch``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.
    """
    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary")).where("item_id is not null")
    parts = max(1, -(-texts.count() // batch))
    place = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = reduce(DataFrame.unionByName, (_search(docs, texts.where(place == part), k) for part in range(parts)))
    ranked = lowest_per_group(found, "item_id", [F.col("score").desc(), F.col("doc_id").asc()], k)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), F.col("rank").cast("int"), "doc_id", "score")
