"""Score texts by a language model that sees both sides of each word.

A network predicts every word from the two words before and after it; the sum of these conditional
log-probabilities is the text's pseudo-likelihood.  Spark counts every different word, and words are
put in classes, of which there are more the more words a corpus has: each frequent word has a class of
its own, the others share the rest.  The network predicts the class, and the count of a word gives its
share of the class, so every word has a probability of its own and all of them add up to 1.

Classes are dealt to groups.  The network predicts the group and then the class in it, so the work for a
word grows with the root of the number of classes only.

Both parts are learned from all documents.  Every task trains the network in numpy on its own texts;
the parameters of the tasks are averaged by their words.  Documents are dealt to ``ROUNDS`` rounds of
training, each of which starts from the average before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import LOWER, NOT_SPACE, Words, slices
from shelfwatch.session import ensure_checkpoint_dir

WIDTH = 16
ROUNDS = 2
_SIDES = (-2, -1, 1, 2)
_STEP = 1024
_PIECE = 1 << 16


def class_count(n_words: int) -> int:
    """Number of classes for so many different words: a power of 2 that grows with their root."""
    return 1 << max(7, round(float(np.log2(2 * max(n_words, 1) ** 0.5))))


class Vocabulary:
    """Classes and counts of words, which are known by their 64-bit hashes.

    ``words`` and ``counts`` hold the frequent words, most frequent first.  As many of them as there is
    room for have classes of their own; the last sixteenth of the classes is shared by all other words.
    ``shared`` says how often the words of each shared class occur.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, shared: np.ndarray):
        self.n_shared, own = len(shared), 15 * len(shared)
        order = np.argsort(words)
        self.words = words[order]
        self.place = np.where(order < own, order, own + self.words % self.n_shared)
        self.own = own
        self.totals = np.zeros(own + len(shared))
        self.totals[: min(own, len(counts))] = counts[:own]
        self.totals[own:] = shared - np.bincount(words[:own] % self.n_shared, counts[:own], self.n_shared)
        self.log_share = np.log(counts[order] / self.totals[self.place])
        self.log_shared = np.log(np.maximum(self.totals, 1))

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word, its log share of the class, and whether its count is known here.

        Without its count, the share lacks the logarithm of the count.
        """
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        classes = np.where(known, self.place[at], self.own + words % self.n_shared)
        return classes, np.where(known, self.log_share[at], -self.log_shared[classes]), known


class Network:
    """Window network: vectors of the neighbours' classes, one tanh layer, softmax over groups and in the group.

    Class c is member c // groups of group c % groups.  An untrained network gives each class its share
    of the corpus.
    """

    def __init__(self, totals: np.ndarray, parameters: np.ndarray | None = None):
        self.classes = size = len(totals)
        self.groups = 1 << (size.bit_length() // 2)
        members = size // self.groups
        share = np.maximum(totals, 0.5) / np.maximum(totals, 0.5).sum()
        inside = share.reshape(members, self.groups).T
        top = inside.sum(axis=1)
        inside = inside / top[:, None]
        sizes = [(size + 1) * WIDTH, WIDTH, (WIDTH + 1) * self.groups, (WIDTH + 1) * size]
        if parameters is None:
            # The last row of the softmax weights belongs to a constant input.
            top_weights, weights = np.zeros((WIDTH + 1, self.groups)), np.zeros((self.groups, WIDTH + 1, members))
            top_weights[-1], weights[:, -1] = np.log(top), np.log(inside)
            into = np.random.default_rng(0).normal(0, 0.3, sizes[0])
            parameters = np.concatenate([into, np.zeros(WIDTH), top_weights.ravel(), weights.ravel()])
        self.parameters = parameters.astype(np.float32)
        into, self.hidden, top_weights, weights = np.split(self.parameters, np.cumsum(sizes[:-1]))
        self.into, self.top, self.inside = into.reshape(-1, WIDTH), top_weights.reshape(-1, self.groups), weights.reshape(self.groups, -1, members)
        # What is rare in a batch moves further each time it is seen.
        self.top_seen, self.inside_seen = (x.astype(np.float32) for x in (top, inside))
        self.into_rate = (1 / np.maximum(_STEP * np.append(share, 0.01), 8)).astype(np.float32)

    def layer(self, near: np.ndarray) -> np.ndarray:
        """Hidden layer and a constant; each side reads the vectors turned by some places, so that order counts."""
        out = np.ones((len(near), WIDTH + 1), dtype=np.float32)
        total = self.into[near[:, 0]] + self.hidden
        for side in range(1, len(_SIDES)):
            part, turn = self.into[near[:, side]], side * _TURN
            total[:, :-turn] += part[:, turn:]
            total[:, -turn:] += part[:, :turn]
        np.tanh(total, out=out[:, :-1])
        return out

    def by_group(self, target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Groups and the places of their targets, a batch at a time."""
        group = (target % self.groups).astype(np.int16 if self.groups < 1 << 15 else np.int64)
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=self.groups))
        for g, (a, b) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)):
            for at in range(a, b, _STEP):
                yield g, order[at : min(at + _STEP, b)]

    def log_chance(self, near: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target class."""
        layer, out = np.empty((len(near), WIDTH + 1), dtype=np.float32), np.empty(len(near))
        for at in range(0, len(near), _STEP):
            some = slice(at, at + _STEP)
            layer[some] = self.layer(near[some])
            out[some] = _log_chance(layer[some] @ self.top, target[some] % self.groups)
        for g, some in self.by_group(target):
            out[some] += _log_chance(layer[some] @ self.inside[g], target[some] // self.groups)
        return out

    def learn(self, near: np.ndarray, target: np.ndarray, rate: float = 0.15) -> None:
        """Gradient descent on targets in random order: first inside the groups, then on groups and inputs in batches."""
        back = np.empty((len(near), WIDTH), dtype=np.float32)
        layer = np.concatenate([self.layer(near[at : at + _STEP]) for at in range(0, len(near), _STEP)])
        for g, some in self.by_group(target):
            back[some] = _descend(self.inside[g], layer[some], target[some] // self.groups, self.inside_seen[g], rate)
        for at in range(0, len(near), _STEP):
            some = slice(at, at + _STEP)
            around = near[some]
            layer = self.layer(around)
            change = back[some] + _descend(self.top, layer, target[some] % self.groups, self.top_seen, rate)
            change *= (layer[:, :-1] ** 2 - 1) * np.float32(rate)
            self.hidden += change.sum(axis=0) / _STEP
            places = around[:, :, None] * WIDTH + _TURNED
            np.add.at(self.into.reshape(-1), places.ravel(), (change[:, None, :] * self.into_rate[around][:, :, None]).ravel())


_TURN = WIDTH // len(_SIDES)
_TURNED = (np.arange(WIDTH) + np.arange(len(_SIDES))[:, None] * _TURN) % WIDTH


def _log_chance(scores: np.ndarray, target: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(target)), target]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


def _descend(weights: np.ndarray, layer: np.ndarray, target: np.ndarray, share: np.ndarray, rate: float) -> np.ndarray:
    """One step on the weights of a softmax; returns the gradient of its inputs."""
    error = layer @ weights
    error -= error.max(axis=1, keepdims=True)
    np.exp(error, out=error)
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(target)), target] -= 1
    back = error @ weights[:-1].T
    weights -= (layer.T @ error) * (np.float32(rate) / np.maximum(len(target) * share, 8))
    return back


def neighbours(classes: np.ndarray, text: np.ndarray, outside: int) -> np.ndarray:
    """Classes of the words around each word; ``outside`` is the class of places beyond a text."""
    out = np.full((len(classes), len(_SIDES)), outside, dtype=np.int64)
    for side, distance in enumerate(_SIDES):
        size = abs(distance)
        to, of = (slice(size, None), slice(None, -size)) if distance < 0 else (slice(None, -size), slice(size, None))
        out[to, side] = np.where(text[to] == text[of], classes[of], outside)
    return out


def _hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, Words]:
    words = Words(batch.column("text"), NOT_SPACE, LOWER)
    return words.hashes().view(np.int64), words


def _added(parts: DataFrame) -> np.ndarray:
    """Sum of vectors that come in pieces; each piece is added up in one task, so the driver gets one vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for piece, row in zip(batch.column("piece").to_pylist(), batch.column("vector"), strict=True):
                totals[piece] = totals.get(piece, 0) + row.values.to_numpy()
        for piece, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([total], pa.list_(pa.float64()))], names=["piece", "vector"])

    table = parts.repartition("piece").mapInArrow(add, "piece bigint, vector array<double>").toArrow().sort_by("piece")
    return np.concatenate([np.empty(0), *(row.values.to_numpy() for row in table.column("vector"))])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word``, ``n``: the hash of every different word and how often it occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_hashed(part)[0] for part in slices(batch)]
            if parts:
                words, n = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary | None:
    """Classes for the words counted; None if there are none."""
    n_words = counts.count()
    if not n_words:
        return None
    classes = class_count(n_words)
    # More counts than classes are kept at hand, since each spares the words of all texts a join.
    frequent = counts.orderBy(F.desc("n"), "word").limit(32 * classes).toArrow()
    sums = counts.groupBy(F.pmod("word", F.lit(classes // 16)).alias("class")).agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros(classes // 16)
    shared[sums["class"].to_numpy()] = sums["n"].to_numpy()
    return Vocabulary(frequent["word"].to_numpy(), frequent["n"].to_numpy(), shared)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """Network trained on every word of all texts, each seen once."""
    context = texts.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    network = Network(vocabulary.totals)
    for round_ in range(ROUNDS):
        start = context.broadcast(network.parameters)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen = Network(known.value.totals, start.value.copy()), 0
            for batch in batches:
                for part in slices(batch):
                    hashes, words = _hashed(part)
                    if len(hashes):
                        classes = known.value.look_up(hashes)[0]
                        order = np.random.default_rng(len(classes)).permutation(len(classes))
                        own.learn(neighbours(classes, words.text_of, own.classes)[order], classes[order])
                        seen += len(classes)
            if seen:
                vector = np.append(own.parameters.astype(np.float64) * seen, seen)
                for piece, at in enumerate(range(0, len(vector), _PIECE)):
                    yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([vector[at : at + _PIECE]], pa.list_(pa.float64()))], names=["piece", "vector"])

        dealt = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == round_)
        total = _added(dealt.mapInArrow(learn, "piece bigint, vector array<double>"))
        if len(total):
            network = Network(vocabulary.totals, total[:-1] / total[-1])
    return network


def _scored(texts: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """``doc_id``, ``n_words``, ``chance`` and ``rare``: the words whose log count ``chance`` still lacks."""
    model = texts.sparkSession.sparkContext.broadcast((vocabulary, network.parameters))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parameters = model.value
        own = Network(vocabulary.totals, parameters)
        for batch in batches:
            for part in slices(batch):
                hashes, words = _hashed(part)
                classes, chance, known = vocabulary.look_up(hashes)
                chance = chance + own.log_chance(neighbours(classes, words.text_of, own.classes), classes)
                total = np.append(0.0, np.cumsum(chance))[words.offsets]
                ends = np.append(0, np.cumsum(~known))[words.offsets]
                rare = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[~known]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(np.diff(total)), rare], names=["doc_id", "n_words", "chance", "rare"])

    return texts.mapInArrow(score, "doc_id bigint, n_words bigint, chance double, rare array<bigint>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Pseudo-likelihood of every text under a model of all texts given.

    Words are runs of anything but ASCII white space, A-Z as a-z.  ``docs`` needs ``doc_id`` and
    ``text``; other columns are ignored and repeated rows stay.  A null or empty text has no words, a
    log-likelihood of 0 and a null mean.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (natural logarithm) and ``per_word``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = word_counts(texts).checkpoint()
    words = vocabulary(counts)
    if words is None:
        return texts.select("doc_id", F.lit(0).cast("bigint").alias("n_words"), F.lit(0.0).alias("log_likelihood"), F.lit(None).cast("double").alias("per_word"))
    scored = _scored(texts, words, train(texts, words)).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log("n")).alias("log_counts"))
    total = F.col("chance") + F.coalesce("log_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"), (total / F.nullif(F.col("n_words"), F.lit(0))).alias("per_word"))
