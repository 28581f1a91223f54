"""A hashed maximum-entropy language model that scores texts by log10 probability.

Outcomes are the most frequent words and groups of the other words by their
endings. The probability of an outcome is that of its class times that of the
outcome within the class, each a softmax over the summed weights of hashed
features: the outcome before, the one before that (a skip feature) and both
together (an n-gram). Within a group, words have the shares of their smoothed
counts. With zero weights the model equals smoothed word counts; training
learns what the context changes. The numbers of outcomes, groups and rows of
weights grow with the distinct words of the training texts, but slower than
these, so that one worker can hold all weights (13 MB for a million distinct
words, about 400 MB for ten thousand million).

Word counts, and the gradient updates, cover all training texts. Each task
descends on its own part of them, and the weights are averaged by how often
each feature was seen, in Spark. Counts of frequent words go to the tasks in a
table of bounded size; those of the others are joined by shuffle.

Defined results: words are split at white space with A-Z in lower case, and
each text has one end token after them, so a null or empty text is one token.
Repeated rows are scored each for itself. Without training texts, every token
is unknown.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import stored
from ledgerline.llm.text import _bytes, chunks, codes, hashes, mix, words

#: Words, by count, whose counts every task gets, at most.
TABLE_WORDS = 400_000
_ENDINGS = 1 << 16  # hashes of words' last two bytes
_SMOOTH = 0.1
_BATCH = 8192
_BLOCK_ROWS = 256
_TOKEN_BYTES = 6    # of text, about
#: The hash of the end token; no word is empty.
END = int(hashes(pa.array([""])).view(np.int64)[0])


@dataclass(frozen=True)
class Shape:
    """The sizes of a model, all from its number of classes, which is also the number of outcomes in each."""
    width: int = 32

    @classmethod
    def fitting(cls, distinct: int) -> Shape:
        """The shape for a number of distinct words: outcomes grow with its fourth root, from 100,000 on."""
        return cls(max(32, round(32 * (distinct / 1e5) ** (1 / 8))))

    @property
    def outcomes(self) -> int:
        return self.width ** 2

    @property
    def groups(self) -> int:
        """Outcomes that are groups of words by their endings; the others are single words."""
        return self.outcomes // 8

    @property
    def pairs(self) -> int:
        """Rows of weights for two outcomes together."""
        return 8 * self.outcomes

    @property
    def contexts(self) -> int:
        """Rows of weights for all features."""
        return 2 * self.outcomes + self.pairs

    @property
    def inner(self) -> int:
        """Rows of weights for a feature within a class."""
        return 32 * self.outcomes

    @property
    def rows(self) -> int:
        return self.contexts + self.inner

    def by_class(self, values: np.ndarray) -> np.ndarray:
        """Values of outcomes as a row for each class; outcome o is member o // width of class o % width."""
        return values.reshape(self.width, self.width).T

    def features(self, outcomes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The rows of the three features of each token."""
        end = self.groups
        padded = np.concatenate([[end, end], outcomes])  # texts follow on an end token
        one, two = padded[1:-1], padded[:-2].copy()
        two[np.cumsum(sizes) - sizes] = end
        both = (mix((one * self.outcomes + two).astype(np.uint64)) % np.uint64(self.pairs)).astype(np.int64)
        return np.stack([one, two + self.outcomes, both + 2 * self.outcomes])


def _tokens(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens with their endings, the tokens of all texts in order, and the texts' numbers of tokens."""
    found, counts = words(texts)
    data, offsets = _bytes(found.dictionary)
    last = data[offsets[1:] - 1].astype(np.uint64)
    before = np.where(np.diff(offsets) > 1, data[offsets[1:] - 2], 0).astype(np.uint64)
    endings = (mix(last << np.uint64(8) | before) % np.uint64(_ENDINGS)).astype(np.int64)
    distinct = np.append(hashes(found.dictionary).view(np.int64), END)
    tokens = np.insert(codes(found).astype(np.int64), np.cumsum(counts), len(distinct) - 1)
    return distinct, np.append(endings, 0), tokens, counts + 1


def count_words(docs: DataFrame) -> DataFrame:
    """word (hash), its ending (hash) and its count c, over all texts."""
    def run(batches):
        held: list[np.ndarray] = []

        def merged() -> pa.RecordBatch:
            rows = np.concatenate(held)
            rows = rows[np.argsort(rows[:, 0], kind="stable")]
            first = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
            return pa.record_batch([rows[first, 0], rows[first, 1], np.add.reduceat(rows[:, 2], first)],
                                   ["word", "ending", "c"])

        for _, texts in chunks(batches):
            distinct, endings, tokens, _ = _tokens(texts)
            held.append(np.stack([distinct, endings, np.bincount(tokens, minlength=len(distinct))], axis=1))
            if sum(map(len, held)) > 2_000_000:
                yield merged()
                held = []
        if held:
            yield merged()

    counted = docs.select("text").mapInArrow(run, "word long, ending long, c long")
    return counted.groupBy("word", "ending").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """Counts that every task needs."""
    shape: Shape
    words: np.ndarray     # frequent words, sorted
    counts: np.ndarray    # theirs
    outcomes: np.ndarray  # theirs, or -1 for those in groups
    total: int            # N, all training tokens
    distinct: int         # V
    group_totals: np.ndarray  # log10 of the smoothed number of tokens of each group
    bias: np.ndarray      # log of the outcomes' smoothed counts, by class

    @classmethod
    def build(cls, counts: DataFrame, table_words: int) -> Vocabulary:
        level = F.floor(F.log2("c") * 8)
        sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
        least, rows = math.inf, 0
        for size in sizes:
            rows += size["count"]
            if rows > table_words:
                break
            least = size["level"]
        table = counts.where((level >= F.lit(float(least))) | (F.col("word") == END)).toArrow()
        shape = Shape.fitting(sum(size["count"] for size in sizes))
        found, endings, c = (table[name].to_numpy() for name in ("word", "ending", "c"))
        groups = endings % shape.groups
        sums = {r["group"]: r for r in counts.groupBy((F.col("ending") % shape.groups).alias("group"))
                .agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect()}
        n = np.array([sums[g]["n"] if g in sums else 0 for g in range(shape.groups)], float)
        v = np.array([sums[g]["v"] if g in sums else 0 for g in range(shape.groups)], float)
        total, distinct = int(n.sum()), int(v.sum())
        # The end token is always an outcome.
        order = np.lexsort((found, -c, found != END))[:shape.outcomes - shape.groups]
        outcomes = np.full(len(found), -1)
        outcomes[order] = shape.groups + np.arange(len(order))
        np.subtract.at(n, groups[order], c[order])
        np.subtract.at(v, groups[order], 1)
        n += _SMOOTH * (v + 1)
        mass = np.full(shape.outcomes, 1e-9)
        mass[:shape.groups] = n
        mass[outcomes[order]] = c[order]
        by_word = np.argsort(found)
        return cls(shape, found[by_word], c[by_word], outcomes[by_word], total, distinct, np.log10(n),
                   np.log(shape.by_class(mass / mass.sum())).astype(np.float32))

    def look_up(self, distinct: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (-1: not in the table) and outcomes of distinct tokens."""
        groups, end = endings % self.shape.groups, self.shape.groups
        if not len(self.words):
            return np.full(len(distinct), -1), np.where(distinct == END, end, groups)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        there = self.words[at] == distinct
        outcomes = np.where(there & (self.outcomes[at] >= 0), self.outcomes[at], groups)
        return np.where(there, self.counts[at], -1), np.where(distinct == END, end, outcomes)


class Model:
    """Weights of the class level, then of the level within classes."""

    def __init__(self, shape: Shape, bias: np.ndarray, weights: np.ndarray | None = None):
        self.shape = shape
        self.class_bias = np.log(np.exp(bias).sum(axis=1))
        self.inner_bias = bias
        self.weights = np.zeros((shape.rows, shape.width), np.float32) if weights is None else weights

    def _levels(self, features: np.ndarray, outcomes: np.ndarray):
        """For both levels: rows of weights, logits without them, and the right answer."""
        shape = self.shape
        group = outcomes % shape.width
        yield features, self.class_bias, group
        inner = (mix((features * shape.width + group).astype(np.uint64)) % np.uint64(shape.inner)).astype(np.int64)
        yield inner + shape.contexts, self.inner_bias.take(group, axis=0), outcomes // shape.width

    def log_probability(self, features: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
        """Natural logarithms of the outcomes' probabilities."""
        out, ones = np.zeros(len(outcomes)), np.ones(self.shape.width, np.float32)
        for at in range(0, len(outcomes), _BATCH):
            some = slice(at, at + _BATCH)
            for rows, bias, right in self._levels(features[:, some], outcomes[some]):
                z = self._logits(rows, bias)
                out[some] += z[np.arange(len(right)), right]
                out[some] -= np.log(np.exp(z, out=z) @ ones)
        return out

    def _logits(self, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Summed weights; the bias is a logarithm of a share, so their exponentials stay in range."""
        z = self.weights.take(rows[0], axis=0)
        z += self.weights.take(rows[1], axis=0)
        z += self.weights.take(rows[2], axis=0)
        z += bias
        return z

    def descend(self, features: np.ndarray, outcomes: np.ndarray, seen: np.ndarray) -> None:
        """One pass of gradient steps; seen counts the tokens of each row of weights."""
        width = self.shape.width
        flat, columns, ones = self.weights.reshape(-1), np.arange(width), np.ones(width, np.float32)
        for at in range(0, len(outcomes), _BATCH):
            some = slice(at, at + _BATCH)
            for rows, bias, right in self._levels(features[:, some], outcomes[some]):
                step = self._logits(rows, bias)
                np.exp(step, out=step)
                step *= (-1 / (step @ ones))[:, None]
                step[np.arange(len(right)), right] += 1
                for row in rows:
                    n = np.bincount(row, minlength=len(seen))
                    seen += n
                    # The more tokens speak for a step, the larger it is.
                    scaled = step * (1 / (n[row] + 30.0)).astype(np.float32)[:, None]
                    np.add.at(flat, (row[:, None] * width + columns).ravel(), scaled.ravel())


def train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Distributed gradient updates over all texts.

    Each task sends its weights once, so it gets at least as many bytes of text as these take.
    """
    shape = vocabulary.shape
    tasks = vocabulary.total * _TOKEN_BYTES // (4 * shape.rows * shape.width) + 1
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known, seen = sent.value, np.zeros(shape.rows, np.float32)
        model = Model(shape, known.bias)
        for _, texts in chunks(batches):
            distinct, endings, tokens, sizes = _tokens(texts)
            outcomes = known.look_up(distinct, endings)[1][tokens]
            model.descend(shape.features(outcomes, sizes), outcomes, seen)
        if seen.any():
            sums = np.column_stack([model.weights * seen[:, None], seen]).astype(np.float32)
            part = TaskContext.get().partitionId()
            for at in range(0, len(sums), _BLOCK_ROWS):
                yield pa.record_batch([[at], [part % 16], [sums[at:at + _BLOCK_ROWS].tobytes()]],
                                      ["block", "salt", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums"), strict=True):
                sums = np.frombuffer(sums.as_buffer(), np.float32)
                totals[block] = totals[block] + sums if block in totals else sums.copy()
        for block, sums in totals.items():
            yield pa.record_batch([[block], [0], [sums.tobytes()]], ["block", "salt", "sums"])

    kind = "block long, salt long, sums binary"
    parts = docs.select("text").coalesce(tasks).mapInArrow(run, kind)
    sums = parts.repartition("block", "salt").mapInArrow(add, kind).repartition("block").mapInArrow(add, kind)
    weights = np.zeros((shape.rows, shape.width), np.float32)
    for row in sums.toArrow().to_pylist():
        block = np.frombuffer(row["sums"], np.float32).reshape(-1, shape.width + 1)
        weights[row["block"]:row["block"] + len(block)] = block[:, :-1] / np.maximum(block[:, -1:], 1)
    return Model(shape, vocabulary.bias, weights)


def score(docs: DataFrame, training: DataFrame, table_words: int = TABLE_WORDS, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Trains on one set of documents and scores another.

    Per document: doc_id, n_tokens, n_known (in the training texts),
    train_tokens, base_score (of smoothed word counts) and score (the model's).
    """
    training = training.select(training[text].alias("text"))
    counts = stored(count_words(training), "word-counts")
    vocabulary = Vocabulary.build(counts, table_words)
    model = train(training, vocabulary)
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches):
        known, trained = sent.value
        number = TaskContext.get().partitionId() << 40
        every = math.log10(known.total + _SMOOTH * (known.distinct + 1))
        for batch, texts in chunks(batches):
            distinct, endings, tokens, sizes = _tokens(texts)
            c, outcomes = known.look_up(distinct, endings)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            shares = np.log10(np.maximum(c, 0) + _SMOOTH)
            shares[c < 0] = 0  # joined later
            groups = known.shape.groups
            inner = np.where(outcomes < groups, shares - known.group_totals[np.minimum(outcomes, groups - 1)], 0)
            of = outcomes[tokens]
            p = trained.log_probability(known.shape.features(of, sizes), of) / math.log(10) + inner[tokens]
            rare = np.flatnonzero(c[tokens] < 0)
            cuts = np.searchsorted(rare, np.append(starts, len(tokens)))
            yield pa.record_batch(
                [pa.array(number + np.arange(len(sizes))), batch.column("doc_id"), pa.array(sizes),
                 pa.array(np.add.reduceat((c > 0)[tokens].astype(np.int64), starts)),
                 pa.array(np.add.reduceat(shares[tokens], starts) - sizes * every),
                 pa.array(np.add.reduceat(p, starts)),
                 pa.LargeListArray.from_arrays(pa.array(cuts), pa.array(distinct[tokens[rare]])).cast(
                     pa.list_(pa.int64()))],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])
            number += len(sizes)

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.mapInArrow(run, f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, "
                                         "score double, rare array<long>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
            .join(counts.select("word", "c"), "word", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("more"),
                                F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + _SMOOTH)).alias("shares")))
    shares = F.coalesce("shares", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), (F.col("base_score") + shares).alias("base_score"),
        (F.col("score") + shares).alias("score"))
