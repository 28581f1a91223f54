"""Toxicity scores from a linear classifier on character n-grams.

A text's features are the hashed n-grams of three to five characters that
occur in it, each scaled by its naive Bayes log-count ratio: how much more
often it occurs in toxic than in other training texts. Logistic regression on
these scaled features gives the weights.

The classifier is fitted on a bounded sample of labelled rows (TRAIN_ROWS),
picked by a hash of the id. Scoring reads every whole text in one pass
without a shuffle, with a weight table of fixed size in each task.

Defined results: a null or empty text has no n-grams but its margins and gets
a score, too. Rows with equal ids are each scored. A document with several
labels counts as toxic if one of them says so. Without labels of both kinds,
every score is the smoothed share of toxic labels (a tenth without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import stored
from ledgerline.llm.text import chunks

#: Labelled rows that the classifier is fitted on, at most (give or take the hash's evenness).
TRAIN_ROWS = 12_000
#: N-grams with a weight, at most, and how many standard errors their log-count ratio must be from 0.
FEATURES = 16_384
LEAST_EVIDENCE = 3.0
_BITS = 20
_ORDERS = (3, 4, 5)
_MARGIN = "\0" * (max(_ORDERS) - 1)  # keeps n-grams of neighbouring texts apart
_PARTS = 8


def ngrams(texts: pa.LargeStringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hashed n-gram at each character of the texts, and the texts' first characters."""
    joined = _MARGIN.join(["", *texts.to_pylist(), ""])
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    upper = (chars >= 0x41) & (chars <= 0x5A)
    chars = chars + upper * np.uint32(0x20)
    sizes = np.fromiter(map(len, texts.to_pylist()), np.int64, len(texts)) + len(_MARGIN)
    starts = np.cumsum(sizes) - sizes
    h = chars * np.uint32(0x9E3779B1)
    for n in range(2, max(_ORDERS) + 1):
        h = (h[:-1] ^ h[:-1] >> np.uint32(15)) * np.uint32(0x85EBCA77) + chars[n - 1:]
        if n in _ORDERS:
            yield (h * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - _BITS), starts


def present(texts: pa.LargeStringArray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted n-grams that occur in each text: text numbers and n-grams, each pair once."""
    keys = []
    for found, starts in ngrams(texts):
        at = np.flatnonzero(wanted[found])
        owner = np.searchsorted(starts, at, "right") - 1
        keys.append(owner << _BITS | found[at])
    keys = np.unique(np.concatenate(keys))
    return keys >> _BITS, keys & ((1 << _BITS) - 1)


@dataclass
class Classifier:
    weights: np.ndarray  # of each hashed n-gram; 0 for most
    bias: float

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        owner, found = present(texts, self.weights != 0)
        z = self.bias + np.bincount(owner, self.weights[found], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _regression(columns: np.ndarray, ends: np.ndarray, y: np.ndarray, ratios: np.ndarray,
                bias: float) -> tuple[np.ndarray, float]:
    """Weights and bias of L2-regularised logistic regression, by Adam on all rows at once.

    Row i has the features columns[ends[i]:ends[i + 1]]. Gradients are summed
    over blocks of rows, so little more than the features is held.
    """
    w, first, second, rate = np.zeros(len(ratios) + 1), 0.0, 0.0, 0.05
    w[-1] = bias
    blocks = [(at, min(at + 500, len(y))) for at in range(0, len(y), 500)]
    for step in range(1, 151):
        gradient, scaled = np.zeros_like(w), ratios * w[:-1]
        for a, b in blocks:
            found = columns[ends[a]:ends[b]]
            owner = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
            z = w[-1] + np.bincount(owner, scaled[found], b - a)
            error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - y[a:b]
            gradient[:-1] += np.bincount(found, error[owner], len(ratios))
            gradient[-1] += error.sum()
        gradient[:-1] *= ratios
        gradient /= len(y)
        gradient[:-1] += 1e-4 * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1] * ratios, w[-1]


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, features: int = FEATURES,
        doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Classifier:
    """Fits the classifier on the documents that the labels name."""
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("toxic")))
    if train_rows > 50_000:
        raise ValueError("at most 50,000 training rows: their counts are 16-bit numbers")
    share = train_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's size is bounded, so it can go to every task.
    sample = stored(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
                    .join(F.broadcast(known), "doc_id").select("text", "toxic").repartition(_PARTS), "labelled-texts")

    def count(batches):
        counts, rows = np.zeros((2, 1 << _BITS), np.uint16), np.zeros(2, np.int64)
        every = np.ones(1 << _BITS, bool)
        for batch, texts in chunks(batches, max_bytes=250_000):
            toxic = batch.column("toxic").to_numpy()
            owner, found = present(texts, every)
            for kind in (0, 1):
                counts[kind] += np.bincount(found[toxic[owner] == kind], minlength=1 << _BITS).astype(np.uint16)
                rows[kind] += (toxic == kind).sum()
        yield pa.record_batch([pa.array([0, 1], pa.int32()), pa.array([c.tobytes() for c in counts]), pa.array(rows)],
                              ["toxic", "counts", "rows"])

    counts, rows = np.zeros((2, 1 << _BITS)), np.zeros(2)
    for part in sample.mapInArrow(count, "toxic int, counts binary, rows long").toArrow().to_batches():
        for kind, some, n in zip(*part.columns, strict=True):
            counts[kind.as_py()] += np.frombuffer(some.as_buffer(), np.uint16)  # a bounded sample has few rows
            rows[kind.as_py()] += n.as_py()
    share = (rows[1] + 1) / (rows.sum() + 10)
    bias = float(np.log(share / (1 - share)))
    if not rows.all():
        return Classifier(np.zeros(1 << _BITS, np.float32), bias)
    ratios = np.log((counts[1] + 1) / (rows[1] + 2)) - np.log((counts[0] + 1) / (rows[0] + 2))
    # The ratio in standard errors tells n-grams that matter from chance.
    evidence = np.abs(ratios) / np.sqrt(1 / (counts[0] + 1) + 1 / (counts[1] + 1))
    kept = np.sort(np.argsort(-evidence, kind="stable")[:features])
    kept = kept[evidence[kept] >= LEAST_EVIDENCE]
    wanted = np.zeros(1 << _BITS, bool)
    wanted[kept] = True

    def extract(batches):
        for batch, texts in chunks(batches, max_bytes=1_000_000):
            owner, found = present(texts, wanted)
            yield pa.record_batch([[found.astype(np.int32).tobytes()],
                                   [np.bincount(owner, minlength=len(texts)).tobytes()],
                                   [batch.column("toxic").to_numpy().tobytes()]], ["found", "sizes", "toxic"])

    columns, sizes, y = [], [], []
    numbers = np.cumsum(wanted, dtype=np.int32) - 1  # of the kept n-grams
    for row in sample.mapInArrow(extract, "found binary, sizes binary, toxic binary").toArrow().to_pylist():
        columns.append(numbers[np.frombuffer(row["found"], np.int32)])
        sizes.append(np.frombuffer(row["sizes"], np.int64))
        y.append(np.frombuffer(row["toxic"], np.int32))
    trained, bias = _regression(np.concatenate(columns), np.append(0, np.cumsum(np.concatenate(sizes))),
                                np.concatenate(y), ratios[kept], bias)
    weights = np.zeros(1 << _BITS, np.float32)
    weights[kept] = trained
    return Classifier(weights, float(bias))


def score(docs: DataFrame, classifier: Classifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id and its score between 0 and 1."""
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches):
        for batch, texts in chunks(batches, max_bytes=1_000_000):
            yield pa.record_batch([batch.column("doc_id"), pa.array(sent.value.score(texts))], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, classifier: Classifier, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose score is below the threshold."""
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches):
        for batch, texts in chunks(batches, text, max_bytes=1_000_000):
            yield batch.filter(pa.array(sent.value.score(texts) < threshold))

    return docs.mapInArrow(run, docs.schema)
