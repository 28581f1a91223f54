"""Packs token sequences for training by vector bin packing with a dot-product heuristic.

A sequence has three limits at once: tokens, segments and tokens that bear
loss. An example's needs and a sequence's free room are vectors of shares of
these limits; an example goes to the open sequence where it fits and the dot
product of the two vectors is largest. So examples that need much of one
limit meet sequences that have much of it left.

Examples may be cut: whole sequences are split off long ones, and an example
that fits nowhere fills up the fullest open sequence. What is left at the end
of a partition is cut to sequences whose lengths are powers of two, which
need no padding. Each partition is packed for itself in one pass with a fixed
number of open sequences: nothing is shuffled and memory is bounded.

Defined results: a null or empty text is its end id alone. Repeated rows are
packed each for itself. An empty table gives no sequences.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.text import CHUNK_BYTES, chunks
from ledgerline.llm.tokens import encoding

OPEN_SEQUENCES = 128
#: Text that a task encodes at a time if it leaves memory to jobs of other kinds.
PASSING_BYTES = 1_000_000


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Part of an example: ids from start on; those from loss_from on bear loss."""
    key: object
    start: int
    ids: np.ndarray
    loss_from: int
    example_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.key, self.start, self.ids[:n], self.loss_from, self.example_tokens),
                Piece(self.key, self.start + n, self.ids[n:], self.loss_from, self.example_tokens))

    @property
    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.loss_from))


@dataclass
class Packer:
    limits: Limits
    open: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self):
        self.size = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        self.room = np.zeros((OPEN_SEQUENCES, 3))

    def _fitting(self, piece: Piece, room: np.ndarray) -> int:
        """How many of the piece's first tokens fit into the room."""
        if room[1] < 1:
            return 0
        free_of_loss = max(0, piece.loss_from - piece.start)
        return int(min(len(piece.ids), room[0], free_of_loss + room[2]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Places one example; yields the sequences that are full."""
        while (n := self._fitting(piece, self.size)) == self.limits.tokens or n < len(piece.ids):
            whole, piece = piece.cut(n)
            yield from self._exact([whole])
            if not len(piece.ids):
                return
        need = np.array([len(piece.ids), 1, piece.loss], float)
        while True:
            room = self.room[:len(self.open)]
            fits = (room >= need).all(axis=1)
            if fits.any():
                score = np.where(fits, (room / self.size) @ (need / self.size), -1)
                k = int(score.argmax())
            elif len(self.open) < OPEN_SEQUENCES:
                k = len(self.open)
                self.open.append([])
                self.room[k] = self.size
            else:
                k = int(room[:, 0].argmin())
                if n := self._fitting(piece, room[k]):
                    part, piece = piece.cut(n)
                    self.open[k].append(part)
                    need = np.array([len(piece.ids), 1, piece.loss], float)
                yield from self._exact(self.open[k])
                self._drop(k)
                continue
            self.open[k].append(piece)
            self.room[k] -= need
            if self.room[k, 0] == 0:
                yield self.open[k]
                self._drop(k)
            return

    def _drop(self, k: int) -> None:
        last = len(self.open) - 1
        self.open[k], self.room[k] = self.open[last], self.room[last]
        self.open.pop()

    def _exact(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """The pieces as one full sequence, or as sequences whose lengths are powers of two."""
        left = sum(len(p.ids) for p in pieces)
        pieces = pieces[::-1]
        while left:
            size = self.limits.tokens if left == self.limits.tokens else 1 << (left.bit_length() - 1)
            left -= size
            out = []
            while size:
                piece = pieces.pop()
                if len(piece.ids) > size:
                    piece, rest = piece.cut(size)
                    pieces.append(rest)
                out.append(piece)
                size -= len(piece.ids)
            yield out

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences still open, merged and cut so that none needs padding."""
        current, room = [], self.size.copy()
        for piece in itertools.chain.from_iterable(self.open):
            while len(piece.ids):
                n = self._fitting(piece, room)
                if n:
                    part, piece = piece.cut(n)
                    current.append(part)
                    room -= [n, 1, part.loss]
                if len(piece.ids) or room[0] == 0:
                    yield from self._exact(current)
                    current, room = [], self.size.copy()
        yield from self._exact(current)
        self.open = []


def pack(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), doc_id: str = "doc_id",
         text: str = "text", prompt: str | None = None, lasting: bool = True) -> DataFrame:
    """Encodes and packs the documents; one row per piece.

    prompt names a column whose text precedes the document's and bears no loss;
    without it, all tokens bear loss. Columns: doc_id, start (the example's
    tokens before the piece), length, ids (32-bit little-endian), doc_tokens
    (the whole example), sequence_id, offset (of the piece in its sequence).
    """
    for name in ("tokens", "loss_tokens", "segments"):
        if getattr(limits, name) < 1:
            raise ValueError(f"limit {name} must be positive")
    if limits.tokens & (limits.tokens - 1):
        raise ValueError("the token limit must be a power of two")
    columns = [docs[doc_id].alias("doc_id"), docs[text].alias("text")]
    columns += [docs[prompt].alias("prompt")] if prompt else []
    rows = docs.select(*columns)
    id_type = rows.schema["doc_id"].dataType

    def run(batches):
        with encoding(tokenizer, special=True, lasting=lasting) as encoder:
            yield from packed(batches, encoder.encode)

    def packed(batches, encode):
        packer = Packer(limits)
        numbers = itertools.count(TaskContext.get().partitionId() << 40)

        def examples():
            for batch, texts in chunks(batches, max_bytes=CHUNK_BYTES if lasting else PASSING_BYTES):
                ids, counts = encode(texts)
                ends = np.cumsum(counts)
                parts = [ids[e - n:e] for e, n in zip(ends, counts, strict=True)]
                asked = [()] * len(parts)
                if prompt:
                    own, n_own = encode(batch.column("prompt").cast(pa.large_string()).fill_null(""))
                    asked = [own[e - n:e] for e, n in zip(np.cumsum(n_own), n_own, strict=True)]
                for key, before, part in zip(batch.column("doc_id").to_pylist(), asked, parts, strict=True):
                    whole = np.concatenate([np.asarray(before, np.uint32), part, [end_id]]).astype("<u4")
                    yield from packer.add(Piece(key, 0, whole, len(before), len(whole)))
            yield from packer.finish()

        for some in itertools.batched(examples(), 512):
            out = [(p.key, p.start, len(p.ids), p.ids.tobytes(), p.example_tokens, number, offset)
                   for number, sequence in zip(numbers, some)
                   for p, offset in zip(sequence, np.cumsum([0] + [len(p.ids) for p in sequence]).tolist())]
            yield pa.table([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names).to_batches()[0]

    from pyspark.sql.pandas.types import to_arrow_type
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [to_arrow_type(id_type), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return rows.mapInArrow(run, f"doc_id {id_type.simpleString()}, start long, length long, ids binary, "
                                "doc_tokens long, sequence_id long, offset long")
