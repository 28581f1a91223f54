"""Token ids of text columns from a tokenizer file, for Arrow batches in tasks."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.text import codes, pieces, positions_in_rows, release_memory

#: Pieces whose ids a worker keeps; beyond it, the store starts anew.
KEPT_PIECES = 600_000
#: The same for a task that leaves nothing behind.
PASSING_PIECES = 250_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer's folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """Encodes texts piece by piece and keeps the ids of the pieces it has met.

    Gives the ids that the tokenizer gives for the whole text, without added
    ones. Strings of special tokens in a text are ordinary text or, if asked
    for, give the special tokens' ids.
    """

    def __init__(self, path: str, special: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "(?i)" + "|".join(names) if special and names else None
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.most = KEPT_PIECES
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # of slot s at s + 1

    def _learn(self, new: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
        have, slot = self.ends[len(self.slots)], len(self.slots)
        ends = have + np.cumsum([len(x) for x in encoded])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while slot + len(new) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[have:ends[-1]] = np.fromiter((i for x in encoded for i in x), np.uint32, int(ends[-1] - have))
        self.ends[slot + 1:slot + 1 + len(new)] = ends
        self.slots.update(zip(new, range(slot, slot + len(new)), strict=True))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if self.special:
            whole = pc.match_substring_regex(texts, self.special).to_numpy(zero_copy_only=False)
            if whole.any():  # such texts are not cut
                edges = [0, *(np.flatnonzero(np.diff(whole)) + 1).tolist(), len(whole)]
                runs = [(self._whole if whole[a] else self._in_pieces)(texts.slice(a, b - a))
                        for a, b in zip(edges, edges[1:], strict=False)]
                ids, counts = zip(*runs, strict=True)
                return np.concatenate(ids), np.concatenate(counts)
        return self._in_pieces(texts)

    def _whole(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids], np.int64)

    def _in_pieces(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        found, counts = pieces(texts, self.lower)
        names = found.dictionary.to_pylist()
        if len(self.slots) > self.most:
            self._forget()
        if new := [x for x in names if x not in self.slots]:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, names), np.int64, len(names))[codes(found)]
        starts, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        ids = self.ids[np.repeat(starts, sizes) + positions_in_rows(sizes)]
        sums = np.append(0, np.cumsum(sizes))
        return ids, np.diff(sums[np.append(0, np.cumsum(counts))])


@functools.cache
def encoder(path: str, special: bool = False) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path, special)


@contextmanager
def encoding(path: str, special: bool = False, lasting: bool = True) -> Iterator[Encoder]:
    """The worker's encoder for one task. Later tasks are faster for the pieces it has met; unless
    lasting, these are dropped at the end, which leaves memory to jobs of other kinds."""
    found = encoder(path, special)
    found.most = KEPT_PIECES if lasting else PASSING_PIECES
    try:
        yield found
    finally:
        if not lasting:
            found._forget()
            release_memory()
