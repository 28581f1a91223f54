"""Vectorised splitting of text columns into words or tokenizer pieces.

Everything works on the UTF-8 bytes of an Arrow string column. Delimiters are
ASCII, so a cut never falls inside a character. Null texts count as empty.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:0x80] = True
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

#: ASCII punctuation but the apostrophe.
_MARK = NOT_ALPHANUMERIC.copy()
_MARK[[*range(0x21), 0x27, 0x7F]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

CHUNK_BYTES = 4_000_000


def release_memory() -> None:
    """Returns freed memory to the system; a worker that waits for its next task would keep it otherwise."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Slices of the batches of about max_bytes of text each, one row at least.

    Yields the slice and its text column, nulls replaced by empty text. Memory
    of later steps depends on the slice, not on the size of Spark's batches.
    After the last slice, memory that is no longer used is released.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            rows = batch.slice(at, to - at)
            yield rows, pc.fill_null(rows.column(column).cast(pa.large_string()), "")
            at = to
    release_memory()


def _bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and the offsets of the texts in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def words(texts: pa.LargeStringArray, delimiter: np.ndarray = WHITESPACE) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words in order, with A-Z in lower case, and the number of words of each text."""
    data, offsets = _bytes(texts)
    inside = ~delimiter[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = inside[starts]  # a text's first word starts anew
    at = np.flatnonzero(first)
    kept = np.cumsum(inside, dtype=np.int64)
    word_offsets = np.append(kept[at] - 1, kept[-1] if len(kept) else 0).astype(np.int64)
    counts = np.diff(np.searchsorted(at, offsets))
    return _strings(_LOWER[data[inside]], word_offsets).dictionary_encode(), counts


def pieces(texts: pa.LargeStringArray, lower: bool = False) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts cut between words, and the number of pieces of each text.

    The pieces of a text joined give the text (with A-Z in lower case if asked
    for). Cuts lie before white space that follows a word and between an ASCII
    letter or digit and a punctuation mark other than an apostrophe. Byte-pair
    tokenizers that split text into words, numbers and marks first give the
    same ids for the pieces as for the text. No cut before white space follows
    a character that could be Unicode white space (lead bytes C2 and E1 to E3),
    as such characters join the white space after them.
    """
    data, offsets = _bytes(texts)
    space = WHITESPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[1:] |= _MARK[data[1:]] & ~NOT_ALPHANUMERIC[data[:-1]] & (data[:-1] < 0x80)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.flatnonzero(cut)
    counts = np.diff(np.searchsorted(at, offsets))
    return _strings(_LOWER[data] if lower else data, np.append(at, len(data)).astype(np.int64)).dictionary_encode(), counts


def codes(encoded: pa.DictionaryArray) -> np.ndarray:
    return encoded.indices.to_numpy(zero_copy_only=False)


def hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes, the same in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, strings.cast(pa.large_binary()).to_pylist()), np.uint64, len(strings))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def positions_in_rows(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. for each row in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
