"""Finds benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every window of ten consecutive words of a benchmark item is a test string; an
item of fewer words is one test string. For each length, a shift table tells
from the two words at a position how far the search can move on without
missing a test string. Where the shift is zero, the hash of the window's last
and first two words picks the test strings to compare, word by word.

Defined results: texts are compared with A-Z in lower case, words are runs of
letters, digits and non-ASCII characters. Null and empty texts have no words
and are clean. Repeated documents or items are reported each for itself; an
item without id marks words but is not listed. Each document is scanned whole
in one task; nothing is shuffled. Test strings reach the tasks in blocks of
bounded size, one pass over the documents' batches per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import NOT_ALPHANUMERIC, chunks, codes, hashes, mix, positions_in_rows, words

WINDOW = 10
#: Characters of benchmark text whose test strings are sent to the tasks at once.
BLOCK_CHARS = 10_000_000
_TABLE_BITS = 16
_STRETCH = 256  # words that one search cursor covers


@dataclass
class _Table:
    """Test strings of one length."""
    length: int
    words: np.ndarray   # hashes of all words of the items
    firsts: np.ndarray  # each test string's first word among them, in the order of keys
    keys: np.ndarray    # hash of the last and first words
    shift: np.ndarray
    names: list[str | None]  # the items' ids
    owners: np.ndarray  # places in names, string after string
    ends: np.ndarray    # of string s at s + 1

    def items(self, string: int) -> set[str]:
        """The ids of the items that hold a test string."""
        found = self.owners[self.ends[string]:self.ends[string + 1]].tolist()
        return {self.names[i] for i in found} - {None}


def _blocks(h: np.ndarray, length: int) -> np.ndarray:
    """The hash of the two words (one, for one-word strings) that end at each position."""
    if length == 1:
        return mix(h)
    out = mix(h)
    out[1:] ^= h[:-1]
    return mix(out)


def _table(length: int, h: np.ndarray, starts: np.ndarray, items: np.ndarray, names: list[str | None]) -> _Table:
    """The table of the strings of one length that start at the given words of the given items."""
    whole = np.zeros(len(starts), np.uint64)
    for k in range(length):
        whole = mix(whole + h[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
    order = np.lexsort((items, whole))  # equal strings in a row, and equal items in each of them
    whole, starts, items = whole[order], starts[order], items[order]
    new = np.append(True, whole[1:] != whole[:-1])
    kept = new | np.append(True, items[1:] != items[:-1])
    firsts, string_of, owners = starts[new], (np.cumsum(new) - 1)[kept], items[kept]

    size = min(2, length)
    blocks = _blocks(h, length)
    shift = np.full(1 << _TABLE_BITS, length - size + 1, np.int64)
    for back in range(length - size + 1):
        np.minimum.at(shift, blocks[firsts + length - 1 - back] >> np.uint64(64 - _TABLE_BITS), back)
    keys = blocks[firsts + length - 1] + mix(blocks[firsts + size - 1])
    by_key = np.argsort(keys, kind="stable")
    place = np.empty_like(by_key)
    place[by_key] = np.arange(len(by_key))
    by_place = np.argsort(place[string_of], kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(string_of, minlength=len(firsts))[by_key]))
    return _Table(length, h, firsts[by_key], keys[by_key], shift, names, owners[by_place], ends)


def build_tables(ids: list, texts: pa.Array, window: int = WINDOW) -> list[_Table]:
    """The search tables of the items, one for each length of test string."""
    found, counts = words(texts.cast(pa.large_string()).fill_null(""), NOT_ALPHANUMERIC)
    h = hashes(found.dictionary)[codes(found)]
    names = [None if item is None else str(item) for item in ids]
    first, lengths = np.cumsum(counts) - counts, np.minimum(counts, window)
    tables = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        items = np.flatnonzero(lengths == length)
        strings = counts[items] - length + 1
        starts = np.repeat(first[items], strings) + positions_in_rows(strings)
        tables.append(_table(length, h, starts, np.repeat(items, strings), names))
    return tables


def _search(h: np.ndarray, table: _Table) -> tuple[np.ndarray, np.ndarray]:
    """First words of all occurrences in the word hashes, and the test strings found there."""
    m = table.length
    if len(h) < m:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    blocks = _blocks(h, m)
    slot = (blocks >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    at = np.arange(m - 1, len(h), _STRETCH)  # cursors stand on a window's last word
    stop = np.minimum(at + _STRETCH, len(h))
    ends = []
    while len(at):
        step = table.shift[slot[at]]
        ends.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    ends = np.concatenate(ends)
    first = ends - m + min(2, m)  # the block that holds the window's first words
    keys = blocks[ends] + mix(blocks[first])
    low, high = np.searchsorted(table.keys, keys, "left"), np.searchsorted(table.keys, keys, "right")
    many = high - low
    starts = np.repeat(ends - m + 1, many)
    which = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    same = np.ones(len(starts), bool)
    for k in range(m):
        same &= h[starts + k] == table.words[table.firsts[which] + k]
    return starts[same], which[same]


def scan(texts: pa.LargeStringArray, tables: list[_Table]) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Word counts of the texts, whether each word is hit, and the items found in each text."""
    found, counts = words(texts, NOT_ALPHANUMERIC)
    h = hashes(found.dictionary)[codes(found)]
    text_of = np.repeat(np.arange(len(counts)), counts)
    change = np.zeros(len(h) + 1, np.int64)
    items: list[set[str]] = [set() for _ in counts]
    for table in tables:
        starts, which = _search(h, table)
        inside = text_of[starts] == text_of[starts + table.length - 1]
        starts, which = starts[inside], which[inside]
        np.add.at(change, starts, 1)
        np.add.at(change, starts + table.length, -1)
        for text, string in set(zip(text_of[starts].tolist(), which.tolist(), strict=True)):
            items[text].update(table.items(string))
    return counts, np.cumsum(change[:-1]) > 0, items


def _table_blocks(items: DataFrame, window: int, block_chars: int, item_id: str, text: str) -> Iterator[list[_Table]]:
    """Search tables for one part of the items after the other, each of bounded size."""
    total = items.agg(F.sum(F.length(text))).first()[0] or 0
    parts = -(-total // block_chars) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(item_id, text), F.lit(parts)) == part).select(item_id, text).toArrow()
        yield build_tables(rows.column(0).to_pylist(), rows.column(1).combine_chunks(), window)


_STATE = "doc_id {id}, text string, hits binary, items array<string>"


def _marker(tables: list[_Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches):
        for rows, texts in chunks(batches):
            counts, hit, items = scan(texts, tables)
            ends = np.cumsum(counts)
            hits = [hit[e - n:e].astype(np.uint8) for e, n in zip(ends, counts, strict=True)]
            if "hits" in rows.schema.names:
                before = rows.column("hits").to_pylist()
                hits = [a | np.frombuffer(b, np.uint8) for a, b in zip(hits, before, strict=True)]
                items = [a.union(b) for a, b in zip(items, rows.column("items").to_pylist(), strict=True)]
            yield pa.record_batch([rows.column("doc_id"), rows.column("text"),
                                   pa.array([x.tobytes() for x in hits], pa.binary()),
                                   pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                                  ["doc_id", "text", "hits", "items"])
    return mark


def occurrences(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS,
                doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                item_text: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence) and the sorted ids of the items found."""
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    schema = _STATE.format(id=rows.schema["doc_id"].dataType.simpleString())
    for tables in _table_blocks(items, window, block_chars, item_id, item_text):
        rows = rows.mapInArrow(_marker(tables), schema)
    hits = F.hex("hits")  # a byte 00 or 01 for each word
    return rows.select("doc_id", F.length("hits").cast("long").alias("n_words"),
                       F.length(F.replace(hits, F.lit("0"), F.lit(""))).cast("long").alias("n_hit"), "items")


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS,
                         text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents, with all their columns, in which no test string occurs."""
    for tables in _table_blocks(items, window, block_chars, item_id, item_text):
        def keep(batches, tables=tables):
            for rows, texts in chunks(batches, text, max_bytes=1_000_000):
                counts, hit, _ = scan(texts, tables)
                hits = np.diff(np.append(0, np.cumsum(hit))[np.append(0, np.cumsum(counts))])
                yield rows.filter(pa.array(hits == 0))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs
