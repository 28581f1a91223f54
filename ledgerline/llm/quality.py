"""Judges documents by their own repetition and by lines their host repeats.

A line that many different documents of a host share is a menu, a notice or a
license, not content. Lines are hashed without case, digits' values and outer
white space; per host, the different documents with each line are counted, and
lines above the limits are taken out. A document that loses too much of its
text is depleted and rejected, as are documents that are short or repeat
themselves.

Exact copies count as one document, so a text doesn't fall for having been
copied. The limits are a number of documents and a share of the host's, which
keeps them alike however much of a host has been read.

Counts are combined before each shuffle, and only line hashes are shuffled,
no texts.

Defined results: a null or empty text has no words and is rejected. A null
host is a host of its own. Repeated rows are judged each, alike. Further
columns are left out by judge() and kept by cleaned().
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import stored
from ledgerline.llm.text import chunks, mix

#: A line is frequent in more different documents than this, and in more than this share of its host's.
DOCUMENTS, SHARE = 5, 0.002
#: Documents keep at least so many words, and at least this share of them.
LEAST_WORDS, LEAST_LEFT = 10, 0.5
#: Words in windows that a text has twice or more, as a share of its words, at most.
MOST_REPEATED = 0.2
WINDOW = 5

_WHITESPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = np.zeros(n, np.uint64)
    for k in range(window):
        windows = mix(windows + codes[k:k + n])
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(counts[which] > 1)
    change[at] += 1
    change[at + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def line_key(line: bytes) -> int:
    """The hash under which a line is counted."""
    return xxhash.xxh3_64_intdigest(line.strip().lower().translate(_DIGITS)) - (1 << 63)


def _counted(text: bytes) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the lines with words: key and words."""
    lines = [(line, words) for line in text.split(b"\n") if (words := line.split())]
    words = [w for _, found in lines for w in found]
    chars = len(text.decode()) - sum(map(text.count, _WHITESPACE))
    return (len(words), chars, sum(map(text.count, _SYMBOLS)), len(lines) - len({line for line, _ in lines}),
            repeated_words(words), [(line_key(line), len(found)) for line, found in lines])


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _parsed(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc_id"),
                       docs[host].cast("string").alias("host"), F.xxhash64(docs[text]).alias("content"),
                       docs[text].alias("text"))
    lines = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            *counts, found = zip(*map(_counted, texts.cast(pa.large_binary()).to_pylist()), strict=True)
            found = [[{"line": line, "words": words} for line, words in x] for x in found]
            yield pa.record_batch([*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in counts),
                                   pa.array(found, lines)], [*batch.schema.names[:-1], *_COUNTS, "lines"])

    return rows.mapInArrow(run, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, host string, "
                                f"content long, {' long, '.join(_COUNTS)} long, "
                                "lines array<struct<line: long, words: long>>")


def frequent_lines(lines: DataFrame, documents: int = DOCUMENTS, share: float = SHARE) -> DataFrame:
    """host and line of the lines above both limits, from the host, content and lines of documents."""
    hosts = lines.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("all"))
    each = lines.select("host", "content", F.explode("lines.line").alias("line")).distinct()
    return (each.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > documents)
            .join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
            .where(F.col("documents") > share * F.col("all")).select("host", "line"))


def judge(docs: DataFrame, documents: int = DOCUMENTS, share: float = SHARE, doc_id: str = "doc_id",
          text: str = "text", host: str = "source") -> DataFrame:
    """The counts and the verdict of every document.

    Columns: doc_id, content (a hash of the text), n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, frequent (keys of its frequent lines),
    n_removed (words in them), failed (too short or repetitive) and kept.
    """
    parsed = stored(_parsed(docs, doc_id, text, host), "document-lines")
    found = frequent_lines(parsed, documents, share).withColumnRenamed("host", "of").withColumnRenamed("line", "key")
    removed = (parsed.select("row", "host", F.explode("lines").alias("l"))
               .join(found, F.col("host").eqNullSafe(F.col("of")) & (F.col("l.line") == F.col("key")))
               .groupBy("row").agg(F.sum("l.words").alias("n_removed"), F.collect_set("key").alias("frequent")))
    removed_words = F.coalesce("n_removed", F.lit(0))
    left = F.col("n_words") - removed_words
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = (left < LEAST_WORDS) | (left < LEAST_LEFT * F.col("n_words"))
    return parsed.join(removed, "row", "left").select(
        "doc_id", "content", *_COUNTS, "frequent", removed_words.alias("n_removed"), failed.alias("failed"),
        (~failed & ~depleted).alias("kept"))


def cleaned(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", **limits) -> DataFrame:
    """The documents that are kept, with all their columns, without their frequent lines."""
    verdicts = judge(docs, doc_id=doc_id, text=text, host=host, **limits).where("kept")
    names = {"doc_id": "_id", "content": "_content", "frequent": "_frequent"}
    keys = verdicts.select(*[F.col(a).alias(b) for a, b in names.items()]).dropDuplicates(["_id", "_content"])
    columns = docs.columns
    rows = docs.join(keys, docs[doc_id].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_content")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, text):
            new = ["\n".join(line for line in t.split("\n") if line_key(line.encode()) not in gone) if gone else t
                   for t, gone in zip(texts.to_pylist(), map(set, batch.column("_frequent").fill_null([]).to_pylist()),
                                      strict=True)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(new)).select(columns)

    return rows.select(*[docs[c] for c in columns], "_frequent").mapInArrow(run, docs.schema)
