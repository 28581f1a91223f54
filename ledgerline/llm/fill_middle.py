"""Rewrites documents so that models learn to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, which are
put in a new order behind sentinels. Cuts fall between units, a word or any
other character. One match of a repeated group finds them: it keeps every
repetition, so the ends of the group's captures give the number of units and
both cuts at once.

All choices come from a hash of the seed and the document's id, so a rerun
after a lost executor, or on other partitions, gives the same texts.

Defined results: a null text is empty, and an empty text stays as it is, as
does one that holds a sentinel; both are plain. Rows that repeat an id get
the same choices. Further columns are left out. A match holds MOST_UNITS
units, about 100 bytes of memory each; longer texts take one more match for
each further MOST_UNITS.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MOST_UNITS = 500_000
_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z]){0,%d}" % MOST_UNITS)
_SENTINEL = "|".join([PREFIX, SUFFIX, MIDDLE])


def unit_ends(text: str) -> list[int]:
    """Where each unit of the text ends."""
    found = _UNITS.match(text)
    ends = found.ends(1)
    while found.end() < len(text):
        found = _UNITS.match(text, found.end())
        ends += found.ends(1)
    return ends


def _rewritten(text: str, choices: tuple[int, ...], plain: int, suffix_first: int) -> tuple:
    """The text's units, form, prefix and middle characters, and its new text."""
    ends = [0, *unit_ends(text)]
    first, second, kept, order = choices
    if not text or regex.search(_SENTINEL, text) or kept % 100 >= 100 - plain:
        return len(ends) - 1, "plain", None, None, text
    low, high = sorted(ends[h % len(ends)] for h in (first, second))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    form, new = ("spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}") if order % 100 < suffix_first else (
        "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
    return len(ends) - 1, form, low, high - low, new


def rearrange(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20,
              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and the new text of every document.

    plain per cent of the texts stay as they are; suffix_first per cent of the
    others begin with their suffix (form spm), the rest with their prefix (psm).
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            ids = batch.column("doc_id")
            digests = (hashlib.sha256(f"{seed}:{i}".encode()).digest() for i in ids.to_pylist())
            new = [_rewritten(t, struct.unpack(">4I", d[:16]), plain, suffix_first)
                   for t, d in zip(texts.to_pylist(), digests, strict=True)]
            n, form, prefix, middle, out = zip(*new, strict=True)
            yield pa.record_batch([ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                                   pa.array(middle, pa.int64()), pa.array(out)],
                                  ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n long, form string, "
                                "prefix_chars long, middle_chars long, text string")


def restored(form: Column, text: Column) -> Column:
    """The original text, from the new one and its form."""
    parts = F.split(text, _SENTINEL, -1)  # nothing, then the three parts in the order of the form
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
            .otherwise(text))
