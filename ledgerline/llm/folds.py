"""Fixed folds of documents for held-out measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo the number of folds; 0 without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))
