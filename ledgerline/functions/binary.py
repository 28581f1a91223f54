"""Byte columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_without_leading_zero_bytes(b: Column) -> Column:
    """Upper-case hex, two digits per byte, after dropping leading 00 bytes.

    ``00 00 0A 00`` gives ``0A00``; all-zero bytes give ``""``; null stays null.
    """
    return F.regexp_replace(F.hex(b), "^(00)+", "")
