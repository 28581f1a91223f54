"""Text columns: log tokens and whole-word term matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(value: Column) -> Column:
    """Lower-case a value and split it on single spaces.

    Lower-casing uses the Unicode default full mapping. Leading and inner
    empty tokens stay and trailing ones drop, so ``"a  b "`` gives
    ``["a", "", "b"]``, ``""`` gives ``[""]`` and a value of only spaces
    gives no token. Tabs and newlines are not separators. A null value gives
    an empty array.
    """
    lowered = F.lower(value)
    trimmed = F.rtrim(lowered)
    empty = F.array().cast("array<string>")
    return (F.when(value.isNull(), empty)
            .when((F.length(lowered) > 0) & (F.length(trimmed) == 0), empty)
            .otherwise(F.split(trimmed, " ", -1)))


def _word_pattern(terms: list[str]) -> str:
    alternatives = "|".join(t.lower() for t in terms)
    # A word is a maximal run of Unicode letters and digits.
    return rf"(?<![\p{{L}}\p{{Nd}}])(?:{alternatives})(?![\p{{L}}\p{{Nd}}])"


def mentions_any(text: Column, terms: list[str]) -> Column:
    """True when the lower-cased text holds any term as a whole word."""
    for t in terms:
        if not t.replace("_", "").isalnum():
            raise ValueError(f"term must be letters and digits: {t!r}")
    return F.lower(text).rlike(_word_pattern(terms))
