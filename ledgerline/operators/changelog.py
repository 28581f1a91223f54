"""Changelogs to tables: the last record per key wins, a null value deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact(log: DataFrame, key: str = "key", order: str = "seq",
            carry: tuple[str, ...] = ("value",)) -> DataFrame:
    """The last record per key by ``order``, deletes (null values) kept.

    ``max_by`` is a partial aggregate, so a hot key is combined map-side.
    """
    last = F.max_by(F.struct(F.col(order).alias(order), *carry), F.col(order)).alias("_last")
    return log.groupBy(key).agg(last).select(key, "_last.*")


def latest_by_key(log: DataFrame, key: str = "key", order: str = "seq",
                  carry: tuple[str, ...] = ("value",), value: str = "value") -> DataFrame:
    """The current table: keys whose last record is a delete are absent."""
    return compact(log, key, order, carry).where(F.col(value).isNotNull())
