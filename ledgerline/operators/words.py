"""Word counts over a log of text values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import tokens
from ledgerline.operators.ordered import running_sum


def flat_map_tokens(log: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based), ``token``."""
    return log.select(*keep, F.posexplode(tokens(F.col("value"))).alias("position", "token"))


def word_count(log: DataFrame) -> DataFrame:
    """Occurrences of every token over the whole log (map-side combined)."""
    return (flat_map_tokens(log, keep=())
            .groupBy(F.col("token").alias("word")).agg(F.count("*").alias("count")))


def word_count_changelog(log: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """For each token in arrival order, the word's running count after it.

    Arrival order is ``(timestamp, partition, offset)`` then position. The
    running count is computed per time bucket, so a frequent word is spread
    over as many tasks as there are buckets.
    """
    toks = (flat_map_tokens(log, keep=("timestamp", "partition", "offset"))
            .withColumnRenamed("token", "word"))
    bucket = F.floor(F.unix_micros("timestamp") / (bucket_seconds * 1_000_000))
    counted = running_sum(toks, ["word"], ["timestamp", "partition", "offset", "position"], bucket)
    return counted.select("partition", "offset", "position", "word", "count")


def heavy_words(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Words that make up at least ``share`` of all tokens, with counts.

    Counts come from a map-side combined aggregation; the total is a scalar
    subquery over the per-word counts, so no row list reaches the driver.
    """
    counts = word_count(log)
    total = counts.select(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= total * F.lit(share))
            .select("word", F.col("count").cast("double").alias("count")))
