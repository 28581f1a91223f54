"""Record counts and table routing over several logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_counts(tagged: DataFrame) -> DataFrame:
    """Records per (topic, partition), per topic and in total.

    Records are counted per (topic, partition) first; the rollup then runs
    over those few rows rather than expanding every record.
    """
    per_partition = tagged.groupBy("topic", "partition").agg(F.count("*").alias("n"))
    return (per_partition.rollup("topic", "partition").agg(F.sum("n").cast("long").alias("records"))
            .select("topic", "partition", "records"))


def table_name_for(topic, schema: str):
    """``<SCHEMA>.<TOPIC>``, the topic upper-cased with ``-`` turned into ``_``."""
    return F.concat(F.lit(schema + "."), F.upper(F.translate(topic, "-", "_")))


def topic_tables(tagged: DataFrame, schema: str) -> DataFrame:
    return (tagged.groupBy("topic").agg(F.count("*").alias("records"))
            .select("topic", table_name_for(F.col("topic"), schema).alias("table_name"), "records"))
