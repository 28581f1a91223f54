"""Message logs as DataFrames.

A log has ``key``, ``value``, ``partition``, ``offset`` and ``timestamp``;
offsets order records only within a partition. On a cluster the same
columns come from the Kafka source (:func:`read_kafka`); here they are read
from Parquet with :func:`ledgerline.sources.tables.read_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def read_kafka(spark: SparkSession, servers: str, topics: list[str],
               streaming: bool = False, **options: str) -> DataFrame:
    """Read topics from the earliest offset with string key and value."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", "earliest")
          .options(**options).load())
    return df.select(F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"),
                     "topic", "partition", "offset", "timestamp")


def replay_range(log: DataFrame, partition: int, start_offset: int, count: int) -> DataFrame:
    """``count`` records of one partition from ``start_offset``; offsets may have gaps."""
    return (log.where((F.col("partition") == partition) & (F.col("offset") >= start_offset))
            .orderBy("offset").limit(count)
            .select("partition", "offset", "key", "value"))


def union_topics(logs: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Several logs read as one input, each record tagged with its topic."""
    parts = [df.select(F.lit(topic).alias("topic"), *columns) for topic, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Each line of text files as a record with a null key; repeated lines
    stay. A stream picks up new files in the folder (it does not tail one)."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).select(F.lit(None).cast("string").alias("key"),
                                    F.col("value"), F.col("_metadata.file_name").alias("file_name"))


def number_lines(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """``offset`` and ``value`` of each line of one text file of any size, in file order.

    A line ends at a line feed, a carriage return, or both together. Tasks
    read the file in blocks and note each line's block and place. The lines of
    all earlier blocks, a number per block, then give the offsets, so the
    numbers don't depend on how the file was cut. The lines are written
    to ``work_dir`` first: another reading could cut the file elsewhere.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("place"), "value")
    lines.write.parquet(work_dir)
    lines = spark.read.schema("block long, place long, value string").parquet(work_dir)
    blocks = lines.groupBy("block").agg(F.count("*").alias("lines"), F.min("place").alias("first"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, "block").select((F.col("place") + F.col("shift")).alias("offset"), "value")


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` (and optional ``partition``) records to a topic."""
    (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value",
                   *(["partition"] if "partition" in df.columns else []))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def append_keyed_log(records: DataFrame, path: str, partitions: int) -> None:
    """Append ``key``/``value`` records with an ``order`` column to a file log
    of ``partitions`` partitions; equal keys share a partition.

    Every task writes its rows sorted by (partition, order), with no extra
    shuffle; the order column travels with the records, so a reader of one
    log partition reads it in order by ``order``.
    """
    part = F.pmod(F.hash("key"), F.lit(partitions)).alias("partition")
    (records.select("*", part).sortWithinPartitions("partition", "order")
     .write.mode("append").partitionBy("partition").parquet(path))
