"""Rollup topics: the changelog a streaming rollup emits as spool files
arrive, and its sinks.

After each spool file, every hourly (or daily) key the file touched gets a
record holding its new running totals. A sink keeps the last record per key
within a flush and upserts it into the table named after the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timefn import hour_start, local_day_start, parse_wall_clock
from ledgerline.operators.calls import CALL_DIMS, UNKNOWN, unique_records, valid_records
from ledgerline.operators.rollups import MONEY, fill
from ledgerline.operators.upsert import KeyedTable

CALL_HOUR_TOPIC = "call-record-hour"
CALL_DAY_TOPIC = "call-record-day"
CALL_MEASURES = ["call_count", "cost", "duration"]


def hourly_totals_by_file(lines: DataFrame) -> DataFrame:
    """What each spool file adds to the hourly call totals: the rollup key,
    ``file_name`` and the measures, money as decimal. Both grains of
    :func:`changelog_of_totals` come from these rows, so that lines need
    parsing once."""
    recs = unique_records(valid_records(lines),
                          ["file_name", "starttime", "calltype", "terminationreason",
                           "rateplanname", "cost", "duration"])
    keyed = recs.select(
        hour_start(parse_wall_clock(F.col("starttime"), "UTC")).alias("period_start"),
        fill(F.col("calltype").cast("string"), UNKNOWN).alias("call_type"),
        fill(F.col("terminationreason").cast("string"), UNKNOWN).alias("termination_reason"),
        fill(F.col("rateplanname"), UNKNOWN).alias("rate_plan_name"),
        "file_name", "cost", "duration").where(F.col("period_start").isNotNull())
    return keyed.groupBy("period_start", *CALL_DIMS, "file_name").agg(
        F.count("*").alias("call_count"), F.sum(F.col("cost").cast(MONEY)).alias("cost"),
        F.sum("duration").alias("duration"))


def changelog_of_totals(by_file: DataFrame, grain: str = "hour", zone: str = "Europe/Oslo") -> DataFrame:
    """Running call totals per key after each spool file, in file order.

    Columns: the rollup key, the measures and ``file_name``, which orders
    the records. The last record of a key equals its total.
    """
    keys = ["period_start", *CALL_DIMS]
    if grain != "hour":
        by_file = (by_file.withColumn("period_start", local_day_start(F.col("period_start"), zone))
                   .groupBy(*keys, "file_name").agg(*[F.sum(m).alias(m) for m in CALL_MEASURES]))
    # Groups are (key, files touching it): small, so a plain window is fine.
    upto = Window.partitionBy(*keys).orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return by_file.select(
        *keys, F.sum("call_count").over(upto).cast("long").alias("call_count"),
        F.sum("cost").over(upto).cast("double").alias("cost"),
        F.sum("duration").over(upto).cast("long").alias("duration"),
        "file_name")


def call_changelog(lines: DataFrame, grain: str = "hour", zone: str = "Europe/Oslo") -> DataFrame:
    """:func:`changelog_of_totals` straight from spool lines."""
    return changelog_of_totals(hourly_totals_by_file(lines), grain, zone)


def flush_ids(changelog: DataFrame, files_per_flush: int) -> DataFrame:
    """Adds ``flush``: consecutive spool files, ``files_per_flush`` at a time.

    Ranks are taken over the distinct file names only (one row per file).
    """
    files = changelog.select("file_name").distinct()
    ranked = files.select("file_name", F.row_number().over(Window.orderBy("file_name")).alias("_r"))
    ranked = ranked.select("file_name",
                           F.floor((F.col("_r") - 1) / files_per_flush).cast("int").alias("flush"))
    return changelog.join(ranked, "file_name")


def sparse_changelog(changelog: DataFrame, keys: list[str], measures: list[str],
                     order: str) -> DataFrame:
    """The changelog with each measure null where it did not change since the
    key's previous record (the first record of a key is whole)."""
    prev = Window.partitionBy(*keys).orderBy(order)
    cols = []
    for m in measures:
        before = F.lag(m).over(prev)
        first = F.lag(F.lit(1)).over(prev).isNull()
        cols.append(F.when(first | ~before.eqNullSafe(F.col(m)), F.col(m)).alias(m))
    return changelog.select(*keys, *cols, order)


def topic_records(changelogs: dict[str, DataFrame], keys: list[str], measures: list[str],
                  order: str) -> DataFrame:
    """Several rollup changelogs as one tagged input: topic, key, value, order."""
    out = None
    for topic, df in changelogs.items():
        part = df.select(F.lit(topic).alias("topic"), F.struct(*keys).alias("key"),
                         F.struct(*measures).alias("value"), F.col(order).alias("order"))
        out = part if out is None else out.unionByName(part)
    return out


def waiting_flushes(flushes: list[int]) -> list[list[int]]:
    """Flushes that wait for a sink, in groups to be written together.

    Every write replaces the table, so a group has as many flushes as all
    groups before it: the table is written a few times, however many wait.
    """
    groups, done = [], 0
    while done < len(flushes):
        groups.append(flushes[done:2 * done or 1])
        done += len(groups[-1])
    return groups


def sink_flush(records: DataFrame, tables: dict[str, KeyedTable], batch_id: str | list[str],
               sparse: bool = False) -> None:
    """One flush, or several in a row with a list of their ids: the last
    record per (topic, key) wins, then each topic's rows are upserted into its
    table."""
    for topic, table in tables.items():
        rows = records.where(F.col("topic") == topic).select("key.*", "value.*", "order")
        table.upsert(rows, batch_id=batch_id, order="order", sparse=sparse)


def route(topics: list[str], schema: str) -> dict[str, str]:
    """Topic to table name, as the sink routes it."""
    return {t: t for t in topics} if not schema else {
        t: schema + "." + t.upper().replace("-", "_") for t in topics}
