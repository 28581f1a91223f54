"""Resumable, time-sliced export of a table to a keyed log.

A ledger table lists pending slices ``[start_time, end_time)`` per source
table. An export run claims the newest pending slices (marking them
``SYNCING``), scans their rows with the slice bounds pushed into the
Parquet scan, writes each row as a key record and a value record, and only
then archives the slices and removes them from the pending ledger. A
``SYNCING`` slice left by a stopped run is claimed again; its records are
written to a folder per slice that a second write replaces, so a resumed
export neither loses nor doubles records.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.timefn import (MICROS_PER_DAY, local_day_start, local_midnight,
                                         parse_wall_clock)
from ledgerline.operators.upsert import KeyedTable

LEDGER_KEYS = ["table_name", "start_time"]
# Avro file format class; the short name "avro" needs the external package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
SYNCING = "SYNCING"
_EXPORTABLE = (T.StringType, T.BooleanType, T.DoubleType, T.IntegerType, T.LongType,
               T.TimestampType, T.FloatType)


# -- slices --------------------------------------------------------------
def time_slices(spark: SparkSession, first_day: str, last_day: str,
                zone: str = "Europe/Oslo") -> DataFrame:
    """Half-open local calendar days from ``first_day`` to ``last_day``
    inclusive, as instants; days last 23, 24 or 25 hours."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first_day)),
                                                      F.to_date(F.lit(last_day)))).alias("day"))
    return days.select(local_midnight(F.col("day"), zone).alias("start_time"),
                       local_midnight(F.date_add("day", 1), zone).alias("end_time"))


def slice_rows(df: DataFrame, time_col: str, zone: str = "Europe/Oslo") -> DataFrame:
    """Rows per local-day slice; each row tagged by its local midnight."""
    start = local_day_start(F.col(time_col), zone)
    return (df.groupBy(start.alias("slice_start")).agg(F.count("*").alias("rows"))
            .select("slice_start",
                    local_midnight(F.date_add(_local_date_of(F.col("slice_start"), zone), 1),
                                   zone).alias("slice_end"),
                    "rows"))


def _local_date_of(ts: Column, zone: str) -> Column:
    from ledgerline.functions.timefn import local_date
    return local_date(ts, zone)


def wall_clock_range(table: DataFrame, time_col: str, start: str, end: str,
                     zone: str) -> DataFrame:
    """Rows with ``start <= t < end``, bounds given on the wall clock of ``zone``."""
    lo = parse_wall_clock(F.lit(start), zone)
    hi = parse_wall_clock(F.lit(end), zone)
    t = F.col(time_col)
    return table.where((t >= lo) & (t < hi))


def columns_at(table: DataFrame, time_col: str, instant: dt.datetime, keys: list[str],
               counters: list[str]) -> DataFrame:
    """Key columns and chosen counters of the rows at one instant."""
    cols = [F.col(f"`{c}`") for c in [*keys, *counters]]
    return table.where(F.col(time_col) == F.lit(instant)).select(*cols)


# -- key and value records ------------------------------------------------
def _to_epoch(c: Column, unit: str) -> Column:
    return F.unix_millis(c) if unit == "millis" else F.unix_micros(c)


def _from_epoch(c: Column, unit: str) -> Column:
    return F.timestamp_millis(c) if unit == "millis" else F.timestamp_micros(c)


def key_value_split(df: DataFrame, key_names: list[str],
                    time_unit: str = "millis") -> tuple[Column, Column]:
    """A key record of ``key_names`` (any case) and a value record of the
    other columns, both in table column order. Times become epoch
    milliseconds (or ``micros``, for tables that store finer times); other
    types than string, boolean, numbers and timestamps are an error."""
    wanted = {k.lower() for k in key_names}
    missing = wanted - {c.lower() for c in df.columns}
    if missing:
        raise ValueError(f"key columns not in table: {sorted(missing)}")
    keys, values = [], []
    for f in df.schema.fields:
        if not isinstance(f.dataType, _EXPORTABLE):
            raise TypeError(f"column {f.name} has unsupported type {f.dataType.simpleString()}")
        c = F.col(f"`{f.name}`")
        c = _to_epoch(c, time_unit) if isinstance(f.dataType, T.TimestampType) else c
        (keys if f.name.lower() in wanted else values).append(c.alias(f.name))
    return F.struct(*keys), F.struct(*values)


_AVRO_TYPES = {T.StringType: "string", T.BooleanType: "boolean", T.DoubleType: "double",
               T.IntegerType: "int", T.LongType: "long", T.FloatType: "float"}


def avro_record_schema(schema: T.StructType, name: str, namespace: str = "ledgerline.export") -> dict:
    """An Avro record schema for a flat struct, every field optional (a union
    with null, default null), as derived from table metadata."""
    fields = [{"name": f.name, "type": ["null", _AVRO_TYPES[type(f.dataType)]], "default": None}
              for f in schema.fields]
    return {"type": "record", "name": name, "namespace": namespace, "fields": fields}


def export_avro_schema(key: T.StructType, value: T.StructType, table_name: str) -> str:
    """The Avro schema of export log rows: a key record and a value record."""
    base = "".join(p.capitalize() for p in table_name.replace(".", "_").split("_"))
    return json.dumps({"type": "record", "name": f"{base}Record", "namespace": "ledgerline.export",
                       "fields": [{"name": "key", "type": avro_record_schema(key, f"{base}Key")},
                                  {"name": "value", "type": avro_record_schema(value, f"{base}Value")}]})


def write_records(records: DataFrame, path: str, table_name: str,
                  partition_by: str | None = None) -> None:
    """Write ``key`` and ``value`` record columns as Avro files; with
    ``partition_by`` only the partitions present are replaced."""
    schema = export_avro_schema(records.schema["key"].dataType, records.schema["value"].dataType,
                                table_name)
    writer = records.write.format(AVRO_FORMAT).option("avroSchema", schema).mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.save(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def export_query(spark: SparkSession, views: dict[str, DataFrame], sql: str,
                 key_cols: list[str], path: str, name: str = "query") -> DataFrame:
    """Run one SQL query once, in place of the slices, and export its rows
    as key and value records; returns the records read back, flattened."""
    from ledgerline.sources.tables import query_scan
    rows = query_scan(spark, views, sql)
    key, value = key_value_split(rows, key_cols)
    write_records(rows.select(key.alias("key"), value.alias("value")), path, name)
    return read_records(spark, path).select("key.*", "value.*")


# -- ledger -----------------------------------------------------------------
def pending(ledger: DataFrame, table_name: str | None = None) -> DataFrame:
    """Slices not yet exported: status null, or SYNCING left by a stopped run."""
    cond = F.col("status").isNull() | (F.col("status") == SYNCING)
    if table_name is not None:
        cond = cond & (F.col("table_name") == table_name)
    return ledger.where(cond)


def newest_pending(ledger: DataFrame, n: int = 25) -> DataFrame:
    """Per table, the ``n`` pending slices with the greatest end_time."""
    w = Window.partitionBy("table_name").orderBy(F.desc("end_time"), F.desc("start_time"))
    return (pending(ledger).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).drop("_rank")
            .withColumn("status", F.lit(SYNCING)))


@dataclass
class ExportTarget:
    table_name: str
    source: DataFrame
    time_col: str
    key_cols: list[str]
    time_unit: str = "millis"


def slice_scan(source: DataFrame, time_col: str, slices: list) -> DataFrame:
    """Rows between the earliest start and the latest end of the claimed
    slices; the bounds are literals, so they reach the Parquet scan as pushed
    filters."""
    lo = min(r["start_us"] for r in slices)
    hi = max(r["end_us"] for r in slices)
    t = F.col(time_col)
    return source.where((t >= F.timestamp_micros(F.lit(lo))) & (t < F.timestamp_micros(F.lit(hi))))


class SliceExporter:
    """Exports pending slices, a claim of ``claim_size`` at a time, as Avro
    key and value records whose schemas follow the source table."""

    def __init__(self, spark: SparkSession, work_dir: str, claim_size: int = 25):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.claim_size = claim_size
        self.ledger = KeyedTable(spark, f"{self.work_dir}/ledger", LEDGER_KEYS)
        self.archive_dir = f"{self.work_dir}/archive"

    def load_ledger(self, ledger: DataFrame) -> None:
        """Start from an existing ledger (once)."""
        if self.ledger.version == 0:
            self.ledger.upsert(ledger.select("table_name", "start_time", "end_time", "status"),
                               batch_id="initial")

    def log_dir(self, table_name: str) -> str:
        return f"{self.work_dir}/log/{table_name}"

    def _keys_of(self, slices: list) -> DataFrame:
        keys = self.spark.createDataFrame([(r["table_name"], r["start_us"]) for r in slices],
                                          "table_name string, start_us long")
        return keys.select("table_name", F.timestamp_micros("start_us").alias("start_time"))

    def claimed_frame(self, slices: list) -> DataFrame:
        """Claimed slices as rows of the ledger."""
        rows = self.spark.createDataFrame(
            [(r["table_name"], r["start_us"], r["end_us"], r["status"]) for r in slices],
            "table_name string, start_us long, end_us long, status string")
        return rows.select("table_name", F.timestamp_micros("start_us").alias("start_time"),
                           F.timestamp_micros("end_us").alias("end_time"), "status")

    def claim(self, table_name: str, finished: list | None = None) -> list:
        """Claim the newest pending slices of a table and mark them SYNCING,
        removing ``finished`` slices from the ledger in the same version."""
        ledger = self.ledger.read()
        if finished:
            # The finished slices are a bounded claim: broadcasting them is safe.
            ledger = ledger.join(F.broadcast(self._keys_of(finished)), LEDGER_KEYS, "left_anti")
        # Instants cross the driver as epoch microseconds, never as local
        # clock values, so no daylight-saving hour is read twice.
        rows = [Row(table_name=r["table_name"], start_us=r["start_us"], end_us=r["end_us"],
                    status=SYNCING)
                for r in pending(ledger, table_name)
                .orderBy(F.desc("end_time"), F.desc("start_time")).limit(self.claim_size)
                .select("table_name", F.unix_micros("start_time").alias("start_us"),
                        F.unix_micros("end_time").alias("end_us")).collect()]
        if rows or finished:
            claimed = self._keys_of(rows).withColumn("_claimed", F.lit(True))
            marked = (ledger.join(F.broadcast(claimed), LEDGER_KEYS, "left")
                      .withColumn("status", F.when(F.col("_claimed"), F.lit(SYNCING))
                                  .otherwise(F.col("status")))
                      .select("table_name", "start_time", "end_time", "status"))
            self.ledger.rewrite(marked)
        return rows

    def export_slices(self, target: ExportTarget, slices: list) -> None:
        """Write the key and value records of the rows inside ``slices``."""
        bounds = self.spark.createDataFrame([(r["start_us"], r["end_us"]) for r in slices],
                                            "s long, e long").select(
            F.timestamp_micros("s").alias("_slice_start"), F.timestamp_micros("e").alias("_slice_end"))
        rows = slice_scan(target.source, target.time_col, slices)
        t = F.col(target.time_col)
        key, value = key_value_split(target.source, target.key_cols, target.time_unit)
        # Each slice is listed under every UTC day number it touches, so rows
        # find their slice by an equi-join on the day number (a hash join) and
        # the half-open range decides. The claim holds at most claim_size
        # slices, so broadcasting it is bounded.
        def day(us):
            return F.floor(us / MICROS_PER_DAY)
        by_day = bounds.withColumn("_day", F.explode(F.sequence(
            day(F.unix_micros("_slice_start")), day(F.unix_micros("_slice_end") - 1))))
        tagged = rows.join(F.broadcast(by_day),
                           (day(F.unix_micros(t)) == F.col("_day"))
                           & (t >= F.col("_slice_start")) & (t < F.col("_slice_end")))
        records = tagged.select(F.unix_millis("_slice_start").alias("slice_id"),
                                key.alias("key"), value.alias("value"))
        write_records(records, self.log_dir(target.table_name), target.table_name, "slice_id")

    def run(self, target: ExportTarget, clock=time.time) -> int:
        """Export every pending slice of ``target``; returns slices exported.

        Each round writes the records, then the archive rows, then one new
        ledger version that drops the finished slices and claims the next.
        """
        done = 0
        slices = self.claim(target.table_name)
        while slices:
            began = dt.datetime.fromtimestamp(clock(), dt.timezone.utc)
            self.export_slices(target, slices)
            ended = dt.datetime.fromtimestamp(clock(), dt.timezone.utc)
            self.write_archive(slices, began, ended)
            done += len(slices)
            slices = self.claim(target.table_name, finished=slices)
        return done

    def write_archive(self, slices: list, began: dt.datetime, ended: dt.datetime) -> None:
        """Archive rows, one folder per slice, so archiving again replaces them."""
        # Producer times are kept to the millisecond, so total_time is exactly
        # their difference.
        b_ms, e_ms = int(began.timestamp() * 1000), int(ended.timestamp() * 1000)
        archived = self.spark.createDataFrame(
            [(r["table_name"], r["start_us"], r["end_us"], b_ms, e_ms) for r in slices],
            "table_name string, s long, e long, b long, f long").select(
            "table_name", F.timestamp_micros("s").alias("start_time"),
            F.timestamp_micros("e").alias("end_time"),
            F.timestamp_millis("b").alias("producer_start_time"),
            F.timestamp_millis("f").alias("producer_end_time"),
            (F.col("f") - F.col("b")).alias("total_time"))
        (archived.withColumn("table", F.col("table_name"))
         .withColumn("slice_id", F.unix_millis("start_time"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table", "slice_id").parquet(self.archive_dir))

    def read_archive(self) -> DataFrame:
        return (self.spark.read.parquet(self.archive_dir)
                .select("table_name", "start_time", "end_time", "producer_start_time",
                        "producer_end_time", "total_time"))

    def read_log(self, target: ExportTarget) -> DataFrame:
        """The export log with key and value records flattened, times as timestamps."""
        src = target.source
        key_names = [f.name for f in src.schema.fields if f.name.lower() in
                     {k.lower() for k in target.key_cols}]
        value_names = [f.name for f in src.schema.fields if f.name not in key_names]
        log = read_records(self.spark, self.log_dir(target.table_name))
        flat = log.select(F.timestamp_millis("slice_id").alias("slice_start"),
                          F.col("key").alias("k"), F.col("value").alias("v"))
        cols = []
        for f in src.schema.fields:
            c = F.col(f"k.`{f.name}`") if f.name in key_names else F.col(f"v.`{f.name}`")
            if isinstance(f.dataType, T.TimestampType):
                c = _from_epoch(c, target.time_unit)
            cols.append(c.alias(f.name))
        return flat.select("slice_start", *cols)
