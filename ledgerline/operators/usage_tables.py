"""The reporting tables of calls, SMS and packet data, and monthly bills.

Six keyed tables hold hourly and daily totals. A refresh computes the hours
from the raw records once and the days from the stored hours, and upserts
both by their keys, so a second refresh from the same records changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefn import local_date, parse_wall_clock
from ledgerline.operators import calls, usage
from ledgerline.operators.rollups import MONEY
from ledgerline.operators.upsert import KeyedTable

COLUMNS = ["table_name", "period_start", *usage.PADS_DIMS, "record_count", "cost", *usage.PADS_SUMS, "quota_unit"]


def refresh(spark: SparkSession, folder: str, lines: DataFrame, sms: DataFrame, pads: DataFrame,
            zone: str) -> dict[str, KeyedTable]:
    """Bring the tables below ``folder`` up to date; rejected call lines go to its ``rejected_calls``."""
    calls.call_record_rejects(lines).write.mode("overwrite").parquet(f"{folder}/rejected_calls")
    tables = {}
    for name, dims, hourly, daily in (
            ("CALL_RECORD", calls.CALL_DIMS, calls.call_rollup_hour(lines), calls.call_rollup_day),
            ("SMS_RECORD", usage.SMS_DIMS, usage.sms_rollup_hour(sms), usage.sms_rollup_day),
            ("PADS_RECORD", usage.PADS_DIMS, usage.data_usage_rollup_hour(pads), usage.data_usage_rollup_day)):
        hours, days = (KeyedTable(spark, f"{folder}/BILLING.{name}_{period}", ["period_start", *dims])
                       for period in ("HOUR", "DAY"))
        hours.upsert(hourly, unique=True)
        days.upsert(daily(hours.read(), zone), unique=True)
        tables |= {f"BILLING.{name}_HOUR": hours, f"BILLING.{name}_DAY": days}
    return tables


def all_rows(tables: dict[str, KeyedTable]) -> DataFrame:
    """The rows of all tables in one shape; columns that a table lacks are null."""
    out = None
    for name, table in tables.items():
        rows = table.read().withColumnsRenamed(dict.fromkeys(["call_count", "sms_count", "pads_count"], "record_count"))
        rows = rows.withColumns({"table_name": F.lit(name), "call_type": F.col("call_type").cast("string"),
                                 "termination_reason": F.col("termination_reason").cast("string")})
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*COLUMNS)


def subscriber_month(lines: DataFrame, sms: DataFrame, pads: DataFrame, zone: str) -> DataFrame:
    """Per subscriber and calendar month of ``zone``: calls, SMS and data sessions with their costs.

    Redelivered records count once. Calls without a subscriber or a valid start
    time are left out; null measures count as 0.
    """
    def entries(records: DataFrame, kind: str, subscriber: str, start: Column, amount: Column) -> DataFrame:
        return records.select(F.lit(kind).alias("kind"), F.col(subscriber).alias("subscription_num"),
                              F.date_trunc("month", local_date(start, zone)).cast("date").alias("month"),
                              F.col("cost").cast(MONEY).alias("cost"), amount.cast("long").alias("amount"))

    volume = F.coalesce("data_volume_sent", F.lit(0)) + F.coalesce("data_volume_received", F.lit(0))
    unique_calls = calls.unique_records(calls.valid_records(lines), ["subscriptionnum", "starttime", "cost", "duration"])
    every = (entries(unique_calls, "call", "subscriptionnum", parse_wall_clock(F.col("starttime"), "UTC"), F.col("duration"))
             .unionByName(entries(usage.dedupe_records(sms), "sms", "subscription_num", F.col("start_time"), F.lit(0)))
             .unionByName(entries(usage.dedupe_records(pads), "data", "subscription_num", F.col("start_time"), volume)))

    def total(column: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))

    return (every.where("subscription_num is not null and month is not null").groupBy("subscription_num", "month").agg(
        F.count_if(F.col("kind") == "call").alias("calls"), total("amount", "call").alias("call_seconds"),
        total("cost", "call").cast("double").alias("call_cost"),
        F.count_if(F.col("kind") == "sms").alias("sms_count"), total("cost", "sms").cast("double").alias("sms_cost"),
        F.count_if(F.col("kind") == "data").alias("data_sessions"), total("amount", "data").alias("data_bytes"),
        total("cost", "data").cast("double").alias("data_cost"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("total_cost")))
