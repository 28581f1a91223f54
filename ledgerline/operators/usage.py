"""Packet-data usage records: redelivery removal and hourly/daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.rollups import daily_from_hourly, fill, hourly_rollup

PADS_DIMS = ["call_type", "termination_reason", "rate_plan_name", "subscription_type_name",
             "sgsn_address", "apn"]
SMS_DIMS = PADS_DIMS[:3]
PADS_SUMS = ["duration", "data_volume_sent", "data_volume_received", "used_quota", "charged_quota"]
UNKNOWN = "UNKNOWN"


def dedupe_records(pads: DataFrame) -> DataFrame:
    """One row per record_id; rows sharing an id are identical copies."""
    return pads.dropDuplicates(["record_id"])


def usage_dims() -> dict:
    return {"call_type": fill(F.col("call_type"), -1),
            "termination_reason": fill(F.col("termination_reason"), -1),
            **{d: fill(F.col(d), UNKNOWN) for d in PADS_DIMS[2:]}}


def data_usage_rollup_hour(pads: DataFrame) -> DataFrame:
    return hourly_rollup(dedupe_records(pads), F.col("start_time"), usage_dims(), "pads_count",
                         ["cost"], PADS_SUMS, ["quota_unit"])


def data_usage_rollup_day(hourly: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    return daily_from_hourly(hourly, PADS_DIMS, "pads_count", ["cost"], PADS_SUMS,
                             ["quota_unit"], zone=zone)


def sms_rollup_hour(sms: DataFrame) -> DataFrame:
    """Hourly SMS totals; redelivered records count once."""
    dims = {name: column for name, column in usage_dims().items() if name in SMS_DIMS}
    return hourly_rollup(dedupe_records(sms), F.col("start_time"), dims, "sms_count", ["cost"], [])


def sms_rollup_day(hourly: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    return daily_from_hourly(hourly, SMS_DIMS, "sms_count", ["cost"], [], zone=zone)
