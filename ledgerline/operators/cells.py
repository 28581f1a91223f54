"""Daily radio quality of cells from their hourly counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timefn import local_day_start

COUNTERS = ["rrc_conn_attempts", "rrc_conn_success", "erab_setup_attempts", "erab_setup_success",
            "erab_drops_abnormal", "erab_drops_normal", "ho_out_attempts", "ho_out_success", "dl_volume_kb"]


def _rate(part: Column, whole: Column) -> Column:
    """Sum of part over sum of whole, over the hours that have both; null for a sum of 0."""
    both = part.isNotNull() & whole.isNotNull()
    return F.try_divide(F.sum(F.when(both, part)), F.sum(F.when(both, whole)))


def cell_quality_day(counters: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Success and drop rates, traffic and busiest hour per cell and local day.

    Rows of one cell and hour are one report: each counter is the greatest
    reported, so repeated rows change nothing.
    """
    hours = counters.where(F.col("mts").isNotNull()).groupBy("cell_id", "mts").agg(
        *(F.max(c).alias(c) for c in COUNTERS))
    dropped, volume = F.col("erab_drops_abnormal"), F.col("dl_volume_kb")
    busiest = F.when(volume.isNotNull(), F.struct(volume, -F.unix_micros("mts")))
    return hours.groupBy(local_day_start(F.col("mts"), zone).alias("day_start"), "cell_id").agg(
        F.count("*").alias("hours"),
        _rate(F.col("rrc_conn_success"), F.col("rrc_conn_attempts")).alias("rrc_success_rate"),
        _rate(F.col("erab_setup_success"), F.col("erab_setup_attempts")).alias("erab_success_rate"),
        _rate(dropped, dropped + F.col("erab_drops_normal")).alias("erab_drop_rate"),
        _rate(F.col("ho_out_success"), F.col("ho_out_attempts")).alias("handover_success_rate"),
        F.sum(volume).alias("dl_volume_kb"),
        F.max_by("mts", busiest).alias("busy_hour"))
