"""Refreshing the usage tables from the raw records."""

from ledgerline.operators import usage_tables
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import read_table


def test_second_refresh_changes_nothing(spark, odd):
    folder = new_work_dir(spark, "usage-test")
    raw = [read_table(spark, odd, name) for name in ("cdr_lines", "sms_records", "pads_records")]
    first = usage_tables.all_rows(usage_tables.refresh(spark, folder, *raw, "Europe/Oslo")).collect()
    rejected = spark.read.parquet(f"{folder}/rejected_calls").count()
    again = usage_tables.all_rows(usage_tables.refresh(spark, folder, *raw, "Europe/Oslo")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))
    assert spark.read.parquet(f"{folder}/rejected_calls").count() == rejected

    counts = {}
    for row in first:
        counts[row["table_name"]] = counts.get(row["table_name"], 0) + row["record_count"]
    for kind in ("CALL", "SMS", "PADS"):
        assert counts[f"BILLING.{kind}_RECORD_HOUR"] == counts[f"BILLING.{kind}_RECORD_DAY"] > 0
