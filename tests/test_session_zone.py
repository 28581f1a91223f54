"""Results do not depend on the session time zone."""

import pytest

import oracle
from ledgerline.plans import jobs
from test_reference_sql import CASES

ZONE_SENSITIVE = ["call_rollup_hour", "call_rollup_day", "data_usage_rollup_day", "slice_rows",
                  "table_range_scan", "wide_counter_slice", "account_balance", "cdr_local_start_epoch",
                  "claim_pending_slices", "query_scan", "word_count_changelog"]


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_another_zone(spark, sf001, duck_sf, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = oracle.spark_rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert not oracle.diff(got, oracle.duck_rows(duck_sf, CASES[name]))


def test_iso_times_stay_utc(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = jobs.transactions_to_json(spark, sf001).orderBy("partition", "offset").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.json.endswith('Z"}') and "T" in row.json
