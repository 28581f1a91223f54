"""Jobs compared with DuckDB SQL over the same tables."""

import pytest

import oracle
from ledgerline.plans import jobs
from ledgerline.plans import reference_sql as sql

CASES = {
    "word_count": sql.WORD_COUNTS, "word_count_changelog": sql.WORD_RUNNING_COUNTS,
    "flat_map_tokens": sql.SENTENCE_TOKENS, "heavy_words": sql.HEAVY_WORDS,
    "log_replay_range": sql.REPLAYED_RANGE, "valid_colour_votes": sql.VALID_VOTES,
    "latest_colour_by_user": sql.CURRENT_COLOURS, "favourite_colour_count": sql.COLOUR_COUNTS,
    "colour_count_changelog": sql.COLOUR_COUNT_UPDATES, "log_record_counts": sql.LOG_RECORD_COUNTS,
    "topic_table_routing": sql.TOPIC_TABLES, "user_table_snapshot": sql.USER_TABLE,
    "compacted_user_log": sql.COMPACTED_USERS, "enrich_purchases_inner": sql.ENRICHED_INNER,
    "enrich_purchases_left": sql.ENRICHED_LEFT, "enrich_purchases_snapshot": sql.ENRICHED_SNAPSHOT,
    "account_balance": sql.ACCOUNT_BALANCES, "filter_popular_posts": sql.POPULAR_POSTS,
    "retweets_only": sql.RETWEETS, "high_friend_posts": sql.HIGH_FRIEND_POSTS,
    "track_terms_filter": sql.TRACKED_POSTS, "track_terms_filter_en": sql.TRACKED_ENGLISH_POSTS,
    "index_posts_by_id": sql.POSTS_BY_ID, "index_posts_by_offset": sql.POSTS_BY_OFFSET,
    "post_table_sink": sql.POST_TABLE, "drop_control_lines": sql.CONTROL_FREE_LINES,
    "null_token_cleanup_substring": sql.NULL_TEXT_BLANKED, "spool_file_status": sql.SPOOL_FILE_STATUS,
    "call_rollup_hour": sql.CALL_HOURLY_TOTALS, "call_rollup_day": sql.CALL_DAILY_TOTALS,
    "cdr_local_start_epoch": sql.LOCAL_START_MILLIS, "idempotent_hourly_upsert": sql.CALL_HOURLY_TOTALS,
    "rollup_sink_upsert": sql.ROUTED_CALL_TOTALS, "sparse_upsert": sql.CALL_HOURLY_TOTALS,
    "dedupe_last_write": sql.UNIQUE_PADS_RECORDS, "data_usage_rollup_hour": sql.DATA_USAGE_HOURLY_TOTALS,
    "data_usage_rollup_day": sql.DATA_USAGE_DAILY_TOTALS, "claim_pending_slices": sql.CLAIMED_SLICES,
    "export_cell_counters": sql.EXPORTED_CELL_ROWS, "export_pads_records": sql.EXPORTED_PADS_ROWS,
    "slice_rows": sql.CELL_ROWS_PER_SLICE, "wide_counter_slice": sql.COUNTERS_AT_INSTANT,
    "table_range_scan": sql.CELL_ROWS_IN_RANGE, "query_scan": sql.CELL_DAY_TRAFFIC,
    "binary_to_hex": sql.MESSAGE_HEX, "sms_rollup_hour": sql.SMS_HOURLY_TOTALS,
    "cell_kpi_day": sql.CELL_DAILY_QUALITY, "refresh_usage_tables": sql.USAGE_TABLES,
    "subscriber_usage_month": sql.SUBSCRIBER_MONTHS,
}
FAST_ON_ODD = [n for n in CASES if n not in ("idempotent_hourly_upsert", "export_cell_counters",
                                            "rollup_sink_upsert", "sparse_upsert")]


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return oracle.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return oracle.duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, duck_sf, name):
    got = oracle.spark_rows(getattr(jobs, name)(spark, sf001))
    want = oracle.duck_rows(duck_sf, CASES[name])
    assert not oracle.diff(got, want), oracle.diff(got, want)


@pytest.mark.parametrize("name", sorted(FAST_ON_ODD))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    got = oracle.spark_rows(getattr(jobs, name)(spark, odd))
    want = oracle.duck_rows(duck_odd, CASES[name])
    assert not oracle.diff(got, want), oracle.diff(got, want)
