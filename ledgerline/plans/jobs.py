"""Batch jobs over a folder of Parquet tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
tables are read from ``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import (calls, cells, changelog, colours, customers, enrich, envelopes,
                                  export, logs, nested, posts, requests, rollup_topics, transactions,
                                  usage, usage_tables, words)
from ledgerline.operators.upsert import KeyedTable
from ledgerline.session import new_work_dir
from ledgerline.sources import logs as log_sources
from ledgerline.sources.tables import read_table

LOG_TABLES = ["sentences", "colour_votes", "posts", "user_updates", "purchases",
              "bank_transactions", "customer_messages"]
# Terms tracked by the post filters.
TRACK_TERMS = ["kafka", "bitcoin", "usa", "sport", "soccer"]
TRACK_TERMS_EN = ["programming", "java", "kafka", "scala"]
CELL_KEYS = ["mts", "neun", "cell_id"]
PADS_KEYS = ["start_time", "record_id"]
CELL_TABLE = "perf.cell_counters"
PADS_TABLE = "billing.pads_records"
ZONE = "Europe/Oslo"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# -- words ----------------------------------------------------------------
def word_count(spark, d):
    return words.word_count(_t(spark, d, "sentences"))


def word_count_changelog(spark, d):
    return words.word_count_changelog(_t(spark, d, "sentences"))


def flat_map_tokens(spark, d):
    return words.flat_map_tokens(_t(spark, d, "sentences"))


def heavy_words(spark, d):
    return words.heavy_words(_t(spark, d, "sentences"))


def log_replay_range(spark, d):
    return log_sources.replay_range(_t(spark, d, "sentences"), 0, 15, 5)


# -- colours --------------------------------------------------------------
def _votes(spark, d):
    return colours.valid_votes(_t(spark, d, "colour_votes"))


def valid_colour_votes(spark, d):
    return _votes(spark, d)


def latest_colour_by_user(spark, d):
    return colours.latest_colour_by_user(_votes(spark, d))


def favourite_colour_count(spark, d):
    return colours.favourite_colour_count(_votes(spark, d))


def colour_count_changelog(spark, d):
    return colours.colour_count_changelog(_votes(spark, d))


# -- logs -----------------------------------------------------------------
def _tagged_logs(spark, d):
    parts = []
    for name in LOG_TABLES:
        df = _t(spark, d, name)
        topic = F.col("topic") if name == "customer_messages" else F.lit(name)
        parts.append(df.select(topic.alias("topic"), "partition"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_record_counts(spark, d):
    tagged = log_sources.union_topics({n: _t(spark, d, n) for n in LOG_TABLES}, ["partition"])
    return logs.record_counts(tagged)


def topic_table_routing(spark, d):
    return logs.topic_tables(_tagged_logs(spark, d), "BILLING")


# -- users and purchases --------------------------------------------------
def user_table_snapshot(spark, d):
    return changelog.latest_by_key(_t(spark, d, "user_updates")).select("key", "value", "seq")


def compacted_user_log(spark, d):
    return changelog.compact(_t(spark, d, "user_updates"),
                             carry=("value", "partition", "offset")) \
        .select("key", "value", "seq", "partition", "offset")


def enrich_purchases_inner(spark, d):
    return enrich.enrich_inner(_t(spark, d, "purchases"), _t(spark, d, "user_updates"))


def enrich_purchases_left(spark, d):
    return enrich.enrich_left(_t(spark, d, "purchases"), _t(spark, d, "user_updates"))


def enrich_purchases_snapshot(spark, d):
    return enrich.enrich_snapshot(_t(spark, d, "purchases"), _t(spark, d, "user_updates"))


def publish_enriched_purchases(spark, d, partitions: int = 3):
    """Enriched purchases written to a keyed log of ``partitions`` partitions
    (equal keys share a partition, seq order kept within it), read back."""
    rows = enrich_purchases_left(spark, d)
    out = new_work_dir(spark, "enriched-purchases")
    log_sources.append_keyed_log(rows.withColumn("order", F.col("seq")), out, partitions)
    return spark.read.parquet(out).select("seq", "key", "value", "partition")


# -- transactions ---------------------------------------------------------
def _tx(spark, d):
    return transactions.parse_transactions(_t(spark, d, "bank_transactions"))


def account_balance(spark, d):
    return transactions.account_balance(_tx(spark, d))


def transaction_rejects(spark, d):
    return transactions.transaction_rejects(_tx(spark, d))


def transactions_to_json(spark, d):
    return transactions.transactions_to_json(_tx(spark, d))


# -- posts ----------------------------------------------------------------
def _posts(spark, d):
    return posts.with_doc(_t(spark, d, "posts"))


def filter_popular_posts(spark, d):
    return posts.popular(_posts(spark, d))


def retweets_only(spark, d):
    return posts.retweets(_posts(spark, d))


def high_friend_posts(spark, d):
    return posts.high_friends(_posts(spark, d))


def track_terms_filter(spark, d):
    return posts.track_terms(_posts(spark, d), TRACK_TERMS)


def track_terms_filter_en(spark, d):
    return posts.track_terms(_posts(spark, d), TRACK_TERMS_EN, lang="en")


def post_index_rejects(spark, d):
    return posts.index_rejects(posts.with_post_id(_posts(spark, d)))


def index_posts_by_id(spark, d):
    """Rejects written aside, documents upserted by id (a later delivery
    replacing the whole document), the index read back."""
    work = new_work_dir(spark, "post-index")
    with_id = posts.with_post_id(_posts(spark, d))
    posts.index_rejects(with_id).write.parquet(f"{work}/rejects")
    index = KeyedTable(spark, f"{work}/index", ["id"])
    latest = posts.index_by_id(with_id)
    index.upsert(latest.select("id", "doc", "o"), batch_id="posts", order="o")
    return index.read().select("id", "doc")


def index_posts_by_offset(spark, d):
    return posts.index_by_offset(_posts(spark, d))


def post_table_sink(spark, d):
    """Whitelisted post fields upserted by (topic, partition, offset); the
    same load is applied twice to show it adds nothing."""
    work = new_work_dir(spark, "post-table")
    table = KeyedTable(spark, f"{work}/posts", ["topic", "partition", "offset"])
    rows = posts.post_rows(_posts(spark, d))
    table.upsert(rows.select("topic", "partition", "offset", "id", "created_at"))
    table.upsert(rows)
    table.upsert(rows)
    return table.read().select("topic", "partition", "offset", "id", "created_at", "text",
                               "lang", "is_retweet")


def post_schema_errors(spark, d):
    """All departures of posts from their schema; sound posts are loaded into
    a table of their own, the others kept unchanged."""
    checked = posts.with_errors(_posts(spark, d))
    work, log = new_work_dir(spark, "post-schema"), ["key", "value", "partition", "offset", "timestamp"]
    checked.where(F.size("errors") == 0).select(*log).write.parquet(f"{work}/posts")
    checked.where(F.size("errors") > 0).select(*log, "errors").write.parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects").select("partition", "offset", F.inline("errors"))


def track_term_trends_day(spark, d):
    """Mentions of the tracked terms per day, each post counted as last delivered."""
    latest = posts.index_by_id(posts.with_post_id(_posts(spark, d)))
    return posts.term_trends(latest.select(F.col("doc").alias("value")), TRACK_TERMS)


# -- posted requests ------------------------------------------------------
def append_record_batches(spark, d):
    """Records of posted requests appended to one log per topic; requests
    that break the rules are kept aside with a reason."""
    work = new_work_dir(spark, "posted-records")
    checked = requests.checked(_t(spark, d, "record_batches"))
    checked.where(F.col("reason").isNotNull()).drop("records").write.parquet(f"{work}/refused")
    accepted = requests.log_records(checked.where(F.col("reason").isNull()))
    accepted.write.partitionBy("topic").parquet(f"{work}/logs")
    return spark.read.schema(accepted.schema).parquet(f"{work}/logs").select(*accepted.columns)


# -- call records ---------------------------------------------------------
def _lines(spark, d):
    return _t(spark, d, "cdr_lines")


def drop_control_lines(spark, d):
    return calls.drop_control_lines(_lines(spark, d))


def null_token_cleanup_substring(spark, d):
    return calls.blank_null_text(_lines(spark, d))


def call_record_rejects(spark, d):
    return calls.call_record_rejects(_lines(spark, d))


def spool_file_status(spark, d):
    return calls.spool_file_status(_lines(spark, d))


def call_rollup_hour(spark, d):
    return calls.call_rollup_hour(_lines(spark, d))


def call_rollup_day(spark, d):
    return calls.call_rollup_day(call_rollup_hour(spark, d), ZONE)


def cdr_local_start_epoch(spark, d):
    return calls.local_start_epoch(_lines(spark, d))


def approx_distinct_callers_hour(spark, d):
    return calls.distinct_callers_hour(_lines(spark, d))


def approx_call_duration_quantiles(spark, d):
    return calls.duration_quantiles(_lines(spark, d))


def peak_concurrent_calls_day(spark, d):
    return calls.peak_concurrent_calls(_lines(spark, d), ZONE)


def idempotent_hourly_upsert(spark, d):
    """Hourly call totals applied one UTC day per batch, each batch twice,
    into a keyed table partitioned by day."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("period_start") / 86_400_000_000).cast("int"))
    work = new_work_dir(spark, "hourly-upsert")
    # The batches are staged once, one folder per day, so each batch reads
    # only its own day.
    call_rollup_hour(spark, d).withColumn("day", utc_day).write.partitionBy("day").parquet(
        f"{work}/batches")
    hourly = spark.read.parquet(f"{work}/batches")
    keys = ["period_start", *calls.CALL_DIMS]
    table = KeyedTable(spark, f"{work}/calls", keys, partition_by="day")
    days = [r[0] for r in hourly.select("day").distinct().orderBy("day").collect()]
    for day in days:
        batch = hourly.where(F.col("day") == F.lit(day))
        for _ in range(2):
            table.upsert(batch, batch_id=f"day={day}", unique=True, partitions=[str(day)])
    return table.read().select(*keys, "call_count", "cost", "duration")


def _rollup_sink(spark, d, sparse: bool):
    keys = ["period_start", *calls.CALL_DIMS]
    work = new_work_dir(spark, "rollup-sink")
    # Stored, as both topics and the list of files come from it: lines are parsed once.
    rollup_topics.hourly_totals_by_file(_lines(spark, d)).write.parquet(f"{work}/by-file")
    by_file = spark.read.parquet(f"{work}/by-file")
    hour = rollup_topics.changelog_of_totals(by_file, "hour", ZONE)
    day = rollup_topics.changelog_of_totals(by_file, "day", ZONE)
    if sparse:
        hour = rollup_topics.sparse_changelog(hour, keys, rollup_topics.CALL_MEASURES, "file_name")
        day = rollup_topics.sparse_changelog(day, keys, rollup_topics.CALL_MEASURES, "file_name")
    records = rollup_topics.topic_records(
        {rollup_topics.CALL_HOUR_TOPIC: hour, rollup_topics.CALL_DAY_TOPIC: day},
        keys, rollup_topics.CALL_MEASURES, "file_name")
    records = records.withColumn("file_name", F.col("order"))
    records = rollup_topics.flush_ids(records, files_per_flush=5).drop("file_name")
    # Staged once, one folder per flush: each flush reads only its own records.
    records.repartition("flush").write.partitionBy("flush").parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    names = rollup_topics.route([rollup_topics.CALL_HOUR_TOPIC, rollup_topics.CALL_DAY_TOPIC],
                                "BILLING")
    tables = {t: KeyedTable(spark, f"{work}/{names[t]}", keys) for t in names}
    flushes = [r[0] for r in records.select("flush").distinct().orderBy("flush").collect()]
    for group in rollup_topics.waiting_flushes(flushes):
        rollup_topics.sink_flush(records.where(F.col("flush").between(group[0], group[-1])), tables,
                                 batch_id=[f"flush={flush}" for flush in group], sparse=sparse)
    return tables, names, keys


def rollup_sink_upsert(spark, d):
    """Hourly and daily call rollup topics routed to their keyed tables,
    flush by flush; rows of both tables with the table name."""
    tables, names, keys = _rollup_sink(spark, d, sparse=False)
    out = None
    for topic, table in tables.items():
        part = table.read().select(F.lit(names[topic]).alias("table_name"), *keys,
                                   *rollup_topics.CALL_MEASURES)
        out = part if out is None else out.unionByName(part)
    return out


def sparse_upsert(spark, d):
    """The hourly call rollup rebuilt from a changelog that sends only the
    measures that changed; null fields leave stored values in place."""
    tables, names, keys = _rollup_sink(spark, d, sparse=True)
    return tables[rollup_topics.CALL_HOUR_TOPIC].read().select(*keys, *rollup_topics.CALL_MEASURES)


# -- packet data ----------------------------------------------------------
def dedupe_last_write(spark, d):
    return usage.dedupe_records(_t(spark, d, "pads_records"))


def data_usage_rollup_hour(spark, d):
    return usage.data_usage_rollup_hour(_t(spark, d, "pads_records"))


def data_usage_rollup_day(spark, d):
    return usage.data_usage_rollup_day(data_usage_rollup_hour(spark, d), ZONE)


def sms_rollup_hour(spark, d):
    return usage.sms_rollup_hour(_t(spark, d, "sms_records"))


def refresh_usage_tables(spark, d):
    """The six hourly and daily usage tables, filled from all raw records."""
    return usage_tables.all_rows(usage_tables.refresh(
        spark, new_work_dir(spark, "usage-tables"), _lines(spark, d), _t(spark, d, "sms_records"),
        _t(spark, d, "pads_records"), ZONE))


def subscriber_usage_month(spark, d):
    return usage_tables.subscriber_month(_lines(spark, d), _t(spark, d, "sms_records"), _t(spark, d, "pads_records"), ZONE)


def cell_kpi_day(spark, d):
    return cells.cell_quality_day(_t(spark, d, "cell_counters"), ZONE)


# -- export ---------------------------------------------------------------
def claim_pending_slices(spark, d):
    """Claim the 25 newest pending slices per table, marking them SYNCING in
    a working copy of the ledger; the claimed rows."""
    exporter = export.SliceExporter(spark, new_work_dir(spark, "claim"))
    exporter.load_ledger(_t(spark, d, "export_ledger"))
    tables = [r[0] for r in export.pending(exporter.ledger.read())
              .select("table_name").distinct().collect()]
    claimed = []
    for t in tables:
        claimed += exporter.claim(t)
    return exporter.claimed_frame(claimed)


def _cells(spark, d):
    return export.ExportTarget(CELL_TABLE, _t(spark, d, "cell_counters"), "mts", CELL_KEYS)


def _pads(spark, d):
    return export.ExportTarget(PADS_TABLE, _t(spark, d, "pads_records"), "start_time", PADS_KEYS)


def export_cell_counters(spark, d):
    exporter = export.SliceExporter(spark, new_work_dir(spark, "export-cells"))
    exporter.load_ledger(_t(spark, d, "export_ledger"))
    target = _cells(spark, d)
    exporter.run(target)
    return exporter.read_log(target)


def export_pads_records(spark, d):
    exporter = export.SliceExporter(spark, new_work_dir(spark, "export-pads"))
    exporter.load_ledger(_t(spark, d, "export_ledger"))
    target = _pads(spark, d)
    exporter.run(target)
    return exporter.read_log(target)


def export_archive(spark, d):
    exporter = export.SliceExporter(spark, new_work_dir(spark, "export-all"))
    exporter.load_ledger(_t(spark, d, "export_ledger"))
    exporter.run(_cells(spark, d))
    exporter.run(_pads(spark, d))
    return exporter.read_archive()


def slice_rows(spark, d):
    return export.slice_rows(_t(spark, d, "cell_counters"), "mts", ZONE)


def wide_counter_slice(spark, d):
    instant = dt.datetime(2020, 1, 23, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=1)))
    return export.columns_at(_t(spark, d, "cell_counters"), "mts", instant,
                             CELL_KEYS, ["rrc_conn_attempts", "erab_drops_abnormal", "dl_volume_kb"])


def table_range_scan(spark, d):
    return export.wall_clock_range(_t(spark, d, "cell_counters"), "mts",
                                   "2019-10-27 00:00:00", "2019-10-28 00:00:00", ZONE)


# Traffic per cell and local day, run once in place of the slices.
CELL_DAY_QUERY = """
SELECT cell_id,
       CAST(date_from_unix_date(floor(unix_micros(from_utc_timestamp(mts, 'Europe/Oslo'))
                                      / 86400000000)) AS STRING) AS local_day,
       count(*) AS reports,
       sum(dl_volume_kb) AS dl_volume_kb,
       sum(ul_volume_kb) AS ul_volume_kb
FROM cell_counters
GROUP BY 1, 2
"""


def query_scan(spark, d):
    """One SQL query run once instead of the slices; its rows exported as key
    (cell_id, local_day) and value records, then read back."""
    return export.export_query(spark, {"cell_counters": _t(spark, d, "cell_counters")},
                               CELL_DAY_QUERY, ["cell_id", "local_day"],
                               new_work_dir(spark, "query-scan"), "cell_day_traffic")


# -- customers ------------------------------------------------------------
def _decoded(spark, d):
    return customers.decode_messages(_t(spark, d, "customer_messages"))


def _as_v2(spark, d):
    return customers.resolve(_decoded(spark, d), customers.CUSTOMER_V2)


def decode_customer_messages(spark, d):
    """Messages of both versions read as v2; undecodable messages are written
    to a rejects table with their reason."""
    log = _t(spark, d, "customer_messages")
    decoded = customers.decode_messages(log)
    work = new_work_dir(spark, "customer-decode")
    customers.rejects(decoded, log).write.parquet(f"{work}/rejects")
    return customers.resolve(decoded, customers.CUSTOMER_V2)


def customers_as_v1(spark, d):
    return customers.resolve(_decoded(spark, d), customers.CUSTOMER_V1)


def customer_message_rejects(spark, d):
    return customers.rejects(_decoded(spark, d), _t(spark, d, "customer_messages"))


def customer_table_evolve(spark, d):
    """A keyed table created from the v1 messages' fields, then loaded with the
    v2 messages, gaining their new columns; no defaults are filled."""
    decoded = _decoded(spark, d)
    table = KeyedTable(spark, f"{new_work_dir(spark, 'customer-table')}/customers",
                       ["partition", "offset"])
    for sid, batch in customers.version_batches(decoded):
        table.upsert(batch, batch_id=f"schema={sid}", unique=True)
    return table.read().select(
        "partition", "offset", "schema_id", "first_name", "last_name", "age", "height", "weight",
        "automated_email", "phone_number", "email")


def encode_customers_v2(spark, d):
    return customers.encode_messages(_as_v2(spark, d), 2)


def customer_avro_files(spark, d):
    rows = _as_v2(spark, d)
    schema = customers.with_position_schema(customers.CUSTOMER_V2)
    path = new_work_dir(spark, "customer-avro") + "/files"
    customers.write_avro_files(rows, path, schema)
    back = customers.read_avro_files(spark, path, schema)
    return back.select(*rows.columns)


def customers_to_json(spark, d):
    return customers.to_json_records(_as_v2(spark, d),
                                     customers.CUSTOMER_V2.field_names())


def binary_to_hex(spark, d):
    from ledgerline.functions.binary import hex_without_leading_zero_bytes
    return _t(spark, d, "customer_messages").select(
        "partition", "offset", hex_without_leading_zero_bytes(F.col("value")).alias("value_hex"))


def nested_record_conform(spark, d):
    """Decoded customers shaped into the nested record (signup time from the
    message time), written to Avro files with that schema and read back."""
    log = _t(spark, d, "customer_messages").select("partition", "offset", "timestamp")
    v1 = customers_as_v1(spark, d).select("partition", "offset", "automated_email")
    rows = _as_v2(spark, d).join(v1, ["partition", "offset"]).join(
        log, ["partition", "offset"])
    shaped = nested.conform(rows, "timestamp")
    path = new_work_dir(spark, "nested-customers") + "/files"
    customers.write_avro_files(shaped, path, nested.NESTED_CUSTOMER_SCHEMA)
    return customers.read_avro_files(spark, path, nested.NESTED_CUSTOMER_SCHEMA)


def customer_profiles(spark, d):
    """Customers of both versions with their addresses as nested records in
    Avro files, read back; customers that don't fit are kept with a reason."""
    work = new_work_dir(spark, "customer-profiles")
    decoded = _decoded(spark, d).where(F.col("reject_reason").isNull()).drop("reject_reason")
    found = nested.with_address(decoded, _t(spark, d, "customer_addresses"))
    found.where(F.col("reject_reason").isNotNull()).write.parquet(f"{work}/rejects")
    rows = nested.nested_rows(found.where(F.col("reject_reason").isNull()))
    customers.write_avro_files(rows, f"{work}/files", nested.NESTED_CUSTOMER_SCHEMA)
    return nested.flat_rows(customers.read_avro_files(spark, f"{work}/files", nested.NESTED_CUSTOMER_SCHEMA))


def json_envelope(spark, d):
    """Valid transactions wrapped as schema-and-payload envelopes and
    unwrapped again: partition, offset, envelope and the unwrapped fields."""
    tx = _tx(spark, d).where(F.col("reject_reason").isNull()).select(
        "partition", "offset", "name", "price", "time")
    body = tx.select("partition", "offset",
                     envelopes.wrap(tx, ["name", "price", "time"], "bank.Transaction").alias("envelope"))
    schema = tx.select("name", "price", "time").schema
    return body.select("partition", "offset", "envelope",
                       envelopes.unwrap(F.col("envelope"), schema).alias("p")) \
        .select("partition", "offset", "envelope", "p.*")
