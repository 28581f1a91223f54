"""Jobs without reference SQL, checked against exact answers, round trips
and the laws their results obey."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import calls, customers
from ledgerline.plans import jobs
from ledgerline.sources.tables import read_table


def test_distinct_callers_within_five_percent(spark, sf001):
    got = {r.period_start: r.callers for r in jobs.approx_distinct_callers_hour(spark, sf001).collect()}
    valid = calls.valid_records(read_table(spark, sf001, "cdr_lines"))
    from ledgerline.functions.timefn import hour_start, parse_wall_clock
    exact = {r[0]: r[1] for r in valid.select(
        hour_start(parse_wall_clock(F.col("starttime"), "UTC")).alias("h"), "ano")
        .where("h is not null and ano is not null").groupBy("h")
        .agg(F.count_distinct("ano")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.call_type: r for r in jobs.approx_call_duration_quantiles(spark, sf001).collect()}
    recs = calls.unique_records(calls.valid_records(read_table(spark, sf001, "cdr_lines")),
                                ["calltype", "duration"])
    by_type = defaultdict(list)
    for r in recs.where("duration is not null").collect():
        by_type["UNKNOWN" if r.calltype is None else str(r.calltype)].append(r.duration)
    assert got.keys() == by_type.keys()
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            want_rank = max(1, math.ceil(q * n))
            v = got[t][field]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_words_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in jobs.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r["count"] for r in jobs.heavy_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[w] >= 0.009 * total and abs(c - counts[w]) <= 0.001 * total for w, c in got.items())


def test_v2_messages_round_trip(spark, sf001):
    log = read_table(spark, sf001, "customer_messages")
    decoded = jobs.decode_customer_messages(spark, sf001)
    encoded = {(r.partition, r.offset): bytes(r.value) for r in jobs.encode_customers_v2(spark, sf001).collect()}
    originals = {(r.partition, r.offset): bytes(r.value) for r in
                 log.join(decoded.where("schema_id = 2"), ["partition", "offset"]).select(
                     "partition", "offset", log["value"]).collect()}
    assert originals and all(encoded[k] == v for k, v in originals.items())
    again = customers.resolve(customers.decode_messages(
        jobs.encode_customers_v2(spark, sf001).withColumn("key", F.lit(None))), customers.CUSTOMER_V2)
    assert sorted(again.drop("schema_id").collect()) == sorted(decoded.drop("schema_id").collect())


def test_avro_files_and_json_equal_decoded(spark, sf001):
    decoded = jobs.decode_customer_messages(spark, sf001)
    assert sorted(jobs.customer_avro_files(spark, sf001).collect()) == sorted(decoded.collect())
    rows = {(r.partition, r.offset): r for r in decoded.collect()}
    for r in jobs.customers_to_json(spark, sf001).collect():
        doc, want = json.loads(r.json), rows[(r.partition, r.offset)]
        assert set(doc) == set(customers.CUSTOMER_V2.field_names())
        assert doc["first_name"] == want.first_name and doc["phone_number"] == want.phone_number
        assert math.isclose(doc["height"], want.height, rel_tol=1e-6)


def test_rejects_and_valid_cover_each_log_once(spark, sf001):
    pairs = [
        (jobs.transaction_rejects, jobs.transactions_to_json, "bank_transactions", ["partition", "offset"]),
        (jobs.post_index_rejects, None, "posts", ["partition", "offset"]),
        (jobs.customer_message_rejects, jobs.decode_customer_messages, "customer_messages",
         ["partition", "offset"]),
    ]
    for rejects, valid, table, keys in pairs:
        bad = rejects(spark, sf001).select(*keys)
        good = valid(spark, sf001).select(*keys) if valid else None
        if good is None:
            from ledgerline.operators import posts
            good = posts.with_post_id(posts.with_doc(read_table(spark, sf001, table))).where(
                "reject_reason is null").select(*keys)
        union = bad.unionByName(good)
        assert union.count() == read_table(spark, sf001, table).count()
        assert union.distinct().count() == union.count()
    lines = read_table(spark, sf001, "cdr_lines")
    status = jobs.spool_file_status(spark, sf001).collect()
    assert sum(r.lines for r in status) == lines.count()
    assert all(r.lines == r.control_lines + r.records + r.rejects for r in status)
    assert sum(r.rejects for r in status) == jobs.call_record_rejects(spark, sf001).count()


def test_transactions_json_matches_balances(spark, sf001):
    agg = defaultdict(lambda: [0, 0])
    for r in jobs.transactions_to_json(spark, sf001).collect():
        doc = json.loads(r.json)
        assert set(doc) == {"name", "price", "time"} and doc["time"].endswith("Z") and doc["name"] == r.key
        agg[doc["name"]][0] += 1
        agg[doc["name"]][1] += doc["price"]
    bal = {r.name: [r.tx_count, r.balance] for r in jobs.account_balance(spark, sf001).collect()}
    assert dict(agg) == bal


def test_envelope_round_trip(spark, sf001):
    rows = jobs.json_envelope(spark, sf001)
    tx = jobs.transactions_to_json(spark, sf001)
    assert rows.count() == tx.count()
    first = rows.orderBy("partition", "offset").first()
    env = json.loads(first.envelope)
    assert env["payload"]["name"] == first.name and env["schema"]["type"] == "struct"


def test_published_keys_share_a_partition(spark, sf001):
    out = jobs.publish_enriched_purchases(spark, sf001)
    assert sorted(out.drop("partition").collect()) == sorted(jobs.enrich_purchases_left(spark, sf001).collect())
    assert out.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0


def test_archive_rows(spark, sf001):
    ledger = read_table(spark, sf001, "export_ledger")
    pending = ledger.where("status is null or status = 'SYNCING'").count()
    archive = jobs.export_archive(spark, sf001).collect()
    assert len(archive) == pending
    assert all(r.total_time == round((r.producer_end_time - r.producer_start_time).total_seconds() * 1000)
               for r in archive)


def test_nested_records(spark, sf001):
    rows = jobs.nested_record_conform(spark, sf001).collect()
    decoded = {(r.partition, r.offset): r for r in jobs.decode_customer_messages(spark, sf001).collect()}
    assert len(rows) == len(decoded)
    for r in rows:
        email = decoded[(r.partition, r.offset)].email
        assert r.customer_emails == ([email] if email else [])


@pytest.mark.parametrize("name", ["word_count_changelog", "colour_count_changelog"])
def test_running_counts_end_at_totals(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001)
    if name == "word_count_changelog":
        last = {r.word: r.c for r in rows.groupBy("word").agg(F.max("count").alias("c")).collect()}
        assert last == {r.word: r["count"] for r in jobs.word_count(spark, sf001).collect()}
    else:
        final = rows.orderBy("offset", "step").collect()
        state = {}
        for r in final:
            state[r.colour] = r["count"]
        assert state == {r.colour: r["count"] for r in jobs.favourite_colour_count(spark, sf001).collect()}
