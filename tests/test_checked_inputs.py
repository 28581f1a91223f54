"""Posted requests, post schema, customer profiles, text files and busy calls against plain Python versions."""

import base64
import datetime as dt
import json
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.operators import calls, posts, requests
from ledgerline.operators.validation import violations
from ledgerline.plans import jobs
from ledgerline.sources.logs import number_lines
from ledgerline.sources.tables import read_table

UTC = dt.timezone.utc


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_a_json_text_is_exactly_one_value(spark):
    # Made-up texts, most of them broken.
    texts = {'{"a":1}': "1", ' {"a":1}\n': "1", '{"a":1} tail': None, '{"a":1}{"a":2}': None, '{"a":1}]': None,
             '{"a":1},{"a":2}': None, '{"a":1,"a":2}': "2", '{"a":{"b":1,"b":2}}': '{"b":2}', "": None, "nonsense": None,
             '{"a":1.0}': "1", '{"a":"}"} x': None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("d", J.parse(F.col("t")))
    got = {r.t: r.a for r in rows.select("t", F.try_variant_get("d", "$.a", "string").alias("a")).collect()}
    assert got == texts
    assert rows.where("t = '{\"a\":1.0}'").select(J.integer_at(F.col("d"), "$.a")).first()[0] is None


def refused(topic, body):
    """Whether a request must be refused."""
    def text(x):
        return isinstance(x, str) and re.fullmatch("([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", x)

    def user(x):
        return (isinstance(x, dict) and set(x) == {"name", "age"} and isinstance(x["name"], str)
                and (x["age"] is None or isinstance(x["age"], dict) and list(x["age"]) == ["int"]
                     and type(x["age"]["int"]) is int))
    records = body.get("records") if isinstance(body, dict) else None
    if not isinstance(records, list) or not records or not all(isinstance(r, dict) for r in records):
        return True
    return (any(r.get("partition") not in (None, 0, 1, 2) for r in records)
            or topic == "rest-binary" and not all(r.get(k) is None or text(r[k]) for r in records for k in ("key", "value"))
            or topic == "rest-avro" and (not isinstance(body.get("value_schema"), str)
                                         or not all(user(r.get("value")) for r in records)))


def check_appended(batches, rows):
    got, counts, homes = {(r.batch_id, r.position): r for r in rows}, Counter(), {}
    assert len(got) == len(rows)
    for b in sorted(batches, key=lambda b: b.batch_id):
        body = parsed(b.body)
        if refused(b.topic, body):
            continue
        for i, record in enumerate(body["records"]):
            r, value = got.pop((b.batch_id, i)), record.get("value")
            if b.topic == "rest-avro":
                value = {"name": value["name"], "age": value["age"] and value["age"]["int"]}
            assert (r.topic, r.key) == (b.topic, record.get("key"))
            assert r.value == value if b.topic == "rest-binary" or value is None else json.loads(r.value) == value
            if record.get("partition") is not None:
                assert r.partition == record["partition"]
            elif r.key is not None:
                assert homes.setdefault((r.topic, r.key), r.partition) == r.partition
            assert r.offset == counts[r.topic, r.partition]
            counts[r.topic, r.partition] += 1
    assert not got


def test_posted_records_are_appended_whole_or_not_at_all(spark, odd):
    check_appended(read_table(spark, odd, "record_batches").collect(), jobs.append_record_batches(spark, odd).collect())


def test_offsets_do_not_depend_on_ranges(spark):
    # Made-up requests: one topic with most of the records, and bodies that must be refused.
    def body(*values, **more):
        return json.dumps({"records": [{"value": v, **more} for v in values]})
    binary = base64.b64encode(b"text").decode()
    rows = [(i, "rest-json", body(*range(i % 5 + 1), key=f"k{i % 3}")) for i in range(60)]
    rows += [(60, "rest-binary", body(binary, None)), (61, "rest-binary", body("no base64")),
             (62, "rest-json", body(1, partition=3)), (63, "rest-json", body({"a": [1.5]}, partition=2)),
             (64, "rest-json", body(1) + " tail"), (65, "rest-json", '{"records": [1]}'), (66, "rest-json", "[]"),
             (67, "rest-avro", body({"name": "x", "age": None})),
             (68, "rest-avro", json.dumps({"value_schema": "{}", "records": [{"value": {"name": "x", "age": {"int": 3}}}]})),
             (69, "rest-avro", json.dumps({"value_schema": "{}", "records": [{"value": {"name": "x", "age": 3}}]}))]
    batches = spark.createDataFrame(rows, "batch_id long, topic string, body string")
    checked = requests.checked(batches)
    assert {r.batch_id for r in checked.where("reason IS NOT NULL").collect()} == {61, 62, 64, 65, 66, 67, 69}
    for size in (1, 7, 10_000):
        check_appended(batches.collect(), requests.log_records(checked.where("reason IS NULL"), size).collect())


def post_errors(text):
    post = parsed(text)
    if not isinstance(post, dict):
        return {("", "type")}
    def check(node, members, prefix=""):
        for name, want in members.items():
            value = node.get(name)
            if name not in node:
                yield prefix + name, "missing"
            elif isinstance(want, dict) and isinstance(value, dict):
                yield from check(value, want, f"{name}.")
            elif isinstance(want, dict) or type(value) is not {"string": str, "integer": int, "boolean": bool}[want]:
                yield prefix + name, "type"
    return set(check(post, posts.POST_MEMBERS))


def test_all_schema_errors_of_posts(spark, odd):
    want = {(p.partition, p.offset, *e) for p in read_table(spark, odd, "posts").collect() for e in post_errors(p.value)}
    rows = jobs.post_schema_errors(spark, odd).collect()
    assert {tuple(r) for r in rows} == want and len({p for _, _, p, _ in want}) > 3


def test_violations_in_lists_unions_and_nested_objects(spark):
    # Made-up records of a schema with all kinds of members.
    schema = {"tags": ["string"], "code": ("string", "integer"), "homes": [{"city": "string"}], "size": "number"}
    records = {'{"tags":["a"],"code":1,"homes":[{"city":"x"}],"size":1.5}': [],
               '{"tags":[],"code":"1","homes":[],"size":2}': [],
               '{"tags":["a",1],"code":1.5,"homes":[{"city":null}],"size":"2"}': ["code", "homes", "size", "tags"],
               '{"tags":"a","code":null,"homes":[1]}': ["code", "homes", "size", "tags"]}
    rows = spark.createDataFrame([(t,) for t in records], "t string").select(
        "t", violations(J.parse(F.col("t")), schema).alias("v"))
    assert {r.t: sorted(x.path for x in r.v) for r in rows.collect()} == records


def test_customer_profiles(spark, odd):
    addresses = {}
    for a in read_table(spark, odd, "customer_addresses").orderBy("address_id").collect():
        addresses[a.customer_key] = a
    found = {(r.partition, r.offset): r for r in jobs.customer_profiles(spark, odd).collect()}
    v1 = {(r.partition, r.offset): r.automated_email for r in jobs.customers_as_v1(spark, odd).collect()}
    kinds = set()
    for c in jobs.decode_customer_messages(spark, odd).collect():
        a = addresses.get(f"{c.first_name}-{c.last_name}".lower())
        if (a is None or None in (a.address, a.city, a.signup_time)
                or (a.postcode_text is None) == (a.postcode_number is None)
                or a.address_type not in ("PO BOX", "RESIDENTIAL", "ENTERPRISE")):
            continue
        r = found.pop((c.partition, c.offset))
        assert (r.address, r.city, r.postcode_text, r.postcode_number, r.address_type, r.signup_ts) == (
            a.address, a.city, a.postcode_text, a.postcode_number, a.address_type,
            a.signup_time.replace(microsecond=a.signup_time.microsecond // 1000 * 1000))
        assert r.customer_emails == ([c.email] if c.schema_id == 2 and c.email else [])
        assert r.automated_email == (v1[c.partition, c.offset] if c.schema_id == 1 else True)
        assert (r.first_name, r.age, r.height) == (c.first_name, c.age, c.height)
        kinds.add((a.postcode_text is None, a.address_type))
    assert not found and len(kinds) > 3


@pytest.mark.parametrize("block", ["37b", "1k", "128m"])
def test_line_numbers_do_not_depend_on_blocks(spark, tmp_path, block):
    # Made-up lines with all line ends, empty ones among them.
    ends, want, text = ["\n", "\r", "\r\n", "\n\n"], [], ""
    for i in range(500):
        want += [f" line {i % 7}\té"] + [""] * (i % 4 == 3)
        text += f" line {i % 7}\té" + ends[i % 4]
    (tmp_path / "lines.txt").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        lines = number_lines(spark, str(tmp_path / "lines.txt"), str(tmp_path / "staged")).orderBy("offset").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in lines] == list(enumerate(want))


def test_peak_concurrent_calls(spark, odd):
    oslo, changes, days = ZoneInfo("Europe/Oslo"), Counter(), set()

    def midnight(seconds):
        local = dt.datetime.fromtimestamp(seconds, oslo)
        return int(dt.datetime(local.year, local.month, local.day, tzinfo=oslo).timestamp())
    lines = read_table(spark, odd, "cdr_lines")
    for r in calls.unique_records(calls.valid_records(lines), ["starttime", "duration"]).collect():
        if r.starttime and (r.duration or 0) > 0:
            start = int(dt.datetime.fromisoformat(r.starttime).replace(tzinfo=UTC).timestamp())
            changes[start] += 1
            changes[start + r.duration] -= 1
            days.add(midnight(start))
    for day in days:
        changes[day] += 0
    best, now = {}, 0
    for at in sorted(changes):
        now += changes[at]
        day = midnight(at)
        if day not in best or now > best[day][0]:
            best[day] = now, at
    got = jobs.peak_concurrent_calls_day(spark, odd).select(
        F.unix_seconds("day_start").alias("d"), "peak_calls", F.unix_seconds("peak_at").alias("a")).collect()
    assert {r.d: (r.peak_calls, r.a) for r in got} == {d: best[d] for d in days}


def test_term_trends(spark, odd):
    want = defaultdict(lambda: [0, set(), 0])
    for r in jobs.index_posts_by_id(spark, odd).collect():
        post = json.loads(r.doc)
        try:
            day = dt.datetime.strptime(post.get("created_at"), "%a %b %d %H:%M:%S +0000 %Y").date()
        except (TypeError, ValueError):
            continue
        text, user = post.get("text"), post.get("user")
        for term in jobs.TRACK_TERMS if isinstance(text, str) else []:
            if re.search(rf"(?<![^\W_]){term}(?![^\W_])", text.lower()):
                row = want[day, term]
                row[0] += 1
                if isinstance(user, dict) and type(user.get("id")) is int:
                    row[1].add(user["id"])
                row[2] += post.get("is_retweet") is True
    got = {(r.day, r.term): (r.posts, r.authors, r.retweets) for r in jobs.track_term_trends_day(spark, odd).collect()}
    assert got == {k: (n, len(a), r) for k, (n, a, r) in want.items()}
