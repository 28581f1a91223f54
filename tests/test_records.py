import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import log_rows
from ledgerline.functions import avro_binary as A
from ledgerline.functions.binary import hex_without_leading_zero_bytes
from ledgerline.operators import calls, customers, envelopes, posts, transactions
from ledgerline.sources.spool import CALL_RECORD_FIELDS

T0 = dt.datetime(2019, 3, 18, tzinfo=dt.timezone.utc)


def _log(spark, values):
    return log_rows(spark, [(None, v, 0, i, T0) for i, v in enumerate(values)])


def test_transactions(spark):
    # Made-up transactions, including broken and wrongly typed ones.
    values = ['{"name": "alice", "price": 10, "time": "2019-03-18T10:00:00.000Z"}',
              '{"name": "tom", "price": 0, "time": "2019-03-18T11:00:00Z"}',
              '{"name": "alice", "price": 99, "time": "2019-03-18T12:00:00.500+01:00"}',
              '{"name": "bob", "price": "5", "time": "2019-03-18T10:00:00Z"}',
              '{"name": "bob", "price": null, "time": "2019-03-18T10:00:00Z"}',
              '{"name": "bob", "price": 5, "time": "2019-03-18"}',
              '{"name": "bob", "price": 5',
              '{"price": 5, "time": "2019-03-18T10:00:00Z"}']
    parsed = transactions.parse_transactions(_log(spark, values))
    bal = {r.name: (r.tx_count, r.balance) for r in transactions.account_balance(parsed).collect()}
    assert bal == {"alice": (2, 109), "tom": (1, 0)}
    assert transactions.transaction_rejects(parsed).count() == 5
    js = {r.offset: json.loads(r.json) for r in transactions.transactions_to_json(parsed).collect()}
    assert js[2] == {"name": "alice", "price": 99, "time": "2019-03-18T11:00:00.500Z"}


def test_post_rules(spark):
    # Made-up posts around each threshold.
    docs = ['{"id_str": "1", "user": {"followers_count": 10001, "friends_count": 501}, "is_retweet": true,'
            ' "text": "#Bitcoin rises", "lang": "en"}',
            '{"id_str": "2", "user": {"followers_count": 10000, "friends_count": 500}, "text": "kafkaesque sports"}',
            '{"id_str": "3", "user": {"followers_count": "20000"}, "is_retweet": "true", "text": "kafka-fan"}',
            '{"user": null, "text": "USA"}', '{"id_str": 4}', "not json", '[1, 2]',
            '{"id_str": "1", "user": {"followers_count": 1}}']
    p = posts.with_doc(_log(spark, docs))
    assert sorted(r.offset for r in posts.popular(p).collect()) == [0, 2]
    assert sorted(r.offset for r in posts.high_friends(p).collect()) == [0]
    assert sorted(r.offset for r in posts.retweets(p).collect()) == [0]
    assert sorted(r.offset for r in posts.track_terms(p, ["kafka", "bitcoin", "usa", "sport"]).collect()) == [0, 2, 3]
    with_id = posts.with_post_id(p)
    assert sorted(r.offset for r in posts.index_rejects(with_id).collect()) == [3, 4, 5, 6]
    index = {r.id: r.doc for r in posts.index_by_id(with_id).collect()}
    assert index["1"] == docs[7]
    assert posts.index_by_offset(p).count() == 6


def _record(values: dict) -> str:
    fields = []
    for name, kind in CALL_RECORD_FIELDS:
        fields.append(values.get(name, {"string": "x", "long": "1", "int": "2", "double": "1.5",
                                        "boolean": "true"}[kind]))
    return ";".join(fields)


def test_spool_lines(spark):
    # Made-up spool lines, some deliberately corrupted: a text duration, an
    # empty key, a line cut short and a decimal comma.
    good = _record({"internalreferenceid": "IR1", "starttime": "2019-03-18 10:15:00",
                    "recordtags": "ANNULLED", "cno": "NULL", "cost": "1.25"})
    lines = [("f1.dat", 1, "DOMAIN;VOICE"), ("f1.dat", 2, "TABLE;1"), ("f1.dat", 3, "TABLET;1"),
             ("f1.dat", 4, "TABLE_X;" + ";" * 10), ("f1.dat", 5, good),
             ("f1.dat", 6, _record({"internalreferenceid": "IR2", "duration": "12s"})),
             ("f1.dat", 7, _record({"internalreferenceid": ""})),
             ("f1.dat", 8, good[:40]), ("f1.dat", 9, "RECORDCOUNT;3"),
             ("f2.dat", 1, _record({"internalreferenceid": "IR3", "cost": "1,50"}))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert [r.line_no for r in calls.drop_control_lines(df).where("file_name = 'f1.dat'")
            .orderBy("line_no").collect()] == [3, 4, 5, 6, 7, 8]
    rejects = {(r.file_name, r.line_no) for r in calls.call_record_rejects(df).collect()}
    assert rejects == {("f1.dat", 3), ("f1.dat", 4), ("f1.dat", 6), ("f1.dat", 7), ("f1.dat", 8),
                       ("f2.dat", 1)}
    status = {r.file_name: (r.lines, r.control_lines, r.records, r.rejects, r.status)
              for r in calls.spool_file_status(df).collect()}
    assert status == {"f1.dat": (9, 3, 1, 5, "error"), "f2.dat": (1, 0, 0, 1, "error")}
    valid = calls.valid_records(df).collect()[0]
    assert valid.recordtags == "ANNULLED" and valid.cno is None and valid.cost == 1.25
    blanked = {r.line_no: r.line for r in calls.blank_null_text(df).collect() if r.file_name == "f1.dat"}
    assert "ANED" in blanked[5] and "NULL" not in blanked[5]
    hour = calls.call_rollup_hour(df).collect()
    assert len(hour) == 1 and hour[0].call_count == 1 and hour[0].call_type == "2"


def test_keys_do_not_collide(spark):
    rows = [(_record({"internalreferenceid": f"IR{i}", "calltype": ct, "terminationreason": tr,
                      "starttime": "2019-03-18 10:15:00"}),) for i, (ct, tr) in enumerate([("1", "23"), ("12", "3")])]
    df = spark.createDataFrame([("f.dat", i + 1, r[0]) for i, r in enumerate(rows)],
                               "file_name string, line_no long, line string")
    assert calls.call_rollup_hour(df).count() == 2


def test_avro_customers(spark):
    v1 = {"first_name": "John", "last_name": "Doe", "age": 26, "height": 186.5, "weight": 80.2,
          "automated_email": False}
    v2 = {"first_name": "Mark", "last_name": "Bark", "age": 60, "height": 182.5, "weight": 90.2,
          "phone_number": "123-456-7890", "email": "mark.bark@example.com"}
    # Made-up customers; the later messages are deliberately corrupted copies.
    body1 = A.frame(1, A.encode(customers.CUSTOMER_V1, v1))
    body2 = A.frame(2, A.encode(customers.CUSTOMER_V2, v2))
    values = [body1, body2, None, b"\x01" + body2[1:], A.frame(7, b""), body2[:-3], body2 + b"\x00"]
    log = spark.createDataFrame([(None, v, "customer-avro", 0, i, T0) for i, v in enumerate(values)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    decoded = customers.decode_messages(log)
    as_v2 = {r.offset: r for r in customers.resolve(decoded, customers.CUSTOMER_V2).collect()}
    assert sorted(as_v2) == [0, 1]
    assert as_v2[0].phone_number is None and as_v2[0].email == "" and as_v2[0].first_name == "John"
    as_v1 = {r.offset: r.automated_email for r in customers.resolve(decoded, customers.CUSTOMER_V1).collect()}
    assert as_v1 == {0: False, 1: True}
    assert sorted(r.offset for r in customers.rejects(decoded, log).collect()) == [2, 3, 4, 5, 6]
    again = {r.offset: bytes(r.value) for r in customers.encode_messages(
        customers.resolve(decoded, customers.CUSTOMER_V2), 2).collect()}
    assert again[1] == body2
    evolved = {r.offset: r for r in customers.evolve_table(decoded).collect()}
    assert evolved[0].automated_email is False and evolved[0].email is None
    assert evolved[1].automated_email is None and evolved[1].email == "mark.bark@example.com"


def test_hex(spark):
    df = spark.createDataFrame([(bytes([0, 0, 10, 0]),), (bytes([255]),), (bytes([0, 0]),), (None,)], "b binary")
    assert [r[0] for r in df.select(hex_without_leading_zero_bytes(F.col("b"))).collect()] == ["0A00", "FF", "", None]


def test_envelope_round_trip(spark):
    df = spark.createDataFrame([("a", 1, T0), ("b", None, None)], "name string, price int, time timestamp")
    wrapped = df.select(envelopes.wrap(df, ["name", "price", "time"], "Tx").alias("e"))
    env = json.loads(wrapped.first().e)
    assert env["payload"] == {"name": "a", "price": 1, "time": int(T0.timestamp() * 1000)}
    back = wrapped.select(envelopes.unwrap(F.col("e"), df.schema).alias("p")).select("p.*")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


@pytest.mark.parametrize("fmt,body,expected", [
    ("binary", '{"records":[{"key":"a2V5","value":"aGVsbG8gd29ybGQhISE="},'
               '{"value":"XCJyYW5kb206JSQh","partition":0},{"value":"bm8gcGFydGl0aW9ucw=="}]}',
     [("key", None, "hello world!!!"), (None, 0, '\\"random:%$!'), (None, None, "no partitions")]),
    ("json", '{"records":[{"key":"somekey","value":{"foo":"bar"}},'
             '{"value":["foo","bar"],"partition":0},{"value":53.5}]}',
     [("somekey", None, '{"foo":"bar"}'), (None, 0, '["foo","bar"]'), (None, None, "53.5")]),
])
def test_record_batches(spark, fmt, body, expected):
    bodies = spark.createDataFrame([("b1", body)], "body_id string, body string")
    rows = envelopes.unpack(bodies, fmt).orderBy("position").collect()
    assert [(r.key, r.partition, r.value) for r in rows] == expected


def test_avro_json_batches(spark):
    user = A.AvroRecord("User", (A.AvroField("name", "string"), A.AvroField("age", ["null", "int"])))
    body = ('{"records":[{"value":{"name":"testUser","age":null}},'
            '{"value":{"name":"testUser","age":{"int":25}},"partition":0}]}')
    bodies = spark.createDataFrame([("b1", body)], "body_id string, body string")
    rows = envelopes.unpack(bodies, "avro", user).orderBy("position").collect()
    assert [json.loads(r.value) for r in rows] == [{"name": "testUser", "age": None},
                                                    {"name": "testUser", "age": 25}]


def test_json_validation(spark):
    from ledgerline.operators.validation import validate_json
    # Made-up records, some of the wrong shape on purpose.
    v1 = A.AvroRecord("r", (A.AvroField("f1", "string"),))
    v2 = A.AvroRecord("r", (A.AvroField("f1", "string"), A.AvroField("f2", "int", 0)))
    values = ['{"f1": "value1"}', '{"f1": "value2"}', '{"f1": "value3"}', '{"f2": "value4"}',
              '{"f1": 1}', "5", '{"f1": "evolution", "f2": 1}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    first = {r.i: r.reject_reason for r in validate_json(df, "v", v1).collect()}
    assert [i for i, r in sorted(first.items()) if r is None] == [0, 1, 2, 6]
    assert "missing" in first[3] and "type" in first[4] and "object" in first[5]
    second = {r.i: (r.reject_reason, r.f2) for r in validate_json(df, "v", v2).collect()}
    assert second[6] == (None, 1) and second[0] == (None, 0)


def test_text_lines_keep_repeats(spark, tmp_path):
    from ledgerline.sources.logs import read_text_lines
    # Made-up lines of a demo file, with one line repeated.
    (tmp_path / "demo.txt").write_text("hello\nworld\ntest\ntest\n")
    rows = read_text_lines(spark, str(tmp_path)).collect()
    assert [r.value for r in rows] == ["hello", "world", "test", "test"] and rows[0].key is None


def test_avro_files_resolve_versions(spark, tmp_path):
    v1 = spark.createDataFrame([("John", "Doe", 26, 186.5, 80.2, False)],
                               "first_name string, last_name string, age int, height float, "
                               "weight float, automated_email boolean")
    v2 = spark.createDataFrame([("Mark", "Bark", 60, 182.5, 90.2, "123", "mark@example.com")],
                               "first_name string, last_name string, age int, height float, "
                               "weight float, phone_number string, email string")
    customers.write_avro_files(v1, str(tmp_path / "v1"), customers.CUSTOMER_V1.to_json())
    customers.write_avro_files(v2, str(tmp_path / "v2"), customers.CUSTOMER_V2.to_json())
    as_v2 = customers.read_avro_files(spark, str(tmp_path / "v1"), customers.CUSTOMER_V2.to_json()).first()
    assert as_v2.phone_number is None and as_v2.email == ""
    as_v1 = customers.read_avro_files(spark, str(tmp_path / "v2"), customers.CUSTOMER_V1.to_json()).first()
    assert as_v1.automated_email is True and "email" not in as_v1.asDict()


def test_spool_text_lines(spark, tmp_path):
    from ledgerline.sources.spool import read_spool_text
    (tmp_path / "a.dat").write_text("x\n\n")
    (tmp_path / "b.dat").write_bytes(b"p\r\nq\r\n")
    (tmp_path / "c.dat").write_text("last-no-newline")
    (tmp_path / "skip.txt").write_text("not a spool file\n")
    rows = sorted((r.file_name, r.line_no, r.line) for r in read_spool_text(spark, str(tmp_path)).collect())
    assert rows == [("a.dat", 1, "x"), ("a.dat", 2, ""), ("b.dat", 1, "p"), ("b.dat", 2, "q"),
                    ("c.dat", 1, "last-no-newline")]


def test_transactions_are_not_parsed_anew_for_each_column(spark, capsys):
    # Made-up transactions, one of them without a price.
    values = ['{"name": "ann", "price": 3, "time": "2019-03-18T10:00:00Z"}', '{"name": "ann"}', "broken", None]
    log = spark.createDataFrame([("k", v, 0, i) for i, v in enumerate(values)],
                                "key string, value string, partition int, offset long")
    balances = transactions.account_balance(transactions.parse_transactions(log))
    capsys.readouterr()
    balances.explain()
    # Once for the check that nothing follows the value, once for the value.
    assert capsys.readouterr().out.count("parseJson(") == 2
    assert [r[:3] for r in balances.collect()] == [("ann", 1, 3)]
