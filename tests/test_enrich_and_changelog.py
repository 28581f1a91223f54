import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators import changelog, enrich

T0 = dt.datetime(2019, 3, 18, tzinfo=dt.timezone.utc)
SCHEMA = "key string, value string, partition int, offset long, timestamp timestamp, seq long"
# Made-up changes and orders of one evening, for this test alone.
EVENTS = [
    (1, "purchase", "nils", "Kettle (1)"),                 # before anything is known of nils
    (2, "user", "nils", "Town=Voss"),
    (3, "user", "ada", "Town=Ghent"),
    (4, "purchase", "ada", "Bicycle lamp (1)"),
    (5, "user", "nils", None),
    (6, "purchase", "nils", "Tea towel (6)"),              # while nils is deleted
    (7, "user", "nils", "Town=Odda"),
    (8, "user", "ada", "Town=Namur"),
    (9, "purchase", "nils", "Sugar bowl (1)"),
    (10, "purchase", "guest", "Postcard (12)"),            # never a user
    (11, "user", "ada", None),
]


def _logs(spark, events):
    def rows(kind):
        return [(k, v, 0, i, T0, s) for i, (s, t, k, v) in enumerate(e for e in events if e[1] == kind)]
    return spark.createDataFrame(rows("purchase"), SCHEMA), spark.createDataFrame(rows("user"), SCHEMA)


def test_join_scenarios(spark):
    purchases, users = _logs(spark, EVENTS)
    inner = {r.seq: r.value for r in enrich.enrich_inner(purchases, users, bucket_size=4).collect()}
    assert inner == {4: "Purchase=Bicycle lamp (1) ,UserInfo=[Town=Ghent]",
                     9: "Purchase=Sugar bowl (1) ,UserInfo=[Town=Odda]"}
    left = {r.seq: r.value for r in enrich.enrich_left(purchases, users, bucket_size=4).collect()}
    assert left == inner | {1: "Purchase=Kettle (1) ,UserInfo=null", 6: "Purchase=Tea towel (6) ,UserInfo=null",
                            10: "Purchase=Postcard (12) ,UserInfo=null"}
    snap = {r.seq: r.matched for r in enrich.enrich_snapshot(purchases, users).collect()}
    assert snap == {1: True, 4: False, 6: True, 9: True, 10: False}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "purchase"]), st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))),
                min_size=1, max_size=25),
       st.sampled_from([1, 3, 1 << 20]))
def test_as_of_matches_dictionary_model(spark, steps, bucket):
    events = [(i + 1, kind, key, value if kind == "user" else (value or "p"))
              for i, (kind, key, value) in enumerate(steps)]
    purchases, users = _logs(spark, events)
    table, expected, final = {}, {}, {}
    for seq, kind, key, value in events:
        if kind == "user":
            table[key] = value
        else:
            expected[seq] = table.get(key)
    got = {r.seq: r.dim_value for r in enrich.as_of_dimension(purchases, users, bucket_size=bucket).collect()}
    assert got == expected
    latest = {r.key: r.value for r in changelog.latest_by_key(users).collect()}
    assert latest == {k: v for k, v in table.items() if v is not None}
    compacted = {r.key: r.value for r in changelog.compact(users).collect()}
    assert compacted == table


def test_table_change_comes_first_on_equal_order(spark):
    facts = spark.createDataFrame([("k", "buy", 0, 0, T0, 5)], SCHEMA)
    dims = spark.createDataFrame([("k", "profile", 0, 0, T0, 5)], SCHEMA)
    assert [r.dim_value for r in enrich.as_of_dimension(facts, dims).collect()] == ["profile"]


def test_hot_user_as_of_matches_model(spark):
    import random
    rng = random.Random(11)
    users = ["hot"] * 4 + [f"u{i}" for i in range(8)]
    events = []
    for seq in range(1, 401):
        kind = "user" if rng.random() < 0.3 else "purchase"
        key = rng.choice(users)
        value = (None if rng.random() < 0.2 else f"p{seq}") if kind == "user" else f"item{seq}"
        events.append((seq, kind, key, value))
    purchases, dims = _logs(spark, events)
    table, expected = {}, {}
    for seq, kind, key, value in events:
        if kind == "user":
            table[key] = value
        else:
            expected[seq] = table.get(key)
    got = {r.seq: r.dim_value for r in enrich.as_of_dimension(purchases, dims, bucket_size=16).collect()}
    assert got == expected
