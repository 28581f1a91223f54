import datetime as dt

from conftest import log_rows
from ledgerline.operators import colours, words

T0 = dt.datetime(2019, 3, 18, tzinfo=dt.timezone.utc)


def _log(spark, values, partition=0):
    return log_rows(spark, [(None, v, partition, i, T0 + dt.timedelta(seconds=i))
                            for i, v in enumerate(values)])


def test_counts_accumulate_in_order(spark):
    log = _log(spark, ["testing Kafka Streams", "testing Kafka again"])
    rows = words.word_count_changelog(log).orderBy("offset", "position").collect()
    assert [(r.word, r["count"]) for r in rows] == [
        ("testing", 1), ("kafka", 1), ("streams", 1), ("testing", 2), ("kafka", 2), ("again", 1)]


def test_case_folds_one_update_per_token(spark):
    rows = words.word_count_changelog(_log(spark, ["KAFKA kafka Kafka"])).orderBy("position").collect()
    assert [(r.word, r["count"]) for r in rows] == [("kafka", 1), ("kafka", 2), ("kafka", 3)]


def test_split_keeps_leading_and_inner_empties(spark):
    log = _log(spark, ["a  b ", " a", "", "   ", None, "x\ty\nz"])
    got = {}
    for r in words.flat_map_tokens(log).collect():
        got.setdefault(r.offset, []).append((r.position, r.token))
    assert sorted(got[0]) == [(0, "a"), (1, ""), (2, "b")]
    assert sorted(got[1]) == [(0, ""), (1, "a")]
    assert got[2] == [(0, "")]
    assert 3 not in got and 4 not in got
    assert got[5] == [(0, "x\ty\nz")]


def test_unicode_lower_case(spark):
    # Made-up sentences with a dotted capital I and a word-final capital sigma.
    log = _log(spark, ["İSTANBUL ΟΔΟΣ"])
    assert sorted(r.word for r in words.word_count(log).collect()) == ["i̇stanbul", "οδος"]


def test_running_counts_span_buckets(spark):
    values = ["a b a", "a", "b a", "a"]
    log = log_rows(spark, [(None, v, 0, i, T0 + dt.timedelta(hours=3 * i)) for i, v in enumerate(values)])
    rows = words.word_count_changelog(log, bucket_seconds=3600).orderBy("offset", "position").collect()
    assert [(r.word, r["count"]) for r in rows] == [
        ("a", 1), ("b", 1), ("a", 2), ("a", 3), ("b", 2), ("a", 4), ("a", 5)]


def test_heavy_words(spark):
    log = _log(spark, ["a a a a b"] * 30 + [" ".join(f"w{i}" for i in range(200))])
    got = {r.word: r["count"] for r in words.heavy_words(log, 0.01).collect()}
    assert got == {"a": 120.0, "b": 30.0}


VOTES = ["sam,blue", "john,green", "sam,red", "alice,red",
         "nocomma", "john,yellow", "john, red", "john,", "BOB,RED,x", ",red"]


def test_colour_votes(spark):
    votes = colours.valid_votes(_log(spark, VOTES))
    assert [(r.user, r.colour) for r in votes.orderBy("offset").collect()] == [
        ("sam", "blue"), ("john", "green"), ("sam", "red"), ("alice", "red"),
        ("bob", "red"), ("", "red")]
    counts = {r.colour: r["count"] for r in colours.favourite_colour_count(votes).collect()}
    assert counts == {"blue": 0, "green": 1, "red": 4}


def test_colour_changelog_retracts_then_adds(spark):
    votes = colours.valid_votes(_log(spark, VOTES[:4] + ["alice,red"]))
    for bucket in (1 << 20, 2):
        rows = colours.colour_count_changelog(votes, bucket_offsets=bucket).orderBy("offset", "step").collect()
        assert [(r.offset, r.step, r.colour, r["count"]) for r in rows] == [
            (0, 1, "blue", 1), (1, 1, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
            (3, 1, "red", 2), (4, 0, "red", 1), (4, 1, "red", 2)]


def test_hot_word_running_counts_match_brute_force(spark):
    import random
    rng = random.Random(7)
    vocab = ["hot"] * 5 + [f"w{i}" for i in range(10)]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(vocab) for _ in range(rng.randint(0, 6)))
        # Some records arrive late: their timestamps are older than their offsets suggest.
        ts = T0 + dt.timedelta(seconds=i - (50 if i % 37 == 0 else 0))
        rows.append((None, text, i % 3, i, ts))
    log = log_rows(spark, rows)
    got = {(r.partition, r.offset, r.position): r["count"]
           for r in words.word_count_changelog(log, bucket_seconds=7).collect()}
    seen = {}
    want = {}
    for _, text, part, off, ts in sorted(rows, key=lambda r: (r[4], r[2], r[3])):
        for pos, tok in enumerate(text.lower().rstrip(" ").split(" ") if text.strip(" ") or text == "" else []):
            seen[tok] = seen.get(tok, 0) + 1
            want[(part, off, pos)] = seen[tok]
    assert got == want
