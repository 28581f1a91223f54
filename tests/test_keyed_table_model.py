"""Keyed-table upserts against a dictionary model, with replayed batches."""

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.upsert import KeyedTable

batch = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["d1", "d2"]),
                           st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=6)


@settings(max_examples=8, deadline=None)
@given(st.lists(batch, min_size=1, max_size=4), st.booleans())
def test_upserts_match_model(spark, batches, sparse):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-") + "/t", ["k"], partition_by="day")
    model: dict[int, tuple[str, int | None]] = {}
    for i, rows in enumerate(batches):
        ordered = [(k, day, v, n) for n, (k, day, v) in enumerate(rows)]
        # A key keeps its first day, so each key lives in one partition.
        ordered = [(k, model.get(k, (day, None))[0], v, n) for k, day, v, n in ordered]
        firsts = {}
        for k, day, v, n in ordered:
            firsts.setdefault(k, day)
        ordered = [(k, firsts[k], v, n) for k, _, v, n in ordered]
        df = spark.createDataFrame(ordered, "k int, day string, v int, n int")
        for _ in range(2):
            table.upsert(df, batch_id=str(i), order="n", sparse=sparse)
        for k, day, v, _ in ordered:
            old = model.get(k, (day, None))[1]
            model[k] = (day, (v if v is not None else old) if sparse else v)
    got = {r.k: (r.day, r.v) for r in table.read().collect()}
    assert got == model
