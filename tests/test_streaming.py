import datetime as dt
import tempfile

import pytest

from ledgerline.operators import  words

T0 = dt.datetime(2019, 3, 18, tzinfo=dt.timezone.utc)
LOG = "key string, value string, partition int, offset long, timestamp timestamp"
SEQ_LOG = LOG + ", seq long"


def _run_in_two_parts(spark, parts, landing, start):
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()
    for p in parts[2:]:
        p.coalesce(1).write.mode("append").parquet(landing)
    start().awaitTermination()


def _record(values: dict) -> str:
    from ledgerline.sources.spool import CALL_RECORD_FIELDS
    defaults = {"string": "x", "long": "1", "int": "2", "double": "1.5", "boolean": "true"}
    return ";".join(values.get(n, defaults[k]) for n, k in CALL_RECORD_FIELDS)


def test_word_updates_leave_in_parts_without_copies_of_the_word(monkeypatch):
    import pandas as pd

    from ledgerline.streaming import state as W

    class Counter:  # stands in for the word's stored count
        exists, get = True, (5,)

        def update(self, value):
            self.get = value

    monkeypatch.setattr(W, "ROWS_AT_ONCE", 3, raising=False)
    batches = [pd.DataFrame({"timestamp": [T0] * 4, "partition": [0] * 4, "offset": offsets, "position": [0] * 4,
                             "word": ["kafka"] * 4}) for offsets in ([7, 6, 5, 4], [3, 2, 1, 0])]
    stored = Counter()
    parts = list(W.word_updates(("kafka",), iter(batches), stored))
    assert [len(p) for p in parts] == [3, 3, 2]
    together = pd.concat(parts)
    assert together["offset"].tolist() == list(range(8)) and together["count"].tolist() == list(range(6, 14))
    assert stored.get == (13,)
