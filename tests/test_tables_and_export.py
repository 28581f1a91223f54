import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import export
from ledgerline.operators.upsert import KeyedTable, sparse_rows

UTC = dt.timezone.utc


def _dir():
    return tempfile.mkdtemp(prefix="run-")


def test_replace_and_sparse_upsert(spark):
    schema = "k long, cost double, duration long, o long"
    stored = spark.createDataFrame([(1, 1.5, 60, 0)], schema)
    update = spark.createDataFrame([(1, None, 90, 1)], schema)
    replace = KeyedTable(spark, _dir() + "/t", ["k"])
    replace.upsert(stored, order="o")
    replace.upsert(update, order="o")
    assert [(r.cost, r.duration) for r in replace.read().collect()] == [(None, 90)]
    sparse = KeyedTable(spark, _dir() + "/t", ["k"])
    sparse.upsert(stored, order="o", sparse=True)
    sparse.upsert(update, order="o", sparse=True)
    assert [(r.cost, r.duration) for r in sparse.read().collect()] == [(1.5, 90)]
    merged = sparse_rows(stored.drop("o"), update, ["k"], "o")
    assert [(r.cost, r.duration) for r in merged.collect()] == [(1.5, 90)]


def test_replayed_batch_changes_nothing(spark):
    table = KeyedTable(spark, _dir() + "/t", ["k"], partition_by="day")
    b1 = spark.createDataFrame([(1, "2019-03-18", "a"), (2, "2019-03-19", "b")], "k long, day string, v string")
    b2 = spark.createDataFrame([(2, "2019-03-19", "c")], "k long, day string, v string")
    assert table.upsert(b1, batch_id="1")
    assert table.upsert(b2, batch_id="2")
    version = table.version
    assert not table.upsert(b2, batch_id="2")
    assert table.version == version
    fresh = KeyedTable(spark, table.path, ["k"], partition_by="day")
    assert sorted((r.k, r.v) for r in fresh.read().collect()) == [(1, "a"), (2, "c")]


def test_schema_grows(spark):
    table = KeyedTable(spark, _dir() + "/t", ["k"])
    table.upsert(spark.createDataFrame([(1, "a")], "k long, a string"))
    table.upsert(spark.createDataFrame([(2, "b", True)], "k long, a string, flag boolean"))
    rows = sorted(table.read().collect())
    assert rows[0].flag is None and rows[1].flag is True


def test_local_day_slices(spark):
    slices = export.time_slices(spark, "2018-10-01", "2020-04-26").collect()
    assert len(slices) == 574
    hours = {r.start_time.astimezone(UTC).strftime("%Y-%m-%d"): (r.end_time - r.start_time).total_seconds() / 3600
             for r in slices}
    assert hours["2018-10-27"] == 25 and hours["2019-10-26"] == 25
    assert hours["2019-03-30"] == 23 and hours["2020-03-28"] == 23


def test_claim_export_resume(spark):
    zone = "Europe/Oslo"
    days = export.time_slices(spark, "2020-03-27", "2020-03-31", zone)
    ledger = days.select(F.lit("t").alias("table_name"), "start_time", "end_time",
                         F.lit(None).cast("string").alias("status"))
    ledger = ledger.withColumn("status", F.when(F.dayofmonth(F.from_utc_timestamp("start_time", zone)) == 27,
                                                F.lit("SYNCING")).otherwise(F.col("status")))
    hours = spark.range(0, 24 * 6).select(
        F.timestamp_seconds(F.lit(1585263600) + F.col("id") * 3600).alias("ts"), F.col("id").alias("v"))
    exporter = export.SliceExporter(spark, _dir(), claim_size=2)
    exporter.load_ledger(ledger)
    first = exporter.claim("t")
    assert all(r.status == "SYNCING" for r in first)
    assert len(first) == 2 and max(r.end_us for r in first) == days.selectExpr('max(unix_micros(end_time))').first()[0]
    target = export.ExportTarget("t", hours, "ts", ["ts"])
    assert exporter.run(target) == 5
    assert exporter.ledger.read().count() == 0
    out = exporter.read_log(target)
    inside = hours.where((F.col("ts") >= days.agg(F.min("start_time")).first()[0])
                         & (F.col("ts") < days.agg(F.max("end_time")).first()[0]))
    assert sorted(r.v for r in out.collect()) == sorted(r.v for r in inside.collect())
    assert exporter.read_archive().count() == 5


def test_command_line_lists_jobs():
    from ledgerline.__main__ import job_names
    names = job_names()
    assert "call_rollup_hour" in names and "export_cell_counters" in names and len(names) >= 60


def test_export_resumes_after_a_stop(spark):
    zone = "Europe/Oslo"
    days = export.time_slices(spark, "2020-03-27", "2020-03-31", zone)
    ledger = days.select(F.lit("t").alias("table_name"), "start_time", "end_time",
                         F.lit(None).cast("string").alias("status"))
    hours = spark.range(0, 24 * 6).select(
        F.timestamp_seconds(F.lit(1585263600) + F.col("id") * 3600).alias("ts"), F.col("id").alias("v"))
    target = export.ExportTarget("t", hours, "ts", ["ts"])
    work = _dir()
    first = export.SliceExporter(spark, work, claim_size=2)
    first.load_ledger(ledger)
    claimed = first.claim("t")
    first.export_slices(target, claimed)  # stops here: records written, nothing archived
    again = export.SliceExporter(spark, work, claim_size=2)
    again.load_ledger(ledger)
    assert again.run(target) == 5
    out = [r.v for r in again.read_log(target).collect()]
    assert len(out) == len(set(out))
    lo, hi = days.agg(F.min("start_time"), F.max("end_time")).first()
    assert sorted(out) == sorted(r.v for r in hours.where((F.col("ts") >= lo) & (F.col("ts") < hi)).collect())


def test_vacuum_removes_only_superseded_own_versions(spark):
    import os
    path = _dir() + "/t"
    table = KeyedTable(spark, path, ["k"])
    for i in range(5):
        table.upsert(spark.createDataFrame([(1, i)], "k long, v long"), batch_id=str(i))
    removed = table.vacuum(keep=2)
    assert removed == [1, 2, 3]
    assert sorted(os.listdir(f"{path}/data")) == ["table_version=4", "table_version=5"]
    assert [(r.k, r.v) for r in KeyedTable(spark, path, ["k"]).read().collect()] == [(1, 4)]
    parted = KeyedTable(spark, _dir() + "/p", ["k"], partition_by="day")
    parted.upsert(spark.createDataFrame([(1, "a", 0)], "k long, day string, v long"))
    parted.upsert(spark.createDataFrame([(2, "b", 0)], "k long, day string, v long"))
    parted.upsert(spark.createDataFrame([(2, "b", 1)], "k long, day string, v long"))
    assert parted.vacuum(keep=1) == [2]
    assert sorted((r.k, r.v) for r in parted.read().collect()) == [(1, 0), (2, 1)]


class _SparkCommits(KeyedTable):
    """A keyed table that writes its commit records with Spark, as it does
    on a cluster file system."""

    def _local_dir(self):
        return None


def test_commits_through_spark(spark):
    path = _dir() + "/t"
    table = _SparkCommits(spark, path, ["k"], partition_by="day")
    table.upsert(spark.createDataFrame([(1, "a", 0)], "k long, day string, v long"), batch_id="1")
    table.upsert(spark.createDataFrame([(1, "a", 5), (2, "b", 1)], "k long, day string, v long"), batch_id="2")
    again = _SparkCommits(spark, path, ["k"], partition_by="day")
    assert again.version == 2 and again.applied("1") and again.applied("2")
    assert not again.upsert(spark.createDataFrame([(1, "a", 9)], "k long, day string, v long"), batch_id="2")
    assert sorted((r.k, r.v) for r in again.read().collect()) == [(1, 5), (2, 1)]
    assert again.vacuum(keep=1) == []
    import os
    assert table.vacuum(keep=1) == [1]
    assert sorted(os.listdir(f"{path}/data")) == ["table_version=2"]
    assert sorted((r.k, r.v) for r in again.read().collect()) == [(1, 5), (2, 1)]


def test_partition_values_needing_escapes_and_nulls(spark):
    table = KeyedTable(spark, _dir() + "/t", ["k"], partition_by="part")
    schema = "k long, part string, v long"
    table.upsert(spark.createDataFrame([(1, "a:b/c", 0), (2, None, 0), (3, "50%", 0)], schema))
    table.upsert(spark.createDataFrame([(2, None, 7), (4, "a:b/c", 1)], schema))
    fresh = KeyedTable(spark, table.path, ["k"], partition_by="part")
    assert sorted((r.k, r.part, r.v) for r in fresh.read().collect()) == [
        (1, "a:b/c", 0), (2, None, 7), (3, "50%", 0), (4, "a:b/c", 1)]


def test_command_line_writes_a_job_result(spark, data_root, tmp_path):
    import os
    from ledgerline.__main__ import main
    small = os.path.join(data_root, "sf0.001")
    main(["data_usage_rollup_day", small, str(tmp_path / "out")])
    from ledgerline.plans import jobs
    assert spark.read.parquet(str(tmp_path / "out")).count() == jobs.data_usage_rollup_day(spark, small).count()


@pytest.mark.parametrize("sparse", [False, True])
def test_waiting_flushes_are_written_together(spark, tmp_path, sparse):
    from ledgerline.operators import rollup_topics
    # Made-up totals: key 1 changes with every flush, the others come once; b is often null.
    rows = [(f, k, f * 10 + k, None if f % 3 else f, f"f{f:02d}") for f in range(20) for k in (1, f + 2)]
    records = spark.createDataFrame(rows, "flush int, k int, a int, b int, file string").selectExpr(
        "flush", "'t' AS topic", "struct(k) AS key", "struct(a, b) AS value", "file AS order")
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    for _ in range(2):  # the second time changes nothing
        for group in rollup_topics.waiting_flushes(list(range(20))):
            rollup_topics.sink_flush(records.where(records.flush.between(group[0], group[-1])), {"t": table},
                                     [f"flush={f}" for f in group], sparse=sparse)
    want = {}
    for _, k, a, b, _ in rows:
        want[k] = (a, want[k][1] if sparse and b is None and k in want else b)
    assert {r.k: (r.a, r.b) for r in table.read().collect()} == want
    assert table.version == 6  # 1, 1, 2, 4, 8 and 4 flushes
    with pytest.raises(ValueError, match="only some"):
        table.upsert(table.read(), batch_id=["flush=19", "flush=20"])


def test_rollup_topics_parse_spool_lines_once(spark, tmp_path, monkeypatch):
    from ledgerline.operators import calls, rollup_topics
    from ledgerline.plans import jobs
    from ledgerline.sources.spool import CALL_RECORD_FIELDS
    defaults = {"string": "x", "long": "1", "int": "2", "double": "1.5", "boolean": "true"}

    def record(key, start):  # made up for the test
        values = {"internalreferenceid": key, "starttime": start}
        return ";".join(values.get(n, defaults[k]) for n, k in CALL_RECORD_FIELDS)
    lines = spark.createDataFrame(
        [(f"{i % 7}.dat", i, record(f"IR{i % 15}", f"2019-03-18 {10 + i % 3}:00:00")) for i in range(20)],
        "file_name string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "cdr_lines.parquet"))
    parsed = []
    monkeypatch.setattr(rollup_topics, "valid_records", lambda rows: parsed.append(1) or calls.valid_records(rows))
    found = jobs.sparse_upsert(spark, str(tmp_path))
    assert sorted(found.collect()) == sorted(calls.call_rollup_hour(lines).collect())
    assert len(parsed) == 1
