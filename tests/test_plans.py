"""Plan checks: filters reach the scan, no Cartesian product, no Python in
batch plans except the Avro codec."""

import pytest

from ledgerline.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
AVRO_JOBS = {"decode_customer_messages", "customers_as_v1", "customer_message_rejects",
             "customer_table_evolve", "encode_customers_v2", "customers_to_json"}
PURE_JOBS = ["word_count", "word_count_changelog", "colour_count_changelog", "enrich_purchases_left",
             "enrich_purchases_snapshot", "account_balance", "filter_popular_posts", "track_terms_filter",
             "call_rollup_hour", "call_rollup_day", "data_usage_rollup_day", "slice_rows",
             "log_record_counts", "spool_file_status", "approx_call_duration_quantiles"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name,column", [("wide_counter_slice", "mts"), ("table_range_scan", "mts")])
def test_time_filter_pushed_to_scan(spark, sf001, name, column):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PushedFilters: [IsNotNull(mts)" in plan or f"PushedFilters: [IsNotNull({column})" in plan, plan


def test_projection_pruned(spark, sf001):
    plan = _plan(jobs.data_usage_rollup_hour(spark, sf001))
    assert "subscription_num" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_export_slice_bounds_reach_the_scan(spark, sf001):
    from ledgerline.sources.tables import read_table
    from ledgerline.operators import export
    cells = read_table(spark, sf001, "cell_counters")
    slices = [{"start_us": 1561932000000000, "end_us": 1562018400000000}]
    plan = _plan(export.slice_scan(cells, "mts", slices))
    assert "GreaterThanOrEqual(mts" in plan and "LessThan(mts" in plan, plan


def test_export_tags_rows_with_a_hash_join(spark, sf001, tmp_path):
    from ledgerline.operators import export
    from ledgerline.sources.tables import read_table
    cells = read_table(spark, sf001, "cell_counters")
    exporter = export.SliceExporter(spark, str(tmp_path))
    captured = []
    original = export.write_records

    def capture(records, path, name, partition_by=None):
        captured.append(_plan(records))
        original(records, path, name, partition_by)
    export.write_records = capture
    try:
        exporter.export_slices(export.ExportTarget("t", cells, "mts", ["mts", "neun", "cell_id"]),
                               [{"start_us": 1561932000000000, "end_us": 1562018400000000}])
    finally:
        export.write_records = original
    assert "BroadcastHashJoin" in captured[0] and "NestedLoopJoin" not in captured[0]


def test_every_batch_job_plan(spark, data_root):
    import os
    from ledgerline.__main__ import job_names
    small = os.path.join(data_root, "sf0.001")
    for name in job_names():
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan, name
        if name not in AVRO_JOBS:
            assert not any(n in plan for n in PYTHON_NODES), name
