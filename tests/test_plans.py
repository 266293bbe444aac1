"""Physical plans of the raw-table jobs: pruned, pushed down, no pair products, no Python on rows."""

from __future__ import annotations

import re

import pytest

from rawloom.plans import history, landing

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

RAW_JOBS = [history.active_rows, history.row_hash, history.retrofit_row_hash, history.append_by_name,
            history.truncate_reload, history.soft_delete_reload, history.expire_missing_hashes,
            history.hash_merge_changed, history.hash_merge_append_all, history.load_snapshot_counts,
            history.duplicate_active_rows, history.hash_integrity_check, history.load_change_summary,
            history.publish_backfill_diff, history.approx_distinct_hashes_per_load, history.cells_as_text,
            landing.orphan_file_ids, landing.file_lineage_trace, landing.monthly_load_volume,
            landing.audit_ledger_reconcile, landing.file_reload_history, landing.current_file_ids]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RAW_JOBS, ids=lambda j: j.__name__)
def test_no_pair_products_or_python_on_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_counts_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(history.load_snapshot_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<etl_id:bigint,IS_DELETED:string>"]


def test_ledger_report_prunes_file_bytes(spark, sf001):
    plan = _plan(landing.failed_files_to_retry(spark, sf001))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "content" not in schema
