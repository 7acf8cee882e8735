"""Each end-to-end run report equals its expected-result SQL on the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from tidemark.reports import runs

CASES = [
    (runs.commit_gate_report, runs.COMMIT_GATE_SQL),
    (runs.empty_transform_commit_report, runs.EMPTY_TRANSFORM_COMMIT_SQL),
    (runs.transform_hook_report, runs.TRANSFORM_HOOK_SQL),
    (runs.offset_commit_report, runs.OFFSET_COMMIT_SQL),
    (runs.csv_batch_sink_report, runs.CSV_BATCH_SINK_SQL),
    (runs.retry_after_crash_report, runs.RETRY_AFTER_CRASH_SQL),
    (runs.rewind_replay_report, runs.REWIND_REPLAY_SQL),
    (runs.incremental_step_parquet_report, runs.INCREMENTAL_STEP_PARQUET_SQL),
    (runs.backlog_drain_report, runs.BACKLOG_DRAIN_SQL),
    (runs.backlog_drain_rows_report, runs.BACKLOG_DRAIN_ROWS_SQL),
    (runs.committed_output_read_report, runs.COMMITTED_OUTPUT_READ_SQL),
    (runs.compact_batches_report, runs.COMPACT_BATCHES_SQL),
    (runs.csv_round_trip_report, runs.CSV_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_matches_sql(spark, tables_dir, report, sql):
    assert_same_rows(report(spark, tables_dir), duck(tables_dir), sql)
