"""Commits that race, snapshots, and how much of a long ledger a run reads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from tidemark.plans import ledger as module
from tidemark.plans.ledger import DuplicateBatchError, Ledger
from tidemark.session import fresh_dir


def _row(batch_id, **more):
    return dict(job_id="a/job", batch_id=batch_id, end_offset=batch_id * 10, row_count=1, **more)


def test_of_racing_runs_exactly_one_commits(spark):
    ledger = Ledger(spark, fresh_dir(spark, "race"))
    ledger.append([_row(1)])
    start = Barrier(4)

    def run(n):
        last, _ = ledger.current("a/job")
        start.wait()
        try:
            ledger.append([_row(last + 1, output_path=f"run {n}")], after=last)
        except DuplicateBatchError:
            return None
        return f"run {n}"

    with ThreadPoolExecutor(4) as pool:
        won = [w for w in pool.map(run, range(4)) if w]
    assert len(won) == 1
    assert [(r["batch_id"], r["output_path"]) for r in ledger.read("a/job").orderBy("batch_id").collect()] == [(1, None), (2, won[0])]
    assert ledger.read().count() == 2


def test_a_commit_inside_a_drained_range_is_refused(spark):
    ledger = Ledger(spark, fresh_dir(spark, "ranges"))
    ledger.append([_row(b) for b in range(1, 6)])
    for batch in (1, 3, 5):
        with pytest.raises(DuplicateBatchError):
            ledger.append([_row(batch)])
    with pytest.raises(DuplicateBatchError):
        ledger.append([_row(6), _row(6)])
    ledger.append([_row(6)])
    assert ledger.current("a/job")[0] == 6
    with pytest.raises(ValueError, match="empty"):
        ledger.import_history(ledger.read())


def test_snapshots_bound_the_files_a_run_reads(spark, monkeypatch):
    monkeypatch.setattr(module, "SNAPSHOT_EVERY", 4)
    ledger = Ledger(spark, fresh_dir(spark, "snapshots"))
    ledger.import_history(spark.createDataFrame([("a/job", 1, None, 10, None, 1, None, None)] * 2, module.LEDGER_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">"))
                          .selectExpr("* except (committed_at)", "current_timestamp() as committed_at"))
    for batch in range(2, 15):
        ledger.append([_row(batch)], after=batch - 1)
        assert len(ledger._files("a/job")) <= 5
    rows = ledger.read("a/job")
    assert sorted(r["batch_id"] for r in rows.collect()) == [1, *range(1, 15)]
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, ledger.read().collect()))
    assert ledger.current("a/job")[1].offset == 140
