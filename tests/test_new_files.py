"""Runs check only the source files that earlier runs have not seen, and keep each bad row once."""

from __future__ import annotations

import pytest

from tidemark.plans import runner
from tidemark.plans.ledger import Ledger
from tidemark.plans.runner import Job, incremental_step
from tidemark.session import fresh_dir


def _add(spark, path, rows):
    spark.createDataFrame(rows, "ts string, k long").coalesce(1).write.mode("append").parquet(path)


def test_only_new_files_are_checked_and_bad_rows_kept_once(spark, monkeypatch):
    root = fresh_dir(spark, "new-files")
    path, ledger = f"{root}/a source", Ledger(spark, f"{root}/ledger")
    job = Job("j", "ts", 1, "keyset", ("k",), bad_cursors="quarantine")
    run = lambda: incremental_step(spark, spark.read.parquet(path), job, ledger, f"{root}/out", quarantine_root=f"{root}/bad")
    kept = lambda: sorted(map(repr, spark.read.parquet(f"{root}/bad/j").collect()))

    _add(spark, path, [("1", 1), ("x", 2), ("x", 2), (None, 3)])
    with monkeypatch.context() as stop:  # the rows are written, but the files are not recorded
        stop.setattr(Ledger, "add_checked_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    with monkeypatch.context() as stop:  # the files are recorded, but the rows are not moved
        stop.setattr(runner, "move_files", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert run().committed
    assert kept() == ["Row(ts='x', k=2)"] * 2 + ["Row(ts=None, k=3)"]

    # The same bad row comes again in a new file, where it is another row.
    _add(spark, path, [("2", 4), ("x", 2)])
    looked_at = []
    split = runner.split_source
    monkeypatch.setattr(runner, "split_source", lambda df, job: looked_at.append(df) or split(df, job))
    run()
    assert looked_at[-1].count() == 2
    looked_at.clear()
    assert not run().committed
    assert len(looked_at) == 1
    assert kept() == ["Row(ts='x', k=2)"] * 3 + ["Row(ts=None, k=3)"]


def test_a_failing_job_fails_until_the_file_is_gone(spark):
    root = fresh_dir(spark, "bad-files")
    path, ledger = f"{root}/source", Ledger(spark, f"{root}/ledger")
    run = lambda: incremental_step(spark, spark.read.parquet(path), Job("j", "ts", 5, "keyset", ("k",)), ledger, f"{root}/out")
    _add(spark, path, [("1", 1)])
    assert run().committed
    _add(spark, path, [("2", 2), ("bad", 3)])
    for _ in range(2):
        with pytest.raises(ValueError):
            run()
    assert ledger.current("j")[0] == 1
