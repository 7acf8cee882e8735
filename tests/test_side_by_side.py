"""All defined jobs run side by side."""

from __future__ import annotations

import threading
import time

from tidemark.plans.runner import RunResult
from tidemark.reports import runs


def test_independent_jobs_run_at_the_same_time(spark, tables_dir, monkeypatch):
    lock, active, most = threading.Lock(), [0], [0]

    def step(*_args, **_options):
        with lock:
            active[0] += 1
            most[0] = max(most[0], active[0])
        time.sleep(0.3)
        with lock:
            active[0] -= 1
        return RunResult(committed=False)

    monkeypatch.setattr(runs, "incremental_step", step)
    outcomes = runs.run_all_jobs_report(spark, tables_dir).collect()
    assert most[0] > 1 and [r["job_id"] for r in outcomes] == sorted(r["job_id"] for r in outcomes)
