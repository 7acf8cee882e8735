"""Source loading behind the allow-list, and batch folders the ledger already names."""

from __future__ import annotations

import pytest

from tidemark.plans.ledger import Ledger
from tidemark.plans.runner import Job, incremental_step
from tidemark.session import fresh_dir


def test_a_run_never_writes_into_a_folder_the_ledger_names(spark):
    # rows made up for the test
    root = fresh_dir(spark, "named")
    ledger = Ledger(spark, f"{root}/ledger")
    taken = f"{root}/out/j_20"
    ledger.append([dict(job_id="j", batch_id=1, end_offset=5, row_count=1, output_path=taken)])
    df = spark.createDataFrame([(1, 10), (2, 20)], "k bigint, ts bigint")
    run = incremental_step(spark, df, Job("j", "ts", 5, "with_ties"), ledger, f"{root}/out")
    assert run.committed and run.output_path != taken
    assert run.output_path.startswith(taken)
