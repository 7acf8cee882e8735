"""Edge cases of runs on small inline tables: ties, text cursors, bad cursors, failures.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.records import BadCursorError
from tidemark.plans.ledger import DuplicateBatchError, Ledger, current_offsets
from tidemark.plans.runner import Job, drain, incremental_step, read_committed
from tidemark.session import fresh_dir, has_data_files


def rows_df(spark, cursors, cursor_type="bigint", partitions=3):
    """Rows with ids 1, 2, 3, ... in the order given, spread over a few partitions."""
    data = [(str(i), c) for i, c in enumerate(cursors, 1)]
    df = spark.createDataFrame(data, f"id string, ts {cursor_type}")
    return df.repartition(partitions)


def workspace(spark):
    root = fresh_dir(spark, "edge")
    return Ledger(spark, f"{root}/ledger"), f"{root}/batches", root


def batches(spark, ledger, job_id):
    out = read_committed(spark, ledger, job_id)
    if out is None:
        return []
    grouped = out.groupBy("batch_id").agg(F.sort_array(F.collect_list(F.col("id").cast("int"))).alias("ids"))
    return [list(r["ids"]) for r in grouped.orderBy("batch_id").collect()]


@pytest.mark.parametrize("mode,expected", [
    ("keyset", [[1, 2], [3, 4], [5]]),
    ("with_ties", [[1, 2, 3, 4], [5]]),
    ("cut", [[1, 2], [5]]),
])
def test_tie_at_the_cut(spark, mode, expected):
    df = rows_df(spark, [10, 20, 20, 20, 30]).withColumn("k", F.col("id").cast("int"))
    ledger, out, _ = workspace(spark)
    keys = ("k",) if mode in ("keyset", "cut") else ()
    drain(spark, df, Job("e1", "ts", 2, mode, keys), ledger, out)
    assert batches(spark, ledger, "e1") == expected


def test_text_cursors_order_as_numbers(spark):
    ledger, out, _ = workspace(spark)
    drain(spark, rows_df(spark, ["9", "10", "100"], "string"), Job("e2", "ts", 2, "with_ties"), ledger, out)
    assert batches(spark, ledger, "e2") == [[1, 2], [3]]


def test_bad_cursor_fails_or_is_quarantined(spark):
    df = rows_df(spark, ["10", "abc", "", "20", None, " 5", "7.0", "99999999999999999999"], "string")
    ledger, out, root = workspace(spark)
    with pytest.raises(BadCursorError):
        incremental_step(spark, df, Job("e3", "ts", 10, "with_ties"), ledger, out)
    assert ledger.read("e3").count() == 0
    run = incremental_step(spark, df, Job("e3", "ts", 10, "with_ties", bad_cursors="quarantine"),
                           ledger, out, quarantine_root=f"{root}/quarantine")
    assert run.row_count == 2
    assert batches(spark, ledger, "e3") == [[1, 4]]
    bad = spark.read.parquet(f"{root}/quarantine/e3")
    assert sorted(int(r["id"]) for r in bad.collect()) == [2, 3, 5, 6, 7, 8]
    skipped = incremental_step(spark, df, Job("e3s", "ts", 10, "with_ties", bad_cursors="skip"), ledger, out)
    assert skipped.row_count == 2
    with pytest.raises(ValueError):
        incremental_step(spark, df, Job("e3x", "ts", 10, "with_ties", bad_cursors="drop"), ledger, out)


def test_late_rows_are_skipped_and_nothing_pending_commits_nothing(spark):
    ledger, out, _ = workspace(spark)
    ledger.seek("e4", 20)
    run = incremental_step(spark, rows_df(spark, [15, 20, 25]), Job("e4", "ts", 5, "with_ties"), ledger, out)
    assert run.row_count == 1 and run.end_offset == 25
    ledger.seek("e5", 30)
    empty = incremental_step(spark, rows_df(spark, [10, 30]), Job("e5", "ts", 5, "with_ties"), ledger, out)
    assert not empty.committed
    assert ledger.read("e5").count() == 1
    assert not has_data_files(spark, out + "/e5_30")


@pytest.mark.parametrize("n", [0, -1, None, 2.5])
def test_chunk_size_must_be_positive(spark, n):
    ledger, out, _ = workspace(spark)
    with pytest.raises(ValueError):
        incremental_step(spark, rows_df(spark, [1]), Job("e6", "ts", n, "with_ties"), ledger, out)


def test_transform_that_drops_every_row_still_commits(spark):
    ledger, out, _ = workspace(spark)
    run = incremental_step(spark, rows_df(spark, [10, 20]), Job("e7", "ts", 2, "with_ties"), ledger, out,
                           transform=lambda df: df.where(F.lit(False)))
    assert (run.row_count, run.end_offset) == (2, 20)
    assert spark.read.parquet(run.output_path).count() == 0


def test_transform_error_reaches_caller_and_commits_nothing(spark):
    ledger, out, _ = workspace(spark)

    def broken(df):
        return df.withColumn("x", F.raise_error(F.lit("broken transform")))

    with pytest.raises(Exception, match="broken transform"):
        incremental_step(spark, rows_df(spark, [10, 20]), Job("e8", "ts", 2, "with_ties"), ledger, out,
                         transform=broken)
    assert ledger.read("e8").count() == 0


def test_crash_between_write_and_commit_then_retry(spark):
    ledger, out, _ = workspace(spark)
    df = rows_df(spark, [10, 20])

    def crash(_run):
        raise KeyboardInterrupt("stopped before the commit")

    with pytest.raises(KeyboardInterrupt):
        incremental_step(spark, df, Job("e9", "ts", 2, "with_ties"), ledger, out, before_commit=crash)
    assert ledger.read("e9").count() == 0
    run = incremental_step(spark, df, Job("e9", "ts", 2, "with_ties"), ledger, out)
    assert run.output_path != f"{out}/e9_20"
    assert ledger.read("e9").count() == 1
    assert batches(spark, ledger, "e9") == [[1, 2]]
    with pytest.raises(DuplicateBatchError):
        ledger.append([dict(job_id="e9", batch_id=1, end_offset=20, row_count=2)])


def test_several_jobs_and_a_rewind(spark):
    ledger, _, _ = workspace(spark)
    for job, offsets in (("a", [100, 250]), ("b", [900, 40])):
        for off in offsets:
            ledger.seek(job, off)
    current = {r["job_id"]: r["end_offset"] for r in current_offsets(ledger.read()).collect()}
    assert current == {"a": 250, "b": 40}
    assert ledger.current("c") is None


def test_fresh_dirs_do_not_repeat(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")
