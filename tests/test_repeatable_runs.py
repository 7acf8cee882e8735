"""Chunks, drains and batch folders when keys repeat, runs crash, or nothing is pending."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import chunking
from tidemark.operators.chunking import take_chunk
from tidemark.plans.ledger import Ledger
from tidemark.plans.runner import Job, backlog_drain, drain, incremental_step, read_committed
from tidemark.session import fresh_dir
from tidemark.sources.sinks import write_once


def _ids(df, column="k"):
    return sorted(r[0] for r in df.select(column).collect())


@pytest.mark.parametrize("partitions", [4, 70])
def test_repeated_pairs_do_not_depend_on_partitions(spark, partitions):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (2, 9)], "ts long, k long").repartition(partitions)
    assert take_chunk(df, "ts", 2, "keyset", ["k"]).count() == 3
    assert take_chunk(df, "ts", 2, "cut", ["k"]).count() == 2
    root = fresh_dir(spark, "repeated-pairs")
    ledger = Ledger(spark, f"{root}/ledger")
    drain(spark, df, Job("j", "ts", 2, "keyset", ("k",)), ledger, f"{root}/out")
    assert read_committed(spark, ledger, "j").count() == 4


def test_the_bound_is_the_same_however_it_is_found(spark, monkeypatch):
    df = spark.range(500).select((F.col("id") % 40).alias("ts"), F.col("id").alias("k")).repartition(7)
    want = [_ids(take_chunk(df, "ts", 33, mode, ["k"])) for mode in ("keyset", "with_ties", "cut")]
    monkeypatch.setattr(chunking, "MERGE_ROWS", 0)
    assert [_ids(take_chunk(df, "ts", 33, mode, ["k"])) for mode in ("keyset", "with_ties", "cut")] == want


@pytest.mark.parametrize("merge_rows", [0, 20])
def test_counts_per_range_find_the_nth_row(spark, monkeypatch, merge_rows):
    monkeypatch.setattr(chunking, "MERGE_ROWS", merge_rows)
    monkeypatch.setattr(chunking, "RANGES", 8)
    values = [-(1 << 63), -9, -8, -1, 0, 0, 0, 1, 7, 8, 1 << 40, (1 << 63) - 1]
    rows = sorted((v, k, str(k)) for v in values for k in range(-3, 4))
    df = spark.createDataFrame(rows, "ts long, k long, name string").repartition(5)
    for n in (21, 30, 45, 60, 83):
        assert chunking.nth_in_order(df, ["ts", "k"], n) == (n, list(rows[n - 1][:2]))
    by_name = sorted((v, name) for v, _, name in rows)
    assert chunking.nth_in_order(df, ["ts", "name"], 30) == (30, list(by_name[29]))


def test_idle_and_crashed_drains_can_be_repeated(spark, monkeypatch):
    root = fresh_dir(spark, "idle-drains")
    ledger, job = Ledger(spark, f"{root}/ledger"), Job("a job", "ts", 2, "keyset", ("k",))
    first = spark.createDataFrame([(i, i) for i in range(5)], "ts long, k long")
    more = spark.createDataFrame([(i, i) for i in range(8)], "ts long, k long")
    append = Ledger.append_frame
    monkeypatch.setattr(Ledger, "append_frame", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        backlog_drain(spark, first, job, ledger, f"{root}/out")
    monkeypatch.setattr(Ledger, "append_frame", append)
    assert backlog_drain(spark, first, job, ledger, f"{root}/out").count() == 3
    for _ in range(3):
        assert backlog_drain(spark, first, job, ledger, f"{root}/out").count() == 0
    backlog_drain(spark, more, job, ledger, f"{root}/out")
    assert _ids(read_committed(spark, ledger, "a job")) == list(range(8))


def test_a_drain_without_output_reads_back_empty(spark):
    root = fresh_dir(spark, "empty-drain")
    ledger, job = Ledger(spark, f"{root}/ledger"), Job("j", "ts", 2, "keyset", ("k",))
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "ts long, k long")
    backlog_drain(spark, df, job, ledger, f"{root}/out", transform=lambda rows: rows.where(F.lit(False)))
    out = read_committed(spark, ledger, "j")
    assert out.count() == 0 and "k" in out.columns
    assert read_committed(spark, ledger, "other", schema=df.schema).select("k", "batch_id").count() == 0


@pytest.mark.parametrize("kind,values", [
    ("decimal(20,3)", [Decimal(f"12345678901234567.00{i}") for i in range(1, 7)]),
    ("string", [f"key {i}" for i in range(6)]),
    ("timestamp", None), ("date", None)])
def test_single_runs_and_drains_alternate_on_any_key_type(spark, kind, values):
    root = fresh_dir(spark, "key-types")
    ledger, job = Ledger(spark, f"{root}/ledger"), Job("my sync", "ts", 2, "keyset", ("k",))
    df = (spark.createDataFrame([(7, v, i) for i, v in enumerate(values)], f"ts long, k {kind}, i long") if values else
          spark.range(6).select(F.lit(7).cast("long").alias("ts"), F.timestamp_seconds(F.col("id") * 90_000).cast(kind).alias("k"), F.col("id").alias("i")))
    incremental_step(spark, df, job, ledger, f"{root}/out")
    backlog_drain(spark, df.where("i < 4"), job, ledger, f"{root}/out")
    incremental_step(spark, df, job, ledger, f"{root}/out")
    assert not incremental_step(spark, df, job, ledger, f"{root}/out").committed
    assert _ids(read_committed(spark, ledger, "my sync"), "i") == list(range(6))


def test_bad_rows_are_kept_once_even_without_a_chunk(spark):
    root = fresh_dir(spark, "bad-rows")
    ledger, job = Ledger(spark, f"{root}/ledger"), Job("j", "ts", 1, "keyset", ("k",), bad_cursors="quarantine")
    bad = spark.createDataFrame([(None, 1), (None, 1), (None, 2)], "ts long, k long")
    run = lambda df: incremental_step(spark, df, job, ledger, f"{root}/out", quarantine_root=f"{root}/bad")
    assert not run(bad).committed
    for _ in range(2):
        run(bad.union(spark.createDataFrame([(5, 5), (6, 6), (None, 3)], "ts long, k long")))
    assert _ids(spark.read.parquet(f"{root}/bad/j")) == [1, 1, 2, 3]


def test_a_retry_replaces_a_half_written_batch(spark):
    root = fresh_dir(spark, "half-written")
    rows = spark.range(6)
    rows.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/sink/batch_id=0")
    for _ in range(2):
        write_once(rows, f"{root}/sink/batch_id=0")
    assert _ids(spark.read.parquet(f"{root}/sink"), "id") == list(range(6))


def test_a_source_column_named_batch_id_is_refused(spark):
    root = fresh_dir(spark, "batch-id")
    df = spark.createDataFrame([(1, 1)], "ts long, batch_id long")
    with pytest.raises(ValueError, match="batch_id"):
        incremental_step(spark, df, Job("j", "ts", 1), Ledger(spark, f"{root}/ledger"), f"{root}/out")
