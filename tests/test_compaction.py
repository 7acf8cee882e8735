"""Merging batch folders, and batches that several tasks write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans import compaction, placement
from tidemark.plans.compaction import compact_batches, unused_folders
from tidemark.plans.ledger import Ledger, LedgerConflictError
from tidemark.plans.runner import Job, backlog_drain, drain, incremental_step, read_committed
from tidemark.session import fresh_dir, list_child_names, move_path


def _delivered(spark, ledger):
    return sorted(tuple(r) for r in read_committed(spark, ledger, "j").select("batch_id", "k").collect())


def _setup(spark, rows, n=2):
    root = fresh_dir(spark, "compaction")
    df = spark.range(rows).select((F.col("id") * 10).alias("ts"), F.col("id").alias("k"), F.lit("x").alias("folder"))
    return root, df, Ledger(spark, f"{root}/ledger"), Job("j", "ts", n, "keyset", ("k",))


def test_merged_batches_read_the_same_and_the_job_goes_on(spark):
    root, df, ledger, job = _setup(spark, 20)
    for _ in range(3):
        incremental_step(spark, df, job, ledger, f"{root}/out")
    backlog_drain(spark, df.where("k < 14"), job, ledger, f"{root}/out")
    before, position = _delivered(spark, ledger), ledger.current("j")
    assert compact_batches(spark, ledger, "j", f"{root}/out", every=3) == 3
    assert _delivered(spark, ledger) == before and ledger.current("j") == position
    assert {p.rsplit("/", 1)[1] for (p,) in ledger.folders("j").select("output_path").distinct().collect()} == {"folder_no=1", "folder_no=2", "folder_no=3"}
    assert unused_folders(ledger, "j").count() == 7
    assert compact_batches(spark, ledger, "j", f"{root}/out", every=3) == 0
    # Later batches join the last folder, which was not full.
    drain(spark, df, job, ledger, f"{root}/out")
    assert compact_batches(spark, ledger, "j", f"{root}/out", every=3) == 2
    assert _delivered(spark, ledger) == [(k // 2 + 1, k) for k in range(20)]


def test_compaction_that_stops_midway_changes_nothing(spark, monkeypatch):
    root, df, ledger, job = _setup(spark, 9)
    backlog_drain(spark, df, job, ledger, f"{root}/out")
    before = _delivered(spark, ledger)
    with monkeypatch.context() as stop:
        stop.setattr(Ledger, "move_batches", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact_batches(spark, ledger, "j", f"{root}/out")
    assert _delivered(spark, ledger) == before
    # Of two that run at once, the slower one fails and the result of the other stands.
    version, moved = ledger.moved_batches("j")
    monkeypatch.setattr(compaction, "read_folders", lambda *a: (ledger.move_batches("j", version, moved), read_committed(spark, ledger, "j"))[1])
    with pytest.raises(LedgerConflictError):
        compact_batches(spark, ledger, "j", f"{root}/out")
    assert _delivered(spark, ledger) == before


def test_a_missing_drain_folder_raises(spark):
    root, df, ledger, job = _setup(spark, 8)
    # The second batch leaves no rows, which is no fault.
    backlog_drain(spark, df, job, ledger, f"{root}/out", transform=lambda rows: rows.where("batch_id <> 2"))
    assert read_committed(spark, ledger, "j").count() == 6
    path = ledger.folders("j").where("batch_id = 3").first()["output_path"]
    move_path(spark, path, f"{root}/elsewhere")
    with pytest.raises(FileNotFoundError, match="batch_id=3"):
        read_committed(spark, ledger, "j")


@pytest.mark.parametrize("mode", ["keyset", "with_ties", "cut"])
def test_long_backlogs_are_drained_in_rounds(spark, monkeypatch, mode):
    monkeypatch.setattr(placement, "MAX_BATCHES", 2)
    root = fresh_dir(spark, "rounds")
    df = spark.range(14).select((F.col("id") - F.col("id") % 4).alias("ts"), F.col("id").alias("k"))
    job = Job("j", "ts", 3, mode, ("k",))
    results = []
    for run in (backlog_drain, drain):
        ledger = Ledger(spark, f"{root}/{run.__name__}/ledger")
        run(spark, df, job, ledger, f"{root}/{run.__name__}/out")
        results.append((_delivered(spark, ledger), sorted(map(tuple, ledger.read("j").drop("output_path", "committed_at").collect()))))
    assert results[0] == results[1]


def test_several_tasks_write_one_tied_batch(spark):
    root = fresh_dir(spark, "tied")
    df = spark.range(400_000).select(F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id")).alias("ts"), F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m", "spark.sql.shuffle.partitions": "8"}
    kept = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        ledger = Ledger(spark, f"{root}/ledger")
        backlog_drain(spark, df.repartition(8), Job("j", "ts", 50_000, "with_ties"), ledger, f"{root}/out")
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    tied = ledger.read("j").orderBy(F.desc("row_count")).first()
    assert tied["row_count"] > 250_000
    assert len([n for n in list_child_names(spark, tied["output_path"]) if n.startswith("part-")]) > 2
