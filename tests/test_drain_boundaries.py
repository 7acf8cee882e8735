"""Ends of repeated runs against a plain walk, over many small blocks of values. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.plans import drains
from tidemark.plans.ledger import Ledger
from tidemark.plans.runner import Job, backlog_drain, read_committed
from tidemark.session import fresh_dir


def walked(values: list[int], n: int) -> list[tuple]:
    """The runs of a drain, found one after the other."""
    ordered, runs, at = sorted(values), [], 0
    while at < len(ordered):
        end = ordered[min(at + n, len(ordered)) - 1]
        upto = max(i for i, v in enumerate(ordered) if v == end) + 1
        runs.append((len(runs) + 1, runs[-1][2] if runs else None, end, upto - at, min(n, upto - at)))
        at = upto
    return runs


@pytest.mark.parametrize(("block_rows", "n"), [(7, 1), (7, 3), (16, 5), (4, 30), (64, 500)])
def test_runs_end_where_a_plain_walk_ends_them(spark, monkeypatch, block_rows, n):
    monkeypatch.setattr(drains, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows * n)
    values = [v for v in range(-20, 60) for _ in range(rng.choice([0, 1, 1, 2, 3, 25]))]
    runs = drains.drain_boundaries(spark.createDataFrame([(v,) for v in values], "ts long"), "ts", n)
    assert sorted(tuple(r) for r in runs.collect()) == walked(values, n)


def test_many_ties_are_written_a_fixed_number_of_times(spark, monkeypatch):
    written, keep = Counter(), drains.materialize

    def counting(df, label):
        copy = keep(df, label)
        written[label] += copy.count()
        return copy

    monkeypatch.setattr(drains, "materialize", counting)
    rows = spark.range(40_000).select(F.expr("id div 2").alias("ts"))
    assert drains.drain_boundaries(rows, "ts", 3).count() == 10_000
    assert sum(written.values()) < 2 * 20_000


def test_a_drain_places_each_row_in_its_run(spark, monkeypatch):
    monkeypatch.setattr(drains, "BLOCK_ROWS", 8)
    values = [v for v in range(40) for _ in range(1 + v % 4)]
    root, ledger = fresh_dir(spark, "drain"), Ledger(spark, f"{fresh_dir(spark, 'drain')}/ledger")
    backlog_drain(spark, spark.createDataFrame([(v,) for v in values], "ts long"), Job("j", "ts", 6, "with_ties"), ledger, root)
    ends = {batch: end for batch, _, end, _, _ in walked(values, 6)}
    delivered = read_committed(spark, ledger, "j").select("ts", "batch_id").collect()
    assert sorted(tuple(r) for r in delivered) == [(v, min(b for b, end in ends.items() if v <= end)) for v in values]
