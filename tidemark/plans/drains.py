"""Drain boundaries for with_ties and cut runs, found without walking them one by one.

A run that resumes strictly after its largest cursor ends at the value holding
the row ranked ``p + n``, where ``p`` rows lie at or below the previous run's
end. Each boundary depends on the one before, so a naive drain needs one step
per run. Here the chain of boundaries is found in blocks:

1. Reduce the pending rows to one row per cursor value with its count, and take
   the running total ``cum`` in value order (a range-partitioned running sum).
   Position ``p`` means "p rows at or below the boundary".
2. Cut the values into blocks of at most ``BLOCK_ROWS`` ranks. The chain enters a block
   at one of the values that hold the block's first ``n`` ranks. For each of these
   values its block alone tells where the chain leaves the block, and after how many runs.
3. These entry values form a small graph. The nodes reached from position 0 are found by
   pointer doubling: k passes cover 2^k blocks, each pass two joins.
4. Each block that the chain enters is walked once, from the value where it is entered.

The values are shuffled a fixed number of times, whatever the number of runs and
ties, and no list of values or boundaries passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursor import offset_value
from tidemark.plans.ordering import exclusive_prefix_max, running_sum
from tidemark.session import materialize

#: A block has at most so many values, since each value has a rank of its own.
BLOCK_ROWS = 1 << 20


def value_counts(rows: DataFrame, cursor: str) -> DataFrame:
    """One row per distinct cursor value (as its BIGINT offset ``v``) with its count ``cnt``."""
    values = rows.select(offset_value(rows, cursor).alias("v"))
    return values.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))


def _block(position: Column) -> Column:
    """The block of the value whose last rank is ``position``."""
    return F.floor((position - 1) / F.lit(BLOCK_ROWS)).cast("long")


def _run_ends(n: int, total: int) -> Callable[[np.ndarray], np.ndarray]:
    """For each value of a block, the place of the value where the next run ends; past the last one if outside the block."""
    return lambda cum: np.searchsorted(cum, np.where(total - cum > n, cum + n, total + (cum == total)), "left")


def _entry_hops(positions: DataFrame, n: int, total: int) -> DataFrame:
    """For position 0 and each value where the chain may enter a block: where it enters the next one.

    Columns ``node``, ``nxt`` (the last position of the next block's entry value) and ``steps``
    (runs from ``node`` to ``nxt``). Nodes from which the chain ends in their own block are left out.
    """
    run_ends = _run_ends(n, total)

    def leave(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("cum")
        cum, first = block["cum"].to_numpy(), block["cum"].to_numpy() - block["cnt"].to_numpy()
        places = np.arange(len(cum))
        jump = run_ends(cum)
        steps = (jump < len(cum)).astype(np.int64)
        jump = np.where(jump < len(cum), jump, places)
        while not np.array_equal(jump[jump], jump):
            steps, jump = steps + steps[jump], jump[jump]
        entries = first - first[0] < n
        last = cum[jump[entries]]
        return pd.DataFrame({"node": cum[entries], "steps": steps[entries] + 1,
                             "target": np.where(total - last > n, last + n, total), "ends": last == total})

    spark = positions.sparkSession
    left = positions.select("cum", "cnt", _block(F.col("cum")).alias("block")).groupBy("block").applyInPandas(
        leave, "node long, steps long, target long, ends boolean")
    left = materialize(left, "drain-entries")
    hops = left.where("not ends").select("node", "steps", "target").unionByName(
        spark.createDataFrame([(0, 1, min(n, total))], "node long, steps long, target long"))
    # The entry value that holds a target rank is the nearest one that ends at or above it.
    merged = left.select((-F.col("node")).alias("down"), F.lit(0).alias("kind"), (-F.col("node")).alias("entry"),
                         F.lit(None).cast("long").alias("node"), F.lit(None).cast("long").alias("steps")).unionByName(
        hops.select((-F.col("target")).alias("down"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("entry"), "node", "steps"))
    found = exclusive_prefix_max(merged, ["down", "kind"], "entry", "later")
    return found.where("kind = 1").select("node", (-F.col("later")).alias("nxt"), "steps")


def _reached_from_zero(spark: SparkSession, hops: DataFrame, max_hops: int) -> DataFrame:
    """Nodes reached from 0 by following ``nxt``, with the run count ``step`` to reach them.

    Pointer doubling: after k passes every node within 2^k hops is known. Pass k
    adds the nodes 2^k to 2^(k+1) - 1 hops away; when it adds none, the chain
    has ended and the remaining passes are skipped.
    """
    jump = materialize(hops, "drain-hops")
    reached = spark.createDataFrame([(0, 0)], "node long, step long")
    known = 1
    passes = max(1, math.ceil(math.log2(max_hops + 1)))
    for k in range(passes):
        moved = reached.join(jump, "node").select(
            F.col("nxt").alias("node"), (F.col("step") + F.col("steps")).alias("step"))
        reached = materialize(reached.unionByName(moved), "drain-chain")
        now_known = reached.count()
        if now_known == known:
            break
        known = now_known
        if k + 1 < passes:
            a, b = jump.alias("a"), jump.alias("b")
            jump = materialize(
                a.join(b, F.col("a.nxt") == F.col("b.node"))
                .select(F.col("a.node").alias("node"), F.col("b.nxt").alias("nxt"),
                        (F.col("a.steps") + F.col("b.steps")).alias("steps")),
                "drain-hops")
    return reached


def drain_boundaries(rows: DataFrame, cursor: str, n: int) -> DataFrame:
    """The runs of a drain of ``rows`` in runs of ``n`` that resume after each run's end.

    One row per run: ``batch_id`` (1, 2, ...), ``start_offset`` (the previous end, null for the
    first), ``end_offset``, ``row_count`` (rows up to the end, the with_ties chunk) and
    ``taken`` (at most ``n``, the cut chunk).
    """
    spark = rows.sparkSession
    positions = materialize(running_sum(value_counts(rows, cursor), ["v"], "cnt", "cum"), "drain-positions")
    total = positions.agg(F.max("cum")).first()[0]
    if total is None:
        return spark.createDataFrame([], "batch_id long, start_offset long, end_offset long, row_count long, taken long")
    # Each hop moves at least one run, and each lands in another block.
    most = min(math.ceil(total / BLOCK_ROWS), math.ceil(total / n))
    reached = _reached_from_zero(spark, _entry_hops(positions, n, total), most)

    run_ends = _run_ends(n, total)

    def walk(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("cum")
        cum, batch = block["cum"].to_numpy(), int(block["step"].iloc[0])
        following, at = run_ends(cum), int(np.searchsorted(cum, block["node"].iloc[0]))
        ends = []
        while at < len(cum):
            ends.append(at)
            at = int(following[at])
        return pd.DataFrame({"batch_id": np.arange(batch, batch + len(ends)), "end_offset": block["v"].to_numpy()[ends], "pos": cum[ends]})

    entered = reached.where("step >= 1").select("node", "step", _block(F.col("node")).alias("block"))
    ends = materialize(positions.select("v", "cum", _block(F.col("cum")).alias("block")).join(entered, "block").groupBy("block").applyInPandas(
        walk, "batch_id long, end_offset long, pos long"), "drain-ends")
    previous = ends.select((F.col("batch_id") + 1).alias("batch_id"), F.col("pos").alias("prev_pos"),
                           F.col("end_offset").alias("start_offset"))
    runs = ends.join(previous, "batch_id", "left")
    with_ties = F.col("pos") - F.coalesce(F.col("prev_pos"), F.lit(0))
    return runs.select("batch_id", "start_offset", "end_offset", with_ties.cast("long").alias("row_count"),
                       F.least(with_ties, F.lit(n)).cast("long").alias("taken"))
