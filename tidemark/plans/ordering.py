"""Global order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` sends every row
to one task. Here the rows are range-partitioned on the full order (so a hot
cursor value with distinct keys is still split), sorted within partitions and
saved once with a reliable checkpoint, which keeps partition contents fixed
even if executors are lost. Per-partition totals form a table with one row per
partition, a size bounded by the partition count, so it is safe to broadcast. Without a given
partition count Spark merges small ranges itself, so small inputs use few tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

PID = "__tm_pid"
POS = "__tm_pos"
_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33

def range_ordered(df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None,
                  checkpoint: bool = True) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order_cols``, with partition and position.

    Adds ``__tm_pid`` (partition index, in global order) and ``__tm_pos`` (row
    position inside the partition, from 0). The result is written once to the
    session's checkpoint folder (``materialize``), so every later use sees the
    same positions.
    """
    cols = [F.col(c) for c in order_cols]
    mono = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    ordered = (ranged.sortWithinPartitions(*cols)
               .withColumn("__tm_mono", mono)
               .withColumn(PID, F.shiftright("__tm_mono", _POS_BITS))
               .withColumn(POS, F.col("__tm_mono") - F.shiftleft(F.col(PID), _POS_BITS))
               .drop("__tm_mono"))
    if checkpoint:
        ordered = materialize(ordered, "range-ordered")
    return ordered


def _partition_base(ordered: DataFrame, measure: F.Column, agg, combine, name: str) -> DataFrame:
    """Per partition: ``combine`` of the per-partition ``agg(measure)`` over earlier partitions.

    The window runs over one row per partition, so it is small whatever the data size.
    """
    per_part = ordered.groupBy(PID).agg(agg(measure).alias("__tm_part"))
    earlier = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(PID, combine("__tm_part").over(earlier).alias(name))


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "rn",
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``order_cols`` order across the whole DataFrame.

    ``order_cols`` should form a total order (add a unique key); otherwise rows
    that tie get an arbitrary but fixed numbering.
    """
    ordered = range_ordered(df, order_cols, num_partitions)
    base = _partition_base(ordered, F.lit(1), F.count, F.sum, "__tm_base")
    out = ordered.join(F.broadcast(base), PID, "left")
    rn = F.coalesce(F.col("__tm_base"), F.lit(0)) + F.col(POS) + F.lit(1)
    return out.withColumn(name, rn.cast("long")).drop(PID, POS, "__tm_base")


def exclusive_prefix_max(df: DataFrame, order_col: str | Sequence[str], value_col: str, name: str,
                         num_partitions: int | None = None) -> DataFrame:
    """For each row, the largest ``value_col`` among rows earlier in ``order_col`` order.

    ``order_col`` is one column or a list ordered lexicographically, and should
    be unique per row: aggregate repeated values first, which also removes any
    skew from hot values. ``value_col`` may be any orderable type, structs
    included. Null values are ignored.
    """
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ordered = range_ordered(df, order, num_partitions)
    base = _partition_base(ordered, F.col(value_col), F.max, F.max, "__tm_base")
    within = Window.partitionBy(PID).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("__tm_local", F.max(value_col).over(within))
    out = local.join(F.broadcast(base), PID, "left")
    best = F.greatest(F.col("__tm_base"), F.col("__tm_local"))
    return out.withColumn(name, best).drop(PID, POS, "__tm_base", "__tm_local")


def running_sum(df: DataFrame, order_cols: Sequence[str], weight_col: str, name: str,
                num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sum of ``weight_col`` in ``order_cols`` order, across all rows."""
    ordered = range_ordered(df, order_cols, num_partitions)
    base = _partition_base(ordered, F.col(weight_col), F.sum, F.sum, "__tm_base")
    within = Window.partitionBy(PID).orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumn("__tm_local", F.sum(weight_col).over(within))
    out = local.join(F.broadcast(base), PID, "left")
    total = F.coalesce(F.col("__tm_base"), F.lit(0)) + F.col("__tm_local")
    return out.withColumn(name, total.cast("long")).drop(PID, POS, "__tm_base", "__tm_local")
