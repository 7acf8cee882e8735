"""The best rows of each group, without ordering a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank", shards: int = 64) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, a total order, numbered from 1 in ``rank``.

    Each group is first ranked in ``shards`` parts, so the task that ranks a whole group gets
    ``n * shards`` rows of it at most.
    """
    shard = F.pmod(F.xxhash64(*df.columns), F.lit(shards))
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    parts = df.withColumn("_shard", shard).withColumn(rank, place(*group, "_shard")).where(F.col(rank) <= n)
    return parts.withColumn(rank, place(*group)).where(F.col(rank) <= n).drop("_shard")
