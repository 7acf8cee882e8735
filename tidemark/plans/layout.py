"""Day-partitioned source layout, so a chunk reads only the days that can hold pending rows.

A source stored as ``<path>/<day_column>=YYYY-MM-DD/`` (the UTC date of its
cursor; rows without a cursor go to Spark's default partition) lets a run add
``day >= day(offset)`` to its filter. Spark turns that into a partition filter
and never lists or opens the files of earlier days, which is what keeps a run
cheap when years of history sit before the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cursor import MICROS_PER_DAY, utc_date


def write_day_partitioned(df: DataFrame, cursor: str, path: str, day_column: str = "cursor_day") -> None:
    """Write ``df`` partitioned by the UTC date of its TIMESTAMP cursor; fails if ``path`` exists.

    Rows are first grouped by day so each day's folder gets few, large files.
    With adaptive execution, days with very many rows are split over several tasks.
    """
    laid_out = df.withColumn(day_column, utc_date(F.col(cursor)))
    laid_out.hint("rebalance", F.col(day_column)).write.mode("errorifexists").partitionBy(day_column).parquet(path)


def offset_day(data_type: T.DataType, offset: int) -> int:
    """The epoch day of an offset: the UTC date of epoch microseconds, or the day itself."""
    if isinstance(data_type, T.DateType):
        return int(offset)
    return int(offset) // MICROS_PER_DAY


def prune_to_offset(df: DataFrame, cursor: str, offset: int | None, day_column: str = "cursor_day") -> DataFrame:
    """Keep only day partitions on or after the offset's day (all of them with no offset)."""
    if offset is None:
        return df
    first_day = offset_day(df.schema[cursor].dataType, offset)
    return df.where(F.col(day_column) >= F.date_from_unix_date(F.lit(first_day)))
