"""Leave single rows out of a table, whatever ids and column names it brings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.ordering import global_row_number
from tidemark.session import materialize


def free_prefix(df: DataFrame) -> str:
    """A prefix that no column of ``df`` has, for the columns an operator adds for its own use."""
    prefix = "_own_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix = "_" + prefix
    return prefix


def leave_out(docs: DataFrame, id_col: str, rejected: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``rejected`` names.

    ``rejected`` gets a table and the name of a column of unique ids, and returns ids as ``doc_id``. When
    ids repeat in ``docs``, that column holds numbers in the order of the ids, so that each
    row is judged by itself. Rows without an id stay.
    """
    rows, ids = docs.agg(F.count(id_col), F.count_distinct(id_col)).first()
    if rows == ids:
        return docs.join(rejected(docs, id_col).select(F.col("doc_id").alias(id_col)), id_col, "left_anti")
    row, place = (free_prefix(docs) + name for name in ("row", "place"))
    held = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    order = held.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(row).alias("row"))
    numbers = global_row_number(order, ["id", "row"], "place").select(F.col("row").alias(row), F.col("place").alias(place))
    placed = held.join(numbers, row, "left")
    out = rejected(placed, place).select(F.col("doc_id").alias(place))
    return placed.join(out, place, "left_anti").select(*(placed[f"`{name}`"] for name in docs.columns))
