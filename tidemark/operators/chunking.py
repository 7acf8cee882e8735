"""Offsets, pending rows and chunks.

A chunk is the next N rows past a job's position in cursor order. It must be the
same rows every time it is evaluated, so that a lost executor cannot change it.
One narrow job finds the bound (the cursor, and key, of the Nth pending row), and
the chunk is then ``position < (cursor, key) <= bound``: a plain filter that
reaches the scan and runs in parallel, whatever the size of the input.

Tie modes, for a cut that falls inside a run of equal cursors:

``keyset``     order by (cursor, keys) and resume after the last pair; exactly N
               rows when the pair is unique. Rows that repeat the last pair come
               along, so none is lost.
``with_ties``  take every row tied with the Nth; may exceed N, never loses rows
               when the next run resumes strictly after the offset.
``cut``        the first N rows, resuming strictly after the largest cursor;
               rows tied with it that did not fit are lost, as in the original
               job. Offered to reproduce that behaviour.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cursor import (
    offset_literal,
    offset_value,
    tuple_at_most,
    tuple_greater,
    typed_literal,
)
from tidemark.plans.ordering import global_row_number

TIE_MODES = ("keyset", "with_ties", "cut")

# The most rows that one task merges to find a bound; how it is found never changes it.
MERGE_ROWS = 200_000
#: Ranges of values that one pass over a larger chunk counts.
RANGES = 4096


@dataclass(frozen=True)
class Position:
    """Where a job stands: its offset and, in keyset mode, the last row's key."""

    offset: int | None = None
    end_key: str | None = None

    def key_values(self, keys: Sequence[str]) -> list | None:
        if self.end_key is None:
            return None
        decoded = json.loads(self.end_key)
        return [decoded[k] for k in keys]


def resolve_tie_mode(tie_mode: str | None, keys: Sequence[str]) -> str:
    """The mode a job runs in: its own, or keyset with keys and with_ties without."""
    if tie_mode is None:
        return "keyset" if keys else "with_ties"
    if tie_mode not in TIE_MODES:
        raise ValueError(f"unknown tie mode {tie_mode!r}; expected one of {', '.join(TIE_MODES)}")
    if tie_mode == "keyset" and not keys:
        raise ValueError("keyset mode needs at least one key column")
    return tie_mode


def check_chunk_size(n) -> int:
    """Reject chunk sizes that would silently select nothing."""
    if n is None or isinstance(n, bool) or int(n) != n or int(n) <= 0:
        raise ValueError(f"chunk size must be a positive integer, got {n!r}")
    return int(n)


def offset_filter(df: DataFrame, cursor: str, offset: int | None) -> DataFrame:
    """Rows whose cursor is strictly above ``offset``; with no offset, every row with a cursor.

    The first run applies no cursor filter at all, so zero and negative cursors
    qualify; nothing stands in for a missing offset.
    """
    c = F.col(f"`{cursor}`")
    if offset is None:
        return df.where(c.isNotNull())
    return df.where(c > offset_literal(df.schema[cursor].dataType, offset))


def pending_rows(df: DataFrame, cursor: str, position: Position | None,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Rows after ``position``: after the offset, or after (offset, end key) in keyset mode."""
    position = position or Position()
    if position.offset is None or position.end_key is None or not keys:
        return offset_filter(df, cursor, position.offset)
    schema = df.schema
    cols = [F.col(f"`{cursor}`")] + [F.col(f"`{k}`") for k in keys]
    values = [offset_literal(schema[cursor].dataType, position.offset)] + [
        typed_literal(schema[k].dataType, v) for k, v in zip(keys, position.key_values(keys))]
    return df.where(F.col(f"`{cursor}`").isNotNull() & tuple_greater(cols, values))


def _order_columns(cursor: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(f"`{cursor}`")] + [F.col(f"`{k}`") for k in keys]


def transport(df: DataFrame, column: str) -> Column:
    """A column's value as it travels to the driver: epoch numbers for times and dates.

    Times leave Spark as integers so that no Python time zone conversion can
    shift a bound; ``_literal_for`` turns them back into typed literals.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return offset_value(df, column).alias(column)
    return F.col(f"`{column}`")


def _literal_for(schema: T.StructType, column: str, value) -> Column:
    data_type = schema[column].dataType
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return offset_literal(data_type, int(value))
    return F.lit(value).cast(data_type)


_QUANTILES = [1e-7, 1e-6, 1e-5, 3e-5, 1e-4, 3e-4, 1e-3, 3e-3, 1e-2, 3e-2, 0.1, 0.3]


def _narrowing_cut(narrow: DataFrame, first: str, n: int):
    """The number of rows, and a value of the leading column with about 2n rows at or below it.

    One mergeable sketch pass (``percentile_approx``) over the pending rows; the
    value is None when no listed quantile is small enough to help.
    """
    row = narrow.agg(F.count(F.lit(1)).alias("total"),
                     F.percentile_approx(F.col(f"`{first}`"), _QUANTILES, 10_000).alias("q")).first()
    total = row["total"]
    for fraction, value in zip(_QUANTILES, row["q"] or []):
        if fraction * total >= 2 * n + total / 10_000:
            return total, value
    return total, None


def nth_in_order(pending: DataFrame, order: Sequence[str], n: int):
    """The values of ``order`` at the Nth row in that order, or at the last row if fewer.

    Returns ``(rows_up_to_it, values)``; ``values`` is None when nothing is
    pending. Time and date values come back as epoch numbers. Only the order
    columns are read, so the top-k carries narrow rows.

    A top-k merges up to N rows from every partition in one task. A sketch pass
    therefore first picks a cut on the leading column holding about 2N rows, and
    the top-k runs on rows at or below it, so the merge sees a small multiple of N
    narrow rows in all, however many partitions there are. Bounds beyond
    ``MERGE_ROWS`` rows come from counts per range of values (``_select_nth``), which
    find the same row without sorting. If the cut turns out too low (fewer than N
    rows under it, while more exist), the top-k is repeated without it.
    """
    narrow = pending.select(*[transport(pending, c) for c in order])
    cols = [F.col(f"`{c}`") for c in order]
    total, cut = _narrowing_cut(narrow, order[0], n)
    if total <= n:
        return _last_of(narrow, cols)
    if n > MERGE_ROWS:
        return n, _select_nth(narrow, order, n)
    if cut is not None:
        taken, last = _last_of(narrow.where(cols[0] <= F.lit(cut)).orderBy(*cols).limit(n), cols)
        if taken == n:
            return taken, last
    return _last_of(narrow.orderBy(*cols).limit(n), cols)


def _select_nth(narrow: DataFrame, order: Sequence[str], n: int) -> list:
    """The values of ``order`` at the Nth of more than N rows, without sorting or copying them.

    Rows are counted per range of the first column, and counting goes on inside the range that holds
    the Nth row, until ``MERGE_ROWS`` rows or one value are left. Rows tied at that value are
    told apart by the next column in the same way. A pass returns one count per range. Columns
    that are not whole numbers have no such ranges, so rows tied up to there are numbered. No column may hold nulls.
    """
    cols = [F.col(f"`{c}`") for c in order]
    rows, left, found = narrow, n, []
    for name, col in zip(order, cols, strict=True):
        if not isinstance(narrow.schema[name].dataType, T.IntegralType):
            numbered = global_row_number(rows, order, name="__tm_rn")
            return _last_of(numbered.where(F.col("__tm_rn") <= F.lit(left)).drop("__tm_rn"), cols)[1]
        value = col.cast("long")
        low, high = rows.agg(F.min(value), F.max(value)).first()
        while low < high:
            # Division cuts towards zero, so the range around zero is twice as wide.
            width = max(1, (high - low) // RANGES)
            inside = rows.where(value.between(low, high))
            counts = inside.groupBy(F.call_function("div", value, F.lit(width).cast("long")).alias("part")).count().collect()
            for part, count in sorted(tuple(r) for r in counts):
                if count >= left:
                    break
                left -= count
            low = max(low, part * width - (width - 1 if part <= 0 else 0))
            high = min(high, part * width + (width - 1 if part >= 0 else 0))
            if count <= MERGE_ROWS:
                return _last_of(rows.where(value.between(low, high)).orderBy(*cols).limit(left), cols)[1]
        rows = rows.where(value == low)
        found.append(low)
    return found


def _last_of(head: DataFrame, cols: list[Column]):
    row = head.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*cols)).alias("last")).first()
    if row is None or row["n"] == 0:
        return 0, None
    return int(row["n"]), list(row["last"])


def take_chunk(pending: DataFrame, cursor: str, n: int, tie_mode: str,
               keys: Sequence[str] = ()) -> DataFrame:
    """The next chunk of ``pending`` in the given tie mode; empty when nothing is pending."""
    n = check_chunk_size(n)
    schema = pending.schema
    if tie_mode not in TIE_MODES:
        raise ValueError(f"unknown tie mode {tie_mode!r}")
    order = [cursor] if tie_mode == "with_ties" else [cursor, *keys]
    _, last = nth_in_order(pending, order, n)
    if last is None:
        return pending.limit(0)
    cols = _order_columns(cursor, order[1:])
    bound = [_literal_for(schema, name, v) for name, v in zip(order, last)]
    upto = pending.where(tuple_at_most(cols, bound))
    return _cut_last_tie(upto, cols, bound, n) if tie_mode == "cut" else upto


def _cut_last_tie(upto: DataFrame, cols: Sequence[Column], bound: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``upto``, whose last rows all equal ``bound``.

    Rows tied at the bound are taken in the order of a hash over all their
    columns, so the cut falls in the same place on every evaluation.
    """
    at_bound = reduce(and_, [c == v for c, v in zip(cols, bound)])
    counts = upto.agg(F.count(F.lit(1)).alias("all"), F.count(F.when(at_bound, 1)).alias("tied")).first()
    if counts["all"] <= n:
        return upto
    tied = upto.where(at_bound).withColumn("__tm_hash", F.xxhash64(*[F.col(f"`{c}`") for c in upto.columns]))
    room = n - (counts["all"] - counts["tied"])
    kept = global_row_number(tied, ["__tm_hash"], name="__tm_rn").where(F.col("__tm_rn") <= room)
    return upto.where(~at_bound).unionByName(kept.drop("__tm_hash", "__tm_rn"))


def encode_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """A row's key as the JSON text of the ledger, exact for every key type.

    Times and dates are epoch numbers and decimals are text; ``typed_literal``
    turns each back into a value of the column's type.
    """
    def part(k: str) -> Column:
        value = transport(df, k)
        return (value.cast("string") if isinstance(df.schema[k].dataType, T.DecimalType) else value).alias(k)

    return F.to_json(F.struct(*[part(k) for k in keys]))


@dataclass(frozen=True)
class ChunkSummary:
    """What a run commits about its input chunk."""

    row_count: int
    end_offset: int | None
    end_key: str | None


def summarize_chunk(chunk: DataFrame, cursor: str, keys: Sequence[str] = ()) -> ChunkSummary:
    """Row count, high water mark and last key of a chunk, in one aggregate.

    The high water mark is the numeric maximum of the cursor as the ledger
    stores it; it is null for an empty chunk.
    """
    aggs = [F.count(F.lit(1)).alias("row_count"),
            F.max(offset_value(chunk, cursor)).alias("end_offset")]
    if keys:
        aggs.append(F.max_by(encode_key(chunk, keys), F.struct(*_order_columns(cursor, keys))).alias("end_key"))
    row = chunk.agg(*aggs).first()
    return ChunkSummary(row_count=int(row["row_count"]),
                        end_offset=None if row["end_offset"] is None else int(row["end_offset"]),
                        end_key=row["end_key"] if keys else None)


def chunk_count(chunk: DataFrame) -> DataFrame:
    """One row: the number of rows in the chunk (0 when empty)."""
    return chunk.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def high_water_mark(chunk: DataFrame, cursor: str) -> DataFrame:
    """One row: the largest cursor of the chunk as a BIGINT offset (null when empty)."""
    return chunk.agg(F.max(offset_value(chunk, cursor)).cast("long").alias("end_offset"))
