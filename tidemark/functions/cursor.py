"""Column expressions for cursors: parsing, epoch encoding and offset literals.

A cursor is the column that orders a source. Offsets are stored as BIGINT:
epoch microseconds for timestamp cursors, epoch days for date cursors and the
value itself for integer cursors. Everything here is a built-in Spark
expression, so it stays inside whole-stage codegen and filters built from it
reach the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer cursor text: optional sign, one or more ASCII digits, nothing else.
# \A and \z anchor the whole string; `$` would also accept a trailing newline.
INT_TEXT_PATTERN = r"\A[+-]?[0-9]+\z"

MICROS_PER_DAY = 86_400_000_000


def parse_int_text(text: Column) -> Column:
    """BIGINT value of an integer cursor text, or null when the text is not one.

    Spark's own cast trims spaces and accepts forms such as ``1.0`` in some
    modes, so the pattern check comes first and the cast only sees valid text;
    ``try_cast`` then turns values outside the BIGINT range into null.
    """
    return F.when(text.rlike(INT_TEXT_PATTERN), text.try_cast(T.LongType()))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def offset_value(df: DataFrame, column: str) -> Column:
    """The cursor of ``column`` as the BIGINT that the ledger stores."""
    data_type = df.schema[column].dataType
    c = F.col(column)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(data_type, T.TimestampNTZType):
            return F.expr(
                f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
        return F.unix_micros(c)
    if isinstance(data_type, T.DateType):
        return F.unix_date(c).cast("long")
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(data_type, T.StringType):
        return parse_int_text(c)
    raise TypeError(f"cursor column {column!r} has unsupported type {data_type.simpleString()}")


def offset_literal(data_type: T.DataType, offset: int) -> Column:
    """A literal in the cursor's own type, so that ``cursor > literal`` pushes down."""
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_micros(F.lit(int(offset)))
    if isinstance(data_type, T.TimestampNTZType):
        value = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(offset))
        return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
    if isinstance(data_type, T.DateType):
        return F.date_from_unix_date(F.lit(int(offset)))
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.lit(int(offset)).cast(data_type)
    raise TypeError(f"no offset literal for cursor type {data_type.simpleString()}")


def typed_literal(data_type: T.DataType, value) -> Column:
    """A literal of ``data_type`` for a key value decoded from a ledger's end key."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return offset_literal(data_type, int(value))
    return F.lit(value).cast(data_type)


def tuple_greater(cols: Sequence[Column], values: Sequence[Column]) -> Column:
    """``(c1, c2, ...) > (v1, v2, ...)`` in lexicographic order, as OR/AND terms.

    Spelled out rather than as a struct comparison so that the leading term is a
    plain ``c1 > v1`` that Parquet and JDBC scans accept as a pushed filter.
    """
    head, *rest = list(zip(cols, values))
    c, v = head
    if not rest:
        return c > v
    return (c > v) | ((c == v) & tuple_greater([x for x, _ in rest], [y for _, y in rest]))


def tuple_at_most(cols: Sequence[Column], values: Sequence[Column]) -> Column:
    """``(c1, c2, ...) <= (v1, v2, ...)`` in lexicographic order."""
    head, *rest = list(zip(cols, values))
    c, v = head
    if not rest:
        return c <= v
    return (c < v) | ((c == v) & tuple_at_most([x for x, _ in rest], [y for _, y in rest]))
