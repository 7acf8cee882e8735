"""Record shaping and cursor validation.

The classic record of a person export is four fields taken by position:
``id, firstName, lastName, timestamp``. Scanned CSV carries the cursor as text,
so it is parsed here once, and rows whose cursor is not a valid integer are
either rejected or kept apart as a quarantine output, never silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cursor import parse_int_text

RECORD_FIELDS = ("id", "firstName", "lastName", "timestamp")


class BadCursorError(ValueError):
    """A chunk source holds rows whose cursor cannot be used."""


def record_projection(df: DataFrame, names: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Take the first ``len(names)`` columns by position and rename them; drop the rest."""
    if len(df.columns) < len(names):
        raise ValueError(f"need {len(names)} columns, the source has {len(df.columns)}")
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in zip(df.columns, names)])


def cursor_cast(df: DataFrame, text_column: str, value_column: str = "cursor_value",
                bad_column: str = "bad") -> DataFrame:
    """Add the BIGINT value of a text cursor and a flag for texts that are not integers."""
    value = parse_int_text(F.col(text_column))
    return df.withColumn(value_column, value).withColumn(bad_column, F.col(value_column).isNull())


@dataclass(frozen=True)
class CursorSplit:
    """Rows with a usable cursor, and the rest unchanged."""

    valid: DataFrame
    bad: DataFrame


def split_bad_cursors(df: DataFrame, cursor: str, parsed_column: str | None = None,
                      required: tuple[str, ...] = ()) -> CursorSplit:
    """Separate rows whose cursor (and ``required`` key columns) are usable.

    For a text cursor, ``parsed_column`` receives its BIGINT value on the valid
    side; a typed cursor is usable when it is not null. The bad side keeps the
    source columns exactly as they were.
    """
    source_cols = [F.col(f"`{c}`") for c in df.columns]
    if parsed_column is not None:
        parsed = df.withColumn("__tm_parsed", parse_int_text(F.col(f"`{cursor}`")))
        usable = F.col("__tm_parsed").isNotNull()
    else:
        parsed = df
        usable = F.col(f"`{cursor}`").isNotNull()
    for key in required:
        usable = usable & F.col(f"`{key}`").isNotNull()
    valid = parsed.where(usable)
    if parsed_column is not None:
        valid = valid.withColumn(parsed_column, F.col("__tm_parsed")).drop("__tm_parsed")
    return CursorSplit(valid=valid, bad=parsed.where(~usable).select(*source_cols))


def require_valid(split: CursorSplit, cursor: str) -> None:
    """Raise when any row has an unusable cursor (the default policy of a run)."""
    if split.bad.limit(1).count() > 0:
        raise BadCursorError(
            f"source has rows with an unusable cursor in column {cursor!r}; "
            "run with bad_cursors='quarantine' to set them aside")
