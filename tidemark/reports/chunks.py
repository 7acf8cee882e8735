"""Chunk previews on the change table ``person_updates``.

The change table's cursor is ``updated_at`` (a TIMESTAMP, stored in the ledger
as epoch microseconds) and ties on it are broken by ``update_id``. None of
these jobs writes anything: they show which rows a run would take.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursor import offset_value, utc_date
from tidemark.operators.chunking import (
    Position,
    high_water_mark,
    nth_in_order,
    offset_filter,
    pending_rows,
    summarize_chunk,
)
from tidemark.plans.ordering import global_row_number
from tidemark.plans.runner import Job, next_chunk
from tidemark.reports.tables import PERSON_UPDATES, table

CURSOR = "updated_at"
KEY = "update_id"
JUNE_2024_MICROS = 1_717_200_000_000_000  # 2024-06-01 00:00:00 UTC
BEFORE_2024_MICROS = 1_704_067_199_999_999  # one microsecond before 2024-01-01 00:00:00 UTC


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, PERSON_UPDATES)


def _preview_job(n: int, tie_mode: str) -> Job:
    return Job("updates_preview", CURSOR, n, tie_mode, (KEY,), bad_cursors="quarantine")


def offset_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes strictly after 2024-06-01 00:00:00 UTC; the filter reaches the Parquet scan."""
    rows = offset_filter(_updates(spark, tables_dir), CURSOR, JUNE_2024_MICROS)
    return rows.select(KEY)


def next_chunk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 changes a keyset job stored at 2024-06-01 would take next, with their cursor."""
    chunk = next_chunk(_updates(spark, tables_dir), _preview_job(1000, "keyset"),
                       Position(offset=JUNE_2024_MICROS))
    return chunk.select(KEY, offset_value(chunk, CURSOR).alias("cursor_value"))


def high_water_mark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset that the next_chunk preview would commit."""
    chunk = next_chunk(_updates(spark, tables_dir), _preview_job(1000, "keyset"),
                       Position(offset=JUNE_2024_MICROS))
    return high_water_mark(chunk, CURSOR)


def chunk_limit_cut_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 changes of 2024 in (updated_at, update_id) order, cut inside ties."""
    chunk = next_chunk(_updates(spark, tables_dir), _preview_job(100, "cut"),
                       Position(offset=BEFORE_2024_MICROS))
    return chunk.select(KEY, CURSOR)


def chunk_limit_with_ties_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 changes of 2024 plus every change tied with the 100th."""
    job = Job("updates_preview", CURSOR, 100, "with_ties", (), bad_cursors="quarantine")
    chunk = next_chunk(_updates(spark, tables_dir), job, Position(offset=BEFORE_2024_MICROS))
    return chunk.select(KEY, CURSOR)


def chunk_limit_keyset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second keyset chunk of 100 from the start of 2024: pending rows ranked 101 to 200."""
    updates = _updates(spark, tables_dir)
    job = _preview_job(100, "keyset")
    start = Position(offset=BEFORE_2024_MICROS)
    pending = pending_rows(updates, CURSOR, start, (KEY,))
    _, last = nth_in_order(pending, [CURSOR, KEY], 100)
    if last is None:
        return pending.limit(0).select(KEY, CURSOR)
    after = Position(offset=int(last[0]), end_key=json.dumps({KEY: int(last[1])}))
    return next_chunk(updates, job, after).select(KEY, CURSOR)


def cursor_row_number_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change with a cursor, numbered in (updated_at, update_id) order across the table."""
    rows = _updates(spark, tables_dir).where(F.col(CURSOR).isNotNull()).select(KEY, CURSOR)
    return global_row_number(rows, [CURSOR, KEY]).select(KEY, "rn")


def day_cursor_chunk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A with_ties chunk of 5000 by UTC calendar day; whole days tie, the offset is epoch days."""
    days = _updates(spark, tables_dir).select(KEY, utc_date(F.col(CURSOR)).alias("cursor_day"))
    job = Job("updates_by_day", "cursor_day", 5000, "with_ties", (), bad_cursors="quarantine")
    chunk = next_chunk(days, job, None)
    end_days = summarize_chunk(chunk, "cursor_day").end_offset
    return chunk.select(KEY, "cursor_day", F.lit(end_days).cast("long").alias("end_offset"))


# Expected-result SQL (DuckDB, tables as views under their names) stating what each
# report above returns; the tests compare the reports with these.
OFFSET_FILTER_SQL = """
SELECT update_id FROM person_updates WHERE epoch_us(updated_at) > 1717200000000000
"""

NEXT_CHUNK_SQL = """
SELECT update_id, epoch_us(updated_at) AS cursor_value
FROM person_updates WHERE epoch_us(updated_at) > 1717200000000000
ORDER BY updated_at, update_id LIMIT 1000
"""

HIGH_WATER_MARK_SQL = """
SELECT max(epoch_us(updated_at)) AS end_offset FROM (
  SELECT updated_at FROM person_updates WHERE epoch_us(updated_at) > 1717200000000000
  ORDER BY updated_at, update_id LIMIT 1000)
"""

CHUNK_LIMIT_CUT_SQL = """
SELECT update_id, updated_at FROM person_updates
WHERE epoch_us(updated_at) > 1704067199999999
ORDER BY updated_at, update_id LIMIT 100
"""

CHUNK_LIMIT_WITH_TIES_SQL = """
WITH p AS (SELECT * FROM person_updates WHERE epoch_us(updated_at) > 1704067199999999),
b AS (SELECT max(updated_at) AS b FROM (SELECT updated_at FROM p ORDER BY updated_at LIMIT 100))
SELECT p.update_id, p.updated_at FROM p JOIN b ON p.updated_at <= b.b
"""

CHUNK_LIMIT_KEYSET_SQL = """
SELECT update_id, updated_at FROM person_updates
WHERE epoch_us(updated_at) > 1704067199999999
ORDER BY updated_at, update_id LIMIT 100 OFFSET 100
"""

CURSOR_ROW_NUMBER_SQL = """
SELECT update_id, row_number() OVER (ORDER BY updated_at, update_id) AS rn
FROM person_updates WHERE updated_at IS NOT NULL
"""

DAY_CURSOR_CHUNK_SQL = """
WITH d AS (
  SELECT update_id, CAST(floor(epoch_us(updated_at) / 86400000000) AS BIGINT) AS day_no
  FROM person_updates WHERE updated_at IS NOT NULL),
b AS (SELECT max(day_no) AS b FROM (SELECT day_no FROM d ORDER BY day_no LIMIT 5000))
SELECT d.update_id, DATE '1970-01-01' + CAST(d.day_no AS INTEGER) AS cursor_day, b.b AS end_offset
FROM d JOIN b ON d.day_no <= b.b
"""
