"""Reports on the raw CSV export table ``person_exports``.

Every column of the export is text, as a header CSV scan gives it. The cursor
is ``timestamp``, epoch seconds as text; a text is a valid cursor only when it
is an optional sign and ASCII digits within the BIGINT range, and valid
cursors compare as numbers, never as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursor import INT_TEXT_PATTERN, parse_int_text
from tidemark.operators.chunking import Position, offset_filter
from tidemark.operators.records import cursor_cast, record_projection, split_bad_cursors
from tidemark.plans.drains import drain_boundaries
from tidemark.plans.ordering import exclusive_prefix_max
from tidemark.plans.runner import Job, next_chunk
from tidemark.reports.tables import PERSON_EXPORTS, table

CURSOR = "timestamp"
NOV_2023_SECONDS = 1_700_000_000  # 2023-11-14 22:13:20 UTC
DEC_31_2024_SECONDS = 1_735_603_200  # 2024-12-31 00:00:00 UTC


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, PERSON_EXPORTS)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows with a valid cursor, ``timestamp`` replaced by its BIGINT value."""
    return split_bad_cursors(_exports(spark, tables_dir), CURSOR, parsed_column=CURSOR).valid


def cursor_cast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's cursor text, its BIGINT value and whether the text is bad."""
    cast = cursor_cast(_exports(spark, tables_dir), CURSOR)
    return cast.select("id", F.col(CURSOR).alias("cursor_text"), "cursor_value", "bad")


def bad_cursor_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export rows a run sets aside because their cursor cannot be parsed, unchanged."""
    return split_bad_cursors(_exports(spark, tables_dir), CURSOR, parsed_column=CURSOR).bad


def record_projection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-field record (id, firstName, lastName, timestamp) taken by column position."""
    return record_projection(_exports(spark, tables_dir))


def numeric_offset_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose cursor is numerically above 1700000000 (nine-digit values are below)."""
    rows = offset_filter(_valid(spark, tables_dir), CURSOR, NOV_2023_SECONDS)
    return rows.select("id", CURSOR, "export_file")


def initial_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first run of 100 with ties: no offset filter, so old and negative cursors qualify."""
    job = Job("people_first_run", CURSOR, 100, "with_ties", bad_cursors="quarantine")
    return next_chunk(_exports(spark, tables_dir), job, None).select("id", CURSOR)


def chunk_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in a with_ties chunk of up to a million past 2024-12-31, counted before any transform."""
    job = Job("people_tail", CURSOR, 1_000_000, "with_ties", bad_cursors="quarantine")
    chunk = next_chunk(_exports(spark, tables_dir), job, Position(offset=DEC_31_2024_SECONDS))
    return chunk.agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def keyset_key_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, cursor) pairs that occur more than once, which rule out keyset mode on that key.

    A grouped count with map-side partial aggregation: a hot id is combined
    inside each task before the shuffle.
    """
    pairs = _valid(spark, tables_dir).groupBy("id", CURSOR).agg(F.count(F.lit(1)).alias("n"))
    return pairs.where(F.col("n") > 1).select("id", CURSOR, F.col("n").cast("long"))


def late_export_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, rows at or below the cursor that earlier files (by name) already reached.

    Rows are first counted per (file, cursor value), so a file holding most of
    the rows costs one row per distinct cursor. The largest cursor per file and
    the running maximum over earlier files are computed on the per-file table,
    and the counts are compared with their file's value in one join. Files
    holding only bad cursors still get a row, with zero counts.
    """
    parsed = cursor_cast(_exports(spark, tables_dir), CURSOR, value_column="cv")
    counted = parsed.groupBy("export_file", "cv").agg(F.count(F.lit(1)).alias("n"))
    per_file = counted.groupBy("export_file").agg(F.max("cv").alias("file_max"))
    reached = exclusive_prefix_max(per_file, "export_file", "file_max", "reached")
    marked = counted.join(reached.select("export_file", "reached"), "export_file")
    valid = F.when(F.col("cv").isNotNull(), F.col("n")).otherwise(0)
    late = F.when(F.col("cv") <= F.col("reached"), F.col("n")).otherwise(0)
    return marked.groupBy("export_file").agg(
        F.sum(valid).cast("long").alias("valid_rows"),
        F.sum(late).cast("long").alias("late_rows"))


def cut_mode_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the original cut rule loses at each run's boundary when draining the export by 2000.

    Cut and with_ties runs end at the same boundaries; a cut run takes at most
    N rows of its with_ties chunk, and the rest, all tied at the boundary, are lost.
    """
    runs = drain_boundaries(_valid(spark, tables_dir), CURSOR, 2000)
    return runs.select("batch_id", "end_offset", F.col("taken").alias("row_count"),
                       (F.col("row_count") - F.col("taken")).cast("long").alias("lost_rows"))


def bad_cursor_kind(text: Column) -> Column:
    """Why a cursor text is unusable: null, empty, spaced, decimal, out_of_range or other.

    Null for a valid cursor. ``spaced`` is an integer with outer spaces and
    ``out_of_range`` an integer beyond BIGINT: both are fixable at the source,
    unlike ``other`` (placeholders such as N/A).
    """
    spaced = text.rlike(r"\A *[+-]?[0-9]+ *\z")
    decimal = text.rlike(r"\A[+-]?[0-9]+\.[0-9]+\z")
    valid = parse_int_text(text).isNotNull()
    return (F.when(text.isNull(), "null")
            .when(text == "", "empty")
            .when(valid, None)
            .when(text.rlike(INT_TEXT_PATTERN), "out_of_range")
            .when(spaced, "spaced")
            .when(decimal, "decimal")
            .otherwise("other"))


def bad_cursor_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and kind of fault, how many rows carry an unusable cursor.

    A data-quality report for the export's producers: where bad cursors come
    from and which kinds could be repaired upstream.
    """
    kinds = _exports(spark, tables_dir).select("export_file", bad_cursor_kind(F.col(CURSOR)).alias("kind"))
    return kinds.where(F.col("kind").isNotNull()).groupBy("export_file", "kind").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


# Expected-result SQL (DuckDB) for the reports above. VALID_CURSOR_CTE adds ``cv``,
# the cursor's BIGINT value, null for a text that is not an integer.
VALID_CURSOR_CTE = """
v AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+')
                 THEN TRY_CAST("timestamp" AS BIGINT) END AS cv
  FROM person_exports)
"""

CURSOR_CAST_SQL = "WITH " + VALID_CURSOR_CTE + """
SELECT id, "timestamp" AS cursor_text, cv AS cursor_value, cv IS NULL AS bad FROM v
"""

BAD_CURSOR_QUARANTINE_SQL = "WITH " + VALID_CURSOR_CTE + """
SELECT id, first_name, last_name, "timestamp", email, city, export_file FROM v WHERE cv IS NULL
"""

RECORD_PROJECTION_SQL = """
SELECT id, first_name AS firstName, last_name AS lastName, "timestamp" FROM person_exports
"""

NUMERIC_OFFSET_FILTER_SQL = "WITH " + VALID_CURSOR_CTE + """
SELECT id, cv AS "timestamp", export_file FROM v WHERE cv > 1700000000
"""

INITIAL_LOAD_SQL = "WITH " + VALID_CURSOR_CTE + """,
b AS (SELECT max(cv) AS b FROM (SELECT cv FROM v WHERE cv IS NOT NULL ORDER BY cv LIMIT 100))
SELECT v.id, v.cv AS "timestamp" FROM v JOIN b ON v.cv <= b.b
"""

CHUNK_COUNT_SQL = "WITH " + VALID_CURSOR_CTE + """,
p AS (SELECT cv FROM v WHERE cv > 1735603200),
b AS (SELECT max(cv) AS b FROM (SELECT cv FROM p ORDER BY cv LIMIT 1000000))
SELECT count(p.cv) AS row_count FROM b LEFT JOIN p ON p.cv <= b.b
"""

KEYSET_KEY_CHECK_SQL = "WITH " + VALID_CURSOR_CTE + """
SELECT id, cv AS "timestamp", count(*) AS n FROM v WHERE cv IS NOT NULL
GROUP BY id, cv HAVING count(*) > 1
"""

LATE_EXPORT_ROWS_SQL = "WITH " + VALID_CURSOR_CTE + """,
f AS (SELECT export_file, max(cv) AS m FROM v GROUP BY export_file),
r AS (SELECT export_file,
             max(m) OVER (ORDER BY export_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM f)
SELECT v.export_file, count(v.cv) AS valid_rows,
       count(*) FILTER (WHERE v.cv <= r.reached) AS late_rows
FROM v JOIN r USING (export_file) GROUP BY v.export_file
"""

BAD_CURSOR_PROFILE_SQL = """
SELECT export_file, kind, count(*) AS "rows" FROM (
  SELECT export_file, CASE
      WHEN "timestamp" IS NULL THEN 'null'
      WHEN "timestamp" = '' THEN 'empty'
      WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL
        THEN NULL
      WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN 'out_of_range'
      WHEN regexp_full_match("timestamp", ' *[+-]?[0-9]+ *') THEN 'spaced'
      WHEN regexp_full_match("timestamp", '[+-]?[0-9]+[.][0-9]+') THEN 'decimal'
      ELSE 'other' END AS kind
  FROM person_exports)
WHERE kind IS NOT NULL GROUP BY export_file, kind
"""
