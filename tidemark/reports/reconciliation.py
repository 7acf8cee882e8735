"""Committed batches compared with what their sources hold now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursor import offset_value, parse_int_text
from tidemark.plans.ordering import running_sum
from tidemark.reports.tables import JOB_SPECS, OFFSET_LEDGER, PERSON_EXPORTS, PERSON_UPDATES, table

CURSORS = {PERSON_EXPORTS: "timestamp", PERSON_UPDATES: "updated_at"}


def batch_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed batch, the source's rows in its offset range now, and how many more they are than then.

    No batch is joined with its rows: each source is reduced to one count per cursor value,
    the batches' offsets are merged into that order as markers, and one running sum gives
    the rows at or below each offset. A batch's rows are the difference of two such sums.
    """
    exports, updates = (table(spark, tables_dir, name) for name in CURSORS)
    positions = (exports.select(F.lit(PERSON_EXPORTS).alias("path"), parse_int_text(F.col("timestamp")).alias("pos"))
                 .unionByName(updates.select(F.lit(PERSON_UPDATES).alias("path"), offset_value(updates, "updated_at").alias("pos"))))
    values = positions.where(F.col("pos").isNotNull()).groupBy("path", "pos").agg(F.count("*").alias("n")).withColumn("marker", F.lit(0))

    specs = table(spark, tables_dir, JOB_SPECS).select("job_id", F.col("options.path").alias("path"), "cursor_column")
    known = [(F.col("path") == path) & (F.col("cursor_column") == cursor) for path, cursor in CURSORS.items()]
    batches = (table(spark, tables_dir, OFFSET_LEDGER).select("job_id", "batch_id", "start_offset", "end_offset", "row_count").distinct()
               .join(specs.where(known[0] | known[1]).select("job_id", "path").distinct(), "job_id"))

    # A null start sorts before every cursor of its source, so its sum holds only other sources' rows.
    markers = (batches.select("path", F.explode(F.array("start_offset", "end_offset")).alias("pos")).distinct()
               .select("path", "pos", F.lit(0).cast("long").alias("n"), F.lit(1).alias("marker")))
    sums = running_sum(values.unionByName(markers), ["path", "pos", "marker"], "n", "upto").where("marker = 1")
    at = lambda side: sums.select(F.col("path").alias(f"{side}_path"), F.col("pos").alias(f"{side}_pos"), F.col("upto").alias(f"{side}_rows"))
    match = lambda side: (F.col("path") == F.col(f"{side}_path")) & F.col(f"{side}_offset").eqNullSafe(F.col(f"{side}_pos"))
    backwards = F.col("end_offset") < F.col("start_offset")
    return (batches.join(at("start"), match("start")).join(at("end"), match("end"))
            .withColumn("source_rows", F.when(backwards, 0).otherwise(F.col("end_rows") - F.col("start_rows")).cast("long"))
            .select("job_id", "batch_id", "start_offset", "end_offset", "row_count", "source_rows",
                    (F.col("source_rows") - F.col("row_count")).alias("difference")))


# Expected-result SQL (DuckDB) for the report above.
BATCH_RECONCILIATION_SQL = """
WITH s AS (
  SELECT 'person_exports' AS path, TRY_CAST("timestamp" AS BIGINT) AS pos
  FROM person_exports WHERE regexp_full_match("timestamp", '[+-]?[0-9]+')
  UNION ALL SELECT 'person_updates', epoch_us(updated_at) FROM person_updates),
b AS (SELECT DISTINCT l.job_id, batch_id, start_offset, end_offset, row_count, j.options.path AS path
      FROM offset_ledger l JOIN job_specs j ON l.job_id = j.job_id
      WHERE (j.options.path = 'person_exports' AND j.cursor_column = 'timestamp')
         OR (j.options.path = 'person_updates' AND j.cursor_column = 'updated_at')),
c AS (SELECT b.*, (SELECT count(*) FROM s WHERE s.path = b.path AND s.pos <= b.end_offset
                   AND (b.start_offset IS NULL OR s.pos > b.start_offset)) AS source_rows FROM b)
SELECT job_id, batch_id, start_offset, end_offset, row_count, source_rows, source_rows - row_count AS difference FROM c
"""
