"""Jobs whose sources send rows late or more than once, delivering each row once all the same."""

from __future__ import annotations

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.cursor import offset_value
from tidemark.plans.runner import read_committed
from tidemark.reports.runs import Workspace
from tidemark.reports.tables import EXPORT_LANDINGS, PERSON_EXPORTS, PERSON_UPDATES, table
from tidemark.session import materialize

EXPORTS_JOB, LOOKBACK_JOB = "export_load", "updates_lookback"
EXPORT_ROW = ("id", "first_name", "last_name", "timestamp", "email", "city")
DAY_MICROS = 86_400_000_000
LOOKBACK_DAYS = 7


def load_landed_files(ws: Workspace, exports: DataFrame, landings: DataFrame, upto: int | None = None) -> int:
    """Deliver the new rows of files that landed since the last run, and return how many there are.

    ``landings`` has one row per file with its ``landed_at`` and, as ``landed``, the same in
    microseconds. Rows that an earlier run delivered are left out, and of equal rows the one of
    the file that landed first counts. The offset is committed after the write, and each attempt
    has a folder of its own, so a run that stops early is simply repeated. ``upto`` ends the run at files that landed then.
    """
    current = ws.ledger.current(EXPORTS_JOB)
    batch, start = (current[0], current[1].offset) if current else (0, None)
    files = landings if start is None else landings.where(F.col("landed") > start)
    files = files if upto is None else files.where(F.col("landed") <= upto)
    end = files.agg(F.max("landed")).first()[0]
    if end is None:
        return 0
    rows = (exports.join(files, "export_file").groupBy(*EXPORT_ROW)
            .agg(F.min(F.struct("landed_at", "export_file")).alias("first"))
            .select(*EXPORT_ROW, "first.export_file", "first.landed_at"))
    if current:
        before = read_committed(exports.sparkSession, ws.ledger, EXPORTS_JOB, schema=rows.schema)
        before = before.select(*(F.col(c).alias(f"old_{c}") for c in EXPORT_ROW))
        rows = rows.join(before, reduce(and_, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in EXPORT_ROW)), "left_anti")
    path = f"{ws.batches}/{EXPORTS_JOB}_{end}_{uuid4().hex[:12]}"
    rows.write.parquet(path)
    count = exports.sparkSession.read.parquet(path).count()
    ws.ledger.append([{"job_id": EXPORTS_JOB, "batch_id": batch + 1, "start_offset": start, "end_offset": end,
                       "row_count": count, "output_path": path}])
    return count


def export_load_once_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct row of the landed export files, with the first file that held it, loaded in two runs."""
    ws = Workspace(spark, "export_load_once")
    exports, landed = table(spark, tables_dir, PERSON_EXPORTS), table(spark, tables_dir, EXPORT_LANDINGS)
    landings = (landed.groupBy("export_file").agg(F.min("landed_at").alias("landed_at"))
                .withColumn("landed", offset_value(landed, "landed_at")))
    middle = landings.agg(F.percentile_approx("landed", 0.5)).first()[0]
    load_landed_files(ws, exports, landings, upto=middle)
    load_landed_files(ws, exports, landings)
    empty = exports.join(landings, "export_file").select(*EXPORT_ROW, "export_file", "landed_at").schema
    return read_committed(spark, ws.ledger, EXPORTS_JOB, schema=empty).drop("batch_id")


def daily_runs(changes: DataFrame) -> DataFrame:
    """What a job that runs after each day of arrival would do with each change.

    Adds ``run_day`` (the UTC day of ``ingested_at``), ``start_offset`` (the largest
    ``updated_at`` that arrived on earlier days, in microseconds), ``end_offset`` (the same
    with this day) and ``position`` (the row's own). There is one offset per calendar day,
    so that table is small enough to number in one task and to broadcast.
    """
    arrived = offset_value(changes, "ingested_at")
    placed = (changes.withColumn("position", offset_value(changes, "updated_at"))
              .withColumn("run_day", F.date_from_unix_date(((arrived - F.pmod(arrived, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))))
    upto = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (placed.groupBy("run_day").agg(F.max("position").alias("highest"))
            .withColumn("end_offset", F.max("highest").over(upto))
            .withColumn("start_offset", F.lag("end_offset").over(Window.orderBy("run_day"))).drop("highest"))
    return placed.join(F.broadcast(days), "run_day")


def lookback_sync_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes that a daily job delivers when it reads again a week behind its offset.

    All days are caught up in one job, which gives the same rows and ledger as one run a
    day: the offset never falls, so a row is delivered on the day it arrives or never. Rows
    too late for the lookback are kept in a folder of their own, and so are rows without a cursor.
    Each day's rows are a batch with a folder of its own, and the result is read back through the ledger.
    """
    ws = Workspace(spark, "lookback_sync")
    updates = table(spark, tables_dir, PERSON_UPDATES)
    updates.where(F.col("updated_at").isNull()).write.parquet(f"{ws.quarantine}/no_cursor")
    runs = daily_runs(updates.where(F.col("updated_at").isNotNull()))
    in_reach = F.col("start_offset").isNull() | (F.col("position") > F.col("start_offset") - LOOKBACK_DAYS * DAY_MICROS)
    runs.where(~in_reach).select(*updates.columns, "run_day").write.parquet(f"{ws.quarantine}/too_late")

    delivered = runs.where(in_reach).withColumn("late", F.coalesce(F.col("position") <= F.col("start_offset"), F.lit(False)))
    # One row per calendar day on which rows arrived.
    batches = materialize(delivered.groupBy("run_day", "start_offset", "end_offset").agg(F.count("*").alias("row_count"))
                          .withColumn("batch_id", F.row_number().over(Window.orderBy("run_day")).cast("long")), "lookback-runs")
    path = f"{ws.batches}/{LOOKBACK_JOB}"
    (delivered.join(F.broadcast(batches.select("run_day", "batch_id")), "run_day").hint("rebalance", "batch_id")
     .write.partitionBy("batch_id").parquet(path))
    ws.ledger.append_frame(LOOKBACK_JOB, batches.select(
        F.lit(LOOKBACK_JOB).alias("job_id"), "batch_id", "start_offset", "end_offset", F.lit(None).alias("end_key"), "row_count",
        F.concat(F.lit(f"{path}/batch_id="), "batch_id").alias("output_path"), F.current_timestamp().alias("committed_at")))
    empty = delivered.select("update_id", "run_day", "late").schema
    return read_committed(spark, ws.ledger, LOOKBACK_JOB, schema=empty).select("update_id", "run_day", "late")


# Expected-result SQL (DuckDB) for the reports above.
EXPORT_LOAD_ONCE_SQL = """
WITH f AS (SELECT export_file, min(landed_at) AS landed_at FROM export_landings GROUP BY export_file),
r AS (SELECT e.id, e.first_name, e.last_name, e."timestamp", e.email, e.city, e.export_file, f.landed_at,
        row_number() OVER (PARTITION BY e.id, e.first_name, e.last_name, e."timestamp", e.email, e.city
                           ORDER BY f.landed_at, e.export_file) AS nth
      FROM person_exports e JOIN f ON e.export_file = f.export_file)
SELECT id, first_name, last_name, "timestamp", email, city, export_file, landed_at FROM r WHERE nth = 1
"""

LOOKBACK_SYNC_SQL = """
WITH u AS (SELECT update_id, epoch_us(updated_at) AS pos,
                  DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER) AS run_day
           FROM person_updates WHERE updated_at IS NOT NULL),
d AS (SELECT run_day, max(max(pos)) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM u GROUP BY run_day)
SELECT update_id, CAST(u.run_day AS DATE) AS run_day, coalesce(pos <= reached, false) AS late
FROM u JOIN d ON u.run_day = d.run_day WHERE reached IS NULL OR pos > reached - 7 * 86400000000
"""
