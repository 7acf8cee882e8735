"""End-to-end runs of incremental jobs, each in a fresh folder of its own.

Every function here starts from an empty ledger and output folder under the
session's shared checkpoint folder, runs the job as an operator would (one
step, several steps, a failure, a crash before the commit, a rewind, a whole
drain) and returns what can be read back afterwards: the ledger, or the
delivered rows read through the ledger.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.compaction import compact_batches
from tidemark.plans.ledger import DuplicateBatchError, Ledger, LedgerConflictError
from tidemark.plans.runner import (
    Job,
    RunResult,
    backlog_drain,
    csv_sink,
    incremental_step,
    read_committed,
)
from tidemark.plans.specs import validate_job_specs
from tidemark.reports.ledger_reports import known_table_columns
from tidemark.reports.tables import JOB_SPECS, OFFSET_LEDGER, PERSON_EXPORTS, PERSON_UPDATES, table
from tidemark.session import fresh_dir
from tidemark.sources.csv import csv_scan, write_csv
from tidemark.sources.dispatch import SourceSpec, load_source

UPDATES_JOB = "updates_sync"
CURSOR = "updated_at"
KEY = "update_id"
BEFORE_2024_MICROS = 1_704_067_199_999_999  # one microsecond before 2024-01-01 00:00:00 UTC


class SimulatedCrash(RuntimeError):
    """Stops a run between its write and its commit."""


class Workspace:
    """A ledger, batch folder and quarantine folder for one report run."""

    def __init__(self, spark: SparkSession, label: str):
        self.root = fresh_dir(spark, label)
        self.ledger = Ledger(spark, f"{self.root}/ledger")
        self.batches = f"{self.root}/batches"
        self.quarantine = f"{self.root}/quarantine"


def updates_job(n: int) -> Job:
    """The change-table job: keyset on (updated_at, update_id), null cursors set aside."""
    return Job(UPDATES_JOB, CURSOR, n, "keyset", (KEY,), bad_cursors="quarantine")


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, PERSON_UPDATES)


def _ledger_view(ws: Workspace, *cols: str) -> DataFrame:
    return ws.ledger.read(UPDATES_JOB).select(*cols)


def failing_transform(df: DataFrame) -> DataFrame:
    """A transform whose every row raises, as a broken user transform would."""
    return df.withColumn("failure", F.raise_error(F.lit("transform failed on a row")))


def commit_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A failed run, a run that takes everything, then an empty run: one ledger row results."""
    ws = Workspace(spark, "commit_gate")
    updates = _updates(spark, tables_dir)
    try:
        incremental_step(spark, updates, updates_job(10_000), ws.ledger, ws.batches,
                         transform=failing_transform, quarantine_root=ws.quarantine)
    except Exception as error:
        if "transform failed" not in str(error):
            raise
    if ws.ledger.read(UPDATES_JOB).count() != 0:
        raise RuntimeError("a failed run committed a ledger row")
    incremental_step(spark, updates, updates_job(1_000_000_000), ws.ledger, ws.batches,
                     quarantine_root=ws.quarantine)
    empty = incremental_step(spark, updates, updates_job(1_000_000_000), ws.ledger, ws.batches,
                             quarantine_root=ws.quarantine)
    if empty.committed:
        raise RuntimeError("a run with nothing pending committed")
    return _ledger_view(ws, "batch_id", "row_count", "end_offset")


def empty_transform_commit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A transform that keeps no rows: the run still commits the input chunk's count and offset."""
    ws = Workspace(spark, "empty_transform_commit")
    incremental_step(spark, _updates(spark, tables_dir), updates_job(10_000), ws.ledger, ws.batches,
                     transform=lambda df: df.where(F.lit(False)), quarantine_root=ws.quarantine)
    return _ledger_view(ws, "batch_id", "row_count", "end_offset")


def drop_deletes_and_count(df: DataFrame) -> DataFrame:
    """User transform: drop changes whose kind is exactly ``delete``, count the rest per kind."""
    kept = df.where(~F.col("change_kind").eqNullSafe(F.lit("delete")))
    return kept.groupBy("change_kind").agg(F.count(F.lit(1)).alias("n"))


def transform_hook_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A grouping transform on a chunk of 10000; the committed offset comes from the input chunk."""
    ws = Workspace(spark, "transform_hook")
    updates = _updates(spark, tables_dir)
    run = incremental_step(spark, updates, updates_job(10_000), ws.ledger, ws.batches,
                           transform=drop_deletes_and_count, quarantine_root=ws.quarantine)
    out = read_committed(spark, ws.ledger, UPDATES_JOB, schema=drop_deletes_and_count(updates).schema)
    ends = ws.ledger.read(UPDATES_JOB).select("batch_id", "end_offset")
    return (out.join(ends, "batch_id").where(F.col("batch_id") == run.batch_id)
            .select("change_kind", F.col("n").cast("long"), "end_offset"))


def offset_commit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two completed runs of 100 append two ledger rows; a repeated batch id is refused."""
    ws = Workspace(spark, "offset_commit")
    updates = _updates(spark, tables_dir)
    for _ in range(2):
        incremental_step(spark, updates, updates_job(100), ws.ledger, ws.batches,
                     quarantine_root=ws.quarantine)
    try:
        ws.ledger.append([dict(job_id=UPDATES_JOB, batch_id=2, end_offset=0, row_count=0)])
    except DuplicateBatchError:
        pass
    else:
        raise RuntimeError("the ledger accepted a repeated batch id")
    return _ledger_view(ws, "job_id", "batch_id", "start_offset", "end_offset", "row_count")


def csv_batch_sink_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first chunk of 100 written as header CSV to <root>/updates_sync_<end_offset>, read back."""
    ws = Workspace(spark, "csv_batch_sink")
    updates = _updates(spark, tables_dir)
    run = incremental_step(spark, updates, updates_job(100), ws.ledger, ws.batches, sink=csv_sink,
                           quarantine_root=ws.quarantine)
    if not run.committed:
        return updates.select(KEY, F.lit(None).cast("long").alias("end_offset")).limit(0)
    expected = f"{ws.batches}/{UPDATES_JOB}_{run.end_offset}"
    if run.output_path != expected:
        raise RuntimeError(f"batch went to {run.output_path}, not {expected}")
    back = csv_scan(spark, run.output_path, header=True, schema=updates.schema)
    folder_offset = F.regexp_extract(F.input_file_name(), rf"/{UPDATES_JOB}_(-?\d+)/", 1)
    return back.select(KEY, folder_offset.cast("long").alias("end_offset"))


def retry_after_crash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run that stops after writing and before committing, then its retry; read through the ledger."""
    ws = Workspace(spark, "retry_after_crash")
    updates = _updates(spark, tables_dir)

    def crash(_run: RunResult) -> None:
        raise SimulatedCrash("stopped between write and commit")

    try:
        incremental_step(spark, updates, updates_job(10_000), ws.ledger, ws.batches,
                         before_commit=crash, quarantine_root=ws.quarantine)
    except SimulatedCrash:
        pass
    incremental_step(spark, updates, updates_job(10_000), ws.ledger, ws.batches, quarantine_root=ws.quarantine)
    return read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema).select(KEY, "batch_id")


def rewind_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs, a rewind to batch 1's position, then a run that re-delivers batch 2's rows."""
    ws = Workspace(spark, "rewind_replay")
    updates = _updates(spark, tables_dir)
    first = incremental_step(spark, updates, updates_job(100), ws.ledger, ws.batches,
                     quarantine_root=ws.quarantine)
    second = incremental_step(spark, updates, updates_job(100), ws.ledger, ws.batches,
                     quarantine_root=ws.quarantine)
    ws.ledger.seek(UPDATES_JOB, first.end_offset, first.end_key)
    replay = incremental_step(spark, updates, updates_job(100), ws.ledger, ws.batches,
                     quarantine_root=ws.quarantine)
    if replay.output_path == second.output_path:
        raise RuntimeError("the replayed batch overwrote batch 2's folder")
    out = read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema)
    return out.where(F.col("batch_id") == replay.batch_id).select(KEY)


def incremental_step_parquet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyset run of 100 after an offset of end-2023, read back from the written batch."""
    ws = Workspace(spark, "incremental_step_parquet")
    updates = _updates(spark, tables_dir)
    ws.ledger.seek(UPDATES_JOB, BEFORE_2024_MICROS)
    run = incremental_step(spark, updates, updates_job(100), ws.ledger, ws.batches,
                           quarantine_root=ws.quarantine)
    out = read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema)
    return out.where(F.col("batch_id") == run.batch_id).select(*updates.columns)


def _drain_updates(spark: SparkSession, tables_dir: str, label: str) -> Workspace:
    ws = Workspace(spark, label)
    backlog_drain(spark, _updates(spark, tables_dir), updates_job(1000), ws.ledger, ws.batches,
                  quarantine_root=ws.quarantine)
    return ws


def backlog_drain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pending changes cut into keyset batches of 1000 in one job; its ledger rows."""
    ws = _drain_updates(spark, tables_dir, "backlog_drain")
    rows = ws.ledger.read(UPDATES_JOB)
    end_id = F.get_json_object("end_key", f"$.{KEY}").cast("long")
    return rows.select("batch_id", "row_count", "end_offset", end_id.alias("end_update_id"))


def backlog_drain_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of a full backlog drain, read back from its batches, with their batch."""
    ws = _drain_updates(spark, tables_dir, "backlog_drain_rows")
    return read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema).select(KEY, "batch_id")


def committed_output_read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A drained job plus a stray folder from a crashed retry; only ledger-named folders are read."""
    ws = _drain_updates(spark, tables_dir, "committed_output_read")
    batch_one = read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema).where(F.col("batch_id") == 1)
    batch_one.drop("batch_id").write.parquet(f"{ws.batches}/{UPDATES_JOB}_crashed_retry")
    return read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema).select(KEY, "batch_id")


def compact_batches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A drained job whose batches were merged five by five: its rows, with their batch and the merged folder they lie in."""
    ws = _drain_updates(spark, tables_dir, "compact_batches")
    compact_batches(spark, ws.ledger, UPDATES_JOB, ws.batches, every=5)
    places = ws.ledger.folders(UPDATES_JOB).select("batch_id", F.regexp_extract("output_path", r"/folder_no=(\d+)$", 1).alias("folder_no"))
    rows = read_committed(spark, ws.ledger, UPDATES_JOB, schema=_updates(spark, tables_dir).schema)
    return rows.join(places, "batch_id").select(KEY, "batch_id", F.col("folder_no").cast("long"))


def csv_round_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole change table written as header CSV and read back with its own schema."""
    ws = Workspace(spark, "csv_round_trip")
    updates = _updates(spark, tables_dir)
    path = f"{ws.root}/person_updates_csv"
    write_csv(updates, path, header=True)
    return csv_scan(spark, path, header=True, schema=updates.schema)


def drain_with_ties_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV export drained in with_ties runs of 2000 until nothing is pending; its ledger rows.

    All runs are cut and written by one job (``backlog_drain``), which commits
    what repeated single runs would commit; the tests check the two agree.
    """
    ws = Workspace(spark, "drain_with_ties")
    job = Job("people_sync", "timestamp", 2000, "with_ties", bad_cursors="quarantine")
    backlog_drain(spark, table(spark, tables_dir, PERSON_EXPORTS), job, ws.ledger, ws.batches,
                  quarantine_root=ws.quarantine)
    return ws.ledger.read(job.job_id).select("batch_id", "start_offset", "end_offset", "row_count")


def drain_with_ties_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export rows a with_ties drain of 2000 delivers, read back through its ledger.

    One row per delivered row (repeats included): ``id``, the parsed cursor as
    ``timestamp`` and the ``batch_id`` of the run that delivered it. Every row
    with a valid cursor appears once; bad cursors are set aside.
    """
    ws = Workspace(spark, "drain_with_ties_rows")
    job = Job("people_sync", "timestamp", 2000, "with_ties", bad_cursors="quarantine")
    backlog_drain(spark, table(spark, tables_dir, PERSON_EXPORTS), job, ws.ledger, ws.batches,
                  quarantine_root=ws.quarantine)
    return read_committed(spark, ws.ledger, job.job_id, schema=table(spark, tables_dir, PERSON_EXPORTS).schema).select("id", "timestamp", "batch_id")


# Jobs do not depend on each other, and each runs many small Spark jobs that leave most cores idle.
JOBS_AT_ONCE = 16
RUN_ALL_SCHEMA = ("job_id STRING, status STRING, detail STRING, batch_id BIGINT, "
                  "start_offset BIGINT, end_offset BIGINT, row_count BIGINT")


def run_all_jobs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every defined job once from its own offset, skipping definitions that break a rule.

    The job history is copied into a fresh ledger first, so each job resumes where
    its history says. Sources named by a bundled table are read from it; other
    paths must exist. Each job's outcome is one row: ``committed`` (with its new
    ledger row), ``empty``, ``invalid`` (with the broken rule), ``conflict``
    (its current batch is ambiguous) or ``failed`` (with the error). ``JOBS_AT_ONCE`` jobs run side by side.
    """
    ws = Workspace(spark, "run_all_jobs")
    specs = table(spark, tables_dir, JOB_SPECS)
    ws.ledger.import_history(table(spark, tables_dir, OFFSET_LEDGER))
    checks = validate_job_specs(specs, known_table_columns(spark, tables_dir))
    definitions = specs.join(checks, "job_id").orderBy("job_id").collect()
    bundled = {name: table(spark, tables_dir, name) for name in (PERSON_EXPORTS, PERSON_UPDATES)}

    def run_one(spec: Row) -> tuple:
        job_id = spec["job_id"]
        if not spec["runnable"]:
            return job_id, "invalid", spec["reason"], None, None, None, None
        path = spec["options"]["path"]
        try:
            source = bundled.get(path)
            if source is None:
                options = {"path": path, "header": spec["options"]["header"] or "false"}
                source = load_source(spark, SourceSpec(spec["source_type"], options))
            job = Job(job_id, spec["cursor_column"], int(spec["chunk_size"]), spec["tie_mode"],
                      tuple(spec["key_columns"] or ()), bad_cursors="quarantine")
            run = incremental_step(spark, source, job, ws.ledger, ws.batches,
                                   quarantine_root=ws.quarantine)
        except LedgerConflictError as error:
            return job_id, "conflict", str(error), None, None, None, None
        except Exception as error:
            return job_id, "failed", str(error).splitlines()[0][:500], None, None, None, None
        if run.committed:
            return (job_id, "committed", run.output_path, run.batch_id, run.start_offset,
                    run.end_offset, run.row_count)
        return job_id, "empty", None, None, None, None, 0

    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(run_one), spec) for spec in definitions]
        outcomes = [run.result() for run in running]
    return spark.createDataFrame(outcomes, RUN_ALL_SCHEMA)


# Expected-result SQL (DuckDB) for the runs above. RANKED numbers the rows that have a cursor.
RANKED_CTE = """
r AS (SELECT *, epoch_us(updated_at) AS e,
             row_number() OVER (ORDER BY updated_at, update_id) AS rn
      FROM person_updates WHERE updated_at IS NOT NULL)
"""

COMMIT_GATE_SQL = """
SELECT CAST(1 AS BIGINT) AS batch_id, count(*) AS row_count, max(epoch_us(updated_at)) AS end_offset
FROM person_updates WHERE updated_at IS NOT NULL
"""

EMPTY_TRANSFORM_COMMIT_SQL = "WITH " + RANKED_CTE + """
SELECT CAST(1 AS BIGINT) AS batch_id, count(*) AS row_count, max(e) AS end_offset
FROM r WHERE rn <= 10000
"""

TRANSFORM_HOOK_SQL = "WITH " + RANKED_CTE + """,
c AS (SELECT * FROM r WHERE rn <= 10000)
SELECT change_kind, count(*) AS n, (SELECT max(e) FROM c) AS end_offset
FROM c WHERE change_kind IS DISTINCT FROM 'delete' GROUP BY change_kind
"""

OFFSET_COMMIT_SQL = "WITH " + RANKED_CTE + """
SELECT 'updates_sync' AS job_id, CAST(rn // 100 AS BIGINT) AS batch_id,
       CASE WHEN rn = 200 THEN (SELECT e FROM r WHERE rn = 100) END AS start_offset,
       e AS end_offset, CAST(100 AS BIGINT) AS row_count
FROM r WHERE rn IN (100, 200)
"""

CSV_BATCH_SINK_SQL = "WITH " + RANKED_CTE + """
SELECT update_id, (SELECT max(e) FROM r WHERE rn <= 100) AS end_offset FROM r WHERE rn <= 100
"""

RETRY_AFTER_CRASH_SQL = "WITH " + RANKED_CTE + """
SELECT update_id, CAST(1 AS BIGINT) AS batch_id FROM r WHERE rn <= 10000
"""

REWIND_REPLAY_SQL = "WITH " + RANKED_CTE + """
SELECT update_id FROM r WHERE rn BETWEEN 101 AND 200
"""

INCREMENTAL_STEP_PARQUET_SQL = """
SELECT * FROM person_updates WHERE epoch_us(updated_at) > 1704067199999999
ORDER BY updated_at, update_id LIMIT 100
"""

BACKLOG_DRAIN_SQL = "WITH " + RANKED_CTE + """
SELECT CAST((rn - 1) // 1000 + 1 AS BIGINT) AS batch_id, count(*) AS row_count,
       max(e) AS end_offset, arg_max(update_id, rn) AS end_update_id
FROM r GROUP BY 1
"""

BACKLOG_DRAIN_ROWS_SQL = "WITH " + RANKED_CTE + """
SELECT update_id, CAST((rn - 1) // 1000 + 1 AS BIGINT) AS batch_id FROM r
"""

COMPACT_BATCHES_SQL = "WITH " + RANKED_CTE + """
SELECT update_id, CAST((rn - 1) // 1000 + 1 AS BIGINT) AS batch_id, CAST((rn - 1) // 5000 + 1 AS BIGINT) AS folder_no FROM r
"""

COMMITTED_OUTPUT_READ_SQL = BACKLOG_DRAIN_ROWS_SQL

CSV_ROUND_TRIP_SQL = """
SELECT * FROM person_updates
"""
