"""The offset ledger: an append-only Parquet table of committed batches.

Each successful run appends one row; nothing is updated in place. A job's
current position is the row with its highest ``batch_id``, not the highest
offset, so appending a lower offset rewinds the job (last write wins). The
table is partitioned by ``job_id``, so a run reads only its own job's folder.

A commit is one file, named by the first batch it adds and put in place only if
that name is free. Two runs that start from the same position add the same batch, so one
of them commits and the other gets an error. Every ``SNAPSHOT_EVERY`` commits, a job's rows are
also written to one snapshot, which spares later runs the files before it.

Where a batch lies can change later, when batches are merged. The ledger rows stay as they
are; a versioned table of moved batches says where to find them now (``Ledger.folders``).

The analyses at the bottom work on any DataFrame with the ledger's columns,
including ledgers gathered from elsewhere.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.chunking import Position
from tidemark.plans.ordering import exclusive_prefix_max
from tidemark.session import list_child_names, publish_file, remove_own_folder

LEDGER_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("start_offset", T.LongType(), True),
    T.StructField("end_offset", T.LongType(), False),
    T.StructField("end_key", T.StringType(), True),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("output_path", T.StringType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
])
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)
_STORED = T.StructType([f for f in LEDGER_SCHEMA.fields if f.name != "job_id"])
_FOLDERS = T.StructType([T.StructField("batch_id", T.LongType(), False), T.StructField("output_path", T.StringType(), False)])
_CHECKED = T.StructType([T.StructField("path", T.StringType(), False), T.StructField("bad_rows", T.StringType(), True)])
SNAPSHOT_EVERY = 100


class LedgerConflictError(RuntimeError):
    """The rows of a job's current batch disagree, so its offset is unknown."""


class DuplicateBatchError(RuntimeError):
    """A commit repeats a (job_id, batch_id) that the ledger already holds, or another run was faster."""


class Ledger:
    """An append-only ledger stored as Parquet under ``path``, partitioned by job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _job_folder(self, job_id: str, kind: str = "") -> str:
        """The folder of one job's files, with the value escaped as Spark escapes partition paths."""
        utils = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        return f"{self.path.rstrip('/')}/{kind}job_id={utils.escapePathName(job_id)}"

    def _numbered(self, folder: str, prefix: str) -> dict[int, str]:
        """Files named ``<prefix>-<number>.parquet`` by their number, in rising order."""
        names = [n for n in list_child_names(self.spark, folder) if n.startswith(f"{prefix}-") and n.endswith(".parquet")]
        return {int(n[len(prefix) + 1:-len(".parquet")]): f"{folder}/{n}" for n in sorted(names)}

    def _publish(self, written: str, folder: str, prefix: str, number: int) -> bool:
        """Put the one data file of ``written`` into ``folder`` under its number; False if that is taken."""
        part = next(n for n in list_child_names(self.spark, written) if n.startswith("part-"))
        won = publish_file(self.spark, f"{written}/{part}", f"{folder}/{prefix}-{number:020d}.parquet")
        remove_own_folder(self.spark, written)
        return won

    def _write(self, rows: DataFrame) -> str:
        """``rows`` as one file in a new folder that readers of the ledger do not see."""
        path = f"{self.path.rstrip('/')}/_attempts/{uuid.uuid4().hex}"
        rows.repartition(1).write.parquet(path)
        return path

    def _files(self, job_id: str) -> list[str]:
        """The fewest files that hold all rows of a job: its last snapshot and what came after it."""
        folder = self._job_folder(job_id)
        commits = self._numbered(folder, "batch")
        snapshots = self._numbered(self._job_folder(job_id, "_snapshots/"), "upto")
        if snapshots:
            last = max(snapshots)
            return [snapshots[last], *(path for first, path in commits.items() if first > last)]
        imported = [f"{folder}/{n}" for n in list_child_names(self.spark, folder) if n.startswith("part-")]
        return [*imported, *commits.values()]

    def _load(self, job_id: str, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        stored = self.spark.read.schema(_STORED).parquet(*files)
        return stored.withColumn("job_id", F.lit(job_id)).select(*LEDGER_COLUMNS)

    def read(self, job_id: str | None = None) -> DataFrame:
        """All ledger rows, or one job's; empty when nothing was ever committed.

        One job's rows are read from its own folder only, so a run never lists
        the folders of other jobs.
        """
        if job_id is not None:
            return self._load(job_id, self._files(job_id))
        if not self.exists():
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).select(*LEDGER_COLUMNS)

    def exists(self) -> bool:
        """True once anything has been committed to this ledger."""
        return any(n.startswith("job_id=") for n in list_child_names(self.spark, self.path))

    def current(self, job_id: str) -> tuple[int, Position] | None:
        """The job's highest batch and its position, or None before its first commit.

        The newest commit alone tells; only a history copied from elsewhere is read as a whole.
        """
        commits = self._numbered(self._job_folder(job_id), "batch")
        files = [commits[max(commits)]] if commits else self._files(job_id)
        row = current_offsets(self._load(job_id, files)).first() if files else None
        if row is None:
            return None
        if row["conflict"]:
            raise LedgerConflictError(
                f"job {job_id!r}: batch {row['batch_id']} has rows with different end offsets")
        return int(row["batch_id"]), Position(offset=int(row["end_offset"]), end_key=row["end_key"])

    def named_paths(self, job_id: str, candidates: list[str]) -> set[str]:
        """Those of ``candidates`` that a committed row of the job names, in one query."""
        files = self._files(job_id)
        if not files:
            return set()
        hits = self._load(job_id, files).where(F.col("output_path").isin(candidates))
        return {r["output_path"] for r in hits.select("output_path").distinct().collect()}

    def append(self, rows: Iterable[Mapping], after: int | None = None) -> None:
        """Append ledger rows given as mappings, one commit per job.

        Raises ``DuplicateBatchError`` when the rows repeat a batch, when the job has already
        reached one of them, or when another run committed at the same moment. A caller that has just
        looked up the job's highest batch can give it as ``after``, which saves a second look.
        """
        now = dt.datetime.now(dt.timezone.utc)
        by_job: dict[str, list[tuple]] = {}
        for row in rows:
            values = {**row, "committed_at": row.get("committed_at") or now}
            by_job.setdefault(row["job_id"], []).append(tuple(values.get(f.name) for f in _STORED.fields))
        for job_id, records in by_job.items():
            ids = [r[0] for r in records]
            self._check(job_id, min(ids), len(ids), len(set(ids)), after)
            self._commit(job_id, self._write(self.spark.createDataFrame(records, _STORED)), min(ids), max(ids))

    def append_frame(self, job_id: str, rows: DataFrame, after: int | None = None) -> None:
        """Append the ledger rows of one job, computed in Spark, all of them or none; see ``append``."""
        written = self._write(rows.select(*[F.col(f.name).cast(f.dataType) for f in _STORED.fields]))
        new = self.spark.read.schema(_STORED).parquet(written).groupBy("batch_id").count().agg(
            F.min("batch_id").alias("first"), F.max("batch_id").alias("last"), F.sum("count").alias("n"), F.count("*").alias("ids")).first()
        if new["n"]:
            self._check(job_id, new["first"], new["n"], new["ids"], after)
            self._commit(job_id, written, new["first"], new["last"])

    def _check(self, job_id: str, first: int, rows: int, batches: int, after: int | None) -> None:
        if rows != batches:
            raise DuplicateBatchError(f"the new ledger rows of job {job_id!r} repeat a batch")
        reached = after if after is not None else self._highest_batch(job_id)
        if reached is not None and reached >= first:
            raise DuplicateBatchError(f"job {job_id!r} already committed batch {first} or a later one")

    def _commit(self, job_id: str, written: str, first: int, last: int) -> None:
        if not self._publish(written, self._job_folder(job_id), "batch", first):
            raise DuplicateBatchError(f"another run of job {job_id!r} has just committed batch {first}")
        self._snapshot(job_id, last)

    def _highest_batch(self, job_id: str) -> int | None:
        commits = self._numbered(self._job_folder(job_id), "batch")
        files = [commits[max(commits)]] if commits else self._files(job_id)
        return self._load(job_id, files).agg(F.max("batch_id")).first()[0] if files else None

    def _snapshot(self, job_id: str, last: int) -> None:
        """Gather the job's rows in one file once many have come since the last time.

        It holds what the commits hold, so it does not matter if a run stops here or if another run writes it too.
        """
        files = self._files(job_id)
        if len(files) > SNAPSHOT_EVERY:
            self._publish(self._write(self._load(job_id, files).drop("job_id")), self._job_folder(job_id, "_snapshots/"), "upto", last)

    def folders(self, job_id: str) -> DataFrame:
        """Where each batch of a job lies now: ``batch_id`` and ``output_path``, without batches that wrote nothing."""
        own = self.read(job_id).where(F.col("output_path").isNotNull()).select("batch_id", "output_path").distinct()
        version, moved = self.moved_batches(job_id)
        if not version:
            return own
        moved = moved.withColumnRenamed("output_path", "moved_to")
        return own.join(moved, "batch_id", "left").select("batch_id", F.coalesce("moved_to", "output_path").alias("output_path"))

    def moved_batches(self, job_id: str) -> tuple[int, DataFrame]:
        """The batches that were moved since their commit, with their folders, and the version of that table (0: none yet)."""
        versions = self._numbered(self._job_folder(job_id, "_folders/"), "version")
        if not versions:
            return 0, self.spark.createDataFrame([], _FOLDERS)
        version = max(versions)
        return version, self.spark.read.schema(_FOLDERS).parquet(versions[version])

    def move_batches(self, job_id: str, version: int, moved: DataFrame) -> None:
        """Point readers to new folders, all at once: ``moved`` becomes the table after ``version``.

        Raises ``LedgerConflictError`` when another version came in between.
        """
        written = self._write(moved.select(*[F.col(f.name).cast(f.dataType) for f in _FOLDERS.fields]))
        if not self._publish(written, self._job_folder(job_id, "_folders/"), "version", version + 1):
            raise LedgerConflictError(f"the batches of job {job_id!r} were moved by another run in the meantime")

    def checked_files(self, job_id: str) -> tuple[int, set[str], str | None]:
        """The source files whose cursors were checked for a job, by the number of checks, and where the last one put bad rows.

        The set is as large as the list of files that Spark itself makes on the driver to read the source.
        """
        checks = self._numbered(self._job_folder(job_id, "_checked/"), "files")
        if not checks:
            return 0, set(), None
        number = max(checks)
        rows = self.spark.read.schema(_CHECKED).parquet(checks[number]).collect()
        return number, {r["path"] for r in rows}, rows[0]["bad_rows"]

    def add_checked_files(self, job_id: str, number: int, files: Iterable[str], bad_rows: str | None) -> bool:
        """Record the check after ``number``, with all files checked so far; False when another run did it first."""
        written = self._write(self.spark.createDataFrame([(f, bad_rows) for f in files], _CHECKED))
        return self._publish(written, self._job_folder(job_id, "_checked/"), "files", number + 1)

    def import_history(self, rows: DataFrame) -> None:
        """Copy ledger rows kept elsewhere into this new ledger as they are, repeats included.

        Meant for moving a job history, which may already hold repeated or racing
        rows; such jobs then report a conflict instead of running.
        """
        if self.exists():
            raise ValueError("a history can only be copied into a ledger that is still empty")
        rows = rows.select(*[F.col(c).cast(LEDGER_SCHEMA[c].dataType) for c in LEDGER_COLUMNS])
        rows.write.mode("append").partitionBy("job_id").parquet(self.path)

    def seek(self, job_id: str, offset: int, end_key: str | None = None) -> int:
        """Append a row that moves the job to ``offset``; returns its batch id.

        This is how an operator rewinds (or fast-forwards) a job: the new row is
        the job's highest batch, so the next run resumes after ``offset``.
        """
        state = self.current(job_id)
        batch_id = 1 if state is None else state[0] + 1
        start = None if state is None else state[1].offset
        self.append([dict(job_id=job_id, batch_id=batch_id, start_offset=start, end_offset=offset,
                          end_key=end_key, row_count=0, output_path=None)], after=batch_id - 1)
        return batch_id


def distinct_rows(ledger: DataFrame) -> DataFrame:
    """Exact copies of a ledger row count once."""
    return ledger.select(*LEDGER_COLUMNS).dropDuplicates()


def current_offsets(ledger: DataFrame) -> DataFrame:
    """Per job: highest batch_id, its end_offset, end_key and whether its rows disagree.

    One aggregate with partial (map-side) aggregation, so a job holding most of
    the ledger costs no more than any other. ``end_offset`` and ``end_key`` are
    null when the highest batch's rows disagree in ``end_offset``.
    """
    hi = F.struct(F.col("batch_id"), F.col("end_offset"), F.col("end_key"))
    lo = F.struct(-F.col("batch_id"), F.col("end_offset"))
    agg = ledger.groupBy("job_id").agg(F.max(hi).alias("hi"), F.min(lo).alias("lo"))
    conflict = F.col("hi.end_offset") != F.col("lo.end_offset")
    return agg.select(
        "job_id",
        F.col("hi.batch_id").alias("batch_id"),
        F.when(~conflict, F.col("hi.end_offset")).alias("end_offset"),
        F.when(~conflict, F.col("hi.end_key")).alias("end_key"),
        conflict.alias("conflict"),
    )


def ledger_conflicts(ledger: DataFrame) -> DataFrame:
    """(job_id, batch_id) groups with more than one row, and how many of them differ.

    ``distinct_rows`` of 1 is a repeated append; above 1, racing writers that
    committed different results. Nulls compare equal to nulls.
    """
    whole = F.struct(*[F.col(c) for c in LEDGER_COLUMNS])
    grouped = ledger.groupBy("job_id", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
    return grouped.where(F.col("rows") > 1).select(
        "job_id", "batch_id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))


def _with_previous_batch(per_batch: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``prev`` (struct of ``batch_id`` and ``carried``) of the job's previous batch.

    The previous batch is the same job's greatest batch_id below the row's. It
    is found with a range-partitioned running maximum over (job_id, batch_id)
    rather than a window partitioned by job, so a job with most of the batches
    is still split across tasks. ``per_batch`` has one row per (job_id, batch_id).
    """
    keyed = per_batch.withColumn("__tm_here", F.struct("job_id", "batch_id", *carried))
    found = exclusive_prefix_max(keyed, ["job_id", "batch_id"], "__tm_here", "__tm_prev")
    same_job = F.col("__tm_prev.job_id") == F.col("job_id")
    return found.withColumn("prev", F.when(same_job, F.col("__tm_prev"))).drop("__tm_here", "__tm_prev")


def ledger_gaps(ledger: DataFrame) -> DataFrame:
    """Batch numbers from 1 to each job's highest that the job never committed.

    Only the gaps are expanded: distinct batch ids are compared with their
    predecessor, so a job with no gaps produces nothing and no full number
    range is ever built.
    """
    ids = ledger.select("job_id", "batch_id").distinct()
    with_prev = _with_previous_batch(ids, []).withColumn(
        "prev_id", F.coalesce(F.col("prev.batch_id"), F.lit(0)))
    gaps = with_prev.where(F.col("batch_id") > F.col("prev_id") + 1)
    missing = F.explode(F.sequence((F.col("prev_id") + 1).cast("long"), (F.col("batch_id") - 1).cast("long")))
    return gaps.select("job_id", missing.alias("missing_batch_id"))


def offset_rewinds(ledger: DataFrame) -> DataFrame:
    """Commits whose end_offset is below the smallest end_offset of the job's previous batch."""
    rows = distinct_rows(ledger)
    per_batch = rows.groupBy("job_id", "batch_id").agg(F.min("end_offset").alias("batch_min"))
    with_prev = _with_previous_batch(per_batch, ["batch_min"]).select(
        "job_id", "batch_id", F.col("prev.batch_min").alias("previous_end_offset"))
    joined = rows.join(with_prev, ["job_id", "batch_id"])
    rewinds = joined.where(F.col("end_offset") < F.col("previous_end_offset"))
    return rewinds.select("job_id", "batch_id", "end_offset", "previous_end_offset").distinct()


def job_status(specs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per defined job: batches, rows processed, last commit and current offset.

    Copies and conflicting rows of one batch count once (the largest row count);
    the current offset is null when the highest batch's rows disagree.
    """
    per_batch = ledger.groupBy("job_id", "batch_id").agg(
        F.max("row_count").alias("rows"), F.max("committed_at").alias("last"))
    totals = per_batch.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("rows").alias("rows_processed"),
        F.max("last").alias("last_commit"))
    current = current_offsets(ledger).select("job_id", F.col("end_offset").alias("current_offset"))
    jobs = specs.select("job_id")
    out = jobs.join(totals, "job_id", "left").join(current, "job_id", "left")
    return out.select(
        "job_id",
        F.coalesce(F.col("batches"), F.lit(0)).cast("long").alias("batches"),
        F.coalesce(F.col("rows_processed"), F.lit(0)).cast("long").alias("rows_processed"),
        F.col("last_commit"),
        F.col("current_offset").cast("long"),
    )
