"""Runs of an incremental job: one step, repeated steps, or a whole backlog at once.

A run looks up the job's position in the ledger, takes the next chunk past it,
applies the user's transform, writes the result to a new batch folder and only
then appends the ledger row. The write comes first, so a failure at any point
before the append leaves the ledger unchanged and the retry starts from the
same position; folders left behind are never named by the ledger, and readers
go through the ledger (``read_committed``), so they never see them.

Nothing here deletes or overwrites: a batch goes to ``<job>_<end_offset>`` when
that folder is free, else to a name of its own.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.cursor import offset_value
from tidemark.operators.chunking import (
    Position,
    check_chunk_size,
    encode_key,
    pending_rows,
    resolve_tie_mode,
    summarize_chunk,
    take_chunk,
)
from tidemark.operators.records import CursorSplit, require_valid, split_bad_cursors
from tidemark.plans import placement
from tidemark.plans.drains import drain_boundaries
from tidemark.plans.ledger import Ledger
from tidemark.plans.ordering import global_row_number
from tidemark.session import list_child_names, materialize, move_files, path_exists
from tidemark.sources.csv import csv_scan
from tidemark.sources.sinks import csv_sink, keep_new, parquet_sink

Transform = Callable[[DataFrame], DataFrame]
Sink = Callable[[DataFrame, str], None]
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"

__all__ = ["Job", "RunResult", "backlog_drain", "csv_reader", "csv_sink", "drain", "incremental_step",
           "next_chunk", "parquet_sink", "prepare_source", "read_committed"]


@dataclass(frozen=True)
class Job:
    """An incremental job: its name, cursor, chunk size and how ties are cut.

    ``keys`` break ties on the cursor; with keys the default mode is ``keyset``,
    without them ``with_ties``. A text cursor is parsed as a BIGINT; rows whose
    text is not an integer, or whose cursor or key is null, are bad.
    ``bad_cursors`` says what a run does with them:

    ``"fail"``        raise if the source holds any (each run checks the cursor
                      column of the files that are new since the last);
    ``"quarantine"``  leave them out of every chunk, and keep each once under
                      ``<quarantine_root>/<job_id>`` when the run is given that;
    ``"skip"``        leave them out without checking, for large sources whose
                      bad rows are swept separately with ``split_bad_cursors``.
    """

    job_id: str
    cursor: str
    chunk_size: int
    tie_mode: str | None = None
    keys: tuple[str, ...] = ()
    bad_cursors: str = "fail"

    @property
    def mode(self) -> str:
        return resolve_tie_mode(self.tie_mode, self.keys)

    @property
    def order_keys(self) -> tuple[str, ...]:
        """Keys that order rows within a chunk (keyset and cut)."""
        return self.keys if self.mode in ("keyset", "cut") else ()

    @property
    def resume_keys(self) -> tuple[str, ...]:
        """Keys a run resumes after; only keyset mode resumes inside a tie."""
        return self.keys if self.mode == "keyset" else ()


@dataclass(frozen=True)
class RunResult:
    """What a run did. ``committed`` is False for an empty chunk."""

    committed: bool
    batch_id: int | None = None
    start_offset: int | None = None
    end_offset: int | None = None
    end_key: str | None = None
    row_count: int = 0
    output_path: str | None = None


def split_source(source: DataFrame, job: Job) -> CursorSplit:
    """Split a source into rows with a usable cursor (text cursors parsed) and the rest, without looking at any row."""
    if job.bad_cursors not in ("fail", "quarantine", "skip"):
        raise ValueError(f"bad_cursors must be 'fail', 'quarantine' or 'skip', got {job.bad_cursors!r}")
    if "batch_id" in source.columns:
        raise ValueError("batch_id names the delivering run; rename the source's column of that name")
    text_cursor = isinstance(source.schema[job.cursor].dataType, T.StringType)
    return split_bad_cursors(source, job.cursor, parsed_column=job.cursor if text_cursor else None,
                             required=job.order_keys)


def prepare_source(source: DataFrame, job: Job) -> CursorSplit:
    """``split_source``, after checking all rows if the job fails on bad ones."""
    split = split_source(source, job)
    if job.bad_cursors == "fail":
        require_valid(split, job.cursor)
    return split


def _files_of(source: DataFrame) -> list[str] | None:
    """The files behind a source that is a plain scan of files, whose rows tell their file; else None.

    Paths start with one slash, as Spark writes the scheme of a path in more than one way.
    """
    files = [re.sub(_SCHEME, "/", path) for path in source.inputFiles()]
    try:
        return files if files and source.select("_metadata.file_path").schema else None
    except AnalysisException:
        return None


def check_source(source: DataFrame, job: Job, ledger: Ledger, quarantine_root: str | None) -> CursorSplit:
    """``split_source``, after dealing with bad rows as the job wants; files that an earlier run checked are not read again.

    Bad rows are written to a hidden folder, then the ledger records the files together with that folder, and
    last the rows are moved to where they are kept. A run that stops in between leaves either files that are
    checked again or rows that the next run moves, so each bad row is kept once. Files should not
    change once written. A source that is not a plain scan of files is checked as a whole.
    """
    split = split_source(source, job)
    keeps = job.bad_cursors == "quarantine" and quarantine_root is not None
    if not keeps and job.bad_cursors != "fail":
        return split
    files = _files_of(source)
    if files is None:
        prepare_source(source, job)
        _quarantine(split, job, quarantine_root)
        return split
    spark, kept = source.sparkSession, f"{quarantine_root}/{job.job_id}"
    number, seen, waiting = ledger.checked_files(job.job_id)
    if waiting:
        move_files(spark, waiting, kept)
    new = [f for f in files if f not in seen]
    if not new:
        return split
    bad = (split_source(source.where(_folder_key(F.col("_metadata.file_path")).isin(new)), job) if seen else split)
    folder = None
    if job.bad_cursors == "fail":
        require_valid(bad, job.cursor)
    else:
        folder = f"{kept}/_check-{uuid.uuid4().hex}"
        bad.bad.write.parquet(folder)
    if ledger.add_checked_files(job.job_id, number, [*seen, *new], folder) and folder:
        move_files(spark, folder, kept)
    return split


def next_chunk(source: DataFrame, job: Job, position: Position | None) -> DataFrame:
    """The rows the job would take next from ``position``; changes no state."""
    split = prepare_source(source, job)
    pending = pending_rows(split.valid, job.cursor, position, job.resume_keys)
    return take_chunk(pending, job.cursor, job.chunk_size, job.mode, job.order_keys)


def _free_batch_path(spark: SparkSession, ledger: Ledger, root: str, job_id: str,
                     end_offset: int, batch_id: int) -> str:
    """``<job>_<end_offset>`` if no folder or ledger row has it, else a name with the batch id."""
    base = f"{root.rstrip('/')}/{job_id}_{end_offset}"
    if not ledger.named_paths(job_id, [base]) and not path_exists(spark, base):
        return base
    return f"{base}_b{batch_id}_{uuid.uuid4().hex[:12]}"


def _quarantine(split: CursorSplit, job: Job, root: str | None) -> None:
    if root is not None and job.bad_cursors == "quarantine":
        keep_new(split.bad, f"{root.rstrip('/')}/{job.job_id}")


def incremental_step(
    spark: SparkSession,
    source: DataFrame,
    job: Job,
    ledger: Ledger,
    output_root: str,
    transform: Transform | None = None,
    sink: Sink = parquet_sink,
    quarantine_root: str | None = None,
    before_commit: Callable[[RunResult], None] | None = None,
) -> RunResult:
    """One run of ``job``: next chunk, transform, write, then commit one ledger row.

    The offset and row count come from the input chunk, so a transform that
    drops every row still advances the job. An empty chunk writes and commits
    nothing. Errors from the transform or the write reach the caller with the
    ledger unchanged. ``before_commit`` runs after the write and before the
    append; raising from it aborts the commit.
    """
    check_chunk_size(job.chunk_size)
    state = ledger.current(job.job_id)
    last_batch, position = (0, None) if state is None else state
    split = check_source(source, job, ledger, quarantine_root)
    pending = pending_rows(split.valid, job.cursor, position, job.resume_keys)
    chunk = take_chunk(pending, job.cursor, job.chunk_size, job.mode, job.order_keys)
    chunk = chunk.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = summarize_chunk(chunk, job.cursor, job.resume_keys)
        if summary.row_count == 0:
            return RunResult(committed=False, start_offset=None if position is None else position.offset)
        batch_id = last_batch + 1
        path = _free_batch_path(spark, ledger, output_root, job.job_id, summary.end_offset, batch_id)
        result = transform(chunk) if transform is not None else chunk
        sink(result, path)
        run = RunResult(committed=True, batch_id=batch_id,
                        start_offset=None if position is None else position.offset,
                        end_offset=summary.end_offset, end_key=summary.end_key,
                        row_count=summary.row_count, output_path=path)
        if before_commit is not None:
            before_commit(run)
        ledger.append([dict(job_id=job.job_id, batch_id=batch_id, start_offset=run.start_offset,
                            end_offset=run.end_offset, end_key=run.end_key,
                            row_count=run.row_count, output_path=path)], after=last_batch)
        return run
    finally:
        chunk.unpersist()


def drain(spark: SparkSession, source: DataFrame, job: Job, ledger: Ledger, output_root: str,
          transform: Transform | None = None, sink: Sink = parquet_sink,
          quarantine_root: str | None = None, max_runs: int | None = None) -> list[RunResult]:
    """Repeat ``incremental_step`` until a run finds nothing pending.

    Each step is a full run with its own commit, so a failure stops the drain
    after the last committed batch. For a source that does not change during
    the drain, ``backlog_drain`` commits the same batches in one job. The
    parsed source is kept in memory for the duration, so each run scans it
    once. Bad rows are kept once when ``quarantine_root`` is given.
    """
    split = check_source(source, job, ledger, quarantine_root)
    valid = split.valid.persist(StorageLevel.MEMORY_AND_DISK)
    clean_job = Job(job.job_id, job.cursor, job.chunk_size, job.tie_mode, job.keys, "skip")
    runs: list[RunResult] = []
    try:
        while max_runs is None or len(runs) < max_runs:
            run = incremental_step(spark, valid, clean_job, ledger, output_root, transform, sink)
            if not run.committed:
                break
            runs.append(run)
    finally:
        valid.unpersist()
    return runs


def backlog_drain(spark: SparkSession, source: DataFrame, job: Job, ledger: Ledger,
                  output_root: str, transform: Transform | None = None,
                  quarantine_root: str | None = None) -> DataFrame:
    """Cut every pending row into the batches repeated runs would make, and commit them together.

    The ends of all batches are found on the order columns alone, and each row then looks up
    its batch among them (``tidemark.plans.placement``), so whole rows are shuffled once, for the write.

    ``keyset``: a batch ends at every Nth row in (cursor, keys) order. Rows that repeat the last pair of a
    batch go with it. ``with_ties``: the ends are found by pointer doubling
    over the per-value counts (``tidemark.plans.drains``). ``cut``: the same ends, keeping the first N rows of each
    batch in (cursor, keys) order; the rest, tied at the end, are lost. In
    every mode all batches are written by one job into ``batch_id=`` folders, a large batch by several tasks,
    and the ledger rows are appended after that write, in one commit. A backlog of more than
    ``MAX_BATCHES`` batches is drained in rounds of so many.
    ``transform`` sees all rows with their ``batch_id`` column and must keep it.
    Each attempt writes a folder of its own, so a drain that stopped before its
    commit can be repeated; with nothing pending, none is written.
    Returns the appended ledger rows.
    """
    n = check_chunk_size(job.chunk_size)
    state = ledger.current(job.job_id)
    before = last_batch = 0 if state is None else state[0]
    split = check_source(source, job, ledger, quarantine_root)
    while True:
        position = None if state is None else state[1]
        pending = pending_rows(split.valid, job.cursor, position, job.resume_keys)
        if pending.isEmpty():
            break
        _drain_round(spark, pending, job, n, ledger, output_root, last_batch, position, transform)
        state = ledger.current(job.job_id)
        if state[0] - last_batch < placement.MAX_BATCHES:
            break
        last_batch = state[0]
    return ledger.read(job.job_id).where(F.col("batch_id") > before)


def _drain_round(spark: SparkSession, pending: DataFrame, job: Job, n: int, ledger: Ledger, output_root: str,
                 last_batch: int, position: Position | None, transform: Transform | None) -> None:
    cut = {"keyset": _keyset_batches, "with_ties": _tie_batches, "cut": _cut_batches}[job.mode]
    rows, per_batch = cut(pending, job, n, last_batch)
    root = f"{output_root.rstrip('/')}/{job.job_id}_drain_from_{last_batch + 1}_{uuid.uuid4().hex[:12]}"
    out = transform(rows) if transform is not None else rows
    out.hint("rebalance", "batch_id").write.mode("errorifexists").partitionBy("batch_id").parquet(root)
    # An empty file keeps the columns when the transform left no rows.
    out.drop("batch_id").limit(0).write.mode("append").parquet(f"{root}/batch_id={last_batch + 1}")
    written = [(int(name.split("=")[1]), f"{root}/{name}") for name in list_child_names(spark, root) if name.startswith("batch_id=")]
    first_start = F.lit(None if position is None else position.offset).cast("long")
    ledger.append_frame(job.job_id, per_batch.join(spark.createDataFrame(written, "batch_id long, output_path string"), "batch_id", "left").select(
        F.lit(job.job_id).alias("job_id"), "batch_id",
        F.when(F.col("batch_id") == last_batch + 1, first_start).otherwise(F.col("start_offset")).alias("start_offset"),
        "end_offset", "end_key", "row_count", "output_path", F.current_timestamp().alias("committed_at")), last_batch)


def _keyset_batches(pending: DataFrame, job: Job, n: int, last_batch: int):
    """Rows with their batch, and what the ledger records of each batch."""
    order = [job.cursor, *job.resume_keys]
    columns = [F.col(f"`{c}`") for c in order]
    numbered = global_row_number(pending.select(*columns), order, name="__tm_rn")
    total = min(numbered.count(), n * placement.MAX_BATCHES)
    ends = materialize(numbered.where((F.col("__tm_rn") <= total) & ((F.col("__tm_rn") % n == 0) | (F.col("__tm_rn") == total)))
                       .select(*columns).distinct(), "drain-ends")
    with_batch = lambda df: placement.place(df, order, ends).withColumn("batch_id", F.col("batch_id") + F.lit(last_batch))
    per_batch = with_batch(numbered).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(offset_value(numbered, job.cursor)).alias("end_offset"),
        F.max_by(encode_key(numbered, job.resume_keys), F.struct(*columns)).alias("end_key"))
    prev = per_batch.select((F.col("batch_id") + 1).alias("batch_id"),
                            F.col("end_offset").alias("start_offset"))
    return with_batch(pending), per_batch.join(prev, "batch_id", "left")


def _tie_batches(pending: DataFrame, job: Job, n: int, last_batch: int):
    """Rows with their batch, and what the ledger records of each batch."""
    runs = drain_boundaries(pending, job.cursor, n).where(F.col("batch_id") <= placement.MAX_BATCHES)
    runs = materialize(runs, "drain-runs")
    rows = placement.place(pending.withColumn("__tm_v", offset_value(pending, job.cursor)), ["__tm_v"],
                           runs.select(F.col("end_offset").alias("__tm_v")))
    per_batch = runs.select((F.col("batch_id") + F.lit(last_batch)).alias("batch_id"), "start_offset",
                            "end_offset", F.lit(None).cast("string").alias("end_key"), "row_count")
    return rows.drop("__tm_v").withColumn("batch_id", F.col("batch_id") + F.lit(last_batch)), per_batch


def _cut_batches(pending: DataFrame, job: Job, n: int, last_batch: int):
    """Cut-mode batches: the first n rows of each with_ties batch; tied rows past them are lost.

    Only the rows tied at the end of a batch that is too large are put in order, by batch and keys.
    """
    runs = materialize(drain_boundaries(pending, job.cursor, n).where(F.col("batch_id") <= placement.MAX_BATCHES), "drain-runs")
    value = offset_value(pending, job.cursor)
    placed = placement.place(pending.withColumn("__tm_v", value), ["__tm_v"], runs.select(F.col("end_offset").alias("__tm_v")))
    over = runs.where("row_count > taken").select("batch_id", F.col("end_offset").alias("__tm_v"), (F.col("row_count") - F.col("taken")).alias("__tm_lost"))
    tied = placed.join(over, ["batch_id", "__tm_v"])
    last_first = global_row_number(tied, ["batch_id", *job.order_keys], name="__tm_rn")
    ends = last_first.groupBy("batch_id").agg(F.max("__tm_rn").alias("__tm_end"))
    kept = last_first.join(ends, "batch_id").where(F.col("__tm_rn") <= F.col("__tm_end") - F.col("__tm_lost"))
    rows = placed.join(over, ["batch_id", "__tm_v"], "left_anti").select(placed.columns).unionByName(kept.select(placed.columns))
    per_batch = runs.select((F.col("batch_id") + F.lit(last_batch)).alias("batch_id"), "start_offset",
                            "end_offset", F.lit(None).cast("string").alias("end_key"),
                            F.col("taken").alias("row_count"))
    return rows.drop("__tm_v").withColumn("batch_id", F.col("batch_id") + F.lit(last_batch)), per_batch


def _folder_of_file() -> F.Column:
    """The folder of the file a row came from, with the URL escapes of ``input_file_name`` undone."""
    escaped = F.replace(F.regexp_replace(F.input_file_name(), "/[^/]*$", ""), F.lit("+"), F.lit("%2B"))
    return F.url_decode(escaped)


def _folder_key(path: F.Column) -> F.Column:
    """A path with its scheme and leading slashes reduced to one slash, to compare locations."""
    return F.regexp_replace(path, _SCHEME, "/")


def read_committed(spark: SparkSession, ledger: Ledger, job_id: str,
                   reader: Callable[[list[str]], DataFrame] | None = None,
                   schema: T.StructType | None = None) -> DataFrame:
    """A job's delivered rows, read only from folders that its ledger names.

    Each row carries the ``batch_id`` of the ledger row that delivered it.
    Folders written by runs that never committed are not read, and neither are those that were
    merged into others (``tidemark.plans.compaction``). ``reader`` loads a list of folders (Parquet by default).
    A folder that the ledger names and that is missing raises. When nothing was
    delivered the result has no rows, and the columns of ``schema`` if it is given.
    """
    return read_folders(spark, ledger.folders(job_id), reader, schema)


MERGED = "folder_no"


def read_folders(spark: SparkSession, folders: DataFrame, reader: Callable[[list[str]], DataFrame] | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """The rows of batches that lie in ``folders`` (``batch_id``, ``output_path``), with their ``batch_id``.

    Batches drained together share one root of ``batch_id=`` folders and are read in one scan, pruned to
    the named batches. Merged folders hold the ``batch_id`` of each row. All folders of single runs are
    read in one scan too; there a row's batch comes from joining its file's folder with ``folders``.
    """
    if reader is None:
        def reader(paths: list[str]) -> DataFrame:
            return spark.read.parquet(*paths)
    kind = F.regexp_extract("output_path", f"/(batch_id|{MERGED})=[0-9]+$", 1)
    root = F.regexp_replace("output_path", "/[^/]*$", "")
    frames = []
    together = folders.where(kind != "").groupBy(kind.alias("kind"), root.alias("root")).agg(F.collect_set("output_path").alias("paths"))
    for group in sorted(together.collect()):
        missing = {p.rsplit("/", 1)[1] for p in group["paths"]} - set(list_child_names(spark, group["root"]))
        if missing:
            raise FileNotFoundError(f"the ledger names {min(missing)} in {group['root']}, which does not exist")
        if group["kind"] == MERGED:
            df = spark.read.option("basePath", group["root"]).parquet(*sorted(group["paths"])).drop(MERGED)
        else:
            ids = folders.where(F.col("output_path").startswith(group["root"] + "/batch_id=")).select("batch_id")
            df = spark.read.option("basePath", group["root"]).parquet(group["root"])
            df = df.withColumn("batch_id", F.col("batch_id").cast("long")).join(ids, "batch_id", "left_semi")
        frames.append(df)
    singles = folders.where(kind == "")
    paths = [r[0] for r in singles.select("output_path").distinct().collect()]
    if paths:
        df = reader(sorted(paths))
        if "batch_id" in df.columns:
            df = df.drop("batch_id")
        names = singles.select(_folder_key(F.col("output_path")).alias("__tm_folder"), "batch_id").distinct()
        located = df.withColumn("__tm_folder", _folder_key(_folder_of_file()))
        frames.append(located.join(names, "__tm_folder").drop("__tm_folder"))
    if not frames:
        fields = [*(schema or T.StructType()).fields, T.StructField("batch_id", T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def csv_reader(spark: SparkSession, schema: T.StructType | str) -> Callable[[list[str]], DataFrame]:
    """A ``read_committed`` reader for header CSV batches with a known schema."""
    def read(paths: Sequence[str]) -> DataFrame:
        return csv_scan(spark, list(paths) if len(paths) > 1 else paths[0], header=True, schema=schema)
    return read
