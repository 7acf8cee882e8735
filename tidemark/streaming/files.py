"""Structured Streaming over a folder that files arrive in.

A stream differs from the batch runner on purpose: a file source advances by
file, not by cursor, so there is no offset filter and no N-row cap, and rows
that arrive late are still delivered. Progress lives in the checkpoint folder;
restarting on the same checkpoint processes only files not seen before. Each
micro-batch is written to a folder named by its batch id and skipped if that
folder was already completed, so a replayed batch never writes twice.

All queries use ``trigger(availableNow=True)``: they process what is there,
then stop, which suits scheduled runs. Pass ``available_now=False`` for a
continuously running query.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.cursor import offset_value
from tidemark.operators.records import record_projection, split_bad_cursors
from tidemark.plans.ledger import Ledger
from tidemark.sources.csv import CSV_READ_OPTIONS
from tidemark.sources.sinks import write_once

# The export record as read from arriving CSV files: every column is text.
EXPORT_FILE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType(), True)
    for name in ("id", "first_name", "last_name", "timestamp", "email", "city", "export_file")
])


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def csv_file_stream(spark: SparkSession, watch_dir: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Header CSV files arriving in ``watch_dir``, read with a fixed schema.

    A micro-batch takes so many files, or files of so many bytes, but not both limits. Each micro-batch costs
    about a second whatever its size, so where many files arrive, bytes are the better limit.
    """
    reader = spark.readStream.schema(schema).options(**CSV_READ_OPTIONS)
    reader = reader.option("header", "true").option("multiLine", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.csv(watch_dir)


def parquet_file_stream(spark: SparkSession, watch_dir: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``watch_dir``, read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(watch_dir)


def start_record_stream(stream: DataFrame, cursor: str, sink_dir: str, quarantine_dir: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Project arriving export rows to the four-field record, parsing the text cursor.

    Rows with a valid cursor go to ``<sink_dir>/batch_id=<n>``; rows whose cursor
    is not an integer go unchanged to ``<quarantine_dir>/batch_id=<n>``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        split = split_bad_cursors(batch, cursor, parsed_column=cursor)
        write_once(record_projection(split.valid), f"{sink_dir}/batch_id={batch_id}")
        write_once(split.bad, f"{quarantine_dir}/batch_id={batch_id}")
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def start_offset_summary(stream: DataFrame, cursor: str, summary_dir: str, quarantine_dir: str,
                         checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Keep a running row count and high water mark of a stream in Spark's state store.

    The aggregate is written in full after every micro-batch to
    ``<summary_dir>/batch_id=<n>``; the highest batch holds the current totals.
    Rows with a null cursor are counted nowhere and go to ``quarantine_dir`` by
    a second query with its own checkpoint.
    """
    valid = stream.where(F.col(cursor).isNotNull())
    summary = valid.agg(F.count(F.lit(1)).alias("row_count"),
                        F.max(offset_value(stream, cursor)).alias("end_offset"))

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{summary_dir}/batch_id={batch_id}")

    totals = _start(summary.writeStream.outputMode("complete").foreachBatch(write_summary),
                    f"{checkpoint}/summary", available_now)
    bad = stream.where(F.col(cursor).isNull()).writeStream.format("parquet").option("path", quarantine_dir)
    return [totals, _start(bad, f"{checkpoint}/quarantine", available_now)]


def latest_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The totals written by the highest micro-batch of ``start_offset_summary``."""
    written = spark.read.parquet(summary_dir)
    top = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(top, "batch_id").select(
        F.col("row_count").cast("long"), F.col("end_offset").cast("long"))


def start_batch_ledger(stream: DataFrame, job_id: str, cursor: str, ledger: Ledger, output_dir: str,
                       quarantine_dir: str, checkpoint: str,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Each micro-batch writes its rows, then commits its own ledger row.

    A micro-batch with rows becomes the job's next ledger batch, with its row
    count and highest cursor; its start offset is the previous batch's end.
    The ledger row's ``end_key`` records the stream's batch id, so a replayed
    micro-batch that already committed is skipped and neither its output nor
    its commit repeats. Rows with a null cursor go to ``quarantine_dir``.
    """
    def commit_batch(batch: DataFrame, stream_batch: int) -> None:
        marker = json.dumps({"stream_batch_id": stream_batch})
        if ledger.read(job_id).where(F.col("end_key") == F.lit(marker)).limit(1).count() > 0:
            return
        valid = batch.where(F.col(cursor).isNotNull())
        stats = valid.agg(F.count(F.lit(1)).alias("n"),
                          F.max(offset_value(batch, cursor)).alias("hi")).first()
        write_once(batch.where(F.col(cursor).isNull()), f"{quarantine_dir}/stream_batch_id={stream_batch}")
        if stats["n"] == 0:
            return
        state = ledger.current(job_id)
        ledger_batch = 1 if state is None else state[0] + 1
        path = f"{output_dir}/batch_id={ledger_batch}"
        write_once(transform(valid) if transform else valid, path)
        ledger.append([dict(job_id=job_id, batch_id=ledger_batch,
                            start_offset=None if state is None else state[1].offset,
                            end_offset=int(stats["hi"]), end_key=marker,
                            row_count=int(stats["n"]), output_path=path)])

    return _start(stream.writeStream.foreachBatch(commit_batch), checkpoint, available_now)
