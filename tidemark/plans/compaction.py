"""Merge the many small folders of a job's batches into fewer, larger ones.

The merged folders are written first. Readers are then pointed to all of them at once, by one new version
of the ledger's table of moved batches. If compaction stops before that, nothing has changed for readers.
Ledger rows stay as they are, so the job's offset does too, and every row keeps its batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.chunking import check_chunk_size
from tidemark.plans.ledger import Ledger
from tidemark.plans.runner import MERGED, read_folders
from tidemark.session import list_child_names


def merge_number(batch_id: str = "batch_id", every: int = 5) -> F.Column:
    """The merged folder that a batch belongs in: 1 for the first ``every`` batches, and so on."""
    return F.expr(f"({batch_id} - 1) div {int(every)} + 1")


def compact_batches(spark: SparkSession, ledger: Ledger, job_id: str, output_root: str, every: int = 5,
                    reader: Callable[[list[str]], DataFrame] | None = None) -> int:
    """Merge each ``every`` consecutive batches, counted from batch 1, and return how many folders were written.

    Batches that already share their merged folder are left alone, so compacting again does nothing
    until new batches come. The last folder may hold fewer batches; it is merged again with those that follow.
    Columns stay as they were written. A large merged folder is written by several tasks.
    ``reader`` loads folders that are not Parquet. The old folders are kept; ``unused_folders`` lists them.
    """
    check_chunk_size(every)
    version, moved = ledger.moved_batches(job_id)
    folders = ledger.folders(job_id).withColumn(MERGED, merge_number(every=every))
    done = (F.count_distinct("output_path") == 1) & F.first("output_path").endswith(F.concat(F.lit(f"/{MERGED}="), F.col(MERGED)))
    waiting = folders.groupBy(MERGED).agg(done.alias("done")).where(~F.col("done")).select(MERGED)
    merging = folders.join(waiting, MERGED, "left_semi").select("batch_id", "output_path")
    if merging.isEmpty():
        return 0
    root = f"{output_root.rstrip('/')}/{job_id}_merged_{uuid.uuid4().hex[:12]}"
    rows = read_folders(spark, merging, reader).withColumn(MERGED, merge_number(every=every))
    rows.hint("rebalance", MERGED).write.partitionBy(MERGED).parquet(root)
    written = [int(n.split("=")[1]) for n in list_child_names(spark, root) if n.startswith(f"{MERGED}=")]
    if not written:
        return 0
    new = (merging.withColumn(MERGED, merge_number(every=every)).join(spark.createDataFrame([(n,) for n in written], f"{MERGED} long"), MERGED)
           .select("batch_id", F.concat(F.lit(f"{root}/{MERGED}="), F.col(MERGED)).alias("output_path")))
    ledger.move_batches(job_id, version, moved.join(new, "batch_id", "left_anti").unionByName(new))
    return len(written)


def unused_folders(ledger: Ledger, job_id: str) -> DataFrame:
    """``output_path`` of committed batches that readers now find elsewhere, for an operator to archive or remove."""
    now = ledger.folders(job_id).select("output_path")
    return ledger.read(job_id).select("output_path").where("output_path is not null").distinct().join(now, "output_path", "left_anti")
