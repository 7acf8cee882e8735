"""Batch sinks. None of them overwrites or deletes anything.

``parquet_sink`` and ``csv_sink`` refuse an existing folder; the runner always
hands them a fresh one. ``write_once`` is for outputs keyed by a batch id that a
retry may reach again, and ``keep_new`` for rows that every run finds again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidemark.session import has_data_files, move_path, path_exists
from tidemark.sources.csv import write_csv


def parquet_sink(df: DataFrame, path: str) -> None:
    """Write a batch as Parquet; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a batch as header CSV that reads back unchanged; fails if the folder exists."""
    write_csv(df, path, header=True, mode="errorifexists")


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` unless an earlier attempt completed it.

    Each attempt writes a hidden folder of its own beside ``path`` and moves it
    there when complete. A folder that some attempt left unfinished is moved
    aside under a hidden name, so readers of the parent see each row once.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    parent, attempt = path.rstrip("/").rpartition("/")[0], uuid.uuid4().hex
    df.write.parquet(f"{parent}/_attempt-{attempt}")
    if path_exists(spark, path):
        move_path(spark, path, f"{parent}/_unfinished-{attempt}")
    move_path(spark, f"{parent}/_attempt-{attempt}", path)


def keep_new(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` that ``path`` does not hold yet, counting repeats."""
    if has_data_files(df.sparkSession, path):
        df = df.exceptAll(df.sparkSession.read.schema(df.schema).parquet(path))
    df.write.mode("append").parquet(path)
