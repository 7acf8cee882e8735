"""Reading the job's tables from a folder of Parquet files, one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables these jobs read: raw CSV exports of people and when they landed, a typed change table,
# job definitions and a history of committed offsets.
PERSON_EXPORTS = "person_exports"
EXPORT_LANDINGS = "export_landings"
PERSON_UPDATES = "person_updates"
JOB_SPECS = "job_specs"
OFFSET_LEDGER = "offset_ledger"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
