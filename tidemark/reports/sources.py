"""Loading a source through its spec: the allow-list of source types in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.reports.tables import PERSON_UPDATES, table_path
from tidemark.sources.dispatch import SourceSpec, load_source


def source_dispatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change table loaded from a ``parquet`` source spec, counted per change kind."""
    spec = SourceSpec("parquet", {"path": table_path(tables_dir, PERSON_UPDATES)})
    rows = load_source(spark, spec)
    return rows.groupBy("change_kind").agg(F.count(F.lit(1)).cast("long").alias("n"))


# Expected-result SQL (DuckDB) for source_dispatch_report.
SOURCE_DISPATCH_SQL = """
SELECT change_kind, count(*) AS n FROM person_updates GROUP BY change_kind
"""
