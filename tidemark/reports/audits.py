"""Late-arrival audit on the change table ``person_updates``.

An offset-driven job only ever asks for cursors above its offset. A change
that reaches the source after rows with later cursors were already ingested
can fall below an offset that a run has committed in between, and is then
skipped for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.ordering import exclusive_prefix_max
from tidemark.reports.tables import PERSON_UPDATES, table


def late_rows(changes: DataFrame, cursor: str, arrival: str, key: str) -> DataFrame:
    """Rows whose cursor is below the largest cursor of rows that arrived strictly earlier.

    Rows are first reduced to one row per arrival instant (its largest cursor),
    so a burst of rows at one instant costs one row; the running maximum over
    earlier instants is computed on that table in global order, and rows are
    compared with their instant's value through one equi-join.
    """
    valid = changes.where(F.col(cursor).isNotNull())
    instants = valid.groupBy(arrival).agg(F.max(cursor).alias("__tm_instant_max"))
    passed = exclusive_prefix_max(instants, arrival, "__tm_instant_max", "passed_at")
    joined = valid.join(passed.select(arrival, "passed_at"), arrival)
    return joined.where(F.col(cursor) < F.col("passed_at")).select(key, cursor, arrival, "passed_at")


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes whose updated_at is below what earlier ingested changes had already reached."""
    return late_rows(table(spark, tables_dir, PERSON_UPDATES), "updated_at", "ingested_at", "update_id")


# Expected-result SQL (DuckDB) for late_rows_report.
LATE_ROWS_SQL = """
WITH v AS (SELECT * FROM person_updates WHERE updated_at IS NOT NULL),
i AS (SELECT ingested_at, max(updated_at) AS m FROM v GROUP BY ingested_at),
p AS (SELECT ingested_at,
             max(m) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passed_at
      FROM i)
SELECT v.update_id, v.updated_at, v.ingested_at, p.passed_at
FROM v JOIN p USING (ingested_at) WHERE v.updated_at < p.passed_at
"""
