"""A day-partitioned source: runs read only the days that can hold pending rows."""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.operators.chunking import Position
from tidemark.plans.layout import prune_to_offset, write_day_partitioned
from tidemark.plans.runner import Job, next_chunk
from tidemark.reports.tables import PERSON_UPDATES, table
from tidemark.session import fresh_dir

JUNE_2024_MICROS = 1_717_200_000_000_000


def test_pruned_chunk_equals_the_flat_chunk(spark, small_tables_dir):
    updates = table(spark, small_tables_dir, PERSON_UPDATES)
    path = fresh_dir(spark, "by-day")
    write_day_partitioned(updates, "updated_at", path)
    schema = T.StructType(updates.schema.fields + [T.StructField("cursor_day", T.DateType())])
    by_day = spark.read.schema(schema).parquet(path)
    source = prune_to_offset(by_day, "updated_at", JUNE_2024_MICROS)
    plan = source._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cursor_day" in plan and ">= 2024-06-01" in plan
    job = Job("p", "updated_at", 50, "keyset", ("update_id",), bad_cursors="quarantine")
    start = Position(offset=JUNE_2024_MICROS)
    pruned = {r["update_id"] for r in next_chunk(source, job, start).collect()}
    flat = {r["update_id"] for r in next_chunk(updates, job, start).collect()}
    assert pruned == flat and len(flat) == 50
