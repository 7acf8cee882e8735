"""A TIMESTAMP_NTZ cursor: the shared events table, whose ts has no time zone.

The next 100 events after 2024-01-10 and the offset that follows them.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from tidemark.functions.cursor import offset_value
from tidemark.operators.chunking import Position, high_water_mark
from tidemark.plans.runner import Job, next_chunk

JAN_10_2024_MICROS = 1_704_844_800_000_000  # 2024-01-10 00:00:00

EXPECTED_OFFSET = {"sf0.001": 1705063164694294, "sf0.01": 1704870597119846, "sf0.1": 1704847435287187}


@pytest.mark.parametrize("sf", sorted(EXPECTED_OFFSET))
def test_next_events_after_jan_10(spark, sf):
    tables = os.path.join(data_root(), sf)
    events = spark.read.parquet(f"{tables}/events.parquet")
    assert events.schema["ts"].dataType.simpleString() == "timestamp_ntz"
    job = Job("events_sync", "ts", 100, "keyset", ("event_id",))
    chunk = next_chunk(events, job, Position(offset=JAN_10_2024_MICROS))
    assert high_water_mark(chunk, "ts").first()["end_offset"] == EXPECTED_OFFSET[sf]
    con = duck(tables)
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{tables}/events.parquet')")
    assert_same_rows(chunk.select("event_id", offset_value(chunk, "ts").alias("cursor_value")), con,
                     "SELECT event_id, epoch_us(ts) AS cursor_value FROM events "
                     "WHERE ts > TIMESTAMP '2024-01-10' ORDER BY ts, event_id LIMIT 100")
