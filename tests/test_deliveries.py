"""Rows that a source sends late or repeatedly are delivered once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.plans.runner import read_committed
from tidemark.reports import deliveries
from tidemark.reports.deliveries import EXPORTS_JOB, LOOKBACK_JOB, load_landed_files, lookback_sync_report
from tidemark.reports.runs import Workspace


def test_a_row_sent_again_is_loaded_once(spark):
    # People made up for the test; one has no city.
    ann, bo, cy = ("1", "Ann", "A", "10", "a@x", None), ("2", "Bo", "B", "x", "b@x", ""), ("2", "Bo", "B", "x", "b@x", None)
    sent = [(*ann, "f1"), (*ann, "f1"), (*ann, "f2"), (*bo, "f2"), (*cy, "f3"), (*bo, "f3"), (*cy, "unlanded")]
    exports = spark.createDataFrame(sent, "id string, first_name string, last_name string, timestamp string, email string, city string, export_file string")
    landings = (spark.createDataFrame([("f1", 2), ("f2", 1), ("f3", 3)], "export_file string, landed long")
                .withColumn("landed_at", F.timestamp_micros("landed")))
    ws = Workspace(spark, "sent-again")
    assert [load_landed_files(ws, exports, landings, upto) for upto in (1, 2, None, None)] == [2, 0, 1, 0]
    rows = read_committed(spark, ws.ledger, EXPORTS_JOB).collect()
    assert sorted((r.id, r.city or "", r.city is None, r.export_file) for r in rows) == [
        ("1", "", True, "f2"), ("2", "", False, "f2"), ("2", "", True, "f3")]
    assert ws.ledger.current(EXPORTS_JOB)[1].offset == 3


def test_each_day_of_late_changes_is_a_batch_of_its_own(spark, small_tables_dir, monkeypatch):
    workspaces = []
    monkeypatch.setattr(deliveries, "Workspace", lambda *a: workspaces.append(Workspace(*a)) or workspaces[-1])
    delivered = lookback_sync_report(spark, small_tables_dir)
    ledger = workspaces[0].ledger
    counted = read_committed(spark, ledger, LOOKBACK_JOB).groupBy("batch_id").count()
    recorded = ledger.read(LOOKBACK_JOB).select("batch_id", "row_count")
    assert delivered.count() == counted.agg(F.sum("count")).first()[0]
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, recorded.collect()))
