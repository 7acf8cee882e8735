"""Each stateless report equals its expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tidemark.reports import  people


def test_daily_totals_match_sql(spark, tables_dir):
    # Sums of doubles differ in their last digits by the order of the rows.
    got = people.daily_totals_report(spark, tables_dir).withColumn("amount_total", F.round("amount_total", 6))
    assert_same_rows(got, duck(tables_dir), f"SELECT * REPLACE (round(amount_total, 6) AS amount_total) FROM ({people.DAILY_TOTALS_SQL})")
