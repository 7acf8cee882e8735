"""Global-order primitives against plain Python, on generated rows (made up for the tests)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.plans.ordering import exclusive_prefix_max, global_row_number, running_sum

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(cursors=st.lists(st.integers(-2, 3), min_size=0, max_size=40), parts=st.integers(1, 5),
       ranges=st.integers(1, 6))
def test_global_row_number_follows_the_total_order(spark, cursors, parts, ranges):
    rows = [(c, k) for k, c in enumerate(cursors)]
    df = spark.createDataFrame(rows, "c bigint, k bigint").repartition(parts)
    got = {r["k"]: r["rn"] for r in global_row_number(df, ["c", "k"], num_partitions=ranges).collect()}
    want = {k: i for i, (c, k) in enumerate(sorted(rows), 1)}
    assert got == want


@SETTINGS
@given(weights=st.lists(st.integers(0, 9), min_size=1, max_size=30), parts=st.integers(1, 4))
def test_running_sum_is_inclusive(spark, weights, parts):
    rows = [(i * 3 - 20, w) for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "pos bigint, w bigint").repartition(parts)
    got = {r["pos"]: r["total"] for r in running_sum(df, ["pos"], "w", "total", num_partitions=3).collect()}
    acc, want = 0, {}
    for pos, w in rows:
        acc += w
        want[pos] = acc
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=30),
       parts=st.integers(1, 4))
def test_exclusive_prefix_max_sees_only_earlier_rows(spark, values, parts):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(parts)
    got = {r["k"]: r["m"] for r in exclusive_prefix_max(df, "k", "v", "m", num_partitions=4).collect()}
    want, best = {}, None
    for k, v in rows:
        want[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


@SETTINGS
@given(cursors=st.lists(st.integers(-2, 3), min_size=0, max_size=40), parts=st.integers(1, 5))
def test_numbers_and_sums_follow_the_order_on_any_input(spark, cursors, parts):
    rows = [(c, k) for k, c in enumerate(cursors)]
    df = spark.createDataFrame(rows, "c bigint, k bigint").repartition(parts)
    got = {r["k"]: r["rn"] for r in global_row_number(df, ["c", "k"]).collect()}
    assert got == {k: i for i, (c, k) in enumerate(sorted(rows), 1)}
    sums = {r["k"]: r["s"] for r in running_sum(df.withColumn("w", df.c + 3), ["c", "k"], "w", "s").collect()}
    acc, want = 0, {}
    for c, k in sorted(rows):
        acc += c + 3
        want[k] = acc
    assert sums == want
