"""Draining properties, on generated cursors (made up for the tests), and brute-force checks.

- Draining in with_ties or keyset mode delivers every row exactly once, for any
  N and any input partitioning.
- The three tie modes agree when cursors are unique.
- backlog_drain commits what repeated single keyset runs commit.
- The drain reports equal a plain Python drain over the same cursors.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.records import split_bad_cursors
from tidemark.plans.ledger import Ledger
from tidemark.plans.runner import Job, backlog_drain, drain, read_committed
from tidemark.reports import exports, runs
from tidemark.reports.tables import PERSON_EXPORTS, table
from tidemark.session import fresh_dir

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, cursors, partitions):
    data = [(i, c) for i, c in enumerate(cursors, 1)]
    return spark.createDataFrame(data, "k bigint, ts bigint").repartition(partitions)


def _delivered(spark, ledger, job_id):
    out = read_committed(spark, ledger, job_id)
    return [] if out is None else [r["k"] for r in out.collect()]


@SETTINGS
@given(cursors=st.lists(st.integers(-3, 6), min_size=1, max_size=25),
       n=st.integers(1, 6), partitions=st.integers(1, 4),
       mode=st.sampled_from(["with_ties", "keyset"]))
def test_drain_delivers_every_row_once(spark, cursors, n, partitions, mode):
    root = fresh_dir(spark, "prop")
    ledger = Ledger(spark, f"{root}/ledger")
    keys = ("k",) if mode == "keyset" else ()
    drain(spark, _frame(spark, cursors, partitions), Job("p", "ts", n, mode, keys), ledger, f"{root}/out")
    assert sorted(_delivered(spark, ledger, "p")) == list(range(1, len(cursors) + 1))


@SETTINGS
@given(cursors=st.lists(st.integers(0, 10_000), min_size=1, max_size=20, unique=True),
       n=st.integers(1, 5))
def test_modes_agree_on_unique_cursors(spark, cursors, n):
    offsets = {}
    for mode in ("with_ties", "keyset", "cut"):
        root = fresh_dir(spark, "modes")
        ledger = Ledger(spark, f"{root}/ledger")
        keys = () if mode == "with_ties" else ("k",)
        results = drain(spark, _frame(spark, cursors, 2), Job("m", "ts", n, mode, keys), ledger, f"{root}/out")
        offsets[mode] = [(r.end_offset, r.row_count) for r in results]
    assert offsets["with_ties"] == offsets["keyset"] == offsets["cut"]


@SETTINGS
@given(cursors=st.lists(st.integers(0, 5), min_size=1, max_size=25), n=st.integers(1, 6),
       mode=st.sampled_from(["keyset", "with_ties", "cut"]))
def test_backlog_drain_equals_repeated_runs(spark, cursors, n, mode):
    job = Job("d", "ts", n, mode, () if mode == "with_ties" else ("k",))
    one = fresh_dir(spark, "one")
    backlog_drain(spark, _frame(spark, cursors, 3), job, Ledger(spark, f"{one}/ledger"), f"{one}/out")
    many = fresh_dir(spark, "many")
    drain(spark, _frame(spark, cursors, 3), job, Ledger(spark, f"{many}/ledger"), f"{many}/out")
    cols = ["batch_id", "start_offset", "end_offset", "end_key", "row_count"]

    def ledger_rows(root):
        return sorted(tuple(r) for r in Ledger(spark, f"{root}/ledger").read("d").select(*cols).collect())

    assert ledger_rows(one) == ledger_rows(many)
    assert sorted(_delivered(spark, Ledger(spark, f"{one}/ledger"), "d")) == \
        sorted(_delivered(spark, Ledger(spark, f"{many}/ledger"), "d"))


def _python_drain(values, n):
    """Resume strictly after each run's largest cursor; returns (end, with_ties rows, cut rows)."""
    values = sorted(values)
    runs_, start = [], 0
    while start < len(values):
        cut = values[start:start + n]
        end = cut[-1]
        through = start
        while through < len(values) and values[through] <= end:
            through += 1
        runs_.append((end, through - start, len(cut)))
        start = through
    return runs_


def _valid_cursors(spark, tables_dir):
    valid = split_bad_cursors(table(spark, tables_dir, PERSON_EXPORTS), "timestamp", parsed_column="timestamp").valid
    return [r[0] for r in valid.select("timestamp").collect()]


def test_cut_mode_loss_equals_python_drain(spark, small_tables_dir):
    expected = [(i, end, cut, ties - cut) for i, (end, ties, cut) in
                enumerate(_python_drain(_valid_cursors(spark, small_tables_dir), 2000), 1)]
    got = sorted(tuple(r) for r in exports.cut_mode_loss_report(spark, small_tables_dir).collect())
    assert got == expected


def test_drain_with_ties_equals_python_drain(spark, small_tables_dir):
    py = _python_drain(_valid_cursors(spark, small_tables_dir), 2000)
    expected, prev = [], None
    for i, (end, ties, _cut) in enumerate(py, 1):
        expected.append((i, prev, end, ties))
        prev = end
    got = sorted(tuple(r) for r in runs.drain_with_ties_report(spark, small_tables_dir).collect())
    assert got == expected
    assert sum(r[3] for r in got) == len(_valid_cursors(spark, small_tables_dir))


def test_next_chunk_plan_pushes_the_cursor_filter_and_has_no_window(spark, tables_dir):
    from tidemark.reports import chunks
    plan = chunks.next_chunk_report(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThan(updated_at" in pushed.split("]")[0]


def test_drain_with_ties_rows_equal_python_drain(spark, small_tables_dir):
    values = sorted(_valid_cursors(spark, small_tables_dir))
    batch_of, start = {}, 0
    for i, (end, ties, _cut) in enumerate(_python_drain(values, 2000), 1):
        for v in values[start:start + ties]:
            batch_of[v] = i
        start += ties
    got = runs.drain_with_ties_rows_report(spark, small_tables_dir).collect()
    assert len(got) == len(values)
    assert all(batch_of[r["timestamp"]] == r["batch_id"] for r in got)
