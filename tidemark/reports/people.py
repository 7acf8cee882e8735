"""The state of each person, now and in the past, from the change table ``person_updates`` and from exports.

A person's changes are ordered by ``(updated_at, update_id)``. Changes without an
``updated_at`` have no place in that order and are set aside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cursor import offset_value, parse_int_text
from tidemark.operators.records import split_bad_cursors
from tidemark.plans.ordering import exclusive_prefix_max
from tidemark.plans.runner import Job, drain
from tidemark.reports.runs import Workspace
from tidemark.reports.tables import PERSON_EXPORTS, PERSON_UPDATES, table

PERSON, ORDER = "person_id", ("updated_at", "update_id")
STATE = (*ORDER, "change_kind", "payload", "amount")
DAY_SECONDS = 86_400
#: Fields of a profile and the export columns that they come from.
PROFILE = {"firstName": "first_name", "lastName": "last_name", "email": "email", "city": "city"}


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each person's latest change, deletions included. A person with most changes is combined inside each task first."""
    latest = F.max_by(F.struct(*STATE), F.struct(*ORDER))
    return changes.groupBy(PERSON).agg(latest.alias("latest")).select(PERSON, "latest.*")


def merge_by_arrival(spark: SparkSession, changes: DataFrame, job_id: str, empty: DataFrame,
                     merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """A target table after two runs that each merge the next changes by arrival into it.

    Each run merges its changes with the target that the last ledger row names (``empty`` at first),
    and writes the result as a new version. The ledger row that commits the run's offset also makes its
    version the current one, so a run that fails or is repeated changes nothing. Changes without an
    ``updated_at`` are set aside.
    """
    ws = Workspace(spark, job_id)
    job = Job(job_id, "ingested_at", changes.count() // 2 + 1, "keyset", ORDER, bad_cursors="quarantine")

    def target() -> DataFrame:
        path = ws.ledger.read(job.job_id).agg(F.max_by("output_path", "batch_id")).first()[0]
        return spark.read.parquet(path) if path else empty

    drain(spark, changes, job, ws.ledger, ws.batches, quarantine_root=ws.quarantine, transform=lambda chunk: merge(target(), chunk))
    return target()


def person_current_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person who is not deleted, as kept in a target table by two merging runs.

    Deletions stay in the target, so a change that arrives late cannot bring a person back.
    """
    updates = table(spark, tables_dir, PERSON_UPDATES)
    current = merge_by_arrival(spark, updates, "person_current", updates.select(PERSON, *STATE).limit(0),
                               lambda target, chunk: latest_changes(target.unionByName(chunk.select(PERSON, *STATE))))
    return (current.where(~F.col("change_kind").eqNullSafe(F.lit("delete")))
            .select(PERSON, "update_id", "updated_at", "payload", "amount"))


def day_totals(changes: DataFrame) -> DataFrame:
    """Changes, deletions and amounts per UTC day and person. Totals of several sets of changes can be added up."""
    seconds = F.floor(offset_value(changes, "updated_at") / 1_000_000)
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return (changes.groupBy(F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int")).alias("day"), PERSON)
            .agg(F.count("*").alias("changes"), F.count_if(F.col("change_kind") == "delete").alias("deletes"), F.sum(amount).alias("amount_total")))


def daily_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes, people, deletions and amounts of each day, from a summary that two runs keep up to date.

    The summary has a row per day and person. Someone with changes on a day in several runs
    is thus counted once, and a late change corrects the day it belongs to.
    """
    updates = table(spark, tables_dir, PERSON_UPDATES)
    sums = [F.sum(c).alias(c) for c in ("changes", "deletes", "amount_total")]
    summary = merge_by_arrival(spark, updates, "daily_totals", day_totals(updates).limit(0),
                               lambda target, chunk: target.unionByName(day_totals(chunk)).groupBy("day", PERSON).agg(*sums))
    return (summary.groupBy("day").agg(*sums, F.count(PERSON).alias("people"))
            .select("day", "changes", "people", "deletes", "amount_total"))


def merge_profiles(profiles: DataFrame | None, exports: DataFrame) -> DataFrame:
    """``profiles`` with the rows of ``exports`` merged in: per ``id`` the latest known value of each field.

    Each field is kept with the cursor of the row it came from, and null and empty texts never
    count. Merging takes a maximum, so neither order nor repetition matters.
    """
    known = lambda column: F.when(F.col(column) != "", F.struct("timestamp", F.col(column).alias("value")))
    new = exports.select("id", "timestamp", *(known(column).alias(field) for field, column in PROFILE.items()))
    both = new if profiles is None else profiles.unionByName(new)
    return both.groupBy("id").agg(*(F.max(c).alias(c) for c in ("timestamp", *PROFILE)))


def person_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per exported person, filled from all export files by two runs of about half the files each.

    Each run writes a new version of the profiles, which its ledger row makes the current one. Rows with a
    bad cursor are set aside.
    """
    ws, job_id = Workspace(spark, "person_profile"), "person_profile"
    split = split_bad_cursors(table(spark, tables_dir, PERSON_EXPORTS), "timestamp", parsed_column="timestamp")
    split.bad.write.parquet(f"{ws.quarantine}/{job_id}")
    profiles = None
    for run in (0, 1):
        arrived = split.valid.where(F.pmod(F.xxhash64("export_file"), F.lit(2)) == run)
        path = f"{ws.batches}/{job_id}_{run + 1}"
        merge_profiles(profiles, arrived).write.parquet(path)
        people, end = spark.read.parquet(path).agg(F.count("*"), F.max("timestamp")).first()
        ws.ledger.append([{"job_id": job_id, "batch_id": run + 1, "start_offset": None, "end_offset": end or 0,
                           "row_count": people, "output_path": path}])
        profiles = spark.read.parquet(ws.ledger.read(job_id).agg(F.max_by("output_path", "batch_id")).first()[0])
    return profiles.select("id", *(F.col(field)["value"].alias(field) for field in PROFILE), "timestamp")


def changes_in_force(changes: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (distinct ``id`` and ``timestamp`` in epoch seconds) with the latest ``change`` up to each.

    Changes and moments are put into one global order of narrow rows, where the last change before a
    moment is a running maximum, so a person with most of the rows is spread over many tasks.
    ``change`` is null before a person's first change.
    """
    micros = offset_value(changes, "updated_at")
    # A change counts from the first full second at or after it.
    second = F.expr("(micros + pmod(-micros, 1000000)) div 1000000")
    events = changes.where(F.col("updated_at").isNotNull() & F.col(PERSON).isNotNull()).withColumn("micros", micros).select(
        F.col(PERSON).alias("id"), second.alias("timestamp"), F.lit(0).alias("asks"), F.struct(PERSON, *ORDER, "change_kind", "amount").alias("change"))
    asked = moments.select("id", "timestamp", F.lit(1).alias("asks"), F.lit(None).cast(events.schema["change"].dataType).alias("change"))
    placed = exclusive_prefix_max(events.unionByName(asked), ["id", "timestamp", "asks", "change"], "change", "latest")
    return placed.where("asks = 1").select("id", "timestamp", F.when(F.col(f"latest.{PERSON}") == F.col("id"), F.col("latest")).alias("change"))


def export_as_of_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with the change that was in force for its person at its time; nulls after a deletion."""
    exports = table(spark, tables_dir, PERSON_EXPORTS).select("id", parse_int_text(F.col("timestamp")).alias("timestamp"), "export_file")
    moments = exports.select("id", "timestamp").dropna().distinct()
    found = changes_in_force(table(spark, tables_dir, PERSON_UPDATES), moments)
    found = found.where(~F.col("change.change_kind").eqNullSafe(F.lit("delete")))
    return (exports.join(found, ["id", "timestamp"], "left")
            .select("id", "timestamp", "export_file", "change.update_id", "change.updated_at", "change.amount"))


def person_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period in which each change was in force: until the same person's next change.

    The next change is found in one global order of narrow rows, so a person with most of
    the changes is spread over many tasks. ``update_id`` must be unique.
    """
    changes = table(spark, tables_dir, PERSON_UPDATES).where(F.col("updated_at").isNotNull())
    order = [PERSON, *ORDER]
    steps = exclusive_prefix_max(changes.select(*order, F.struct(*order).alias("change")), order, "change", "before")
    ends = (steps.where(F.col(f"before.{PERSON}") == F.col(PERSON))
            .select(F.col("before.update_id").alias("update_id"), F.col("updated_at").alias("valid_to")))
    in_force = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("updated_at"))
    return (changes.join(ends, "update_id", "left")
            .where(in_force & ~F.col("change_kind").eqNullSafe(F.lit("delete")))
            .select(PERSON, "update_id", F.col("updated_at").alias("valid_from"), "valid_to", "payload", "amount"))


# Expected-result SQL (DuckDB) for the reports above.
PERSON_CURRENT_SQL = """
SELECT person_id, update_id, updated_at, payload, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC, update_id DESC) AS newest
  FROM person_updates WHERE updated_at IS NOT NULL)
WHERE newest = 1 AND change_kind IS DISTINCT FROM 'delete'
"""

PERSON_HISTORY_SQL = """
SELECT person_id, update_id, updated_at AS valid_from, valid_to, payload, amount FROM (
  SELECT *, lead(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at, update_id) AS valid_to
  FROM person_updates WHERE updated_at IS NOT NULL)
WHERE change_kind IS DISTINCT FROM 'delete' AND (valid_to IS NULL OR valid_to > updated_at)
"""

DAILY_TOTALS_SQL = """
SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes, count(DISTINCT person_id) AS people,
       count(*) FILTER (change_kind = 'delete') AS deletes, sum(amount) FILTER (NOT isnan(amount)) AS amount_total
FROM person_updates WHERE updated_at IS NOT NULL GROUP BY 1
"""

PERSON_PROFILE_SQL = """
WITH e AS (SELECT *, TRY_CAST("timestamp" AS BIGINT) AS ts FROM person_exports
           WHERE regexp_full_match("timestamp", '[+-]?[0-9]+') AND TRY_CAST("timestamp" AS BIGINT) IS NOT NULL)
SELECT id,
       max({'t': ts, 'v': first_name}) FILTER (first_name <> '').v AS "firstName",
       max({'t': ts, 'v': last_name}) FILTER (last_name <> '').v AS "lastName",
       max({'t': ts, 'v': email}) FILTER (email <> '').v AS email,
       max({'t': ts, 'v': city}) FILTER (city <> '').v AS city,
       max(ts) AS "timestamp"
FROM e GROUP BY id
"""

EXPORT_AS_OF_SQL = """
WITH e AS (SELECT id, export_file, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS ts
           FROM person_exports),
u AS (SELECT *, CAST(ceil(epoch_us(updated_at) / 1000000) AS BIGINT) AS ts FROM person_updates WHERE updated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY person_id, ts ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT e.id, e.ts AS "timestamp", e.export_file,
       CASE WHEN change_kind IS DISTINCT FROM 'delete' THEN update_id END AS update_id,
       CASE WHEN change_kind IS DISTINCT FROM 'delete' THEN updated_at END AS updated_at,
       CASE WHEN change_kind IS DISTINCT FROM 'delete' THEN amount END AS amount
FROM e ASOF LEFT JOIN u ON e.id = u.person_id AND e.ts >= u.ts
"""
