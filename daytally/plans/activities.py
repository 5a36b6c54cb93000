"""Reports and steps over the activities table alone.

Each ``(spark, tables_dir)`` function reads the folder's ``activities.parquet``
with the fixed schema.  The ``*_SQL`` constants state the same results as
DuckDB statements over a view named ``activities``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.time import day_end_ms, parse_day_parameter, utc_date_text
from daytally.operators import arrival, normalize, quality
from daytally.operators.aggregates import daily_runtime as sum_daily_runtime
from daytally.operators.exclusions import exclude_activity_types as drop_types
from daytally.plans.statements import FILLED, day_end, day_number, day_text
from daytally.session import work_path
from daytally.sources import tables

# The check setting of the type filter: idle time and activities of unknown type.
IDLE_AND_UNKNOWN = ("IDLE", "UNKNOWN")


def scan_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity row exactly as stored, with the fixed five-column schema."""
    return tables.activities_table(spark, tables_dir)


def default_activity_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities with a missing type replaced by UNKNOWN."""
    return normalize.default_activity_type(scan_activities(spark, tables_dir))


def close_open_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities with a missing end set to the last millisecond of the start's UTC day."""
    return normalize.close_open_activities(scan_activities(spark, tables_dir))


def normalize_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled activities with their UTC date and signed duration."""
    return normalize.normalize_activities(scan_activities(spark, tables_dir))


def activity_duration_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities as stored plus the signed duration the job counts for each."""
    return normalize.raw_duration(scan_activities(spark, tables_dir))


def activity_day_end_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start with the last millisecond of its UTC day."""
    starts = scan_activities(spark, tables_dir).select("startTimestamp").distinct()
    return starts.withColumn("dayEndMs", day_end_ms("startTimestamp"))


def activity_utc_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start with its UTC calendar day as ``yyyy-MM-dd``."""
    starts = scan_activities(spark, tables_dir).select("startTimestamp").distinct()
    return starts.withColumn("date", utc_date_text("startTimestamp"))


def exclude_activity_types(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = IDLE_AND_UNKNOWN
) -> DataFrame:
    """Activities whose filled type is not in ``excluded_types`` (exact match)."""
    return drop_types(scan_activities(spark, tables_dir), excluded_types)


def filter_date_range(
    spark: SparkSession,
    tables_dir: str,
    from_date: str | None = "2024-03-10",
    until_date: str | None = "2024-03-31",
) -> DataFrame:
    """Activities starting on a UTC day in ``[from_date, until_date]``, rows unchanged.

    The range becomes bounds on the stored ``startTimestamp`` and is pushed
    into the Parquet scan.
    """
    lo = parse_day_parameter(from_date, "from_date")
    hi = parse_day_parameter(until_date, "until_date")
    return tables.scan_activities_for_days(
        spark, tables.table_path(tables_dir, "activities"), lo, hi
    )


def daily_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run time per UTC day, user, environment and type with no exclusions."""
    return sum_daily_runtime(normalize.fill_activities(scan_activities(spark, tables_dir)))


def duplicate_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows delivered more than once, with their number of copies."""
    return quality.duplicate_activities(scan_activities(spark, tables_dir))


def activity_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and users per raw activity type value, flagging undocumented spellings."""
    return quality.activity_type_profile(scan_activities(spark, tables_dir))


def multi_day_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities ending on a later UTC day than they start."""
    return quality.multi_day_activities(scan_activities(spark, tables_dir))


def negative_duration_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities ending before they start."""
    return quality.negative_duration_activities(scan_activities(spark, tables_dir))


def activity_intake_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of incoming activity rows.

    Rows lacking a required field are written to a quarantine folder under the
    shared folder and kept out of later steps; the other findings are reported
    and their rows flow on unchanged.
    """
    raw = tables.activities_table(spark, tables_dir, check_required=False)
    _, quarantined = quality.has_required_fields(raw)
    quarantined.write.mode("overwrite").parquet(work_path(spark, "activity-quarantine"))
    return quality.intake_problems(raw)


def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per start day by the lateness allowance (whole days) a stream needs for them."""
    raw = tables.activities_table(spark, tables_dir, check_required=False)
    return arrival.arrival_lateness_profile(raw)


def intake_accepted_rows(raw: DataFrame) -> DataFrame:
    """The rows that pass intake and go on to the job."""
    accepted, _ = quality.has_required_fields(raw)
    return accepted


SCAN_ACTIVITIES_SQL = "SELECT environment, userId, activityType, startTimestamp, endTimestamp FROM activities"

DEFAULT_ACTIVITY_TYPE_SQL = """
SELECT environment, userId, coalesce(activityType, 'UNKNOWN') AS activityType, startTimestamp, endTimestamp
FROM activities"""

CLOSE_OPEN_ACTIVITIES_SQL = f"""
SELECT environment, userId, activityType, startTimestamp,
       coalesce(endTimestamp, {day_end('startTimestamp')}) AS endTimestamp
FROM activities"""

NORMALIZE_ACTIVITIES_SQL = f"""
WITH {FILLED}
SELECT *, {day_text('startTimestamp')} AS "date", endTimestamp - startTimestamp AS durationMs
FROM filled"""

ACTIVITY_DURATION_MS_SQL = f"""
SELECT *, coalesce(endTimestamp, {day_end('startTimestamp')}) - startTimestamp AS durationMs
FROM activities"""

ACTIVITY_DAY_END_MS_SQL = f"""
SELECT DISTINCT startTimestamp, {day_end('startTimestamp')} AS dayEndMs FROM activities"""

ACTIVITY_UTC_DATE_SQL = f"""
SELECT DISTINCT startTimestamp, {day_text('startTimestamp')} AS "date" FROM activities"""

EXCLUDE_ACTIVITY_TYPES_SQL = """
SELECT * FROM (
  SELECT environment, userId, coalesce(activityType, 'UNKNOWN') AS activityType,
         startTimestamp, endTimestamp
  FROM activities)
WHERE activityType NOT IN ('IDLE', 'UNKNOWN')"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM activities
WHERE {day_text('startTimestamp')} BETWEEN '2024-03-10' AND '2024-03-31'"""

DAILY_RUNTIME_SQL = f"""
WITH {FILLED}
SELECT {day_text('startTimestamp')} AS "date", userId, environment, activityType,
       CAST(sum(endTimestamp - startTimestamp) AS BIGINT) AS runTimeMs
FROM filled GROUP BY ALL"""

DUPLICATE_ACTIVITIES_SQL = """
SELECT environment, userId, activityType, startTimestamp, endTimestamp, count(*) AS copies
FROM activities GROUP BY ALL HAVING count(*) > 1"""

ACTIVITY_TYPE_PROFILE_SQL = """
SELECT activityType, count(*) AS rows, count(DISTINCT userId) AS users,
       coalesce(activityType IN ('ACTIVE', 'IDLE', 'SPECIAL', 'ADDITIONAL'), false) AS documented
FROM activities GROUP BY activityType"""

MULTI_DAY_ACTIVITIES_SQL = f"""
SELECT *, {day_text('startTimestamp')} AS startDate, {day_text('endTimestamp')} AS endDate,
       CAST({day_number('endTimestamp')} - {day_number('startTimestamp')} AS INTEGER) AS days
FROM activities
WHERE endTimestamp IS NOT NULL AND {day_number('endTimestamp')} > {day_number('startTimestamp')}"""

NEGATIVE_DURATION_ACTIVITIES_SQL = """
SELECT *, endTimestamp - startTimestamp AS durationMs FROM activities
WHERE endTimestamp < startTimestamp"""

ACTIVITY_INTAKE_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, 'missing_required' AS reason FROM activities
  WHERE environment IS NULL OR userId IS NULL OR startTimestamp IS NULL
  UNION ALL
  SELECT *, 'unknown_type' FROM activities
  WHERE activityType IS NOT NULL AND activityType NOT IN ('ACTIVE', 'IDLE', 'SPECIAL', 'ADDITIONAL')
  UNION ALL
  SELECT *, 'end_before_start' FROM activities WHERE endTimestamp < startTimestamp
  UNION ALL
  SELECT *, 'crosses_day' FROM activities
  WHERE endTimestamp IS NOT NULL AND endTimestamp >= startTimestamp
    AND {day_number('endTimestamp')} > {day_number('startTimestamp')})"""

