"""The daily activity job: scan, normalise, exclude, sum per UTC day, write.

``run_daily_activity_job`` is the job as deployed: paths and settings in,
date-partitioned Parquet out.  The ``(spark, tables_dir)`` functions run it over
a folder holding one ``<table>.parquet`` per table, write into a fresh folder
under the session's shared folder, and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.time import parse_day_parameter
from daytally.functions.types import parse_exclusion_setting
from daytally.operators.aggregates import daily_activity
from daytally.operators.periods import DEFAULT_BROADCAST_MAX_ROWS, PeriodTable, prepare_test_periods
from daytally.session import work_path
from daytally.sinks.daily import read_daily_folder, write_daily_partitioned
from daytally.sources import tables

# The departmental setting the daily reports use: idle time does not count as
# activity.  The job itself excludes nothing unless told to.
STANDARD_EXCLUDED_TYPES = ("IDLE",)


def daily_activity_frame(
    spark: SparkSession,
    activities_path: str,
    periods: PeriodTable,
    *,
    excluded_types: Iterable[str] = (),
    from_date: str | None = None,
    until_date: str | None = None,
    start_day_folders: bool = False,
) -> DataFrame:
    """The job's result as a lazy DataFrame.

    ``from_date``/``until_date`` (inclusive ``yyyy-MM-dd``, either optional)
    restrict the job to activities starting on those UTC days; the bound is a
    range on the stored ``startTimestamp``, which the Parquet reader uses to
    skip row groups.  With ``start_day_folders`` (input in ``year=/month=/day=``
    folders by start day) whole folders outside the range are skipped too.
    """
    lo = parse_day_parameter(from_date, "from_date")
    hi = parse_day_parameter(until_date, "until_date")
    activities = tables.scan_activities_for_days(
        spark, activities_path, lo, hi, start_day_folders=start_day_folders, excluded_types=excluded_types
    )
    return daily_activity(activities, periods, excluded_types)


def run_daily_activity_job(
    spark: SparkSession,
    activities_path: str,
    test_environments: DataFrame | PeriodTable,
    output_path: str,
    *,
    excluded_types: Iterable[str] | str | None = (),
    from_date: str | None = None,
    until_date: str | None = None,
    files_per_day: int | None = 1,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    start_day_folders: bool = False,
) -> None:
    """Run the job and write its days to ``output_path`` (dynamic overwrite).

    ``excluded_types`` may be the raw setting, one comma-separated text.  A rerun
    over the same input replaces the days it produces with identical
    rows; days it does not produce are left untouched.
    """
    if excluded_types is None or isinstance(excluded_types, str):
        excluded_types = parse_exclusion_setting(excluded_types)
    periods = (
        test_environments
        if isinstance(test_environments, PeriodTable)
        else prepare_test_periods(test_environments, broadcast_max_rows)
    )
    result = daily_activity_frame(
        spark,
        activities_path,
        periods,
        excluded_types=excluded_types,
        from_date=from_date,
        until_date=until_date,
        start_day_folders=start_day_folders,
    )
    write_daily_partitioned(result, output_path, files_per_day=files_per_day)


def _snapshot_periods(spark: SparkSession, tables_dir: str) -> PeriodTable:
    return prepare_test_periods(tables.test_environments_table(spark, tables_dir))


def daily_activity_job(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Run the job over a folder of tables and return the written output read back."""
    out = work_path(spark, "daily-activity")
    run_daily_activity_job(
        spark,
        tables.table_path(tables_dir, "activities"),
        _snapshot_periods(spark, tables_dir),
        out,
        excluded_types=excluded_types,
    )
    return read_daily_folder(spark, out)


def daily_activity_range_job(
    spark: SparkSession,
    tables_dir: str,
    from_date: str | None = "2024-03-10",
    until_date: str | None = "2024-03-31",
    excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES,
) -> DataFrame:
    """The job limited to activities starting on UTC days in ``[from_date, until_date]``."""
    out = work_path(spark, "daily-activity-range")
    run_daily_activity_job(
        spark,
        tables.table_path(tables_dir, "activities"),
        _snapshot_periods(spark, tables_dir),
        out,
        excluded_types=excluded_types,
        from_date=from_date,
        until_date=until_date,
    )
    return read_daily_folder(spark, out)


def daily_activity_result(
    spark: SparkSession,
    tables_dir: str,
    excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES,
    from_date: str | None = None,
    until_date: str | None = None,
) -> DataFrame:
    """The job's aggregate as a lazy DataFrame, without writing it (for reports)."""
    return daily_activity_frame(
        spark,
        tables.table_path(tables_dir, "activities"),
        _snapshot_periods(spark, tables_dir),
        excluded_types=excluded_types,
        from_date=from_date,
        until_date=until_date,
    )


# DuckDB statement of the job's result with the idle type excluded, over views
# named after the tables.  Day arithmetic uses a floor modulo so that instants
# before 1970 fall on the right day.
DAILY_ACTIVITY_JOB_SQL = """
WITH filled AS (
  SELECT environment, userId, coalesce(activityType, 'UNKNOWN') AS activityType, startTimestamp,
         coalesce(endTimestamp,
                  startTimestamp - ((startTimestamp % 86400000) + 86400000) % 86400000 + 86399999)
           AS endTimestamp
  FROM activities
), periods AS (
  SELECT DISTINCT userId, environment,
         CAST(CAST(activeFrom AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000 AS fromMs,
         CAST(CAST(activeUntil AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000 + 86399999 AS untilMs
  FROM test_environments
), kept AS (
  SELECT * FROM filled a
  WHERE a.activityType NOT IN ('IDLE')
    AND NOT EXISTS (
      SELECT 1 FROM periods p
      WHERE p.userId = a.userId AND p.environment = a.environment
        AND (a.startTimestamp BETWEEN p.fromMs AND p.untilMs
             OR a.endTimestamp BETWEEN p.fromMs AND p.untilMs))
)
SELECT strftime(DATE '1970-01-01'
                + CAST((startTimestamp - ((startTimestamp % 86400000) + 86400000) % 86400000)
                       // 86400000 AS INTEGER), '%Y-%m-%d') AS "date",
       userId, environment, activityType,
       CAST(sum(endTimestamp - startTimestamp) AS BIGINT) AS runTimeMs
FROM kept
GROUP BY ALL
"""

DAILY_ACTIVITY_RANGE_JOB_SQL = (
    "SELECT * FROM ("
    + DAILY_ACTIVITY_JOB_SQL
    + ") WHERE \"date\" BETWEEN '2024-03-10' AND '2024-03-31'"
)
