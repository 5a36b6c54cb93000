"""Reports on what the job keeps, drops and sums, over a folder of tables.

All use the job's rules with the idle type excluded unless stated, and the
test-environment snapshot for the periods.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import exclusions, reports
from daytally.operators.active_time import daily_active_time as active_time
from daytally.operators.normalize import fill_activities
from daytally.operators.periods import PeriodTable, prepare_test_periods
from daytally.plans.daily import STANDARD_EXCLUDED_TYPES, daily_activity_result
from daytally.plans.statements import CLASSIFIED, DAY, FILLED, IN_TEST, PERIODS, day_number, day_text, with_daily
from daytally.sources import tables


def _periods(spark: SparkSession, tables_dir: str) -> PeriodTable:
    return prepare_test_periods(tables.test_environments_table(spark, tables_dir))


def exclude_test_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled activities that no active test period of their user and environment touches."""
    filled = fill_activities(tables.activities_table(spark, tables_dir))
    return exclusions.exclude_test_activity(filled, _periods(spark, tables_dir))


def audit_excluded_activities(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Every activity the job drops, with the reason and, for test activity, the period."""
    return exclusions.audit_excluded_activities(
        tables.activities_table(spark, tables_dir), _periods(spark, tables_dir), excluded_types
    )


def excluded_runtime_by_reason(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Rows and run time left out per day, user, environment, type and reason."""
    return reports.excluded_runtime_by_reason(
        tables.activities_table(spark, tables_dir), _periods(spark, tables_dir), excluded_types
    )


def exclusion_reconciliation(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Per user, input rows accounted for as kept, dropped for type or dropped as test."""
    return reports.exclusion_reconciliation(
        tables.activities_table(spark, tables_dir), _periods(spark, tables_dir), excluded_types
    )


def enclosing_test_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that enclose a whole test period of their user and environment."""
    return reports.enclosing_test_activities(
        tables.activities_table(spark, tables_dir), _periods(spark, tables_dir)
    )


def overlong_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals above 24 hours."""
    return reports.overlong_daily_totals(daily_activity_result(spark, tables_dir))


def daily_active_time(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Time each user was active per day and environment, overlapping activities counted once."""
    rows = tables.activities_table(spark, tables_dir, excluded_types=excluded_types)
    return active_time(exclusions.keep_activities(rows, _periods(spark, tables_dir), excluded_types))


def daily_environment_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run time and active users per environment and type."""
    return reports.daily_environment_runtime(daily_activity_result(spark, tables_dir))


def daily_user_environment_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily run time per user and environment over all kept types."""
    return reports.daily_user_environment_runtime(daily_activity_result(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per UTC day and environment after the exclusions."""
    return reports.approx_daily_active_users(daily_activity_result(spark, tables_dir))


def approx_duration_quantiles(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Approximate median, p90 and p99 of kept durations per environment and type."""
    return reports.approx_duration_quantiles(
        tables.activities_table(spark, tables_dir), _periods(spark, tables_dir), excluded_types
    )


def test_period_impact(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Rows and run time each test period removes from the job's result (zeros included)."""
    return reports.test_period_impact(
        tables.activities_table(spark, tables_dir), _periods(spark, tables_dir), excluded_types
    )


def unmatched_test_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-environment rows naming an environment the user has no activity in."""
    return reports.unmatched_test_environments(
        tables.activities_table(spark, tables_dir), tables.test_environments_table(spark, tables_dir)
    )


EXCLUDE_TEST_ACTIVITY_SQL = f"""
WITH {FILLED}, {PERIODS}
SELECT * FROM filled a WHERE NOT {IN_TEST}"""

AUDIT_EXCLUDED_ACTIVITIES_SQL = f"""
WITH {FILLED}, {PERIODS}, {CLASSIFIED}
SELECT environment, userId, activityType, startTimestamp, endTimestamp, reason,
       CAST(NULL AS VARCHAR) AS activeFrom, CAST(NULL AS VARCHAR) AS activeUntil
FROM classified WHERE reason = 'excluded_type'
UNION ALL
SELECT a.environment, a.userId, a.activityType, a.startTimestamp, a.endTimestamp, a.reason,
       p.activeFrom, p.activeUntil
FROM classified a JOIN periods p
  ON p.userId = a.userId AND p.environment = a.environment
 AND (a.startTimestamp BETWEEN p.fromMs AND p.untilMs OR a.endTimestamp BETWEEN p.fromMs AND p.untilMs)
WHERE a.reason = 'test_environment'"""

EXCLUDED_RUNTIME_BY_REASON_SQL = f"""
WITH {FILLED}, {PERIODS}, {CLASSIFIED}
SELECT {day_text('startTimestamp')} AS "date", userId, environment, activityType, reason,
       count(*) AS rows, CAST(sum(endTimestamp - startTimestamp) AS BIGINT) AS runTimeMs
FROM classified WHERE reason IS NOT NULL
GROUP BY ALL"""

EXCLUSION_RECONCILIATION_SQL = f"""
WITH {FILLED}, {PERIODS}, {CLASSIFIED}
SELECT userId, count(*) AS inputRows,
       count(*) FILTER (WHERE reason = 'excluded_type') AS typeDropped,
       count(*) FILTER (WHERE reason = 'test_environment') AS testDropped,
       count(*) FILTER (WHERE reason IS NULL) AS keptRows,
       CAST(coalesce(sum(endTimestamp - startTimestamp) FILTER (WHERE reason IS NULL), 0) AS BIGINT)
         AS keptRunTimeMs
FROM classified GROUP BY userId"""

ENCLOSING_TEST_ACTIVITIES_SQL = f"""
WITH {FILLED}, {PERIODS}
SELECT a.*, p.activeFrom, p.activeUntil
FROM filled a JOIN periods p
  ON p.userId = a.userId AND p.environment = a.environment
 AND a.startTimestamp < p.fromMs AND a.endTimestamp > p.untilMs"""

OVERLONG_DAILY_TOTALS_SQL = with_daily("SELECT * FROM daily WHERE runTimeMs > 86400000")

DAILY_ENVIRONMENT_RUNTIME_SQL = with_daily(
    """SELECT "date", environment, activityType, CAST(sum(runTimeMs) AS BIGINT) AS runTimeMs,
       count(DISTINCT userId) AS users
FROM daily GROUP BY ALL"""
)

DAILY_USER_ENVIRONMENT_RUNTIME_SQL = with_daily(
    """SELECT "date", userId, environment, CAST(sum(runTimeMs) AS BIGINT) AS runTimeMs,
       count(DISTINCT activityType) AS types
FROM daily GROUP BY ALL"""
)

TEST_PERIOD_IMPACT_SQL = f"""
WITH {FILLED}, {PERIODS}, {CLASSIFIED}
SELECT p.userId, p.environment, p.activeFrom, p.activeUntil, count(a.userId) AS rows,
       CAST(coalesce(sum(a.endTimestamp - a.startTimestamp), 0) AS BIGINT) AS runTimeMs
FROM periods p LEFT JOIN classified a
  ON a.reason = 'test_environment' AND p.userId = a.userId AND p.environment = a.environment
 AND (a.startTimestamp BETWEEN p.fromMs AND p.untilMs OR a.endTimestamp BETWEEN p.fromMs AND p.untilMs)
GROUP BY ALL"""

UNMATCHED_TEST_ENVIRONMENTS_SQL = """
SELECT DISTINCT userId, environment, activeFrom, activeUntil FROM test_environments t
WHERE NOT EXISTS (SELECT 1 FROM activities a WHERE a.userId = t.userId AND a.environment = t.environment)"""

# Cuts activities at midnight; a piece adds what reaches beyond all pieces that start earlier.
DAILY_ACTIVE_TIME_SQL = with_daily(f"""
, days AS (
  SELECT userId, environment, startTimestamp, endTimestamp,
         unnest(generate_series({day_number('startTimestamp')}, {day_number('endTimestamp - 1')})) AS d
  FROM classified WHERE reason IS NULL AND endTimestamp > startTimestamp
), pieces AS (
  SELECT userId, environment, d, greatest(startTimestamp, d * {DAY}) AS a, least(endTimestamp, (d + 1) * {DAY}) AS b
  FROM days
), reached AS (
  SELECT *, max(b) OVER (PARTITION BY userId, environment, d ORDER BY a, b
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM pieces
)
SELECT {day_text(f'd * {DAY}')} AS "date", userId, environment, CAST(sum(b - a) AS BIGINT) AS runTimeMs,
       CAST(sum(greatest(0, b - greatest(a, coalesce(covered, a)))) AS BIGINT) AS activeMs
FROM reached GROUP BY ALL""")
