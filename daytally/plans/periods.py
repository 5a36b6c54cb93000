"""Steps and checks over the test-environment snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import periods
from daytally.plans.statements import DAY, date_ms
from daytally.sources import tables


def period_start_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct test period with the first UTC millisecond of activeFrom."""
    return periods.period_start_ms(tables.test_environments_table(spark, tables_dir))


def period_end_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct test period with the last UTC millisecond of activeUntil."""
    return periods.period_end_ms(tables.test_environments_table(spark, tables_dir))


def test_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct test period with inclusive epoch-millisecond bounds."""
    return periods.test_period_bounds(tables.test_environments_table(spark, tables_dir))


def invalid_test_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows that would fail the job or whose period is empty."""
    return periods.invalid_test_periods(tables.test_environments_table(spark, tables_dir))


def overlapping_test_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test periods that overlap another period of the same user."""
    return periods.overlapping_test_periods(tables.test_environments_table(spark, tables_dir))


PERIOD_START_MS_SQL = f"""
SELECT DISTINCT userId, environment, activeFrom, activeUntil, {date_ms('activeFrom')} AS fromMs
FROM test_environments"""

PERIOD_END_MS_SQL = f"""
SELECT DISTINCT userId, environment, activeFrom, activeUntil,
       {date_ms('activeUntil')} + {DAY - 1} AS untilMs
FROM test_environments"""

TEST_PERIOD_BOUNDS_SQL = f"""
SELECT DISTINCT userId, environment, activeFrom, activeUntil,
       {date_ms('activeFrom')} AS fromMs, {date_ms('activeUntil')} + {DAY - 1} AS untilMs
FROM test_environments"""

_STRICT = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL"

INVALID_TEST_PERIODS_SQL = f"""
SELECT * FROM (
  SELECT userId, environment, activeFrom, activeUntil,
         CASE WHEN activeFrom IS NULL OR activeUntil IS NULL
                   OR NOT ({_STRICT.format(c='activeFrom')})
                   OR NOT ({_STRICT.format(c='activeUntil')}) THEN 'bad_date'
              WHEN CAST(activeUntil AS DATE) < CAST(activeFrom AS DATE) THEN 'reversed' END AS reason
  FROM test_environments)
WHERE reason IS NOT NULL"""

OVERLAPPING_TEST_PERIODS_SQL = f"""
WITH p AS (
  SELECT DISTINCT userId, environment, activeFrom, activeUntil,
         {date_ms('activeFrom')} AS fromMs, {date_ms('activeUntil')} + {DAY - 1} AS untilMs
  FROM test_environments
), v AS (SELECT * FROM p WHERE untilMs >= fromMs)
SELECT a.userId, a.environment, a.activeFrom, a.activeUntil,
       bool_or(b.environment IS NOT DISTINCT FROM a.environment) AS sameEnvironment
FROM v a JOIN v b
  ON a.userId = b.userId AND a.fromMs <= b.untilMs AND b.fromMs <= a.untilMs
 AND NOT (a.environment IS NOT DISTINCT FROM b.environment AND a.activeFrom = b.activeFrom
          AND a.activeUntil = b.activeUntil)
GROUP BY ALL"""
