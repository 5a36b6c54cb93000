"""Reports on users and when they are active, over a folder of tables.

All count the activities that the daily job keeps, with the idle type excluded.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import audience, stretches
from daytally.operators.exclusions import keep_activities
from daytally.operators.periods import prepare_test_periods
from daytally.plans.daily import STANDARD_EXCLUDED_TYPES, daily_activity_result
from daytally.plans.statements import CLASSIFIED, DAY, FILLED, PERIODS, day_number, day_text, with_daily
from daytally.schemas import PARTITION_COLUMNS, USER_SKETCH_FOLDER
from daytally.session import work_path
from daytally.sinks.daily import date_partition_columns
from daytally.sources import tables

WEEK_AND_MONTH = {"weeklyUsers": 7, "monthlyUsers": 30}


def kept_activities(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """The filled activities that the daily job counts."""
    rows = tables.activities_table(spark, tables_dir, excluded_types=excluded_types)
    return keep_activities(rows, prepare_test_periods(tables.test_environments_table(spark, tables_dir)), excluded_types)


def peak_concurrent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most users active at once per UTC day and environment, and when that was first so."""
    return stretches.peak_concurrent_users(kept_activities(spark, tables_dir))


def simultaneous_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The times when a user is active in two environments at once."""
    return stretches.simultaneous_environments(kept_activities(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users come back on each day after their first one."""
    return audience.user_retention(kept_activities(spark, tables_dir))


def unusual_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' daily totals that differ from what is usual for them on that weekday."""
    return audience.unusual_daily_totals(daily_activity_result(spark, tables_dir))


def store_user_sketches(kept: DataFrame, folder: str) -> None:
    """Write a summary of the users of each day and environment; days that ``kept`` lacks stay as they are."""
    rows = date_partition_columns(audience.user_sketches(kept)).repartition("date")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITION_COLUMNS).parquet(folder)


def active_users(
    spark: SparkSession,
    folder: str,
    periods: Mapping[str, int] = WEEK_AND_MONTH,
    from_date: str | None = None,
    until_date: str | None = None,
) -> DataFrame:
    """Estimated users of the days up to each date, from stored summaries (see :func:`audience.users_of_last_days`).

    Of a range of dates (inclusive), only the folders of days that count for it are read.
    """
    stored = spark.read.schema(USER_SKETCH_FOLDER).parquet(folder)
    folder_day = F.make_date(*PARTITION_COLUMNS)
    if from_date:
        stored = stored.where(folder_day > F.date_sub(F.lit(from_date).cast("date"), max(periods.values())))
    if until_date:
        stored = stored.where(folder_day <= F.lit(until_date).cast("date"))
    found = audience.users_of_last_days(stored.select("date", "environment", "users"), periods)
    return found.where(F.col("date") >= from_date) if from_date else found


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and monthly active users per environment for every day, from stored daily summaries."""
    folder = work_path(spark, "user-sketches")
    store_user_sketches(kept_activities(spark, tables_dir), folder)
    return active_users(spark, folder)


KEPT = f"""{FILLED}, {PERIODS}, {CLASSIFIED}, kept AS (
  SELECT * FROM classified WHERE reason IS NULL
), spans AS (
  SELECT DISTINCT userId, environment, startTimestamp AS a, endTimestamp AS b FROM kept WHERE endTimestamp > startTimestamp
)"""

# The number of users can only reach a peak when a span or a day starts.
PEAK_CONCURRENT_USERS_SQL = f"""
WITH {KEPT}, moments AS (
  SELECT environment, a AS t FROM spans
  UNION
  SELECT environment, {DAY} * unnest(generate_series({day_number('a')} + 1, {day_number('(b - 1)')})) FROM spans
), counted AS (
  SELECT m.environment, t, count(DISTINCT userId) AS users
  FROM moments m JOIN spans s ON m.environment = s.environment AND a <= t AND t < b GROUP BY ALL
)
SELECT {day_text('t')} AS "date", environment, users AS peakUsers, t AS peakAt FROM counted
QUALIFY row_number() OVER (PARTITION BY {day_number('t')}, environment ORDER BY users DESC, t) = 1"""

SIMULTANEOUS_ENVIRONMENTS_SQL = f"""
WITH {KEPT}, begins AS (
  SELECT *, coalesce(a > max(b) OVER (PARTITION BY userId, environment ORDER BY a, b
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM spans
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY userId, environment ORDER BY a, b) AS n FROM begins
), whole AS (
  SELECT userId, environment, min(a) AS a, max(b) AS b FROM numbered GROUP BY userId, environment, n
)
SELECT x.userId, x.environment AS environmentA, y.environment AS environmentB,
       greatest(x.a, y.a) AS startMs, least(x.b, y.b) AS endMs
FROM whole x JOIN whole y ON x.userId = y.userId AND x.environment < y.environment AND x.a < y.b AND y.a < x.b"""

USER_RETENTION_SQL = f"""
WITH {KEPT}, days AS (
  SELECT DISTINCT userId, {day_number('startTimestamp')} AS d FROM kept
), firsts AS (
  SELECT userId, min(d) AS f FROM days GROUP BY userId
), sizes AS (
  SELECT f, count(*) AS firstUsers FROM firsts GROUP BY f
)
SELECT {day_text(f'f * {DAY}')} AS firstDate, CAST(d - f AS INTEGER) AS daysAfter, count(*) AS users, firstUsers
FROM days JOIN firsts USING (userId) JOIN sizes USING (f) GROUP BY ALL"""

UNUSUAL_DAILY_TOTALS_SQL = with_daily("""
, totals AS (
  SELECT userId, CAST("date" AS DATE) AS d, CAST(sum(runTimeMs) AS BIGINT) AS runTimeMs FROM daily GROUP BY ALL
), pairs AS (
  SELECT t.userId, t.d, t.runTimeMs, b.runTimeMs AS earlier
  FROM totals t JOIN totals b ON t.userId = b.userId AND t.d - b.d BETWEEN 7 AND 56 AND (t.d - b.d) % 7 = 0
), usual AS (
  SELECT *, median(earlier) OVER (PARTITION BY userId, d) AS usualMs, count(*) OVER (PARTITION BY userId, d) AS n FROM pairs
), spread AS (
  SELECT userId, d, runTimeMs, usualMs, median(abs(earlier - usualMs)) AS spreadMs FROM usual WHERE n >= 4 GROUP BY ALL
)
SELECT strftime(d, '%Y-%m-%d') AS "date", userId, runTimeMs, usualMs, spreadMs
FROM spread WHERE abs(runTimeMs - usualMs) > 5 * spreadMs""")

# Exact numbers, which the estimates of monthly_active_users come close to.
EXACT_ACTIVE_USERS_SQL = f"""
WITH {KEPT}, days AS (
  SELECT DISTINCT userId, environment, {day_number('startTimestamp')} AS d FROM kept
)
SELECT {day_text(f'e.d * {DAY}')} AS "date", environment,
       count(DISTINCT userId) FILTER (WHERE days.d > e.d - 7) AS weeklyUsers, count(DISTINCT userId) AS monthlyUsers
FROM (SELECT DISTINCT d FROM days) e JOIN days ON days.d BETWEEN e.d - 29 AND e.d GROUP BY ALL"""
