"""Test environments resolved from captured lookup responses, and the job that uses them.

The resolved table is written once under the shared folder and read back, so
later actions, reruns and task retries use the stored answers instead of
resolving (or, with a live service, calling) again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.columns import fail_when
from daytally.functions.time import date_end_ms, date_start_ms, strict_date
from daytally.functions.types import parse_exclusion_setting
from daytally.operators.exclusions import exclude_activity_types
from daytally.operators.periods import PERIOD_COLUMNS, PeriodTable, prepare_test_periods
from daytally.plans.daily import STANDARD_EXCLUDED_TYPES, run_daily_activity_job
from daytally.session import work_path
from daytally.sinks.daily import read_daily_folder
from daytally.plans.statements import CLASSIFIED, DAILY_IDLE_EXCLUDED, FILLED
from daytally.sources import lookups, tables


def decisions_table(spark: SparkSession, lookups_df: DataFrame, name: str = "lookup-decisions") -> DataFrame:
    """Decide every looked-up user once and keep the result as a written table."""
    path = work_path(spark, name)
    lookups.decide_lookups(lookups_df).write.parquet(path)
    return spark.read.parquet(path)


def needed_periods(activities: DataFrame, decisions: DataFrame, excluded_types: Iterable[str]) -> DataFrame:
    """Test periods of the users the job needs: those with a row surviving the type filter.

    A needed user with no attempt, or with no deciding attempt, fails the job
    with an error naming the user.
    """
    needed = exclude_activity_types(activities.select("userId", "activityType"), excluded_types)
    users = needed.select("userId").distinct()
    joined = users.join(decisions, "userId", "left")
    found = fail_when(
        F.col("request_id").isNull(), lookups.unresolved_message(F.col("userId")), F.col("found")
    )
    return joined.where(found).select(*PERIOD_COLUMNS)


def lookup_test_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each looked-up user's deciding answer: status, body, attempts used and found."""
    return lookups.resolve_lookups(tables.env_lookups_table(spark, tables_dir))


def parse_test_environments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed bodies of the successful (2xx) lookup responses."""
    raw = tables.env_lookups_table(spark, tables_dir)
    ok = raw.where(F.col("status").between(200, 299))
    return lookups.parse_bodies(ok).select(
        "request_id", "userId", "outcome", "environment", "activeFrom", "activeUntil", "bodyUserId"
    )


def lookup_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and deciding answers per HTTP status (null meaning a timeout)."""
    raw = tables.env_lookups_table(spark, tables_dir)
    per_status = raw.groupBy("status").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("userId").alias("users")
    )
    decided = (
        lookups.decide_lookups(raw)
        .where(F.col("request_id").isNotNull())
        .groupBy(F.col("status").alias("_status"))
        .agg(
            F.count(F.lit(1)).alias("deciding"),
            F.count(F.when(F.col("found"), F.lit(1))).alias("found"),
        )
    )
    joined = per_status.join(decided, per_status["status"].eqNullSafe(decided["_status"]), "left")
    return joined.select(
        "status",
        "attempts",
        "users",
        F.coalesce("deciding", F.lit(0)).alias("deciding"),
        F.coalesce("found", F.lit(0)).alias("found"),
    )


def unresolved_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose attempts never reached a deciding answer (these fail the job)."""
    decided = lookups.decide_lookups(tables.env_lookups_table(spark, tables_dir))
    return decided.where(F.col("request_id").isNull()).select(
        "userId", F.col("attemptRows").alias("attempts"), "lastStatus"
    )


def lookup_body_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciding answers with an environment whose body names another user, or none."""
    decided = lookups.decide_lookups(tables.env_lookups_table(spark, tables_dir))
    mismatch = F.col("bodyUserId").isNull() | (F.col("bodyUserId") != F.col("userId"))
    return decided.where(F.col("found") & mismatch).select(
        "request_id", "userId", "bodyUserId", "environment"
    )


def snapshot_lookup_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose snapshot periods differ from the period their lookups resolved to."""
    snapshot = (
        tables.test_environments_table(spark, tables_dir)
        .groupBy("userId")
        .agg(F.sort_array(F.collect_set(F.struct("environment", "activeFrom", "activeUntil"))).alias("_s"))
    )
    decided = lookups.decide_lookups(tables.env_lookups_table(spark, tables_dir)).select(
        F.col("userId").alias("_lu"),
        F.when(
            F.coalesce(F.col("found"), F.lit(False)),
            F.array(F.struct("environment", "activeFrom", "activeUntil")),
        )
        .otherwise(F.array().cast("array<struct<environment:string,activeFrom:string,activeUntil:string>>"))
        .alias("_l"),
    )
    joined = snapshot.join(decided, snapshot["userId"] == decided["_lu"], "full_outer")
    s_set = F.coalesce(F.to_json("_s"), F.lit("[]"))
    l_set = F.coalesce(F.to_json("_l"), F.lit("[]"))
    return joined.where(s_set != l_set).select(
        F.coalesce("userId", "_lu").alias("userId"),
        F.coalesce(F.size("_s"), F.lit(0)).cast("int").alias("snapshotPeriods"),
        F.coalesce(F.size("_l"), F.lit(0)).cast("int").alias("lookupPeriods"),
        F.col("userId").isNotNull().alias("inSnapshot"),
        F.col("_lu").isNotNull().alias("inLookups"),
    )


def test_environment_dimension(decisions: DataFrame) -> DataFrame:
    """Typed dimension of resolved periods; unresolved users and bad dates fail."""
    missing = F.col("request_id").isNull()
    found = fail_when(missing, lookups.unresolved_message(F.col("userId")), F.col("found"))
    rows = decisions.where(found)
    bad = strict_date("activeFrom").isNull() | strict_date("activeUntil").isNull()
    msg = F.concat(
        F.lit("resolved test environment of user "),
        F.col("userId"),
        F.lit(" has a missing or malformed date"),
    )
    start = fail_when(bad, msg, strict_date("activeFrom"))
    end = fail_when(bad, msg, strict_date("activeUntil"))
    return rows.select(
        "userId",
        "environment",
        start.alias("activeFrom"),
        end.alias("activeUntil"),
        date_start_ms(start).alias("fromMs"),
        date_end_ms(end).alias("untilMs"),
    )


def test_environment_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve lookups into the typed test-environment dimension and write it.

    The per-user decisions (with their deciding status) are kept as their own
    table, so misses such as 401 or 429 can be counted later.
    """
    decisions = decisions_table(spark, tables.env_lookups_table(spark, tables_dir))
    out = work_path(spark, "test-environments")
    test_environment_dimension(decisions).write.parquet(out)
    return spark.read.parquet(out)


def run_service_job(
    spark: SparkSession,
    transport: lookups.Transport,
    activities_path: str = "data/",
    output_path: str = "output/daily-activity",
    excluded_types: str | None = None,
    answers_path: str = "output/test-environment-answers",
    **calls,
) -> None:
    """The daily job against the live test-environment service, from raw settings to written days.

    ``transport`` makes one call, such as ``lookups.http_transport(base_url)``.  Each
    user with an activity of a type that is not excluded is asked for once; the
    answers stay in ``answers_path``, where a rerun finds them.  ``excluded_types`` is
    the comma-separated setting.  ``calls`` goes to :func:`lookups.fetch_lookups`.
    """
    excluded = parse_exclusion_setting(excluded_types)
    activities = tables.scan_activities(spark, activities_path)
    users = exclude_activity_types(activities, excluded).select("userId").distinct()
    attempts = lookups.fetch_and_store_lookups(spark, users, transport, answers_path, **calls)
    periods_path = work_path(spark, "service-test-periods")
    needed_periods(activities, decisions_table(spark, attempts), excluded).write.parquet(periods_path)
    periods = prepare_test_periods(spark.read.parquet(periods_path))
    run_daily_activity_job(spark, activities_path, periods, output_path, excluded_types=excluded)


def periods_from_lookups(spark: SparkSession, tables_dir: str, excluded_types: Iterable[str]) -> PeriodTable:
    """The test periods of the users the job needs, from the resolved lookup answers."""
    decisions = decisions_table(spark, tables.env_lookups_table(spark, tables_dir))
    periods_path = work_path(spark, "needed-test-periods")
    activities = tables.activities_table(spark, tables_dir)
    needed_periods(activities, decisions, excluded_types).write.parquet(periods_path)
    return prepare_test_periods(spark.read.parquet(periods_path))


def daily_activity_job_from_lookups(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """The daily job with test periods taken from the resolved lookup answers."""
    periods = periods_from_lookups(spark, tables_dir, excluded_types)
    out = work_path(spark, "daily-activity-from-lookups")
    activities_path = tables.table_path(tables_dir, "activities")
    run_daily_activity_job(spark, activities_path, periods, out, excluded_types=excluded_types)
    return read_daily_folder(spark, out)


# DuckDB statements over a view named env_lookups (and test_environments,
# activities where used).  ``judged`` marks the deciding attempts.
LOOKUP_CTES = """parsed AS (
  SELECT *,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN
                CASE WHEN json_type(body) = 'OBJECT'
                          AND coalesce(json_type(body, '$.environment') = 'VARCHAR', false)
                          AND coalesce(json_type(body, '$.activeFrom') = 'VARCHAR', false)
                          AND coalesce(json_type(body, '$.activeUntil') = 'VARCHAR', false) THEN 'row'
                     WHEN json_type(body) = 'NULL' THEN 'none'
                     ELSE 'malformed' END
              ELSE 'malformed' END AS outcome
  FROM env_lookups
), fields AS (
  SELECT *,
         CASE WHEN outcome = 'row' THEN json_extract_string(body, '$.environment') END AS environment,
         CASE WHEN outcome = 'row' THEN json_extract_string(body, '$.activeFrom') END AS activeFrom,
         CASE WHEN outcome = 'row' THEN json_extract_string(body, '$.activeUntil') END AS activeUntil,
         CASE WHEN outcome = 'row' AND coalesce(json_type(body, '$.userId') = 'VARCHAR', false)
              THEN json_extract_string(body, '$.userId') END AS bodyUserId
  FROM parsed
), judged AS (
  SELECT *,
         coalesce((status BETWEEN 400 AND 499
                   OR (status BETWEEN 200 AND 299 AND outcome IN ('row', 'none'))) AND attempt <= 100,
                  false) AS deciding,
         coalesce(status BETWEEN 200 AND 299 AND outcome = 'row' AND attempt <= 100, false) AS found
  FROM fields
), decided AS (
  -- arg_min/arg_max skip null values, so whole attempts are picked as structs.
  SELECT userId, attemptRows, last.status AS lastStatus, decidingRows,
         d.attempt, d.request_id, d.status, d.body, d.found, d.environment, d.activeFrom,
         d.activeUntil, d.bodyUserId
  FROM (
    SELECT userId, count(*) AS attemptRows,
           arg_max({'status': status}, attempt) AS last,
           count(*) FILTER (WHERE deciding) AS decidingRows,
           arg_min({'attempt': attempt, 'request_id': request_id, 'status': status, 'body': body,
                    'found': found, 'environment': environment, 'activeFrom': activeFrom,
                    'activeUntil': activeUntil, 'bodyUserId': bodyUserId}, attempt)
             FILTER (WHERE deciding) AS d
  FROM judged GROUP BY userId)
)"""

LOOKUP_TEST_ENVIRONMENTS_SQL = f"""
WITH {LOOKUP_CTES}
SELECT userId, status, body, CAST(attempt AS INTEGER) AS attempts, found FROM decided"""

PARSE_TEST_ENVIRONMENTS_SQL = f"""
WITH {LOOKUP_CTES}
SELECT request_id, userId, outcome, environment, activeFrom, activeUntil, bodyUserId
FROM fields WHERE status BETWEEN 200 AND 299"""

LOOKUP_STATUS_SUMMARY_SQL = f"""
WITH {LOOKUP_CTES}
SELECT a.status, a.attempts, a.users, coalesce(d.deciding, 0) AS deciding, coalesce(d.found, 0) AS found
FROM (SELECT status, count(*) AS attempts, count(DISTINCT userId) AS users FROM env_lookups GROUP BY status) a
LEFT JOIN (SELECT status, count(*) AS deciding, count(*) FILTER (WHERE found) AS found
           FROM decided WHERE decidingRows > 0 GROUP BY status) d
  ON a.status IS NOT DISTINCT FROM d.status"""

UNRESOLVED_LOOKUPS_SQL = f"""
WITH {LOOKUP_CTES}
SELECT userId, attemptRows AS attempts, lastStatus FROM decided WHERE decidingRows = 0"""

LOOKUP_BODY_MISMATCH_SQL = f"""
WITH {LOOKUP_CTES}
SELECT request_id, userId, bodyUserId, environment FROM decided
WHERE found AND (bodyUserId IS NULL OR bodyUserId <> userId)"""

SNAPSHOT_LOOKUP_MISMATCH_SQL = f"""
WITH {LOOKUP_CTES}, snap AS (
  SELECT userId, count(DISTINCT (environment, activeFrom, activeUntil)) AS n,
         any_value(environment) AS environment, any_value(activeFrom) AS activeFrom,
         any_value(activeUntil) AS activeUntil
  FROM (SELECT DISTINCT userId, environment, activeFrom, activeUntil FROM test_environments)
  GROUP BY userId
), joined AS (
  SELECT coalesce(s.userId, d.userId) AS userId, coalesce(s.n, 0) AS sn,
         CASE WHEN coalesce(d.found, false) THEN 1 ELSE 0 END AS ln,
         s.userId IS NOT NULL AS inSnapshot, d.userId IS NOT NULL AS inLookups,
         s.environment IS NOT DISTINCT FROM d.environment
           AND s.activeFrom IS NOT DISTINCT FROM d.activeFrom
           AND s.activeUntil IS NOT DISTINCT FROM d.activeUntil AS samePeriod
  FROM snap s FULL OUTER JOIN decided d ON s.userId = d.userId
)
SELECT userId, CAST(sn AS INTEGER) AS snapshotPeriods, CAST(ln AS INTEGER) AS lookupPeriods,
       inSnapshot, inLookups
FROM joined
WHERE NOT ((sn = 0 AND ln = 0) OR (sn = 1 AND ln = 1 AND samePeriod))"""

TEST_ENVIRONMENT_LOOKUP_JOB_SQL = f"""
WITH {LOOKUP_CTES}
SELECT userId, environment, CAST(activeFrom AS DATE) AS activeFrom, CAST(activeUntil AS DATE) AS activeUntil,
       CAST(CAST(activeFrom AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000 AS fromMs,
       CAST(CAST(activeUntil AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000 + 86399999 AS untilMs
FROM decided WHERE found"""

DAILY_ACTIVITY_JOB_FROM_LOOKUPS_SQL = f"""
WITH {LOOKUP_CTES}, {FILLED}, periods AS (
  SELECT DISTINCT userId, environment, activeFrom, activeUntil,
         CAST(CAST(activeFrom AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000 AS fromMs,
         CAST(CAST(activeUntil AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000 + 86399999 AS untilMs
  FROM decided WHERE found
), {CLASSIFIED}, {DAILY_IDLE_EXCLUDED}
SELECT * FROM daily"""
