"""Building blocks of the DuckDB statements that state what each report returns.

The statements run over views named after the tables and serve as
independent checks of the Spark plans.  Day arithmetic uses a floor modulo,
so instants before 1970 fall on the right UTC day.
"""

DAY = 86400000


def day_start(expr: str) -> str:
    """First millisecond of the UTC day of an epoch-millisecond expression."""
    return f"({expr} - ((({expr}) % {DAY}) + {DAY}) % {DAY})"


def day_end(expr: str) -> str:
    return f"({day_start(expr)} + {DAY - 1})"


def day_number(expr: str) -> str:
    return f"({day_start(expr)} // {DAY})"


def day_text(expr: str) -> str:
    """``yyyy-MM-dd`` of the UTC day of an epoch-millisecond expression."""
    return f"strftime(DATE '1970-01-01' + CAST({day_number(expr)} AS INTEGER), '%Y-%m-%d')"


def date_ms(text: str) -> str:
    """UTC midnight of a ``yyyy-MM-dd`` text as epoch milliseconds."""
    return f"(CAST(CAST({text} AS DATE) - DATE '1970-01-01' AS BIGINT) * {DAY})"


FILLED = f"""filled AS (
  SELECT environment, userId, coalesce(activityType, 'UNKNOWN') AS activityType, startTimestamp,
         coalesce(endTimestamp, {day_end('startTimestamp')}) AS endTimestamp
  FROM activities)"""

PERIODS = f"""periods AS (
  SELECT DISTINCT userId, environment, activeFrom, activeUntil,
         {date_ms('activeFrom')} AS fromMs,
         {date_ms('activeUntil')} + {DAY - 1} AS untilMs
  FROM test_environments)"""

IN_TEST = """EXISTS (
      SELECT 1 FROM periods p
      WHERE p.userId = a.userId AND p.environment = a.environment
        AND (a.startTimestamp BETWEEN p.fromMs AND p.untilMs
             OR a.endTimestamp BETWEEN p.fromMs AND p.untilMs))"""

# Filled activities with the job's drop reason under the idle exclusion.
CLASSIFIED = f"""classified AS (
  SELECT a.*,
         CASE WHEN a.activityType IN ('IDLE') THEN 'excluded_type'
              WHEN {IN_TEST} THEN 'test_environment' END AS reason
  FROM filled a)"""

DAILY_IDLE_EXCLUDED = f"""daily AS (
  SELECT {day_text('startTimestamp')} AS "date", userId, environment, activityType,
         CAST(sum(endTimestamp - startTimestamp) AS BIGINT) AS runTimeMs
  FROM classified WHERE reason IS NULL
  GROUP BY ALL)"""


DAILY_CTES = f"{FILLED}, {PERIODS}, {CLASSIFIED}, {DAILY_IDLE_EXCLUDED}"


def with_daily(select: str) -> str:
    """A statement over ``daily``: the job's result with the idle type excluded."""
    return f"WITH {DAILY_CTES}\n{select}"
