"""Working with stored daily aggregates: output shape, layout, merging and drift.

The in-place maintenance steps (upsert, duplicate repair, compaction) live in
:mod:`daytally.sinks.maintenance` and take the folder to maintain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.time import strict_date
from daytally.operators.aggregates import daily_runtime as sum_daily_runtime
from daytally.operators.aggregates import merge_daily_runtime as merge_tables
from daytally.operators.aggregates import project_daily_aggregate as project
from daytally.operators.normalize import fill_activities
from daytally.plans.daily import daily_activity_result
from daytally.plans.statements import DAILY_CTES, FILLED, day_text
from daytally.schemas import DAILY_KEY
from daytally.session import materialize, work_path
from daytally.sinks import daily as sink
from daytally.sinks.maintenance import upsert_days
from daytally.sources import tables

# The check setting of the size-capped writer: rows per file.
DEFAULT_ROWS_PER_FILE = 5000

# A table of dates is broadcast only up to this many rows (about 270 years of days).
MAX_BROADCAST_DATES = 100_000


def project_daily_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored aggregates in the output record's shape; a null field fails."""
    return project(tables.activity_rollups_table(spark, tables_dir))


def date_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored aggregates with the zero-padded year, month and day of their date."""
    return sink.date_partition_columns(tables.activity_rollups_table(spark, tables_dir))


def cluster_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored aggregates arranged so that all rows of a date share one partition."""
    return sink.cluster_by_date(tables.activity_rollups_table(spark, tables_dir))


def write_daily_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stored aggregates to a fresh day-partitioned folder and read them back."""
    out = work_path(spark, "daily-partitioned")
    sink.write_daily_partitioned(tables.activity_rollups_table(spark, tables_dir), out)
    return sink.read_daily_folder(spark, out)


def write_size_capped(
    spark: SparkSession, tables_dir: str, max_rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Write stored aggregates with at most ``max_rows_per_file`` rows per file; read back."""
    out = work_path(spark, "daily-size-capped")
    sink.write_size_capped(tables.activity_rollups_table(spark, tables_dir), out, max_rows_per_file)
    return sink.read_daily_folder(spark, out)


def merge_daily_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored aggregates merged with a fresh daily sum of the activities."""
    fresh = sum_daily_runtime(fill_activities(tables.activities_table(spark, tables_dir)))
    return merge_tables(tables.activity_rollups_table(spark, tables_dir), fresh)


def stored_totals(rollups: DataFrame) -> DataFrame:
    """Stored aggregates summed per key after dropping exact copies.

    Within one key, distinct rows differ only in their run time, so the sum
    over distinct rows is ``sum(DISTINCT runTimeMs)``: one exchange on the key
    instead of a ``distinct()`` followed by a second grouping.
    """
    return rollups.groupBy(*DAILY_KEY).agg(F.sum_distinct("runTimeMs").alias("oldRunTimeMs"))


def rollup_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose stored total differs from a fresh run, on dates both sides cover.

    The fresh run reads only activities within the range of the stored dates.  Its
    result is written once to the shared folder because it is read twice: for its
    keys and for its set of dates.
    """
    rollups = tables.activity_rollups_table(spark, tables_dir)
    first, last = rollups.select(strict_date("date").cast("string").alias("d")).agg(F.min("d"), F.max("d")).first()
    new = materialize(
        spark,
        daily_activity_result(spark, tables_dir, from_date=first, until_date=last).withColumnRenamed("runTimeMs", "newRunTimeMs"),
        "fresh-daily-activity",
    )
    common_dates = materialize(
        spark,
        rollups.select("date").distinct().join(new.select("date").distinct(), "date"),
        "drift-dates",
    )
    # One row per day both sides cover: broadcast once its count is known small.
    if common_dates.count() <= MAX_BROADCAST_DATES:
        common_dates = F.broadcast(common_dates)
    old = stored_totals(rollups.join(common_dates, "date", "left_semi"))
    new = new.join(common_dates, "date", "left_semi")
    differing = old.join(new, list(DAILY_KEY), "full_outer").where(
        ~F.col("oldRunTimeMs").eqNullSafe(F.col("newRunTimeMs"))
    )
    return differing.select(*DAILY_KEY, "oldRunTimeMs", "newRunTimeMs")


def upsert_daily_activity(spark: SparkSession, folder: str, tables_dir: str) -> None:
    """Upsert a fresh daily job result into an existing aggregate folder, whole days at a time."""
    upsert_days(spark, folder, daily_activity_result(spark, tables_dir))


ROLLUP_COLUMNS_SQL = "SELECT date, userId, environment, activityType, runTimeMs FROM activity_rollups"

PROJECT_DAILY_AGGREGATE_SQL = ROLLUP_COLUMNS_SQL
CLUSTER_BY_DATE_SQL = ROLLUP_COLUMNS_SQL
WRITE_DAILY_PARTITIONED_SQL = ROLLUP_COLUMNS_SQL
WRITE_SIZE_CAPPED_SQL = ROLLUP_COLUMNS_SQL

DATE_PARTITION_COLUMNS_SQL = """
SELECT *, lpad(split_part("date", '-', 1), 4, '0') AS year,
       lpad(split_part("date", '-', 2), 2, '0') AS month,
       lpad(split_part("date", '-', 3), 2, '0') AS day
FROM activity_rollups"""

MERGE_DAILY_RUNTIME_SQL = f"""
WITH {FILLED}, fresh AS (
  SELECT {day_text('startTimestamp')} AS "date", userId, environment, activityType,
         endTimestamp - startTimestamp AS runTimeMs
  FROM filled
  UNION ALL
  SELECT "date", userId, environment, activityType, runTimeMs FROM activity_rollups)
SELECT "date", userId, environment, activityType, CAST(sum(runTimeMs) AS BIGINT) AS runTimeMs
FROM fresh GROUP BY ALL"""

ROLLUP_DRIFT_SQL = f"""
WITH {DAILY_CTES}, old AS (
  SELECT "date", userId, environment, activityType, CAST(sum(runTimeMs) AS BIGINT) AS oldRunTimeMs
  FROM (SELECT DISTINCT * FROM activity_rollups) GROUP BY ALL
), common AS (
  SELECT DISTINCT "date" FROM old INTERSECT SELECT DISTINCT "date" FROM daily
)
SELECT coalesce(o."date", n."date") AS "date", coalesce(o.userId, n.userId) AS userId,
       coalesce(o.environment, n.environment) AS environment,
       coalesce(o.activityType, n.activityType) AS activityType,
       o.oldRunTimeMs, n.runTimeMs AS newRunTimeMs
FROM (SELECT * FROM old WHERE "date" IN (SELECT "date" FROM common)) o
FULL OUTER JOIN (SELECT * FROM daily WHERE "date" IN (SELECT "date" FROM common)) n
  ON o."date" = n."date" AND o.userId = n.userId AND o.environment = n.environment
 AND o.activityType = n.activityType
WHERE o.oldRunTimeMs IS DISTINCT FROM n.runTimeMs"""
