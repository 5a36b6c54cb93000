"""The daily job over activities that arrive in numbered deliveries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.time import day_number, day_number_to_text, duration_ms
from daytally.operators.exclusions import exclude_activity_types, exclude_test_activity
from daytally.operators.normalize import close_open_activities
from daytally.operators.periods import PeriodTable, prepare_test_periods
from daytally.plans.daily import STANDARD_EXCLUDED_TYPES
from daytally.plans.statements import CLASSIFIED, PERIODS, day_end, day_text
from daytally.schemas import ACTIVITY_COLUMNS
from daytally.session import work_path
from daytally.sinks.deliveries import apply_delivery, read_delivery_shares, total_changes
from daytally.sinks.history import add_delivery, read_activity_history
from daytally.sources import tables


def daily_totals_by_delivery(
    delivered: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """The job's daily sum of each delivery's own rows."""
    typed = exclude_activity_types(delivered, excluded_types)
    kept = exclude_test_activity(close_open_activities(typed), periods)
    sums = kept.groupBy(
        "delivery", day_number("startTimestamp").alias("_day"), "userId", "environment", "activityType"
    ).agg(F.sum(duration_ms("startTimestamp", "endTimestamp")).alias("runTimeMs"))
    return sums.withColumn("date", day_number_to_text("_day")).drop("_day")


def apply_deliveries(
    spark: SparkSession,
    delivered: DataFrame,
    periods: PeriodTable,
    folder: str,
    excluded_types: Iterable[str] = (),
) -> None:
    """Apply all deliveries in ascending order to the daily folder.

    The activities are read and summed once for all deliveries.
    """
    staged = work_path(spark, "delivery-totals")
    daily_totals_by_delivery(delivered, periods, excluded_types).write.partitionBy("delivery").parquet(staged)
    totals = spark.read.parquet(staged)
    for row in totals.select("delivery").distinct().orderBy("delivery").collect():
        apply_delivery(spark, folder, row["delivery"], totals.where(F.col("delivery") == row["delivery"]))


def daily_total_changes(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Keep a daily folder current over all deliveries; return every total that each of them changed."""
    folder = work_path(spark, "delivered-days")
    periods = prepare_test_periods(tables.test_environments_table(spark, tables_dir))
    apply_deliveries(spark, tables.activity_deliveries_table(spark, tables_dir), periods, folder, excluded_types)
    return total_changes(read_delivery_shares(spark, folder))


def activity_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all deliveries in ascending order to one history of activities; returns the history."""
    records = spark.read.parquet(tables.table_path(tables_dir, "activity_deliveries"))
    folder = work_path(spark, "activity-history")
    for row in records.select("delivery").distinct().orderBy("delivery").collect():
        add_delivery(spark, folder, row["delivery"], records.where(F.col("delivery") == row["delivery"]))
    return read_activity_history(spark, folder).select("record_id", "delivery", *ACTIVITY_COLUMNS)


ACTIVITY_HISTORY_JOB_SQL = """
SELECT record_id, delivery, environment, userId, activityType, startTimestamp, endTimestamp FROM activity_deliveries
QUALIFY row_number() OVER (PARTITION BY environment, userId, activityType, startTimestamp, endTimestamp
                           ORDER BY delivery, record_id) = 1"""

DAILY_TOTAL_CHANGES_SQL = f"""
WITH filled AS (
  SELECT delivery, environment, userId, coalesce(activityType, 'UNKNOWN') AS activityType, startTimestamp,
         coalesce(endTimestamp, {day_end('startTimestamp')}) AS endTimestamp
  FROM activity_deliveries
), {PERIODS}, {CLASSIFIED}, sums AS (
  SELECT delivery, {day_text('startTimestamp')} AS "date", userId, environment, activityType,
         sum(endTimestamp - startTimestamp) AS added
  FROM classified WHERE reason IS NULL GROUP BY ALL
), history AS (
  SELECT *, sum(added) OVER (PARTITION BY "date", userId, environment, activityType ORDER BY delivery) AS total
  FROM sums
), changes AS (
  SELECT *, lag(total) OVER (PARTITION BY "date", userId, environment, activityType ORDER BY delivery) AS before
  FROM history
)
SELECT delivery, "date", userId, environment, activityType,
       CAST(before AS BIGINT) AS oldRunTimeMs, CAST(total AS BIGINT) AS newRunTimeMs
FROM changes WHERE before IS DISTINCT FROM total"""
