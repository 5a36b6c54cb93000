"""Restate published daily totals when test periods change after publication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.time import day_number, day_number_to_text
from daytally.operators.aggregates import daily_activity
from daytally.operators.exclusions import DAY_PAIR_KEY, day_pair_condition, exclude_activity_types, with_day_pair
from daytally.operators.normalize import fill_activities
from daytally.operators.periods import PeriodTable, prepare_test_periods
from daytally.plans.daily import DAILY_ACTIVITY_JOB_SQL, STANDARD_EXCLUDED_TYPES, run_daily_activity_job
from daytally.plans.lookups import DAILY_ACTIVITY_JOB_FROM_LOOKUPS_SQL, periods_from_lookups
from daytally.schemas import DAILY_AGGREGATE_COLUMNS, DAILY_KEY
from daytally.session import materialize, work_path
from daytally.sinks.daily import read_daily_folder
from daytally.sinks.maintenance import stage_days
from daytally.sinks.swaps import finish_stopped_runs, swap_days
from daytally.sources import tables

TOUCHED_KEY = ["_day", "userId", "environment"]


def changed_periods(old: PeriodTable, new: PeriodTable) -> PeriodTable:
    """The periods that only one of two tables has."""
    sides = old.bounds.withColumn("_new", F.lit(0)).unionByName(new.bounds.withColumn("_new", F.lit(1)))
    columns = [c for c in sides.columns if c != "_new"]
    alone = sides.groupBy(*columns).agg(F.count_distinct("_new").alias("_sides")).where("_sides = 1").drop("_sides")
    alone = materialize(sides.sparkSession, alone, "changed-periods")
    rows = alone.count()
    return PeriodTable(alone, rows, rows <= old.broadcast_max_rows, old.broadcast_max_rows)


def _touched(activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str]) -> DataFrame:
    """Start day, user and environment of the activities that a period can drop."""
    keys = with_day_pair(fill_activities(exclude_activity_types(activities, excluded_types))).select(*DAY_PAIR_KEY)
    side = periods.join_side()
    keys = keys if periods.broadcast else keys.distinct()
    found = keys.join(side, day_pair_condition(side), "left_semi")
    return found.select(F.col("_startDay").alias("_day"), "userId", "environment").distinct()


def restate_days(
    spark: SparkSession,
    activities_path: str,
    old: PeriodTable,
    new: PeriodTable,
    folder: str,
    excluded_types: Iterable[str] = (),
) -> DataFrame:
    """Bring a published daily folder from the ``old`` test periods up to the ``new`` ones.

    The changed periods are traced to the users, environments and start days of
    the activities they touch.  Only these are totalled again and compared with the
    published totals.  Only the folders of days with a different total are
    replaced, all others stay as they are; restating again changes nothing.

    Returns every total that changed: date, userId, environment, activityType,
    oldRunTimeMs and newRunTimeMs (null where there is none).
    """
    finish_stopped_runs(spark, folder)
    changed = changed_periods(old, new)
    last = changed.rows_with_bounds.agg(F.max("untilMs")).first()[0]
    earlier = tables.scan_activities(spark, activities_path, start_ms_until=(last or 0) + 1, excluded_types=excluded_types)
    earlier = earlier if changed.rows else earlier.limit(0)
    touched = materialize(spark, _touched(earlier, changed, excluded_types), "touched-days")
    days = sorted(row["_day"] for row in touched.select("_day").distinct().collect())
    if touched.count() <= old.broadcast_max_rows:
        touched = F.broadcast(touched)

    first, end = (days[0], days[-1]) if days else (0, -1)
    again = tables.scan_activities_for_days(spark, activities_path, first, end, excluded_types=excluded_types)
    again = again.withColumn("_day", day_number("startTimestamp")).join(touched, TOUCHED_KEY, "left_semi").drop("_day")
    totals = daily_activity(again, new, excluded_types).withColumnRenamed("runTimeMs", "newRunTimeMs")

    published = read_daily_folder(spark, folder, with_partitions=True)
    published = published.where(F.make_date("year", "month", "day").isin([F.date_from_unix_date(F.lit(day)) for day in days]))
    published = published.select(*DAILY_AGGREGATE_COLUMNS).join(
        touched.withColumn("date", day_number_to_text("_day")), ["date", "userId", "environment"], "left_semi"
    )
    both = published.withColumnRenamed("runTimeMs", "oldRunTimeMs").join(totals, list(DAILY_KEY), "full_outer")
    changes = both.where(~F.col("oldRunTimeMs").eqNullSafe(F.col("newRunTimeMs")))
    changes = materialize(spark, changes.select(*DAILY_KEY, "oldRunTimeMs", "newRunTimeMs"), "restated-totals")

    def restate(rows: DataFrame) -> DataFrame:
        restated = changes.where("newRunTimeMs IS NOT NULL").withColumnRenamed("newRunTimeMs", "runTimeMs")
        return rows.join(changes, list(DAILY_KEY), "left_anti").unionByName(restated.select(*DAILY_AGGREGATE_COLUMNS))

    dates = sorted(row["date"] for row in changes.select("date").distinct().collect())
    if dates:
        swap_days(spark, folder, stage_days(spark, folder, dates, restate, files_per_day=1))
    return changes


def restated_days(
    spark: SparkSession, tables_dir: str, excluded_types: Iterable[str] = STANDARD_EXCLUDED_TYPES
) -> DataFrame:
    """Publish the daily totals under the snapshot's periods, restate them under those of the lookups; returns the changes."""
    folder = work_path(spark, "restated-days")
    activities = tables.table_path(tables_dir, "activities")
    old = prepare_test_periods(tables.test_environments_table(spark, tables_dir))
    run_daily_activity_job(spark, activities, old, folder, excluded_types=excluded_types)
    new = periods_from_lookups(spark, tables_dir, excluded_types)
    return restate_days(spark, activities, old, new, folder, excluded_types)


RESTATED_DAYS_SQL = f"""
WITH before AS ({DAILY_ACTIVITY_JOB_SQL}), after AS ({DAILY_ACTIVITY_JOB_FROM_LOOKUPS_SQL})
SELECT "date", userId, environment, activityType, b.runTimeMs AS oldRunTimeMs, a.runTimeMs AS newRunTimeMs
FROM before b FULL OUTER JOIN after a USING ("date", userId, environment, activityType)
WHERE b.runTimeMs IS DISTINCT FROM a.runTimeMs"""
