"""Normalisation of raw activities: the type and end-time fills.

Both fills are plain column expressions evaluated in the scan's stage; no
Python runs on the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.time import day_end_ms, duration_ms, utc_date_text
from daytally.functions.types import filled_type
from daytally.schemas import ACTIVITY_COLUMNS


def default_activity_type(activities: DataFrame) -> DataFrame:
    """Replace a null activityType with ``UNKNOWN``; other values stay as stored."""
    return activities.withColumn("activityType", filled_type("activityType"))


def close_open_activities(activities: DataFrame) -> DataFrame:
    """Give an open activity (null end) the last millisecond of its start's UTC day.

    That is 23:59:59.999, never the next midnight, so an open activity on the
    eve of a test period does not touch the period.  Stored ends are kept even
    when they precede the start or fall on a later day.
    """
    end = F.coalesce(F.col("endTimestamp"), day_end_ms("startTimestamp"))
    return activities.withColumn("endTimestamp", end)


def fill_activities(activities: DataFrame) -> DataFrame:
    """Both fills, keeping the five activity columns in schema order."""
    return close_open_activities(default_activity_type(activities)).select(*ACTIVITY_COLUMNS)


def with_duration(activities: DataFrame, column: str = "durationMs") -> DataFrame:
    """Add the signed duration of already-filled activities."""
    return activities.withColumn(column, duration_ms("startTimestamp", "endTimestamp"))


def normalize_activities(activities: DataFrame) -> DataFrame:
    """Filled activities with their start's UTC date and signed duration."""
    filled = fill_activities(activities)
    return filled.select(
        *ACTIVITY_COLUMNS,
        utc_date_text("startTimestamp").alias("date"),
        duration_ms("startTimestamp", "endTimestamp").alias("durationMs"),
    )


def raw_duration(activities: DataFrame) -> DataFrame:
    """Stored activities with the duration the job counts for them (end filled)."""
    end = F.coalesce(F.col("endTimestamp"), day_end_ms("startTimestamp"))
    return activities.withColumn("durationMs", duration_ms("startTimestamp", end))
