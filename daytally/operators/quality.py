"""Data-quality reports on raw activities.

The input is documented as single-day intervals with one of four types, but
arrives with other spellings, repeats, reversed and multi-day intervals.  The
job counts all of these as they are; these reports make them visible.  Each is
one pass over the facts; groupings sum map-side before their exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.time import day_number, duration_ms, utc_date_text
from daytally.functions.types import is_documented_type
from daytally.schemas import ACTIVITY_COLUMNS, REQUIRED_ACTIVITY_COLUMNS
from daytally.session import tasks_for

MISSING_REQUIRED = "missing_required"
UNKNOWN_TYPE_REASON = "unknown_type"
END_BEFORE_START = "end_before_start"
CROSSES_DAY = "crosses_day"


def duplicate_activities(activities: DataFrame) -> DataFrame:
    """Rows delivered more than once: the five values and the number of copies.

    Grouping treats nulls as equal, so two rows with a null end are copies.  Few rows
    are, so all are dealt out by their values before anything is grouped.
    """
    return (
        activities.repartition(tasks_for(activities), *ACTIVITY_COLUMNS)
        .groupBy(*ACTIVITY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def activity_type_profile(activities: DataFrame) -> DataFrame:
    """Per raw type value (null its own row): rows, distinct users, documented or not."""
    return (
        activities.groupBy("activityType")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("userId").alias("users"))
        .withColumn("documented", is_documented_type("activityType"))
    )


def multi_day_activities(activities: DataFrame) -> DataFrame:
    """Activities whose stored end lies on a later UTC day than their start."""
    start_day = day_number("startTimestamp")
    end_day = day_number("endTimestamp")
    return activities.where(F.col("endTimestamp").isNotNull() & (end_day > start_day)).select(
        *ACTIVITY_COLUMNS,
        utc_date_text("startTimestamp").alias("startDate"),
        utc_date_text("endTimestamp").alias("endDate"),
        (end_day - start_day).cast("int").alias("days"),
    )


def negative_duration_activities(activities: DataFrame) -> DataFrame:
    """Activities whose stored end precedes their start, with the (negative) duration."""
    return activities.where(F.col("endTimestamp") < F.col("startTimestamp")).select(
        *ACTIVITY_COLUMNS, duration_ms("startTimestamp", "endTimestamp").alias("durationMs")
    )


def intake_problems(activities: DataFrame) -> DataFrame:
    """One row per (input row, broken rule), input columns as read plus ``reason``.

    ``missing_required`` - environment, userId or startTimestamp is null;
    ``unknown_type`` - a type other than exactly the four documented ones;
    ``end_before_start`` - the end precedes the start;
    ``crosses_day`` - the end lies on a later UTC day than the start.
    """
    missing = F.lit(False)
    for c in REQUIRED_ACTIVITY_COLUMNS:
        missing = missing | F.col(c).isNull()
    start, end = F.col("startTimestamp"), F.col("endTimestamp")
    checks = [
        (missing, MISSING_REQUIRED),
        (F.col("activityType").isNotNull() & ~is_documented_type("activityType"), UNKNOWN_TYPE_REASON),
        (end < start, END_BEFORE_START),
        (end.isNotNull() & (end >= start) & (day_number(end) > day_number(start)), CROSSES_DAY),
    ]
    reasons = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    return activities.select(
        *ACTIVITY_COLUMNS,
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )


def has_required_fields(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw activities into (complete rows, rows lacking a required field)."""
    ok = F.lit(True)
    for c in REQUIRED_ACTIVITY_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return activities.where(ok), activities.where(~ok)
