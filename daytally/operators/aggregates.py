"""Daily run time: the sum of signed durations per UTC day, user, environment and type.

The whole duration goes to the UTC day of the start; nothing is split at
midnight, so a day's total can exceed 24 hours.  Zero and negative durations
and repeated rows count as they are.  Grouping uses the integer day number and
formats the ``yyyy-MM-dd`` text only once per output row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.columns import required
from daytally.functions.time import day_number, day_number_to_text, duration_ms
from daytally.operators.exclusions import (
    day_pair_condition,
    exclude_activity_types,
    exclude_test_activity,
)
from daytally.operators.normalize import fill_activities
from daytally.operators.periods import PeriodTable
from daytally.schemas import DAILY_AGGREGATE_COLUMNS, DAILY_KEY


def daily_runtime(filled: DataFrame) -> DataFrame:
    """Sum filled end minus start per (date, userId, environment, activityType).

    One exchange: Spark sums map-side before the shuffle, so a user with a
    large share of all rows sends at most one partial row per key and task.
    """
    return (
        filled.groupBy(
            day_number("startTimestamp").alias("_day"), "userId", "environment", "activityType"
        )
        .agg(F.sum(duration_ms("startTimestamp", "endTimestamp")).alias("runTimeMs"))
        .select(day_number_to_text("_day").alias("date"), "userId", "environment", "activityType", "runTimeMs")
    )


def daily_activity(
    activities: DataFrame,
    periods: PeriodTable,
    excluded_types: Iterable[str] = (),
) -> DataFrame:
    """The job's aggregate: fills, both exclusions and the daily sum.

    With a broadcastable period table, activities are filtered map-side and
    summed with a single exchange.  Otherwise the activities are first reduced
    to (userId, environment, type, start day, end day) - everything the test
    rule looks at - so the shuffle join runs on partial sums instead of raw
    rows and a hot user no longer makes one join partition huge.
    """
    typed = exclude_activity_types(activities, excluded_types)
    filled = fill_activities(typed)
    if periods.broadcast:
        return daily_runtime(exclude_test_activity(filled, periods))
    reduced = filled.groupBy(
        "userId",
        "environment",
        "activityType",
        day_number("startTimestamp").alias("_startDay"),
        day_number("endTimestamp").alias("_endDay"),
    ).agg(F.sum(duration_ms("startTimestamp", "endTimestamp")).alias("_runTimeMs"))
    side = periods.join_side()
    kept = reduced.join(side, day_pair_condition(side), "left_anti")
    return (
        kept.groupBy("_startDay", "userId", "environment", "activityType")
        .agg(F.sum("_runTimeMs").alias("runTimeMs"))
        .select(
            day_number_to_text("_startDay").alias("date"),
            "userId",
            "environment",
            "activityType",
            "runTimeMs",
        )
    )


def merge_daily_runtime(*partials: DataFrame) -> DataFrame:
    """Merge daily aggregate tables built from disjoint inputs by adding equal keys.

    Order-free: sums commute, so any split of the input merges to the one-pass
    result.  Partial sums are taken before the exchange.
    """
    if not partials:
        raise ValueError("merge_daily_runtime needs at least one table")
    union = partials[0].select(*DAILY_AGGREGATE_COLUMNS)
    for p in partials[1:]:
        union = union.unionByName(p.select(*DAILY_AGGREGATE_COLUMNS))
    return union.groupBy(*DAILY_KEY).agg(F.sum("runTimeMs").alias("runTimeMs"))


def project_daily_aggregate(aggregates: DataFrame) -> DataFrame:
    """The output record: five required fields in fixed order; a null fails the job."""
    types = {"date": "string", "userId": "string", "environment": "string",
             "activityType": "string", "runTimeMs": "bigint"}
    return aggregates.select(
        *[
            required(F.col(c).cast(t), f"daily aggregate: required field {c} is null").alias(c)
            for c, t in types.items()
        ]
    )

