"""Time really active: each covered millisecond counted once, on the UTC day it lies in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.time import DAY_MS, utc_date_text
from daytally.session import tasks_for

HOUR_MS = 3_600_000


def _start_of(ms: Column, unit: int) -> Column:
    return ms - F.pmod(ms, F.lit(unit))


def _bins(start: Column, end: Column) -> Column:
    """The hours of the first and the last day of a time, and the whole days between them."""
    day_after, last_day = _start_of(start, DAY_MS) + DAY_MS, _start_of(end - 1, DAY_MS)

    def bins(first: Column, last: Column, length: int) -> Column:
        starts = F.when(first <= last, F.sequence(first, last, F.lit(length))).otherwise(F.array().cast("array<long>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.lit(length).cast("long").alias("length")))

    first_hours = bins(_start_of(start, HOUR_MS), _start_of(F.least(end, day_after) - 1, HOUR_MS), HOUR_MS)
    last_hours = bins(F.greatest(last_day, day_after), _start_of(end - 1, HOUR_MS), HOUR_MS)
    return F.concat(first_hours, bins(day_after, last_day - DAY_MS, DAY_MS), last_hours)


def daily_active_time(kept: DataFrame) -> DataFrame:
    """Run time and active time per (date, userId, environment) of filled activities.

    An activity covers the time from its start up to its end, so one that ends at
    or before its start covers nothing.  It is cut at the full hours of its first and
    last day and into whole days between them, and each piece counts on its own day.
    ``runTimeMs`` adds up all pieces, ``activeMs`` counts overlapping ones once.

    Pieces with the same start are merged before they are put in order.  An hour of
    a user then has at most 3.6 million pieces, however many activities there are.
    Each hour or whole day of a user is dealt to one task, which does both.
    """
    start, end = F.col("startTimestamp"), F.col("endTimestamp")
    pieces = (
        kept.where(end > start)
        .select("userId", "environment", start, end, F.explode(_bins(start, end)).alias("_bin"))
        .select(
            "userId",
            "environment",
            "_bin",
            F.greatest(start, F.col("_bin.at")).alias("_from"),
            F.least(end, F.col("_bin.at") + F.col("_bin.length")).alias("_until"),
        )
    )
    pieces = pieces.repartition(tasks_for(kept, 250_000), "userId", "environment", "_bin")
    merged = pieces.groupBy("userId", "environment", "_bin", "_from").agg(
        F.max("_until").alias("_until"), F.sum(F.col("_until") - F.col("_from")).alias("_runTimeMs")
    )
    earlier = (
        Window.partitionBy("userId", "environment", "_bin")
        .orderBy("_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # greatest() skips the null before the first piece.
    uncovered_from = F.greatest(F.col("_from"), F.max("_until").over(earlier))
    return (
        merged.withColumn("_activeMs", F.greatest(F.col("_until") - uncovered_from, F.lit(0)))
        .groupBy(utc_date_text("_bin.at").alias("date"), "userId", "environment")
        .agg(
            F.sum("_runTimeMs").alias("runTimeMs"),
            # A day covered as a whole may have pieces in its hours too.
            F.least(F.sum("_activeMs"), F.lit(DAY_MS)).alias("activeMs"),
        )
    )
