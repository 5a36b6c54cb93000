"""Who comes back, how many users a period has, and whose days are out of the ordinary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.time import day_number, day_number_to_text

# 2^14 registers keep the standard error of an estimate below 1 %.
SKETCH_BITS = 14


def _day(date: str = "date") -> Column:
    return F.unix_date(F.col(date).cast("date")).cast("long")


def user_sketches(kept: DataFrame) -> DataFrame:
    """A sketch of the distinct users per UTC day and environment.

    Sketches are some kilobytes at most, and those of several days can be merged.

    Returns date, environment, users.
    """
    day = day_number("startTimestamp").alias("_day")
    user = F.concat(F.lit("u"), "userId")  # a sketch leaves out empty texts
    sketches = kept.groupBy(day, "environment").agg(F.hll_sketch_agg(user, SKETCH_BITS).alias("users"))
    return sketches.select(day_number_to_text("_day").alias("date"), "environment", "users")


def users_of_last_days(sketches: DataFrame, periods: Mapping[str, int]) -> DataFrame:
    """Estimated distinct users in the days that end with each date, per environment, from sketches alone.

    ``periods`` names a column for each number of days.  There is a row for each
    date of ``sketches`` and each environment with users in the longest period
    that ends with it; a shorter one without users has 0.

    Returns date, environment and the named columns.
    """
    numbered = sketches.withColumn("_day", _day())
    longest = max(periods.values())
    reached = F.explode(F.sequence(F.col("_day"), F.col("_day") + longest - 1)).alias("_day")
    grid = numbered.select("environment", reached).distinct().join(numbered.select("_day").distinct(), "_day")
    rows = grid.join(numbered.select("_day", "environment", "users"), ["_day", "environment"], "left")
    by_day = Window.partitionBy("environment").orderBy("_day")

    def estimate(days: int) -> Column:
        merged = F.hll_union_agg("users").over(by_day.rangeBetween(1 - days, 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double")

    return rows.select(day_number_to_text("_day").alias("date"), "environment", *(estimate(n).alias(name) for name, n in periods.items()))


def user_retention(kept: DataFrame) -> DataFrame:
    """How many users are active again on each day after their first one, by that first day.

    Returns firstDate, daysAfter, users, firstUsers (all users with that first day).
    """
    days = kept.select("userId", day_number("startTimestamp").alias("_day")).distinct()
    first = F.min("_day").over(Window.partitionBy("userId"))
    counts = days.withColumn("_first", first).groupBy("_first", (F.col("_day") - F.col("_first")).cast("int").alias("daysAfter")).agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("_first"))  # nobody comes back who was not there first
    return counts.select(day_number_to_text("_first").alias("firstDate"), "daysAfter", "users", everyone.alias("firstUsers"))


def _median(values: Column) -> Column:
    """The middle value, or the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = (F.get(ordered, F.floor((n + i) / 2).cast("int")) for i in (-1, 0))
    return (low.cast("double") + high) / 2


def unusual_daily_totals(daily: DataFrame, weeks: int = 8, at_least: int = 4, times: float = 5) -> DataFrame:
    """Daily totals of users that differ from what is usual for them on that weekday.

    A user's total of a day is compared with those of the same weekday in the
    ``weeks`` before, of which ``at_least`` so many must exist.  It is unusual when it
    lies more than ``times`` the median distance from their median.

    Returns date, userId, runTimeMs, usualMs, spreadMs.
    """
    totals = daily.groupBy("userId", _day().alias("_day")).agg(F.sum("runTimeMs").alias("runTimeMs"))
    same_weekday = Window.partitionBy("userId", F.pmod("_day", F.lit(7))).orderBy("_day").rangeBetween(-7 * weeks, -7)
    judged = totals.withColumn("_before", F.collect_list("runTimeMs").over(same_weekday)).where(F.size("_before") >= at_least)
    judged = judged.withColumn("usualMs", _median(F.col("_before")))
    judged = judged.withColumn("spreadMs", _median(F.transform("_before", lambda x: F.abs(x - F.col("usualMs")))))
    return judged.where(F.abs(F.col("runTimeMs") - F.col("usualMs")) > times * F.col("spreadMs")).select(
        day_number_to_text("_day").alias("date"), "userId", "runTimeMs", "usualMs", "spreadMs"
    )
