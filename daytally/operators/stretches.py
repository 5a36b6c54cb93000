"""When users are active: unbroken stretches, how many at once, and in two environments at the same time.

An activity covers the time from its start up to, not including, its end, so one
that ends at or before its start covers nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.time import DAY_MS, day_number, day_number_to_text
from daytally.session import tasks_for

HOUR_MS = 3_600_000


def merge_stretches(
    stretches: DataFrame, keys: list[str], pause_ms: int = 0, sums: tuple[str, ...] = (), tasks: int | None = None
) -> DataFrame:
    """Merge the stretches of each key that overlap, touch or lie at most ``pause_ms`` apart, adding up ``sums``.

    Stretches with the same start are merged before anything is put in order, then
    those that start in the same hour, and then what is left of all hours.  So a
    task gets no more rows than an hour has milliseconds, and a key with very
    many stretches comes to the last step with few.  The first two steps are done
    by the same tasks, ``tasks`` of them or as many as the session sets.
    """
    number = [tasks] if tasks else []
    totals = [F.sum(name).alias(name) for name in sums]
    hourly = stretches.withColumn("_hour", F.col("startMs") - F.pmod("startMs", F.lit(HOUR_MS)))
    hourly = hourly.repartition(*number, *keys, "_hour")
    starts = hourly.groupBy(*keys, "_hour", "startMs").agg(F.max("endMs").alias("endMs"), *totals)
    for within in ([*keys, "_hour"], keys):
        starts = starts.repartition(*number, *keys) if within == keys else starts
        order = Window.partitionBy(*within).orderBy("startMs")
        reached = F.max("endMs").over(order.rowsBetween(Window.unboundedPreceding, -1))
        marked = starts.withColumn("_begins", F.coalesce((F.col("startMs") > reached + pause_ms).cast("int"), F.lit(1)))
        numbered = marked.withColumn("_stretch", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        starts = numbered.groupBy(*within, "_stretch").agg(F.min("startMs").alias("startMs"), F.max("endMs").alias("endMs"), *totals)
    return starts.select(*keys, "startMs", "endMs", *sums)


def active_stretches(kept: DataFrame, tasks: int | None = None) -> DataFrame:
    """The longest unbroken stretches in which each user is active in each environment.

    Returns userId, environment, startMs, endMs.
    """
    start, end = F.col("startTimestamp"), F.col("endTimestamp")
    covering = kept.where(end > start).select("userId", "environment", start.alias("startMs"), end.alias("endMs"))
    return merge_stretches(covering, ["userId", "environment"], tasks=tasks)


def peak_concurrent_users(kept: DataFrame) -> DataFrame:
    """The most users active in the same millisecond, and the first such millisecond, per UTC day and environment.

    A stretch adds one user at its start and takes one away at its end.  The sum of
    these changes up to each moment is taken within each hour of an environment,
    and over its earlier hours.

    Returns date, environment, peakUsers, peakAt.
    """
    changes = F.array(
        F.struct(F.col("startMs").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("endMs").alias("at"), F.lit(-1).alias("change")),
    )
    tasks = tasks_for(kept)
    moments = active_stretches(kept, tasks).select("environment", F.inline(changes))
    moments = moments.withColumn("_hour", F.col("at") - F.pmod("at", F.lit(HOUR_MS))).repartition(tasks, "environment", "_hour")
    moments = moments.groupBy("environment", "_hour", "at").agg(F.sum("change").alias("change"))

    hours = moments.groupBy("environment", "_hour").agg(F.sum("change").alias("_sum"), F.min("at").alias("_first"))
    by_hour = Window.partitionBy("environment").orderBy("_hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "environment", "_hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.lead("_first").over(by_hour).alias("_later")
    )

    in_hour = Window.partitionBy("environment", "_hour").orderBy("at")
    so_far = F.sum("change").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    users = moments.withColumns({"_so_far": so_far, "_next": F.lead("at").over(in_hour)}).join(hours, ["environment", "_hour"])
    users = users.select("environment", "at", (F.col("_before") + F.col("_so_far")).alias("users"), F.coalesce("_next", "_later").alias("until"))

    # The number holds until the next moment, which may lie on a later day.
    days = F.sequence(day_number("at"), day_number(F.col("until") - 1))
    daily = users.where("users > 0").select("environment", "at", "users", F.explode(days).alias("_day"))
    peak = F.max(F.struct("users", -F.greatest(F.col("at"), F.col("_day") * DAY_MS)))
    return (
        daily.groupBy("_day", "environment")
        .agg(peak.alias("_peak"))
        .select(day_number_to_text("_day").alias("date"), "environment", F.col("_peak.users").alias("peakUsers"), (-F.col("_peak.col2")).alias("peakAt"))
    )


def simultaneous_environments(kept: DataFrame) -> DataFrame:
    """The longest unbroken stretches in which a user is active in two environments at once.

    Two stretches overlap where the later one starts before the earlier one ends.  So
    each stretch looks, in every other environment of its user, for the last
    stretch that had started by then: none but this one can still go on.

    Returns userId, environmentA (the smaller by code point), environmentB, startMs, endMs.
    """
    tasks = tasks_for(kept)
    stretches = active_stretches(kept, tasks).repartition(tasks, "userId")
    seen = Window.partitionBy("userId")
    several = stretches.withColumn("_all", F.collect_set("environment").over(seen)).where(F.size("_all") > 1)
    # Of two that start together, the one in the larger environment finds the other.
    other = F.explode(F.array_except("_all", F.array("environment")))
    looks = several.select("userId", other.alias("_in"), "startMs", "endMs", "environment")
    looks = looks.withColumn("_turn", F.when(F.col("environment") > F.col("_in"), 2).otherwise(0))
    rows = looks.unionByName(several.select("userId", F.col("environment").alias("_in"), "startMs", "endMs", F.lit(None).alias("environment"), F.lit(1).alias("_turn")))
    rows = rows.repartition(tasks, "userId", "_in")
    so_far = Window.partitionBy("userId", "_in").orderBy("startMs", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    goes_on = F.max(F.when(F.col("environment").isNull(), F.col("endMs"))).over(so_far)
    return (
        rows.withColumn("_until", goes_on)
        .where(F.col("environment").isNotNull() & (F.col("_until") > F.col("startMs")))
        .select(
            "userId",
            F.least("environment", "_in").alias("environmentA"),
            F.greatest("environment", "_in").alias("environmentB"),
            "startMs",
            F.least("endMs", "_until").alias("endMs"),
        )
    )
