"""Reports derived from the job's exclusions and its daily aggregate.

Reports that only need totals work on activities reduced to
(userId, environment, type, start day, end day): the test rule depends on
nothing else, so the join with the periods runs on partial sums and row
counts rather than on raw rows, whatever the skew of the facts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.time import DAY_MS, day_number, day_number_to_text, duration_ms
from daytally.operators.exclusions import (
    DAY_PAIR_KEY,
    REASON_TEST,
    REASON_TYPE,
    exclude_activity_types,
    exclude_test_activity,
    periods_by_day_pair,
    with_day_pair,
)
from daytally.operators.normalize import fill_activities
from daytally.operators.periods import PeriodTable
from daytally.schemas import ACTIVITY_COLUMNS

ONE_DAY_MS = DAY_MS


def reduce_by_day_pair(filled: DataFrame) -> DataFrame:
    """Row count and summed duration per (userId, environment, type, start day, end day)."""
    return filled.groupBy(
        "userId",
        "environment",
        "activityType",
        day_number("startTimestamp").alias("_startDay"),
        day_number("endTimestamp").alias("_endDay"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(duration_ms("startTimestamp", "endTimestamp")).alias("runTimeMs"),
    )


def classify_day_pairs(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Reduced activities with ``reason`` (null = kept, else the drop reason)."""
    excluded = sorted(set(excluded_types))
    reduced = reduce_by_day_pair(fill_activities(activities))
    keyed = periods.by_key()
    joined = reduced.join(
        keyed,
        (F.col("userId") == keyed["_k_userId"]) & (F.col("environment") == keyed["_k_environment"]),
        "left",
    )
    start = F.col("_startDay") * F.lit(DAY_MS)
    end = F.col("_endDay") * F.lit(DAY_MS)
    in_test = F.coalesce(
        F.exists(
            F.col("_periods"),
            lambda p: start.between(p["fromMs"], p["untilMs"]) | end.between(p["fromMs"], p["untilMs"]),
        ),
        F.lit(False),
    )
    type_dropped = F.col("activityType").isin(*excluded) if excluded else F.lit(False)
    reason = (
        F.when(type_dropped, F.lit(REASON_TYPE))
        .when(in_test, F.lit(REASON_TEST))
        .otherwise(F.lit(None).cast("string"))
    )
    return joined.withColumn("reason", reason).drop("_k_userId", "_k_environment", "_periods")


def test_period_impact(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Rows and run time each distinct test period removes from the job's result.

    Rows dropped for their type are not counted; a row touching two periods
    counts for each.  Periods that remove nothing are listed with zeros, which
    points at periods whose environment the user never used in that time.
    """
    excluded = sorted(set(excluded_types))
    typed = exclude_activity_types(activities, excluded)
    reduced = reduce_by_day_pair(fill_activities(typed))
    keyed = periods.by_key()
    joined = reduced.join(
        keyed,
        (F.col("userId") == keyed["_k_userId"]) & (F.col("environment") == keyed["_k_environment"]),
        "inner",
    )
    start = F.col("_startDay") * F.lit(DAY_MS)
    end = F.col("_endDay") * F.lit(DAY_MS)
    matches = F.filter(
        "_periods",
        lambda p: start.between(p["fromMs"], p["untilMs"]) | end.between(p["fromMs"], p["untilMs"]),
    )
    removed = (
        joined.select("userId", "environment", "rows", "runTimeMs", F.explode(matches).alias("_p"))
        .groupBy("userId", "environment", F.col("_p.activeFrom").alias("activeFrom"),
                 F.col("_p.activeUntil").alias("activeUntil"))
        .agg(F.sum("rows").alias("rows"), F.sum("runTimeMs").alias("runTimeMs"))
    )
    every = periods.bounds.select("userId", "environment", "activeFrom", "activeUntil")
    return every.join(removed, ["userId", "environment", "activeFrom", "activeUntil"], "left").select(
        "userId",
        "environment",
        "activeFrom",
        "activeUntil",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("runTimeMs", F.lit(0)).alias("runTimeMs"),
    )


def unmatched_test_environments(activities: DataFrame, test_environments: DataFrame) -> DataFrame:
    """Snapshot rows whose user never had activity in the named environment.

    Such a row can never exclude anything; it often means a wrong environment
    id.  Activities are reduced to their distinct (userId, environment) pairs
    before the anti join, so a user with many rows adds one row per environment.
    """
    pairs = activities.select("userId", "environment").distinct()
    return test_environments.select("userId", "environment", "activeFrom", "activeUntil").distinct().join(
        pairs, ["userId", "environment"], "left_anti"
    )


def excluded_runtime_by_reason(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Rows and run time the job left out, per day, user, environment, type and reason."""
    classified = classify_day_pairs(activities, periods, excluded_types)
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("_startDay", "userId", "environment", "activityType", "reason")
        .agg(F.sum("rows").alias("rows"), F.sum("runTimeMs").alias("runTimeMs"))
        .select(
            day_number_to_text("_startDay").alias("date"),
            "userId",
            "environment",
            "activityType",
            "reason",
            "rows",
            "runTimeMs",
        )
    )


def exclusion_reconciliation(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Per user: input rows = rows dropped for type + rows dropped as test + kept rows.

    ``keptRunTimeMs`` is the user's total in the job's output, 0 when nothing is kept.
    """
    classified = classify_day_pairs(activities, periods, excluded_types)
    reason = F.col("reason")
    return classified.groupBy("userId").agg(
        F.sum("rows").alias("inputRows"),
        F.coalesce(F.sum(F.when(reason == REASON_TYPE, F.col("rows"))), F.lit(0)).alias("typeDropped"),
        F.coalesce(F.sum(F.when(reason == REASON_TEST, F.col("rows"))), F.lit(0)).alias("testDropped"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("rows"))), F.lit(0)).alias("keptRows"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("runTimeMs"))), F.lit(0)).alias("keptRunTimeMs"),
    )


def enclosing_test_activities(activities: DataFrame, periods: PeriodTable) -> DataFrame:
    """Filled activities that start before a period of their user and environment and
    end after it, one row per (activity, distinct such period); the job keeps them."""
    filled = fill_activities(activities)
    if periods.broadcast:
        keyed = periods.by_key()
        joined = filled.join(
            keyed,
            (F.col("userId") == keyed["_k_userId"]) & (F.col("environment") == keyed["_k_environment"]),
            "inner",
        )
        start, end = F.col("startTimestamp"), F.col("endTimestamp")
        enclosed = F.filter("_periods", lambda p: (start < p["fromMs"]) & (end > p["untilMs"]))
    else:
        # Day-level representatives decide it: both period bounds are day edges.
        touched = periods_by_day_pair(filled, periods, lambda s, e, p: (s < p["fromMs"]) & (e > p["untilMs"]))
        joined = with_day_pair(filled).join(touched, DAY_PAIR_KEY, "inner")
        enclosed = F.col("_matches")
    return joined.select(*ACTIVITY_COLUMNS, F.explode(enclosed).alias("_p")).select(
        *ACTIVITY_COLUMNS,
        F.col("_p.activeFrom").alias("activeFrom"),
        F.col("_p.activeUntil").alias("activeUntil"),
    )


def overlong_daily_totals(daily: DataFrame, limit_ms: int = ONE_DAY_MS) -> DataFrame:
    """Daily aggregate rows whose run time exceeds ``limit_ms`` (24 hours by default)."""
    return daily.where(F.col("runTimeMs") > F.lit(limit_ms))


def daily_environment_runtime(daily: DataFrame) -> DataFrame:
    """Per (date, environment, type): summed run time and the number of users with a row.

    The daily aggregate has one row per (date, user, environment, type), so the
    number of rows in a group is its number of distinct users.
    """
    return daily.groupBy("date", "environment", "activityType").agg(
        F.sum("runTimeMs").alias("runTimeMs"), F.count(F.lit(1)).alias("users")
    )


def daily_user_environment_runtime(daily: DataFrame) -> DataFrame:
    """Per (date, user, environment): run time over all kept types and the number of types."""
    return daily.groupBy("date", "userId", "environment").agg(
        F.sum("runTimeMs").alias("runTimeMs"), F.count(F.lit(1)).alias("types")
    )


def approx_daily_active_users(daily: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct users per (date, environment), from a mergeable HyperLogLog sketch.

    The sketch starts as an exact list and stays small for small groups.  The ids
    get a prefix because it skips empty strings.

    The daily aggregate already holds each active user once per type, so the
    sketch reads far fewer rows than the raw activities.
    """
    return daily.groupBy("date", "environment").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "userId"), log2_buckets)).cast("double").alias("users")
    )


def approx_duration_quantiles(
    activities: DataFrame,
    periods: PeriodTable,
    excluded_types: Iterable[str] = (),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate p50, p90 and p99 of kept durations per (environment, type), exact n.

    ``percentile_approx`` keeps a mergeable summary per group, built map-side, so
    a hot group costs one summary per task; the rank error is at most n/accuracy.
    """
    typed = exclude_activity_types(activities, excluded_types)
    kept = exclude_test_activity(fill_activities(typed), periods)
    q = F.percentile_approx(duration_ms("startTimestamp", "endTimestamp"), [0.5, 0.9, 0.99], accuracy)
    return (
        kept.groupBy("environment", "activityType")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "environment",
            "activityType",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )
