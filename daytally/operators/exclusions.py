"""The job's two exclusions: configured activity types and test-environment activity.

Type exclusion also takes place in the scan (``scan_activities``), where it reaches
the Parquet reader.
Test exclusion drops an activity when a period of the same user and
environment contains its start or its (filled) end, bounds inclusive.  An
activity that encloses a whole period touches neither bound and is kept; a
reversed period contains nothing and drops nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.columns import lacks_required
from daytally.functions.time import DAY_MS, day_number
from daytally.functions.types import filled_type
from daytally.operators.normalize import fill_activities
from daytally.operators.periods import PeriodTable
from daytally.schemas import ACTIVITY_COLUMNS

REASON_TYPE = "excluded_type"
REASON_TEST = "test_environment"
STREAM_SALTS = 8


def exclude_activity_types(activities: DataFrame, excluded: Iterable[str]) -> DataFrame:
    """Drop rows whose type, after the ``UNKNOWN`` fill, equals a member of ``excluded``.

    The returned rows carry the filled type.  An empty set keeps every row.  A row
    that lacks a required field stays, so that the check of these fields sees it.
    """
    excluded = sorted(set(excluded))
    kept = activities
    if excluded:
        kept = activities.where(~filled_type().isin(*excluded) | lacks_required(activities))
    return kept.withColumn("activityType", filled_type("activityType"))


def _contains(start: Column, end: Column, lo: Column, hi: Column) -> Column:
    return start.between(lo, hi) | end.between(lo, hi)


def _test_condition(periods: DataFrame) -> Column:
    return (
        (F.col("userId") == periods["_p_userId"])
        & (F.col("environment") == periods["_p_environment"])
        & _contains(
            F.col("startTimestamp"),
            F.col("endTimestamp"),
            periods["_p_fromMs"],
            periods["_p_untilMs"],
        )
    )


DAY_PAIR_KEY = ["userId", "environment", "_startDay", "_endDay"]


def with_day_pair(filled: DataFrame) -> DataFrame:
    """Add the UTC day numbers of the (filled) start and end."""
    return filled.withColumns(
        {"_startDay": day_number("startTimestamp"), "_endDay": day_number("endTimestamp")}
    )


def periods_by_day_pair(filled: DataFrame, periods: PeriodTable, touches) -> DataFrame:
    """The (userId, environment, start day, end day) keys of ``filled`` that some
    period touches, each with ``_matches``: its distinct touching periods.

    Every period rule depends only on those four values (period bounds are
    whole UTC days, so a day's first millisecond stands for all of it).  The
    distinct keys are far fewer than the activities, and only keys inside test
    periods are kept, so the result is written once, counted, and broadcast
    when it fits under the broadcast bound; the activities then join it
    without being shuffled.  ``touches(start_ms, end_ms, period)`` is the rule.
    """
    from daytally.session import materialize

    keys = with_day_pair(filled).select(*DAY_PAIR_KEY).distinct()
    keyed = periods.by_key()
    joined = keys.join(
        keyed,
        (F.col("userId") == keyed["_k_userId"]) & (F.col("environment") == keyed["_k_environment"]),
        "inner",
    )
    start = F.col("_startDay") * F.lit(DAY_MS)
    end = F.col("_endDay") * F.lit(DAY_MS)
    matches = F.filter("_periods", lambda p: touches(start, end, p))
    found = joined.select(*DAY_PAIR_KEY, matches.alias("_matches")).where(F.size("_matches") > 0)
    stored = materialize(filled.sparkSession, found, "test-period-matches")
    return F.broadcast(stored) if stored.count() <= periods.broadcast_max_rows else stored


def touches_period(start: Column, end: Column, period: Column) -> Column:
    """The job's rule: the period contains the start or the end."""
    return _contains(start, end, period["fromMs"], period["untilMs"])


def exclude_test_activity(filled: DataFrame, periods: PeriodTable) -> DataFrame:
    """Keep the filled activities that no test period of their user and environment touches.

    A left anti join.  With a small period table it is a broadcast hash join
    on (userId, environment) with the period range as join condition.  With a
    large one the touched (user, environment, start day, end day) keys are
    found first and the activities are anti-joined to those, broadcast when
    they fit, so the activities are not shuffled by user.
    """
    if periods.broadcast:
        side = periods.join_side()
        return filled.join(side, _test_condition(side), "left_anti")
    if filled.isStreaming:
        return _exclude_on_stream(filled, periods)
    touched = periods_by_day_pair(filled, periods, touches_period)
    kept = with_day_pair(filled).join(touched.select(*DAY_PAIR_KEY), DAY_PAIR_KEY, "left_anti")
    return kept.select(*filled.columns)


def _exclude_on_stream(filled: DataFrame, periods: PeriodTable) -> DataFrame:
    """The anti join for more periods than each micro-batch should broadcast.

    A stream cannot look up the touched keys first.  A salt from the start time
    spreads a user with very many activities; the periods are repeated for each.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
    side = periods.join_side().withColumn("_p_salt", salts).hint("merge")
    salt = F.pmod(F.xxhash64("startTimestamp"), F.lit(STREAM_SALTS))
    return filled.join(side, _test_condition(side) & (salt == side["_p_salt"]), "left_anti")


def keep_activities(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Raw activities through both fills and both exclusions, in the job's order."""
    typed = exclude_activity_types(activities, excluded_types)
    return exclude_test_activity(fill_activities(typed), periods)


def with_matching_periods(filled: DataFrame, periods: PeriodTable) -> DataFrame:
    """Add ``_matches``: the distinct periods of the row's user and environment that
    contain its start or end (an empty array when none).

    A left join to one row per key, so every activity row, repeats included,
    comes out exactly once: per (userId, environment) with a broadcast period
    table, per touched (userId, environment, start day, end day) otherwise.
    """
    empty = F.array().cast(
        "array<struct<activeFrom:string,activeUntil:string,fromMs:bigint,untilMs:bigint>>"
    )
    if not periods.broadcast:
        touched = periods_by_day_pair(filled, periods, touches_period)
        joined = with_day_pair(filled).join(touched, DAY_PAIR_KEY, "left")
        return joined.select(*filled.columns, F.coalesce("_matches", empty).alias("_matches"))
    keyed = periods.by_key()
    joined = filled.join(
        keyed,
        (F.col("userId") == keyed["_k_userId"]) & (F.col("environment") == keyed["_k_environment"]),
        "left",
    )
    start, end = F.col("startTimestamp"), F.col("endTimestamp")
    candidates = F.coalesce(F.col("_periods"), empty)
    matches = F.filter(candidates, lambda p: _contains(start, end, p["fromMs"], p["untilMs"]))
    return joined.withColumn("_matches", matches).drop("_k_userId", "_k_environment", "_periods")


def classify_activities(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Every input activity, filled, with ``reason``: null when kept, ``excluded_type``
    or ``test_environment`` when dropped.  The type test comes first, so a row
    has one reason.  Also keeps ``_matches`` for the test-environment rows."""
    excluded = sorted(set(excluded_types))
    filled = fill_activities(activities)
    matched = with_matching_periods(filled, periods)
    type_dropped = F.col("activityType").isin(*excluded) if excluded else F.lit(False)
    reason = (
        F.when(type_dropped, F.lit(REASON_TYPE))
        .when(F.size("_matches") > 0, F.lit(REASON_TEST))
        .otherwise(F.lit(None).cast("string"))
    )
    return matched.withColumn("reason", reason)


def audit_excluded_activities(
    activities: DataFrame, periods: PeriodTable, excluded_types: Iterable[str] = ()
) -> DataFrame:
    """Every dropped activity with the reason it was dropped.

    A row dropped for its type gives one row with null period columns.  A row
    dropped by test periods gives one row per distinct matching period.
    """
    classified = classify_activities(activities, periods, excluded_types)
    # One pass: a type-dropped row explodes a null array into one row with null
    # period columns; a test-dropped row explodes into its matching periods.
    matches = F.when(F.col("reason") == REASON_TEST, F.col("_matches"))
    return (
        classified.where(F.col("reason").isNotNull())
        .select(*ACTIVITY_COLUMNS, "reason", F.explode_outer(matches).alias("_m"))
        .select(
            *ACTIVITY_COLUMNS,
            "reason",
            F.col("_m.activeFrom").alias("activeFrom"),
            F.col("_m.activeUntil").alias("activeUntil"),
        )
    )


def day_pair_condition(periods: DataFrame) -> Column:
    """Test-period condition for rows reduced to (userId, environment, startDay, endDay).

    Period bounds are whole UTC days, so an instant lies in a period exactly when
    its day does: the day's first millisecond stands for every instant of it.
    """
    start = F.col("_startDay") * F.lit(DAY_MS)
    end = F.col("_endDay") * F.lit(DAY_MS)
    return (
        (F.col("userId") == periods["_p_userId"])
        & (F.col("environment") == periods["_p_environment"])
        & _contains(start, end, periods["_p_fromMs"], periods["_p_untilMs"])
    )
