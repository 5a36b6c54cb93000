"""Test periods: validation, millisecond bounds and the join side of the exclusion.

A test period runs from UTC midnight of ``activeFrom`` to 23:59:59.999 UTC of
``activeUntil``, both inclusive.  A missing or malformed date anywhere in the
dimension fails the job, because silently skipping the row would count test
activity as real activity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.columns import fail_when
from daytally.functions.time import date_end_ms, date_start_ms, strict_date

# Broadcast the period table only when it has at most this many rows.  A row of
# the join side is four fields of about 50 bytes, so the default keeps the
# broadcast near 25 MB; beyond it the exclusion runs as a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 500_000

PERIOD_COLUMNS = ("userId", "environment", "activeFrom", "activeUntil")


def bad_date(text: Column | str) -> Column:
    """True when a period date is absent or not a strict yyyy-MM-dd calendar date."""
    return strict_date(text).isNull()


def _bad_period_message() -> Column:
    return F.concat(
        F.lit("test environment of user "),
        F.coalesce(F.col("userId"), F.lit("<null>")),
        F.lit(" has a missing or malformed date: activeFrom="),
        F.coalesce(F.col("activeFrom"), F.lit("null")),
        F.lit(", activeUntil="),
        F.coalesce(F.col("activeUntil"), F.lit("null")),
    )


def period_start_ms(test_environments: DataFrame) -> DataFrame:
    """Distinct periods with ``fromMs``, UTC midnight of activeFrom; a bad activeFrom fails."""
    bad = bad_date("activeFrom")
    return test_environments.select(*PERIOD_COLUMNS).distinct().withColumn(
        "fromMs", fail_when(bad, _bad_period_message(), date_start_ms(strict_date("activeFrom")))
    )


def period_end_ms(test_environments: DataFrame) -> DataFrame:
    """Distinct periods with ``untilMs``, 23:59:59.999 UTC of activeUntil; a bad activeUntil fails."""
    bad = bad_date("activeUntil")
    return test_environments.select(*PERIOD_COLUMNS).distinct().withColumn(
        "untilMs", fail_when(bad, _bad_period_message(), date_end_ms(strict_date("activeUntil")))
    )


def with_period_bounds(test_environments: DataFrame) -> DataFrame:
    """Each period row with inclusive ``fromMs`` and ``untilMs`` bounds, repeats kept.

    Reversed periods are kept (``untilMs < fromMs``); they contain no instant and
    so exclude nothing.  A missing or malformed date fails the job.
    """
    bad = bad_date("activeFrom") | bad_date("activeUntil")
    msg = _bad_period_message()
    return test_environments.select(
        *PERIOD_COLUMNS,
        fail_when(bad, msg, date_start_ms(strict_date("activeFrom"))).alias("fromMs"),
        fail_when(bad, msg, date_end_ms(strict_date("activeUntil"))).alias("untilMs"),
    )


def test_period_bounds(test_environments: DataFrame) -> DataFrame:
    """Distinct periods with inclusive ``fromMs`` and ``untilMs`` bounds."""
    return with_period_bounds(test_environments.select(*PERIOD_COLUMNS).distinct())


def invalid_test_periods(test_environments: DataFrame) -> DataFrame:
    """Rows that would fail the job (``bad_date``) or whose period is empty (``reversed``)."""
    bad = bad_date("activeFrom") | bad_date("activeUntil")
    reversed_ = strict_date("activeUntil") < strict_date("activeFrom")
    reason = F.when(bad, F.lit("bad_date")).when(reversed_, F.lit("reversed"))
    return (
        test_environments.select(*PERIOD_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def overlapping_test_periods(test_environments: DataFrame) -> DataFrame:
    """Distinct periods that overlap another period of the same user.

    The job applies all of a user's periods at once, so overlapping or nested
    periods - often the same test period entered twice, or on two
    environments - are worth a look.  Reversed periods contain nothing and are
    left out.  Per user the periods are ordered by start: a period overlaps an
    earlier one when it starts before the latest end seen so far, and a later
    one when it ends at or after the next start.  Windows per user (and per
    user and environment, for ``sameEnvironment``), never pairs of periods.
    """
    from pyspark.sql import Window

    bounds = test_period_bounds(test_environments).where(F.col("untilMs") >= F.col("fromMs"))

    def overlap_flag(*keys: str) -> F.Column:
        order = Window.partitionBy(*keys).orderBy("fromMs", "untilMs", "environment")
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        after_earlier = F.col("fromMs") <= F.max("untilMs").over(earlier)
        before_next = F.col("untilMs") >= F.lead("fromMs").over(order)
        return F.coalesce(after_earlier, F.lit(False)) | F.coalesce(before_next, F.lit(False))

    flagged = bounds.select(
        *PERIOD_COLUMNS,
        overlap_flag("userId").alias("_any"),
        overlap_flag("userId", "environment").alias("sameEnvironment"),
    )
    return flagged.where("_any").select(*PERIOD_COLUMNS, "sameEnvironment")


@dataclass
class PeriodTable:
    """Validated test periods, ready to be joined to activities.

    ``rows_with_bounds`` holds every row of the dimension with its millisecond
    bounds; repeated periods cannot change an anti join or a set of periods, so
    the joins use it as it is.  ``bounds`` has one row per distinct period, for
    reports that list periods.  ``rows`` is the number of rows in the dimension,
    measured before the join; ``broadcast`` says whether that is small enough
    to ship the periods to every task instead of shuffling the activities.
    """

    rows_with_bounds: DataFrame
    rows: int
    broadcast: bool
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS

    @property
    def bounds(self) -> DataFrame:
        return self.rows_with_bounds.distinct()

    def stored(self, spark) -> "PeriodTable":
        """The same periods written once under the shared folder and read back.

        A streaming job joins the periods in every micro-batch; reading the
        stored table avoids re-reading and de-duplicating the raw dimension
        each time, and keeps the periods fixed for the life of the stream.
        """
        from daytally.session import materialize

        return PeriodTable(
            materialize(spark, self.bounds, "test-periods"), self.rows, self.broadcast, self.broadcast_max_rows
        )

    def join_side(self) -> DataFrame:
        """The four columns the exclusion needs, renamed so they cannot clash."""
        side = self.rows_with_bounds.select(
            F.col("userId").alias("_p_userId"),
            F.col("environment").alias("_p_environment"),
            F.col("fromMs").alias("_p_fromMs"),
            F.col("untilMs").alias("_p_untilMs"),
        )
        return F.broadcast(side) if self.broadcast else side

    def by_key(self) -> DataFrame:
        """One row per (userId, environment) with the array of its distinct periods.

        The array is bounded by the periods of one user and environment, which
        the dimension keeps small; joining it gives exactly one row per activity.
        """
        grouped = self.rows_with_bounds.groupBy("userId", "environment").agg(
            F.collect_set(F.struct("activeFrom", "activeUntil", "fromMs", "untilMs")).alias(
                "_periods"
            )
        )
        grouped = grouped.select(
            F.col("userId").alias("_k_userId"),
            F.col("environment").alias("_k_environment"),
            "_periods",
        )
        return F.broadcast(grouped) if self.broadcast else grouped


def prepare_test_periods(
    test_environments: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> PeriodTable:
    """Check the whole dimension once and decide the join strategy.

    One small aggregation over the dimension counts its rows and finds the first
    bad date, so a malformed dimension fails before any activity is read and
    the broadcast decision rests on a measured size, not an estimate.
    """
    dims = test_environments.select(*PERIOD_COLUMNS)
    bad = bad_date("activeFrom") | bad_date("activeUntil")
    stats = dims.agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(F.when(bad, _bad_period_message()), ignorenulls=True).alias("problem"),
    ).collect()[0]
    if stats["problem"] is not None:
        raise ValueError(stats["problem"])
    rows = int(stats["rows"])
    return PeriodTable(with_period_bounds(dims), rows, rows <= broadcast_max_rows, broadcast_max_rows)

