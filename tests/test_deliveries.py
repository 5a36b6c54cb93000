"""Daily totals kept current over deliveries, and time counted once; expected rows are worked out by hand."""

import os

from daytally.operators.active_time import daily_active_time
from daytally.schemas import DAILY_AGGREGATE
from daytally.sinks.daily import read_daily_folder
from tests.helpers import activities, ms, sorted_rows

HOUR = 3_600_000


def totals(spark, *rows):
    return spark.createDataFrame([(day, "u", "e", kind, time) for day, kind, time in rows], DAILY_AGGREGATE)


def test_active_time_counts_overlaps_once_on_their_own_day(spark):
    def row(user, start, end):
        return ("e", user, "ACTIVE", ms(f"{start}.000"), ms(f"{end}.000"))

    rows = [
        row("a", "2024-03-01 10:30:00", "2024-03-01 12:30:00"),
        row("a", "2024-03-01 11:00:00", "2024-03-01 11:30:00"),  # inside the first
        row("a", "2024-03-01 12:00:00", "2024-03-01 13:00:00"),  # overlaps its end
        row("a", "2024-03-01 12:00:00", "2024-03-01 13:00:00"),
        row("b", "2024-03-01 23:00:00", "2024-03-03 01:00:00"),  # reaches two more days
        row("b", "2024-03-05 02:00:00", "2024-03-05 02:00:00"),  # covers nothing
        row("b", "2024-03-05 02:00:00", "2024-03-05 01:00:00"),
        row("c", "1969-12-31 23:00:00", "1970-01-01 00:00:00"),  # ends at midnight
        row("d", "2024-03-08 22:00:00", "2024-03-12 02:00:00"),  # two whole days between
        row("d", "2024-03-10 05:00:00", "2024-03-10 06:30:00"),  # inside a whole day
        row("d", "2024-03-09 00:00:00", "2024-03-10 00:00:00"),  # a whole day again, in hours
    ]
    assert sorted_rows(daily_active_time(activities(spark, rows))) == [
        ("1969-12-31", "c", "e", HOUR, HOUR),
        ("2024-03-01", "a", "e", 4.5 * HOUR, 2.5 * HOUR),
        ("2024-03-01", "b", "e", HOUR, HOUR),
        ("2024-03-02", "b", "e", 24 * HOUR, 24 * HOUR),
        ("2024-03-03", "b", "e", HOUR, HOUR),
        ("2024-03-08", "d", "e", 2 * HOUR, 2 * HOUR),
        ("2024-03-09", "d", "e", 48 * HOUR, 24 * HOUR),
        ("2024-03-10", "d", "e", 25.5 * HOUR, 24 * HOUR),
        ("2024-03-11", "d", "e", 24 * HOUR, 24 * HOUR),
        ("2024-03-12", "d", "e", 2 * HOUR, 2 * HOUR),
    ]
