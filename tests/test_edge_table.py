"""The job's rules on a hand-derived table of edge cases."""

import pytest

from daytally.operators.aggregates import daily_activity
from tests.helpers import activities, ms, periods, sorted_rows

U1_PERIOD = [("u1", "third", "2023-10-10", "2023-10-11")]

EDGE_ROWS = [
    ("third", "u1", "ACTIVE", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:01.000")),  # inside
    ("third", "u1", "ACTIVE", ms("2023-10-09 23:59:59.000"), ms("2023-10-10 00:00:00.000")),  # ends on lower bound
    ("third", "u1", "ACTIVE", ms("2023-10-11 23:59:59.999"), ms("2023-10-12 00:00:01.000")),  # starts on upper bound
    ("third", "u1", "ACTIVE", ms("2023-10-12 00:00:00.000"), ms("2023-10-12 00:00:01.000")),  # 1 ms after
    ("third", "u1", "SPECIAL", ms("2023-10-09 00:00:00.000"), ms("2023-10-12 00:00:00.000")),  # encloses
    ("third", "u1", "ACTIVE", ms("2023-10-09 23:00:00.000"), None),  # open, closes 1 ms before
    ("first", "u1", "ACTIVE", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:02.000")),  # other environment
    ("third", "u2", None, ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:03.000")),  # null type
    ("third", "u2", "UNKNOWN", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:03.000")),  # literal UNKNOWN
    ("third", "u2", "IDLE", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:04.000")),  # excluded
    ("third", "u2", "idle", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:00.000")),  # other case, zero
    ("first", "u2", "ACTIVE", ms("2023-10-10 10:00:05.000"), ms("2023-10-10 10:00:00.000")),  # negative
    ("first", "u2", "ACTIVE", ms("1969-12-31 23:59:59.000"), None),  # negative epoch, open
]

EXPECTED = [
    ("1969-12-31", "u2", "first", "ACTIVE", 999),
    ("2023-10-09", "u1", "third", "ACTIVE", 3599999),
    ("2023-10-09", "u1", "third", "SPECIAL", 259200000),
    ("2023-10-10", "u1", "first", "ACTIVE", 2000),
    ("2023-10-10", "u2", "first", "ACTIVE", -5000),
    ("2023-10-10", "u2", "third", "UNKNOWN", 6000),
    ("2023-10-10", "u2", "third", "idle", 0),
    ("2023-10-12", "u1", "third", "ACTIVE", 1000),
]


@pytest.mark.parametrize("broadcast_max_rows", [1_000, 0], ids=["broadcast", "shuffle"])
def test_edge_table(spark, broadcast_max_rows):
    table = periods(spark, U1_PERIOD, broadcast_max_rows=broadcast_max_rows)
    assert table.broadcast == (broadcast_max_rows > 0)
    result = daily_activity(activities(spark, EDGE_ROWS), table, ["IDLE"])
    assert sorted_rows(result) == EXPECTED


def test_excluding_unknown_drops_null_types(spark):
    result = daily_activity(activities(spark, EDGE_ROWS), periods(spark, U1_PERIOD), ["IDLE", "UNKNOWN"])
    assert all(r["activityType"] != "UNKNOWN" for r in result.collect())
    assert len(result.collect()) == len(EXPECTED) - 1


def test_empty_exclusion_keeps_every_type(spark):
    result = daily_activity(activities(spark, EDGE_ROWS), periods(spark, U1_PERIOD), [])
    types = {r["activityType"] for r in result.collect()}
    assert {"IDLE", "idle", "UNKNOWN", "ACTIVE", "SPECIAL"} == types


def test_reversed_period_drops_nothing(spark):
    reversed_period = [("u1", "third", "2023-10-11", "2023-10-10")]
    rows = [("third", "u1", "ACTIVE", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:01.000"))]
    result = daily_activity(activities(spark, rows), periods(spark, reversed_period), [])
    assert sorted_rows(result) == [("2023-10-10", "u1", "third", "ACTIVE", 1000)]


@pytest.mark.parametrize("bad", ["2023-1-5", None, "2023-02-30", " 2023-10-10"])
def test_malformed_period_date_fails_the_job(spark, bad):
    with pytest.raises(ValueError, match="u9"):
        periods(spark, U1_PERIOD + [("u9", "x", bad, "2023-10-11")])


def test_repeated_rows_count_each_time(spark):
    row = ("e", "u", "ACTIVE", ms("2024-03-01 10:00:00.000"), ms("2024-03-01 10:00:01.000"))
    result = daily_activity(activities(spark, [row, row, row]), periods(spark, []), [])
    assert sorted_rows(result) == [("2024-03-01", "u", "e", "ACTIVE", 3000)]


def test_multi_day_activity_counts_on_its_start_day(spark):
    row = ("e", "u", "ACTIVE", ms("2024-03-01 10:00:00.000"), ms("2024-03-04 10:00:00.000"))
    result = daily_activity(activities(spark, [row]), periods(spark, []), [])
    assert sorted_rows(result) == [("2024-03-01", "u", "e", "ACTIVE", 3 * 86_400_000)]


def test_strings_are_matched_exactly(spark):
    rows = [
        ("e", "u", " IDLE", ms("2024-03-01 10:00:00.000"), ms("2024-03-01 10:00:01.000")),
        ("e", "u", "IDLE ", ms("2024-03-01 10:00:00.000"), ms("2024-03-01 10:00:01.000")),
        ("e", "u", "İDLE", ms("2024-03-01 10:00:00.000"), ms("2024-03-01 10:00:01.000")),
        ("Production", "u", "ACTIVE", ms("2024-03-01 10:00:00.000"), ms("2024-03-01 10:00:01.000")),
    ]
    test_env = [("u", "production", "2024-03-01", "2024-03-01")]
    result = daily_activity(activities(spark, rows), periods(spark, test_env), ["IDLE"])
    assert len(result.collect()) == 4
