"""One history from overlapping deliveries, with results written by hand for made-up records."""

from daytally.operators.aggregates import daily_runtime
from daytally.operators.normalize import fill_activities
from daytally.plans.departments import monthly_usage
from daytally.schemas import ACTIVITY_COLUMNS, DAILY_AGGREGATE, TYPE_EXCLUSION
from daytally.sources.tables import scan_activities
from tests.helpers import ms

RECORDS = "record_id long, environment string, userId string, activityType string, startTimestamp long, endTimestamp long"
AT = ms("2024-03-01 10:00:00.000")
FIRST = [(5, "e", "u", None, AT, None), (4, "e", "u", None, AT, None), (6, "e", "u", "UNKNOWN", AT, None), (7, "E", "u", None, AT, None)]
SECOND = [(1, "e", "u", None, AT, None), (2, "e", "u", None, AT, AT), (3, "e", "u", "UNKNOWN", AT, None)]
THIRD = [(8, "e", "u", None, AT, None), (9, "e", "v", None, AT + 86_400_000, None)]


def test_monthly_usage_with_subtotals(spark):
    daily = [("2024-03-01", "u", "e", "A", 1), ("2024-03-31", "u", "f", "A", 2), ("2024-03-31", "v", "e", "B", -4), ("2024-04-01", "v", "e", "B", 8)]
    settings = spark.createDataFrame([("all", None), ("no B", "B"), ("none", "A,B")], TYPE_EXCLUSION)
    got = {tuple(r) for r in monthly_usage(spark.createDataFrame(daily, DAILY_AGGREGATE), settings).collect()}
    a = [("2024-03", "e", "A", 1, 1), ("2024-03", "f", "A", 1, 2), ("2024-03", "f", None, 1, 2), ("2024-03", None, "A", 1, 3)]
    april = [("2024-04", e, t, 1, 8) for e in ("e", None) for t in ("B", None)]
    b = [("2024-03", "e", "B", 1, -4), ("2024-03", None, "B", 1, -4), ("2024-03", "e", None, 2, -3), ("2024-03", None, None, 2, -1)]
    only_a = [("2024-03", "e", None, 1, 1), ("2024-03", None, None, 1, 3)]
    assert got == {("all", *row) for row in a + april + b} | {("no B", *row) for row in a + only_a}


def test_monthly_users_are_counted_before_departments_are_attached(spark):
    daily = [("2024-03-01", f"u{i}", "ab"[i % 2], "XYZ"[i % 3], 1) for i in range(60)]
    settings = spark.createDataFrame([(f"d{i}", "X") for i in range(5)], "department string, excludedActivityTypes string")
    usage = monthly_usage(spark.createDataFrame(daily, DAILY_AGGREGATE), settings)
    plan = usage._jdf.queryExecution().optimizedPlan().toString()
    users = plan.index("Join")
    # Below the join with the departments, users are already counts.
    assert "collect_list(struct(environment" in plan[users:] and "distinct" not in plan[:users].lower()
    assert {r["users"] for r in usage.where("environment IS NULL AND activityType IS NULL").collect()} == {40}
