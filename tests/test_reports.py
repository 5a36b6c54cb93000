"""Laws that tie the reports to the job: nothing is lost, nothing counted twice."""

from pyspark.sql import functions as F

from daytally.operators import exclusions, reports
from daytally.operators.aggregates import daily_activity, daily_runtime, merge_daily_runtime
from daytally.operators.normalize import fill_activities
from tests.helpers import activities, ms, periods, sorted_rows
from tests.test_edge_table import EDGE_ROWS, U1_PERIOD

# A second period of u1 that overlaps the first, and one of u2 on another environment.
MORE_PERIODS = U1_PERIOD + [
    ("u1", "third", "2023-10-11", "2023-10-12"),
    ("u2", "first", "2023-10-10", "2023-10-10"),
    ("u1", "third", "2023-10-10", "2023-10-11"),
]


def test_audit_and_kept_rows_add_up_to_the_input(spark):
    acts = activities(spark, EDGE_ROWS + EDGE_ROWS[:3])
    table = periods(spark, MORE_PERIODS)
    audit = exclusions.audit_excluded_activities(acts, table, ["IDLE"])
    kept = exclusions.keep_activities(acts, table, ["IDLE"])
    dropped_rows = audit.dropDuplicates(["environment", "userId", "activityType", "startTimestamp", "endTimestamp", "reason"])
    classified = exclusions.classify_activities(acts, table, ["IDLE"])
    assert classified.count() == acts.count()
    assert classified.where("reason IS NULL").count() == kept.count()
    assert dropped_rows.count() <= audit.count()
    # A row touching both u1 periods is listed once per matching period.
    inside = audit.where(F.col("startTimestamp") == ms("2023-10-11 23:59:59.999")).collect()
    assert {(r["activeFrom"], r["activeUntil"]) for r in inside} == {
        ("2023-10-10", "2023-10-11"), ("2023-10-11", "2023-10-12")
    }
    # Repeated input rows repeat in the audit.
    first = audit.where(F.col("startTimestamp") == ms("2023-10-10 10:00:00.000")).where("userId = 'u1' AND environment = 'third'")
    assert first.count() == 2 * 1


def test_type_reason_comes_first(spark):
    rows = [("third", "u1", "IDLE", ms("2023-10-10 10:00:00.000"), ms("2023-10-10 10:00:01.000"))]
    audit = exclusions.audit_excluded_activities(activities(spark, rows), periods(spark, U1_PERIOD), ["IDLE"])
    assert [(r["reason"], r["activeFrom"]) for r in audit.collect()] == [("excluded_type", None)]


def test_excluded_plus_kept_is_the_unfiltered_sum(spark):
    acts = activities(spark, EDGE_ROWS)
    table = periods(spark, MORE_PERIODS)
    kept = daily_activity(acts, table, ["IDLE"]).withColumnRenamed("runTimeMs", "k")
    dropped = (
        reports.excluded_runtime_by_reason(acts, table, ["IDLE"])
        .groupBy("date", "userId", "environment", "activityType")
        .agg(F.sum("runTimeMs").alias("d"))
    )
    everything = daily_runtime(fill_activities(acts))
    keys = ["date", "userId", "environment", "activityType"]
    joined = everything.join(kept, keys, "left").join(dropped, keys, "left")
    bad = joined.where(F.col("runTimeMs") != F.coalesce("k", F.lit(0)) + F.coalesce("d", F.lit(0)))
    assert bad.count() == 0
    assert kept.count() + dropped.count() >= everything.count()


def test_reconciliation_law(spark):
    acts = activities(spark, EDGE_ROWS + EDGE_ROWS)
    table = periods(spark, MORE_PERIODS)
    rec = {r["userId"]: r for r in reports.exclusion_reconciliation(acts, table, ["IDLE"]).collect()}
    for r in rec.values():
        assert r["inputRows"] == r["typeDropped"] + r["testDropped"] + r["keptRows"]
    kept = daily_activity(acts, table, ["IDLE"]).groupBy("userId").agg(F.sum("runTimeMs").alias("t"))
    for r in kept.collect():
        assert rec[r["userId"]]["keptRunTimeMs"] == r["t"]
    assert rec["u2"]["typeDropped"] == 2


def test_merging_split_inputs_equals_one_pass(spark):
    acts = fill_activities(activities(spark, EDGE_ROWS))
    a = acts.where(F.col("userId") == "u1")
    b = acts.where(F.col("userId") != "u1")
    c = acts.where(F.col("startTimestamp") < 0)
    d = acts.where(F.col("startTimestamp") >= 0)
    one_pass = sorted_rows(daily_runtime(acts))
    assert sorted_rows(merge_daily_runtime(daily_runtime(a), daily_runtime(b))) == one_pass
    assert sorted_rows(merge_daily_runtime(daily_runtime(d), daily_runtime(c))) == one_pass


def test_enclosing_activities(spark):
    rows = EDGE_ROWS + [("third", "u1", "ACTIVE", ms("2023-10-09 00:00:00.000"), ms("2023-10-12 00:00:00.000"))]
    enclosing = reports.enclosing_test_activities(activities(spark, rows), periods(spark, U1_PERIOD))
    got = sorted_rows(enclosing)
    assert [(r[0], r[1], r[2], r[5], r[6]) for r in got] == [
        ("third", "u1", "ACTIVE", "2023-10-10", "2023-10-11"),
        ("third", "u1", "SPECIAL", "2023-10-10", "2023-10-11"),
    ]


def test_report_shapes(spark):
    daily = daily_activity(activities(spark, EDGE_ROWS), periods(spark, U1_PERIOD), ["IDLE"])
    env = reports.daily_environment_runtime(daily)
    assert env.columns == ["date", "environment", "activityType", "runTimeMs", "users"]
    user = reports.daily_user_environment_runtime(daily)
    assert user.columns == ["date", "userId", "environment", "runTimeMs", "types"]
    overlong = reports.overlong_daily_totals(daily)
    assert sorted_rows(overlong) == [("2023-10-09", "u1", "third", "SPECIAL", 259200000)]
    users = {(r["date"], r["environment"]): r["users"] for r in reports.approx_daily_active_users(daily).collect()}
    assert users[("2023-10-10", "first")] == 2.0


def test_per_row_reports_agree_across_strategies(spark):
    """Above the broadcast bound the per-row reports join touched day-pair keys;
    the rows must be those of the broadcast plan."""
    from daytally.operators.periods import prepare_test_periods
    from daytally.schemas import TEST_ENVIRONMENT

    rows = EDGE_ROWS + EDGE_ROWS[:4] + [
        ("third", "u1", "ACTIVE", ms("2023-10-09 00:00:00.000"), ms("2023-10-13 00:00:00.000")),
        ("third", "u1", "ACTIVE", ms("2023-10-13 00:00:00.000"), ms("2023-10-09 00:00:00.000")),
    ]
    acts = activities(spark, rows)
    dims = spark.createDataFrame(MORE_PERIODS, TEST_ENVIRONMENT)
    narrow = prepare_test_periods(dims)
    for limit in (0, 1000):  # touched keys shuffled, then broadcast
        wide = prepare_test_periods(dims, broadcast_max_rows=0)
        wide.broadcast_max_rows = limit
        assert not wide.broadcast
        filled = fill_activities(acts)
        assert sorted_rows(exclusions.exclude_test_activity(filled, wide)) == sorted_rows(
            exclusions.exclude_test_activity(filled, narrow))
        assert sorted_rows(exclusions.audit_excluded_activities(acts, wide, ["IDLE"])) == sorted_rows(
            exclusions.audit_excluded_activities(acts, narrow, ["IDLE"]))
        assert sorted_rows(reports.enclosing_test_activities(acts, wide)) == sorted_rows(
            reports.enclosing_test_activities(acts, narrow))
        assert sorted_rows(reports.approx_duration_quantiles(acts, wide)) == sorted_rows(
            reports.approx_duration_quantiles(acts, narrow))


def test_overlapping_test_periods(spark):
    from daytally.operators.periods import overlapping_test_periods
    from daytally.schemas import TEST_ENVIRONMENT

    dims = spark.createDataFrame([
        ("a", "x", "2024-03-01", "2024-03-10"),   # holds the next two
        ("a", "x", "2024-03-03", "2024-03-04"),   # nested, same environment
        ("a", "y", "2024-03-10", "2024-03-12"),   # shares 03-10, other environment
        ("a", "x", "2024-03-20", "2024-03-21"),
        ("a", "x", "2024-03-22", "2024-03-23"),   # starts the day after: no overlap
        ("b", "x", "2024-03-01", "2024-03-02"),
        ("b", "x", "2024-03-01", "2024-03-02"),   # exact repeat: one period
        ("b", "y", "2024-03-05", "2024-03-01"),   # reversed: contains nothing
        ("b", "x", "2024-03-02", "2024-03-01"),
    ], TEST_ENVIRONMENT)
    got = sorted(tuple(r) for r in overlapping_test_periods(dims).collect())
    assert got == [
        ("a", "x", "2024-03-01", "2024-03-10", True),
        ("a", "x", "2024-03-03", "2024-03-04", True),
        ("a", "y", "2024-03-10", "2024-03-12", False),
    ]
