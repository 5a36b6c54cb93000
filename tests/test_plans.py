import pytest
"""The physical plans have the shape the jobs are designed for."""

from pyspark.sql import functions as F

from daytally.operators import active_time, exclusions, quality, stretches
from daytally.operators.aggregates import daily_activity
from daytally.operators.normalize import fill_activities
from daytally.plans import daily
from daytally.schemas import TEST_ENVIRONMENT
from daytally.session import tasks_for
from daytally.sources import tables
from tests.helpers import conf, periods

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_job_plan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = periods(spark, [])
    plan = executed(daily.daily_activity_frame(spark, tables.table_path(folder, "activities"), table,
                                               excluded_types=["IDLE"]))
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "PushedFilters: [Or(Or(IsNull(activityType),Not(EqualTo(activityType,IDLE)))" in plan
    # One shuffle: the sum.  The period side is broadcast without a shuffle of its own.
    assert plan.count("Exchange hashpartitioning") == 1


def test_range_reaches_the_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    df = daily.daily_activity_frame(spark, tables.table_path(folder, "activities"), periods(spark, []),
                                    from_date="2024-03-10", until_date="2024-03-31")
    plan = executed(df)
    # 2024-03-10 00:00 UTC, then the upper bound (printed truncated by Spark).
    assert "PushedFilters: [Or(Or(Or(IsNull(environment),IsNull(userId)),IsNull(startTimestamp)),And(Grea" in plan


def test_shuffle_strategy_joins_partial_sums(spark, data_root):
    folder = f"{data_root}/sf0.001"
    acts = tables.activities_table(spark, folder)
    dims = tables.test_environments_table(spark, folder)
    from daytally.operators.periods import prepare_test_periods

    wide = prepare_test_periods(dims, broadcast_max_rows=0)
    narrow = prepare_test_periods(dims)
    with conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        shuffled = daily_activity(acts, wide, ["IDLE"])
        plan = executed(shuffled)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        # The join's fact side is an aggregate (partial sums), not the raw rows.
        join_line = next(i for i, line in enumerate(plan.split("\n")) if "SortMergeJoin" in line)
        below = "\n".join(plan.split("\n")[join_line:])
        assert below.index("HashAggregate") < below.index("Scan parquet")
        got = sorted(tuple(r) for r in shuffled.collect())
    assert got == sorted(tuple(r) for r in daily_activity(acts, narrow, ["IDLE"]).collect())


def test_hot_key_is_split_when_the_periods_are_not_broadcast(spark):
    n = 200_000
    acts = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot-env")).otherwise(F.concat(F.lit("env"), (F.col("id") % 97).cast("string"))).alias("environment"),
        F.when(F.col("id") % 2 == 0, F.lit("hot-user")).otherwise(F.concat(F.lit("u"), (F.col("id") % 101).cast("string"))).alias("userId"),
        F.lit("ACTIVE").alias("activityType"),
        (F.lit(1709251200000) + F.col("id") * 1000).alias("startTimestamp"),
        F.lit(None).cast("long").alias("endTimestamp"),
    )
    dims = spark.createDataFrame(
        [("hot-user", "hot-env", "2024-03-01", "2024-03-01")]
        + [(f"u{i}", f"env{i}", "2024-03-02", "2024-03-03") for i in range(101)],
        TEST_ENVIRONMENT,
    )
    from daytally.operators.periods import prepare_test_periods

    table = prepare_test_periods(dims, broadcast_max_rows=0)
    with conf(spark, **{
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    }):
        kept = exclusions.exclude_test_activity(fill_activities(acts), table)
        rows = kept.count()
        kept = exclusions.exclude_test_activity(fill_activities(acts), table)
        kept.collect()
        assert "skewed" in executed(kept)
    # Brute force: row id starts id seconds after 2024-03-01 00:00 UTC and is open,
    # so it ends on its start day.
    def dropped(i):
        if i % 2 == 0:
            return i < 86_400
        return i % 101 == i % 97 and 86_400 <= i < 3 * 86_400

    assert rows == sum(1 for i in range(n) if not dropped(i))


def test_large_period_table_does_not_shuffle_the_activities(spark, data_root):
    from daytally.operators.periods import prepare_test_periods

    folder = f"{data_root}/sf0.001"
    dims = tables.test_environments_table(spark, folder)
    wide = prepare_test_periods(dims, broadcast_max_rows=0)
    wide.broadcast_max_rows = 1_000_000  # the touched keys do fit
    filled = fill_activities(tables.activities_table(spark, folder))
    with conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        kept = exclusions.exclude_test_activity(filled, wide)
        plan = executed(kept)
        assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan and "_startDay" in plan
        got = sorted(tuple(r) for r in kept.collect())
    narrow = prepare_test_periods(dims)
    assert got == sorted(tuple(r) for r in exclusions.exclude_test_activity(filled, narrow).collect())


@pytest.mark.parametrize("field", ["userId", "environment", "startTimestamp"])
def test_a_missing_required_field_fails_behind_every_filter(spark, scratch, field):
    from daytally.schemas import ACTIVITY

    # Made-up rows: one of an excluded type, outside the range, lacks the field.
    good = {"environment": "e", "userId": "u", "activityType": "IDLE", "startTimestamp": 0, "endTimestamp": 5}
    spark.createDataFrame([good, good | {field: None}], ACTIVITY).write.parquet(f"{scratch}/a")
    df = daily.daily_activity_frame(spark, f"{scratch}/a", periods(spark, []), excluded_types=["IDLE"],
                                    from_date="2024-03-10", until_date="2024-03-31")
    with pytest.raises(Exception, match=f"required field {field} is null"):
        df.collect()


def test_an_empty_department_name_stays_empty(spark, scratch):
    from daytally.plans import departments
    from daytally.schemas import DAILY_AGGREGATE, TYPE_EXCLUSION

    totals = spark.createDataFrame([("2024-03-01", "u", "e", "EDIT", 1), ("2024-03-01", "u", "e", "IDLE", 2)], DAILY_AGGREGATE)
    settings = spark.createDataFrame([("", "IDLE"), ("all", None)], TYPE_EXCLUSION)
    departments.write_department_outputs(totals, settings, f"{scratch}/d")
    got = sorted((r["department"], r["activityType"]) for r in departments.read_department_outputs(spark, f"{scratch}/d").collect())
    assert got == [("", "EDIT"), ("all", "EDIT"), ("all", "IDLE")]


def test_departments_are_written_side_by_side(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from daytally.plans import departments
    from daytally.schemas import DAILY_AGGREGATE, TYPE_EXCLUSION

    name, write = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet
    before, seen = spark.conf.get(name), []

    def parquet(writer, path):
        seen.append(int(spark.conf.get(name)))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    # More folders than files may be open at once.
    totals = spark.createDataFrame([(f"2024-03-{d:02}", "u", "e", "EDIT", d) for d in range(1, 31)], DAILY_AGGREGATE)
    settings = spark.createDataFrame([(f"d{i}", None) for i in range(30)], TYPE_EXCLUSION)
    departments.write_department_outputs(totals.coalesce(1), settings, f"{scratch}/d")
    assert seen == [departments.OPEN_FILES] and spark.conf.get(name) == before
    assert departments.read_department_outputs(spark, f"{scratch}/d").distinct().count() == 900


def test_user_estimates_stay_within_five_percent(spark, data_root):
    from daytally.operators.reports import approx_daily_active_users

    totals = daily.daily_activity_result(spark, f"{data_root}/sf0.001").cache()
    exact = {(r["date"], r["environment"]): r["n"] for r in
             totals.groupBy("date", "environment").agg(F.countDistinct("userId").alias("n")).collect()}
    for r in approx_daily_active_users(totals).collect():
        assert abs(r["users"] - exact[r["date"], r["environment"]]) <= 0.05 * exact[r["date"], r["environment"]]


def test_tasks_grow_with_the_rows(spark):
    assert [tasks_for(spark.range(n), 10) for n in (0, 9, 95)] == [1, 1, 10]


def dealt_by_size(spark, data_root, report) -> bool:
    """Whether the number of tasks that group a report's rows follows from the number of rows."""
    return "REPARTITION_BY_NUM" in executed(report(fill_activities(tables.activities_table(spark, f"{data_root}/sf0.001"))))


def test_duplicates_are_grouped_in_bounded_tasks(spark, data_root):
    assert dealt_by_size(spark, data_root, quality.duplicate_activities)


def test_active_time_is_put_in_order_in_bounded_tasks(spark, data_root):
    assert dealt_by_size(spark, data_root, active_time.daily_active_time)


def test_environments_are_compared_in_bounded_tasks(spark, data_root):
    assert dealt_by_size(spark, data_root, stretches.simultaneous_environments)


def test_peaks_are_found_in_bounded_tasks(spark, data_root):
    assert dealt_by_size(spark, data_root, stretches.peak_concurrent_users)
