import os

import pytest
from pyspark.sql import functions as F

from daytally.plans import daily
from daytally.schemas import ACTIVITY
from daytally.sinks.daily import read_daily_folder
from daytally.sources import tables
from tests.helpers import ms, periods

ROWS = [
    ("e", "u", "ACTIVE", ms("2024-03-01 10:00:00.000"), ms("2024-03-01 10:00:01.000")),
    ("e", "u", None, ms("2024-03-02 10:00:00.000"), None),
]


def test_nested_folders_are_read(spark, scratch):
    root = os.path.join(scratch, "acts")
    spark.createDataFrame(ROWS[:1], ACTIVITY).write.parquet(os.path.join(root, "2024", "03", "01"))
    spark.createDataFrame(ROWS[1:], ACTIVITY).write.parquet(os.path.join(root, "late", "batch7"))
    got = sorted((tuple(r) for r in tables.scan_activities(spark, root).collect()), key=lambda r: r[3])
    assert got == ROWS


def test_declared_schema_missing_column_reads_as_null(spark, scratch):
    root = os.path.join(scratch, "acts")
    df = spark.createDataFrame(ROWS, ACTIVITY).drop("endTimestamp").withColumn("extra", F.lit(1))
    df.write.parquet(root)
    got = tables.scan_activities(spark, root)
    assert got.columns == ["environment", "userId", "activityType", "startTimestamp", "endTimestamp"]
    assert [r["endTimestamp"] for r in got.collect()] == [None, None]


@pytest.mark.parametrize("column", ["environment", "userId", "startTimestamp"])
def test_null_required_field_fails_naming_it(spark, scratch, column):
    root = os.path.join(scratch, "acts")
    spark.createDataFrame(ROWS, ACTIVITY).withColumn(column, F.lit(None).cast(
        "long" if column == "startTimestamp" else "string")).write.parquet(root)
    with pytest.raises(Exception, match=f"required field {column} is null"):
        tables.scan_activities(spark, root).collect()


def test_rerun_and_stopped_run(spark, scratch):
    acts = os.path.join(scratch, "acts")
    rows = [("e", f"u{i}", "ACTIVE", ms("2024-03-0%d 10:00:00.000" % (i % 5 + 1)), None) for i in range(50)]
    spark.createDataFrame(rows, ACTIVITY).write.parquet(acts)
    out = os.path.join(scratch, "out")
    # A day that the job never produces, already in the folder, stays untouched.
    spark.createDataFrame([("2023-01-01", "x", "y", "z", 1)], "date string, userId string, "
                          "environment string, activityType string, runTimeMs long").write.parquet(
        os.path.join(out, "year=2023", "month=01", "day=01"))
    table = periods(spark, [])
    daily.run_daily_activity_job(spark, acts, table, out)
    once = sorted(tuple(r) for r in read_daily_folder(spark, out).collect())
    daily.run_daily_activity_job(spark, acts, table, out)
    twice = sorted(tuple(r) for r in read_daily_folder(spark, out).collect())
    assert once == twice and len(once) == 51

    # A run that stops part-way (a task fails while writing 2024-03-03):
    # the folder keeps complete days only, and a restart completes it.
    from daytally.operators.aggregates import daily_activity
    from daytally.sinks.daily import write_daily_partitioned

    result = daily_activity(tables.scan_activities(spark, acts), table)
    broken = result.withColumn(
        "runTimeMs",
        F.when(F.col("date") == "2024-03-03", F.raise_error(F.lit("stopped"))).otherwise(F.col("runTimeMs")),
    )
    with pytest.raises(Exception, match="stopped"):
        write_daily_partitioned(broken, out)
    assert sorted(tuple(r) for r in read_daily_folder(spark, out).collect()) == once
    daily.run_daily_activity_job(spark, acts, table, out)
    assert sorted(tuple(r) for r in read_daily_folder(spark, out).collect()) == once


def test_intake_validation_reasons_and_quarantine(spark):
    from daytally.operators import quality
    from daytally.plans.activities import intake_accepted_rows

    day = 86_400_000
    rows = [
        (None, "u", "ACTIVE", 0, 1),                      # missing environment
        ("e", None, "Active", 0, None),                   # missing user and unknown spelling
        ("e", "u", "IDLE", 5, 4),                         # ends before it starts
        ("e", "u", "", day - 1, day),                     # empty type, crosses midnight
        ("e", "u", "UNKNOWN", None, 3),                   # missing start
        ("e", "u", "SPECIAL", 10, 20),                    # fine
        ("e", "u", "SPECIAL", 10, 20),                    # fine, repeated
    ]
    raw = spark.createDataFrame(rows, ACTIVITY)
    problems = sorted(((r["environment"], r["userId"], r["activityType"], r["reason"])
                       for r in quality.intake_problems(raw).collect()), key=repr)
    assert problems == sorted([
        (None, "u", "ACTIVE", "missing_required"),
        ("e", None, "Active", "missing_required"),
        ("e", None, "Active", "unknown_type"),
        ("e", "u", "IDLE", "end_before_start"),
        ("e", "u", "", "unknown_type"),
        ("e", "u", "", "crosses_day"),
        ("e", "u", "UNKNOWN", "missing_required"),
        ("e", "u", "UNKNOWN", "unknown_type"),
    ], key=repr)
    accepted = intake_accepted_rows(raw)
    assert accepted.count() == 4


def test_start_day_folders_are_pruned(spark, scratch):
    from daytally.functions.time import utc_date_text
    from daytally.sinks.daily import date_partition_columns

    root = os.path.join(scratch, "acts")
    rows = [("e", f"u{i}", "ACTIVE", ms("2024-03-%02d 10:00:00.000" % (i % 20 + 1)), None) for i in range(60)]
    df = spark.createDataFrame(rows, ACTIVITY)
    laid_out = date_partition_columns(df.withColumn("date", utc_date_text("startTimestamp"))).drop("date")
    laid_out.write.partitionBy("year", "month", "day").parquet(root)
    table = periods(spark, [])
    pruned = daily.daily_activity_frame(spark, root, table, from_date="2024-03-05", until_date="2024-03-07",
                                        start_day_folders=True)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "make_date(" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    flat = daily.daily_activity_frame(spark, root, table, from_date="2024-03-05", until_date="2024-03-07")
    got = sorted(tuple(r) for r in pruned.collect())
    assert got == sorted(tuple(r) for r in flat.collect())
    assert {r[0] for r in got} == {"2024-03-05", "2024-03-06", "2024-03-07"}


def test_consecutive_ranges_unite_to_one_run(spark, scratch):
    acts = os.path.join(scratch, "acts")
    rows = [("e", f"u{i % 7}", "ACTIVE", ms("2024-03-%02d 23:00:00.000" % (i % 12 + 1)), ms("2024-03-%02d 23:00:00.000" % (i % 12 + 1)) + 7_200_000)
            for i in range(80)]
    spark.createDataFrame(rows, ACTIVITY).write.parquet(acts)
    table = periods(spark, [("u1", "e", "2024-03-04", "2024-03-05")])
    pieces = os.path.join(scratch, "pieces")
    for lo, hi in [(None, "2024-03-03"), ("2024-03-04", "2024-03-08"), ("2024-03-09", None)]:
        daily.run_daily_activity_job(spark, acts, table, pieces, from_date=lo, until_date=hi)
    whole = os.path.join(scratch, "whole")
    daily.run_daily_activity_job(spark, acts, table, whole)
    got = sorted(tuple(r) for r in read_daily_folder(spark, pieces).collect())
    assert got == sorted(tuple(r) for r in read_daily_folder(spark, whole).collect())
    # u1's test period covers 03-04 and 03-05; its 03-03 rows end at 01:00 on 03-04.
    u1_days = {r[0] for r in got if r[1] == "u1"}
    assert not u1_days & {"2024-03-03", "2024-03-04", "2024-03-05"} and u1_days


def test_shared_folder_comes_from_the_session(spark):
    from daytally.session import shared_dir, work_path

    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(base)
