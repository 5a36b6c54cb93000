"""The daily job for every department, each with its own excluded types.

The test exclusion and the daily sum do not depend on a department's setting,
and the type filter only removes whole groups of the daily aggregate (the
type is part of its key).  So the activities are scanned, filtered and summed
once; each department's result is that aggregate without its excluded types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.functions.types import split_exclusion_setting
from daytally.plans.daily import daily_activity_result
from daytally.plans.statements import FILLED, IN_TEST, PERIODS, day_text
from daytally.schemas import DAILY_AGGREGATE_COLUMNS, DAILY_AGGREGATE_FOLDER
from daytally.session import work_path
from daytally.sinks.daily import cluster_by_date, date_partition_columns, files_side_by_side
from daytally.sources import tables

# Excluded (department, type) pairs are broadcast up to this many.
MAX_EXCLUDED_PAIRS = 1_000_000
# Files that a task keeps open at once; only what goes to further ones is sorted first.
OPEN_FILES = 64


def exclusion_sets(settings: DataFrame) -> DataFrame:
    """One row per distinct (department, excluded type) from the raw settings."""
    return (
        settings.select(
            "department", F.explode(split_exclusion_setting("excludedActivityTypes")).alias("activityType")
        )
        .distinct()
    )


def department_daily(daily: DataFrame, settings: DataFrame) -> DataFrame:
    """The daily aggregate once per department, without that department's excluded types.

    Every row is repeated for each name in the settings, which Spark looks up
    as one value; the excluded pairs are a small settings table and are broadcast
    into an anti join.  Both steps keep whatever partitioning ``daily`` has.
    """
    names = settings.agg(F.collect_set("department").alias("names")).scalar()
    per_department = daily.select(F.explode(names).alias("department"), *DAILY_AGGREGATE_COLUMNS)
    excluded = exclusion_sets(settings)
    if excluded.count() <= MAX_EXCLUDED_PAIRS:
        excluded = F.broadcast(excluded)
    return per_department.join(excluded, ["department", "activityType"], "left_anti").select(
        "department", *DAILY_AGGREGATE_COLUMNS
    )


def write_department_outputs(daily: DataFrame, settings: DataFrame, path: str) -> None:
    """Write each department's rows to ``department=<name>/year=/month=/day=`` folders.

    The daily rows are sent to their day's task *before* the departments are
    attached, so the shuffle moves each row once rather than once per department,
    and every (department, day) folder gets a single file.  A task writes to the
    files of all departments side by side, as sorting the repeated rows by folder
    would spill them to disk.  The files hold the name too, as a folder cannot
    tell an empty name from a missing one.
    """
    rows = department_daily(cluster_by_date(daily), settings)
    out = date_partition_columns(rows).withColumn("departmentName", F.col("department"))
    with files_side_by_side(daily.sparkSession, OPEN_FILES):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy("department", "year", "month", "day")
            .parquet(path)
        )


def read_department_outputs(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(
        DAILY_AGGREGATE_FOLDER.fields
        + [T.StructField("departmentName", T.StringType(), True), T.StructField("department", T.StringType(), True)]
    )
    return spark.read.schema(schema).parquet(path).select(
        F.col("departmentName").alias("department"), *DAILY_AGGREGATE_COLUMNS
    )


def department_exclusion_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's set of excluded types, parsed from its raw setting."""
    return exclusion_sets(tables.type_exclusions_table(spark, tables_dir))


def department_daily_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily job for every department, write each to its own folder, read back."""
    daily = daily_activity_result(spark, tables_dir, excluded_types=())
    out = work_path(spark, "department-daily")
    write_department_outputs(daily, tables.type_exclusions_table(spark, tables_dir), out)
    return read_department_outputs(spark, out)


def monthly_usage(daily: DataFrame, settings: DataFrame) -> DataFrame:
    """Users and run time of each department and month, per environment and type, with all subtotals.

    Whether a department counts a user depends only on the types that the user has,
    so users are first counted by their set of types, and the departments are
    attached to these few counts.  In a subtotal, null stands for all environments
    or all types.
    """
    month = F.expr("left(date, length(date) - 3)")  # a day's text without the day
    # Both groupings below find a user's month together.
    rows = daily.withColumn("month", month).repartition("month", "userId")
    sums = rows.groupBy("month", "userId", "environment", "activityType").agg(F.sum("runTimeMs").alias("runTimeMs"))
    used = sums.groupBy("month", "userId").agg(F.collect_list(F.struct("environment", "activityType", "runTimeMs")).alias("used"))

    environments = F.expr("array_union(used.environment, array(CAST(NULL AS STRING)))")
    users = used.select("month", "used", F.explode(environments).alias("environment"))
    users = users.withColumn("used", F.expr("filter(used, u -> environment IS NULL OR u.environment = environment)"))
    types = F.array_sort(F.array_distinct("used.activityType")).alias("types")
    users = users.select("month", "environment", types, "used").select("*", F.explode("types").alias("activityType"))
    run_time = F.expr("aggregate(filter(used, u -> u.activityType = activityType), 0L, (sum, u) -> sum + u.runTimeMs)")
    counts = users.groupBy("month", "environment", "types", "activityType").agg(
        F.count(F.lit(1)).alias("users"), F.sum(run_time).alias("runTimeMs")
    )

    excluded = F.flatten(F.collect_list(split_exclusion_setting("excludedActivityTypes"))).alias("excluded")
    departments = settings.where(F.col("department").isNotNull()).groupBy("department").agg(excluded)
    kept = counts.join(F.broadcast(departments), ~F.array_contains("excluded", F.col("activityType")))
    # Over all types, a set's users count once: with the first type that the department keeps.
    first = F.col("activityType") == F.array_min(F.array_except("types", "excluded"))
    entries = F.array(
        F.struct("activityType", "users"), F.struct(F.lit(None).cast("string").alias("activityType"), F.when(first, F.col("users")).otherwise(0).alias("users"))
    )
    entries = kept.select("department", "month", "environment", "runTimeMs", F.inline(entries))
    return entries.groupBy("department", "month", "environment", "activityType").agg(
        F.sum("users").alias("users"), F.sum("runTimeMs").alias("runTimeMs")
    )


def department_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly usage of every department to its own folder, read back."""
    report = monthly_usage(daily_activity_result(spark, tables_dir, excluded_types=()), tables.type_exclusions_table(spark, tables_dir))
    out = work_path(spark, "department-monthly")
    # The files hold the name too, as in the daily output.
    report.withColumn("folder", F.col("department")).repartition("folder").write.partitionBy("folder").parquet(out)
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


_SPLIT = """CASE WHEN excludedActivityTypes IS NULL THEN []::VARCHAR[]
                 WHEN excludedActivityTypes = '' THEN ['']
                 WHEN regexp_replace(excludedActivityTypes, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(excludedActivityTypes, ',+$', ''), ',') END"""

DEPARTMENT_EXCLUSION_SETS_SQL = f"""
SELECT DISTINCT department, unnest({_SPLIT}) AS activityType FROM type_exclusions"""

DEPARTMENT_DAILY_RUNTIME_SQL = f"""
WITH {FILLED}, {PERIODS}, sets AS ({DEPARTMENT_EXCLUSION_SETS_SQL}),
base AS (
  SELECT {day_text('startTimestamp')} AS "date", userId, environment, activityType,
         CAST(sum(endTimestamp - startTimestamp) AS BIGINT) AS runTimeMs
  FROM filled a WHERE NOT {IN_TEST}
  GROUP BY ALL)
SELECT d.department, b.*
FROM (SELECT DISTINCT department FROM type_exclusions) d, base b
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.department = d.department AND s.activityType = b.activityType)"""

DEPARTMENT_MONTHLY_REPORT_SQL = f"""
WITH daily AS ({DEPARTMENT_DAILY_RUNTIME_SQL})
SELECT department, "date"[:7] AS month, environment, activityType, count(DISTINCT userId) AS users,
       CAST(sum(runTimeMs) AS BIGINT) AS runTimeMs
FROM daily GROUP BY department, month, CUBE (environment, activityType)"""
