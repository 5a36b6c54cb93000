"""Readers for the job's tables, each with its fixed schema.

``read_*`` functions take a path; ``*_table`` functions take the folder that
holds one ``<name>.parquet`` per table, which is how the jobs are configured.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import schemas
from daytally.functions.columns import lacks_required, required
from daytally.functions.time import DAY_MS
from daytally.functions.types import type_is_kept


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_activities(
    spark: SparkSession,
    path: str,
    *,
    start_ms_from: int | None = None,
    start_ms_until: int | None = None,
    recursive: bool = True,
    check_required: bool = True,
    start_day_folders: bool = False,
    excluded_types: Iterable[str] = (),
) -> DataFrame:
    """Read activity files with the fixed five-column schema.

    Files in nested folders are read too (``recursiveFileLookup``).  Nothing is
    inferred: a column missing from a file reads as nulls, and a null
    environment, userId or startTimestamp fails the read with an error naming
    the column.  An optional half-open range ``[start_ms_from, start_ms_until)``
    on ``startTimestamp`` is applied to the raw column, before the guards, so
    that it reaches the Parquet reader as a pushed filter and row groups outside
    the range are skipped.  So are those with nothing but ``excluded_types``.  Rows
    that lack a required field pass both filters, so that the guards see them.

    ``start_day_folders=True`` declares that the input is laid out in
    ``year=/month=/day=`` folders by the UTC day of each activity's *start*.
    The range then also becomes a partition filter, so folders outside it are
    never listed or opened.  Do not set it for folders keyed by arrival day:
    late rows would sit under the wrong day.
    """
    reader = spark.read.schema(schemas.ACTIVITY)
    if recursive and not start_day_folders:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.parquet(path)
    if start_day_folders:
        df = _prune_day_folders(df, start_ms_from, start_ms_until).select(*schemas.ACTIVITY_COLUMNS)
    incomplete = lacks_required(df)
    if start_ms_from is not None:
        df = df.where((F.col("startTimestamp") >= F.lit(start_ms_from)) | incomplete)
    if start_ms_until is not None:
        df = df.where((F.col("startTimestamp") < F.lit(start_ms_until)) | incomplete)
    kept_type = type_is_kept(excluded_types)
    if kept_type is not None:
        df = df.where(kept_type | incomplete)
    if check_required:
        df = df.select(*[guarded(c) for c in schemas.ACTIVITY_COLUMNS])
    return df


def _prune_day_folders(df: DataFrame, start_ms_from: int | None, start_ms_until: int | None) -> DataFrame:
    folder_day = F.make_date("year", "month", "day")
    if start_ms_from is not None:
        df = df.where((folder_day >= F.date_from_unix_date(F.lit(start_ms_from // DAY_MS))) | folder_day.isNull())
    if start_ms_until is not None:
        last_ms = start_ms_until - 1
        df = df.where((folder_day <= F.date_from_unix_date(F.lit(last_ms // DAY_MS))) | folder_day.isNull())
    return df


def guarded(name: str) -> Column:
    """An activity column, with the required-field check where it applies."""
    if name in schemas.REQUIRED_ACTIVITY_COLUMNS:
        return required(name, f"activities: required field {name} is null").alias(name)
    return F.col(name)


def scan_activities_for_days(
    spark: SparkSession, path: str, from_day: int | None, until_day: int | None, **kwargs
) -> DataFrame:
    """Activities whose start lies on a UTC day in ``[from_day, until_day]`` (day numbers)."""
    lo = None if from_day is None else from_day * DAY_MS
    hi = None if until_day is None else (until_day + 1) * DAY_MS
    return scan_activities(spark, path, start_ms_from=lo, start_ms_until=hi, **kwargs)


def read_test_environments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TEST_ENVIRONMENT).parquet(path)


def read_env_lookups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ENV_LOOKUP).parquet(path)


def read_daily_aggregates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DAILY_AGGREGATE).parquet(path)


def read_type_exclusions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TYPE_EXCLUSION).parquet(path)


def activities_table(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    return scan_activities(spark, table_path(tables_dir, "activities"), **kwargs)


def activity_deliveries_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities with their delivery; a null delivery fails like the other required fields."""
    rows = spark.read.schema(schemas.DELIVERED_ACTIVITY).parquet(table_path(tables_dir, "activity_deliveries"))
    delivery = required("delivery", "activity_deliveries: required field delivery is null").alias("delivery")
    return rows.select(delivery, *[guarded(c) for c in schemas.ACTIVITY_COLUMNS])


def test_environments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_test_environments(spark, table_path(tables_dir, "test_environments"))


def env_lookups_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_env_lookups(spark, table_path(tables_dir, "env_lookups"))


def activity_rollups_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_daily_aggregates(spark, table_path(tables_dir, "activity_rollups"))


def type_exclusions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_type_exclusions(spark, table_path(tables_dir, "type_exclusions"))
