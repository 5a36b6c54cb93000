"""Date-partitioned Parquet output of daily aggregates.

Layout: ``<root>/year=YYYY/month=MM/day=DD/part-*.snappy.parquet`` with the
``date`` column kept inside the files.  Partition values are zero-padded text
and are read back as strings, so ``month=03`` stays ``"03"``.  Overwrite is
dynamic: a write replaces only the day folders it produces and leaves every
other day alone; each write is one Spark job whose files become visible only
when the job commits, so a stopped run leaves no half-written day behind.

By default each day is one file, written by one task.  For days too large for
that, ``files_per_day=n`` spreads each over n tasks and files, and
``files_per_day=None`` lets adaptive execution split the days that exceed the
advisory partition size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.schemas import DAILY_AGGREGATE_COLUMNS, DAILY_AGGREGATE_FOLDER, PARTITION_COLUMNS
from daytally.sinks.swaps import finish_stopped_runs


def date_partition_columns(aggregates: DataFrame) -> DataFrame:
    """Add ``year`` (four digits), ``month`` and ``day`` (two digits) text taken from ``date``."""
    parts = F.split(F.col("date"), "-")
    return aggregates.withColumns(
        {
            "year": F.lpad(parts.getItem(0), 4, "0"),
            "month": F.lpad(parts.getItem(1), 2, "0"),
            "day": F.lpad(parts.getItem(2), 2, "0"),
        }
    )


def day_folder(date: str) -> str:
    """The folder of a ``yyyy-MM-dd`` date, relative to the root."""
    return "/".join(f"{name}={part}" for name, part in zip(PARTITION_COLUMNS, date.split("-")))


def _spread(files_per_day: int) -> Column:
    """A stable sub-day bucket: the same row always lands in the same bucket, so a
    retried task rewrites exactly the rows it wrote before."""
    return F.pmod(F.xxhash64(*DAILY_AGGREGATE_COLUMNS), F.lit(files_per_day))


def cluster_by_date(aggregates: DataFrame, files_per_day: int = 1) -> DataFrame:
    """Send all rows of a date to one task, so each day is written as one file.

    One writer per day suits daily aggregates; for very large days
    ``files_per_day`` spreads a day over that many tasks (and files).
    Adaptive execution merges buckets that are small, so only days that are
    actually large end up split.
    """
    if files_per_day <= 1:
        return aggregates.repartition("date")
    return aggregates.repartition("date", _spread(files_per_day).alias("_bucket"))


def balance_by_date(aggregates: DataFrame) -> DataFrame:
    """Rows of a day together in one task, unless the day is too large for one.

    The ``rebalance`` hint hash-partitions by date; adaptive execution merges
    small partitions and splits partitions above the advisory size.  Without
    adaptive execution it is a plain repartition by date.
    """
    return aggregates.hint("rebalance", "date")


@contextmanager
def files_side_by_side(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Let each task of the writes inside keep up to ``open_files`` files open instead of sorting its rows by folder."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, open_files)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_daily_partitioned(
    aggregates: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    files_per_day: int | None = 1,
    max_records_per_file: int | None = None,
) -> None:
    """Write daily aggregates under ``year=/month=/day=`` folders with Snappy compression.

    ``mode="overwrite"`` replaces only the days present in ``aggregates``;
    ``mode="append"`` adds files.  ``files_per_day`` spreads each day over that
    many files, by default one; None splits only days larger than the advisory
    partition size.  ``max_records_per_file`` caps each file's rows.  Maintenance of
    the folder that was stopped is finished first.
    """
    finish_stopped_runs(aggregates.sparkSession, path)
    rows = aggregates.select(*DAILY_AGGREGATE_COLUMNS)
    rows = balance_by_date(rows) if files_per_day is None else cluster_by_date(rows, files_per_day)
    # The folders' names are added after the shuffle, which need not move them.
    writer = (
        date_partition_columns(rows).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*PARTITION_COLUMNS)
    )
    if max_records_per_file is not None:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def write_size_capped(aggregates: DataFrame, path: str, max_rows_per_file: int, **kwargs) -> None:
    """Write with the day layout so that no file holds more than ``max_rows_per_file`` rows.

    Spark caps files by rows, not bytes; for a byte target divide it by the
    average encoded row size of earlier output.
    """
    if max_rows_per_file < 1:
        raise ValueError("max_rows_per_file must be at least 1")
    write_daily_partitioned(aggregates, path, max_records_per_file=max_rows_per_file, **kwargs)


def read_daily_folder(spark: SparkSession, path: str, *, with_partitions: bool = False) -> DataFrame:
    """Read a daily aggregate folder back with the output schema."""
    df = spark.read.schema(DAILY_AGGREGATE_FOLDER).parquet(path)
    if with_partitions:
        return df
    return df.select(*DAILY_AGGREGATE_COLUMNS)
