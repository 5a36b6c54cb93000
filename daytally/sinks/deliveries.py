"""Daily totals that stay current while activities arrive in deliveries.

Beside the daily folder, ``<folder>.deliveries`` keeps what each delivery adds to
each day (``year=/month=/day=/delivery=``).  Applying a delivery replaces its own
share and then totals just the days it touches from all shares.  So a delivery
applied again, or once more after it was stopped half-way, changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.operators.aggregates import merge_daily_runtime
from daytally.schemas import DAILY_AGGREGATE_COLUMNS, DAILY_KEY, DELIVERY_SHARE_FOLDER, PARTITION_COLUMNS
from daytally.sinks.daily import cluster_by_date, date_partition_columns, day_folder, write_daily_partitioned


def _shares_path(folder: str) -> str:
    return f"{folder.rstrip('/')}.deliveries"


def read_delivery_shares(spark: SparkSession, folder: str, dates: list[str] | None = None) -> DataFrame:
    """What each delivery added, of all days or only from the folders of these dates."""
    root = _shares_path(folder)
    paths = [root] if dates is None else [f"{root}/{day_folder(date)}" for date in dates]
    shares = spark.read.schema(DELIVERY_SHARE_FOLDER).option("basePath", root).parquet(*paths)
    return shares.select("delivery", *DAILY_AGGREGATE_COLUMNS)


def apply_delivery(spark: SparkSession, folder: str, delivery: int, totals: DataFrame) -> None:
    """Bring the daily folder up to date with one delivery, given as its own daily totals.

    Only days that the delivery touches are read and rewritten.
    """
    shares = date_partition_columns(cluster_by_date(totals.select(*DAILY_AGGREGATE_COLUMNS)))
    (
        shares.withColumn("delivery", F.lit(delivery))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS, "delivery")
        .parquet(_shares_path(folder))
    )
    dates = sorted(row["date"] for row in totals.select("date").distinct().collect())
    if dates:
        write_daily_partitioned(merge_daily_runtime(read_delivery_shares(spark, folder, dates)), folder)


def total_changes(shares: DataFrame) -> DataFrame:
    """Every daily total that a delivery changed, with its value before (null if new) and after.

    A total has at most one share of each delivery, so its history is short.
    """
    earlier = Window.partitionBy(*DAILY_KEY).orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    old = F.sum("runTimeMs").over(earlier)
    return (
        shares.withColumn("oldRunTimeMs", old)
        .withColumn("newRunTimeMs", F.coalesce("oldRunTimeMs", F.lit(0)) + F.col("runTimeMs"))
        .where(~F.col("oldRunTimeMs").eqNullSafe(F.col("newRunTimeMs")))
        .select("delivery", *DAILY_KEY, "oldRunTimeMs", "newRunTimeMs")
    )
