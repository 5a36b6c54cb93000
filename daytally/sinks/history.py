"""One clean history of activities from deliveries that overlap.

The history lies in ``year=/month=/day=/delivery=`` folders: the UTC day of an
activity's start, and the delivery that brought it first.  Two records are the
same activity when all five fields are equal as stored, null equal to null.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daytally.functions.time import utc_date_text
from daytally.schemas import ACTIVITY_COLUMNS, ACTIVITY_HISTORY, PARTITION_COLUMNS
from daytally.session import materialize
from daytally.sinks.daily import date_partition_columns
from daytally.sinks.swaps import path_exists

FOLDERS = T.StructType(
    ACTIVITY_HISTORY.fields
    + [T.StructField(name, T.StringType(), True) for name in PARTITION_COLUMNS]
    + [T.StructField("delivery", T.IntegerType(), True)]
)


def read_activity_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored activities, with the record and the delivery that first brought each."""
    rows = spark.read.schema(FOLDERS).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], FOLDERS)
    return rows.select("record_id", "delivery", *ACTIVITY_COLUMNS, *PARTITION_COLUMNS)


def add_delivery(spark: SparkSession, folder: str, delivery: int, records: DataFrame) -> None:
    """Store the activities of a delivery that no earlier delivery brought.

    ``records`` has record_id and the activity columns.  Only stored days on which
    the delivery has activities are read, and only its own folders are written, so
    applying it again changes nothing.  Deliveries must be applied in ascending order.
    """
    firsts = records.groupBy(*ACTIVITY_COLUMNS).agg(F.min("record_id").alias("record_id"))
    dated = date_partition_columns(firsts.withColumn("date", utc_date_text("startTimestamp"))).drop("date")
    dated = materialize(spark, dated, "delivered-activities")
    days = F.broadcast(dated.select(*PARTITION_COLUMNS).distinct())
    known = read_activity_history(spark, folder).where(F.col("delivery") < delivery).join(days, list(PARTITION_COLUMNS), "left_semi")
    same = reduce(operator.and_, (dated[name].eqNullSafe(known[name]) for name in ACTIVITY_COLUMNS))
    new = dated.join(known, same, "left_anti").withColumn("delivery", F.lit(delivery))
    writer = new.repartition(*PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*PARTITION_COLUMNS, "delivery").parquet(folder)
