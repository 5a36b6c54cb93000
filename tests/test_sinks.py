import os

import pytest
from pyspark.sql import functions as F

from daytally.schemas import DAILY_AGGREGATE
from daytally.sinks import daily as sink

# The three rows of a round trip through the day layout.
ROUND_TRIP = [
    ("2024-02-29", "ada", "atlas", "EDIT", 41),
    ("2024-02-29", "bo", "birch", "READ", -7),
    ("2024-02-29", "cy", "cedar", "SYNC", 960),
]


def aggregates(spark, rows):
    return spark.createDataFrame(rows, DAILY_AGGREGATE)


def test_cluster_by_date_puts_a_day_in_one_partition(spark):
    rows = [("2024-03-%02d" % (i % 20 + 1), f"u{i}", "e", "t", i) for i in range(400)]
    clustered = sink.cluster_by_date(aggregates(spark, rows))
    parts = clustered.select("date", F.spark_partition_id().alias("p")).distinct()
    assert parts.groupBy("date").count().where("count > 1").count() == 0
    assert clustered.count() == 400


def test_project_daily_aggregate_rejects_nulls(spark):
    from daytally.operators.aggregates import project_daily_aggregate

    good = project_daily_aggregate(aggregates(spark, ROUND_TRIP))
    assert good.columns == ["date", "userId", "environment", "activityType", "runTimeMs"]
    with pytest.raises(Exception, match="runTimeMs"):
        project_daily_aggregate(aggregates(spark, [("2023-10-12", "u", "e", "t", None)])).collect()


def _many_small_files(spark, folder, rows):
    sink.write_daily_partitioned(aggregates(spark, rows), folder, max_records_per_file=7)


def stored(spark, folder):
    return sorted(tuple(r) for r in sink.read_daily_folder(spark, folder).collect())
