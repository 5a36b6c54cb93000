"""Fixed schemas of the tables the jobs read and write.

Nothing is inferred from the files: readers apply these schemas, so a column
missing from a file reads as nulls and a renamed column is caught by the
required-field guards instead of silently changing the result.
"""

from pyspark.sql import types as T

# One activity interval.  Times are epoch milliseconds (UTC).  environment,
# userId and startTimestamp are required; the readers enforce that at run time
# because Spark reads every file column as nullable.
ACTIVITY = T.StructType(
    [
        T.StructField("environment", T.StringType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("activityType", T.StringType(), True),
        T.StructField("startTimestamp", T.LongType(), True),
        T.StructField("endTimestamp", T.LongType(), True),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]
REQUIRED_ACTIVITY_COLUMNS = ("environment", "userId", "startTimestamp")

# An activity with the number of the delivery that brought it.
DELIVERED_ACTIVITY = T.StructType([T.StructField("delivery", T.IntegerType(), True)] + ACTIVITY.fields)

# An activity with the record that first brought it, in folders by day of its start and delivery.
ACTIVITY_HISTORY = T.StructType([T.StructField("record_id", T.LongType(), True)] + ACTIVITY.fields)

# A user's test environment with its first and last test day (yyyy-MM-dd, UTC).
TEST_ENVIRONMENT = T.StructType(
    [
        T.StructField("userId", T.StringType(), True),
        T.StructField("environment", T.StringType(), True),
        T.StructField("activeFrom", T.StringType(), True),
        T.StructField("activeUntil", T.StringType(), True),
    ]
)

# One captured attempt of GET /testEnvironments/{userId}.
ENV_LOOKUP = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

# The job's output record: all five fields are required.
DAILY_AGGREGATE = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("userId", T.StringType(), True),
        T.StructField("environment", T.StringType(), True),
        T.StructField("activityType", T.StringType(), True),
        T.StructField("runTimeMs", T.LongType(), True),
    ]
)
DAILY_AGGREGATE_COLUMNS = [f.name for f in DAILY_AGGREGATE.fields]
DAILY_KEY = ("date", "userId", "environment", "activityType")

# The folder layout of written aggregates: string partition columns so that
# month=03 reads back as "03" rather than the integer 3.
PARTITION_COLUMNS = ("year", "month", "day")
DAILY_AGGREGATE_FOLDER = T.StructType(
    DAILY_AGGREGATE.fields + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

# A mergeable summary of the users of a day and environment.
USER_SKETCH_FOLDER = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("environment", T.StringType(), True),
        T.StructField("users", T.BinaryType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

# What one delivery of activities adds to a day, in folders by day and delivery.
DELIVERY_SHARE_FOLDER = T.StructType(DAILY_AGGREGATE_FOLDER.fields + [T.StructField("delivery", T.IntegerType(), True)])

# Per-department job setting: a raw comma-separated list of excluded types.
TYPE_EXCLUSION = T.StructType(
    [
        T.StructField("department", T.StringType(), True),
        T.StructField("excludedActivityTypes", T.StringType(), True),
    ]
)
