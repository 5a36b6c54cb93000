"""daytally: daily user-activity run time on Apache Spark.

The library reads activity intervals from Parquet, fills in missing activity
types and end times, leaves out configured activity types and activity that
happened in a user's active test environment, and totals the milliseconds of
activity per UTC day, user, environment and type.  Results are written as
Parquet under ``year=YYYY/month=MM/day=DD`` folders, in batch over a date
range or incrementally with Structured Streaming.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst can push filters into the Parquet scan, prune
columns and fuse the steps into whole-stage generated code.

Sub-packages:

* ``functions``  - column expressions (UTC day arithmetic, type filling, guards)
* ``sources``    - table readers and the test-environment lookup resolution
* ``operators``  - normalisation, exclusions, aggregation and data-quality reports
* ``sinks``      - the date-partitioned Parquet writer and folder maintenance
* ``plans``      - whole jobs and reports over a folder of tables
* ``streaming``  - the same job on Structured Streaming
"""

from daytally.schemas import (
    ACTIVITY,
    DAILY_AGGREGATE,
    ENV_LOOKUP,
    TEST_ENVIRONMENT,
    TYPE_EXCLUSION,
)

__all__ = ["ACTIVITY", "DAILY_AGGREGATE", "ENV_LOOKUP", "TEST_ENVIRONMENT", "TYPE_EXCLUSION"]
