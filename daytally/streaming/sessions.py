"""Work sessions of users, kept up to date while activities arrive.

The sessions lie in ``date=<day of their start>/batch=<number>`` folders.  A
micro-batch writes the days whose sessions it changes anew, under its own number,
and of each day the highest number counts.  A batch repeated after a failure
starts from what the batches before it wrote, so it neither loses nor doubles
anything.  Folders with lower numbers may be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.functions.time import utc_date_text
from daytally.operators.exclusions import keep_activities
from daytally.operators.periods import PeriodTable
from daytally.operators.stretches import merge_stretches
from daytally.session import materialize
from daytally.sinks.swaps import path_exists
from daytally.streaming.jobs import read_activity_stream

SESSION = "userId string, startMs long, endMs long, records long"
SESSION_COLUMNS = ["userId", "startMs", "endMs", "records"]
HALF_HOUR_MS = 1_800_000


def sessions_of(kept: DataFrame, pause_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Sessions of filled activities: a new one begins more than the pause after all earlier ones have ended.

    An activity that ends before it starts counts as ending at its start.

    Returns userId, startMs, endMs, records.
    """
    start = F.col("startTimestamp")
    records = kept.select(
        "userId", start.alias("startMs"), F.greatest(start, "endTimestamp").alias("endMs"), F.lit(1).cast("long").alias("records")
    )
    return merge_stretches(records, ["userId"], pause_ms, ("records",))


def read_sessions(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame:
    """The current sessions, or those before a batch: userId, startMs, endMs, records."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], SESSION)
    stored, latest = spark.read.schema(f"{SESSION}, date string, batch long").parquet(folder), {}
    for date, batch in (re.search(r"/date=([^/]+)/batch=(\d+)/", file).groups() for file in stored.inputFiles()):
        if before_batch is None or int(batch) < before_batch:
            latest[date] = max(int(batch), latest.get(date, 0))
    current = F.concat_ws("/", "date", "batch").isin([f"{date}/{batch}" for date, batch in latest.items()])
    return stored.where(current & F.col("userId").isNotNull()).select(*SESSION_COLUMNS)


def add_to_sessions(kept: DataFrame, folder: str, batch: int, pause_ms: int = HALF_HOUR_MS) -> None:
    """Add filled activities to the stored sessions, however late they are.

    Of the stored sessions only those near the new ones of the same user are merged
    with them, and only days with a session that differs afterwards are written.
    Both sides of these joins grow with the users, so none is broadcast.
    """
    spark = kept.sparkSession
    new = materialize(spark, sessions_of(kept, pause_ms), "new-sessions")
    stored = read_sessions(spark, folder, batch)
    reach = new.groupBy("userId").agg((F.min("startMs") - pause_ms).alias("_from"), (F.max("endMs") + pause_ms).alias("_until"))
    near = stored.join(reach.hint("merge"), "userId").where("endMs >= _from AND startMs <= _until").select(*SESSION_COLUMNS)
    merged = merge_stretches(new.unionByName(near), ["userId"], pause_ms, ("records",))

    sides = merged.withColumn("_change", F.lit(1)).unionByName(near.withColumn("_change", F.lit(-1)))
    changes = sides.groupBy(*SESSION_COLUMNS).agg(F.sum("_change").alias("_change")).where("_change != 0")
    changes = materialize(spark, changes.withColumn("date", utc_date_text("startMs")), "session-changes")
    dates = changes.select("date").distinct()

    dated = stored.withColumn("date", utc_date_text("startMs")).join(F.broadcast(dates), "date", "left_semi")
    stay = dated.join(changes.where("_change = -1").hint("merge"), ["userId", "startMs"], "left_anti")
    # A row without a user marks each day, also one that has no session left.
    marks = dates.select(*(F.lit(None).cast(kind).alias(name) for name, kind in (field.split() for field in SESSION.split(", "))), "date")
    rows = stay.unionByName(changes.where("_change = 1").drop("_change")).unionByName(marks)
    writer = rows.withColumn("batch", F.lit(batch)).repartition("date").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(folder)


def start_session_stream(
    spark: SparkSession,
    source_folder: str,
    periods: PeriodTable,
    folder: str,
    checkpoint: str,
    *,
    pause_ms: int = HALF_HOUR_MS,
    excluded_types: Iterable[str] = (),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the sessions in ``folder`` up to date with the activities arriving in ``source_folder``.

    After every micro-batch :func:`read_sessions` gives the sessions of all activities
    so far, in whatever order they came.  The test periods are joined by user and
    not broadcast, as that would send all of them through the driver with every batch.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        add_to_sessions(batch, folder, batch_id, pause_ms)

    source = read_activity_stream(spark, source_folder, max_files_per_trigger)
    kept = keep_activities(source, replace(periods.stored(spark), broadcast=False), excluded_types)
    return kept.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start()
