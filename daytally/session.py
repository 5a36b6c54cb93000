"""Session settings and the shared working folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them.  Only a local session (tests, a laptop)
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans at run time:
# it coalesces small shuffle partitions, splits skewed join partitions (a single
# user may hold a large share of all rows) and can turn a sort-merge join into a
# broadcast once the real size of a side is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (runtime SQL options only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no driver-side context: use the setting.
        if configured:
            return configured
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
        ) from None
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="daytally-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "daytally", f"{name}-{uuid.uuid4().hex}")


def tasks_for(rows: DataFrame, rows_per_task: int = 500_000) -> int:
    """So many tasks that each gets about ``rows_per_task`` of the rows, however many there are.

    Sorting and grouping then take the same memory of a task for any size of table.
    """
    return 1 + rows.count() // rows_per_task


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage of a result that is read more than once: later actions and
    retried tasks read the written files instead of recomputing the plan, and
    the files survive the loss of any executor.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
