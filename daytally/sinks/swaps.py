"""Replace whole day folders so that a stopped run loses nothing.

A run first writes the new rows of all its days to a folder of its own, beside
the target (``<folder>.maintenance/<run>``), with a manifest of the files that each
day was made from.  Then every day folder is replaced by two renames.  A day whose
files changed in the meantime keeps its newer files.  Whatever is done next to
the folder, in any session, first finishes a stopped run from its manifest.
Replaced files stay in the run's folder until you delete it.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

MANIFEST, DONE = "manifest.json", "_DONE"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file so that it appears complete or not at all."""
    fs, part = hadoop_fs(spark, f"{path}.part")
    out = fs.create(part, True)
    out.write(bytearray(text, "utf-8"))
    out.close()
    fs.rename(part, hadoop_fs(spark, path)[1])


def read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones; none if it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    found = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(name for name in found if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, jpath = hadoop_fs(spark, target)
    fs.mkdirs(jpath.getParent())
    if not fs.rename(hadoop_fs(spark, source)[1], jpath):
        raise OSError(f"could not move {source} to {target}")


def runs_path(folder: str) -> str:
    return f"{folder.rstrip('/')}.maintenance"


def swap_days(spark: SparkSession, folder: str, run: str) -> None:
    """Put a run's days in place of those they were made from; does what is left to do."""
    manifest = json.loads(read_text(spark, f"{run}/{MANIFEST}"))
    for day, sources in manifest["sources"].items():
        emptied = day in manifest["emptied"]
        if not emptied and not path_exists(spark, f"{run}/days/{day}"):
            continue
        present = names(spark, f"{folder}/{day}")
        if present and present != sources:
            continue
        if path_exists(spark, f"{folder}/{day}"):
            move(spark, f"{folder}/{day}", f"{run}/replaced/{day}")
        if not emptied:
            move(spark, f"{run}/days/{day}", f"{folder}/{day}")
    write_text(spark, f"{run}/{DONE}", "")


def finish_stopped_runs(spark: SparkSession, folder: str) -> None:
    """Finish the runs that staged all their days and were stopped before the last was in place."""
    for name in names(spark, runs_path(folder)):
        run = f"{runs_path(folder)}/{name}"
        if path_exists(spark, f"{run}/{MANIFEST}") and not path_exists(spark, f"{run}/{DONE}"):
            swap_days(spark, folder, run)
