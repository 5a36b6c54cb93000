"""Helpers shared by the corpus operators: checked broadcasts, row numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.session import materialize

# Rows of a few short columns that one executor holds without strain (tens of MB).
BROADCAST_MAX_ROWS = 500_000

# monotonically_increasing_id keeps the task's number above this bit and the row's place below it.
_PLACE_BITS = 33


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count shows at most ``max_rows`` rows, else unchanged.

    Pass a table that is already written: the count reads it.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much the faster, but also changes letters outside ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def word_count(text: Column) -> Column:
    """Number of words, separated by blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sample_by_id(df: DataFrame, id_col: str, about: int) -> DataFrame:
    """All rows, or about ``about`` of them chosen by the hash of their id, the same on every run."""
    parts = 1 << 30
    share = min(1.0, about / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(parts)) < int(share * parts))


def number_within(df: DataFrame, group: str, order: list[Column], row: str = "_row") -> DataFrame:
    """Add ``row``: each row's place in its ``group`` value, from 0, in the given order.

    The rows are sorted by range over all tasks and written once, so a group
    may be of any size; only one row per task and group is added up to find
    where each task's share of a group starts.  Null is a group like any other.
    """
    spark = df.sparkSession
    ordered = materialize(
        spark,
        df.orderBy(F.col(group), *order).withColumn("_at", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    earlier = Window.partitionBy("_group").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        ordered.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_share"))
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .drop("_rows")
    )
    shares = materialize(spark, shares, "shares")
    same_share = (F.col("_part") == F.col("_share")) & F.col(group).eqNullSafe(F.col("_group"))
    return (
        ordered.join(broadcast_if_small(shares), same_share)
        .withColumn(row, F.col("_before") + F.col("_at") - F.col("_first"))
        .drop("_at", "_part", "_group", "_share", "_first", "_before")
    )
