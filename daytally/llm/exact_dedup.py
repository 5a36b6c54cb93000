"""Exact duplicates: equal whole texts, whatever the size of a group of copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.tables import broadcast_if_small, lower_ascii
from daytally.session import materialize

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: its digest, the copy that stays, and the size of its group.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The largest id of a group stays.  Rows that share the id that stays are all
    ``kept``; a null id never wins over another one, and in a group of nothing
    but null ids all rows are kept.  Other columns of ``docs`` are not read.

    Texts whose digest occurs once need no comparison.  The others are grouped
    by their whole text three times: inside each task, then by salt, which
    spreads a group of millions of copies, and then over the salts' winners.

    Returns ``id_col``, text_sha256, keep_id, group_size, kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("_id"), lower_ascii(F.col(text_col)).alias("_text"))
    texts = texts.withColumn("_digest", digest(F.col("_text")))
    hashed = materialize(spark, texts.select("_id", "_digest"), "digests")

    repeated = hashed.groupBy("_digest").count().where("count > 1").select("_digest")
    repeated = materialize(spark, repeated, "repeated-digests")
    salted = (
        texts.join(broadcast_if_small(repeated), "_digest", "left_semi")
        .groupBy("_digest", "_text", F.pmod(F.xxhash64("_id"), F.lit(SALTS)).alias("_salt"))
        .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    )
    groups = salted.groupBy("_digest", "_text").agg(
        F.max("_keep").alias("_keep"), F.sum("_size").alias("_size")
    )
    groups = materialize(spark, groups, "text-groups")

    found = _groups_of_documents(hashed, texts, groups)
    return found.select(
        F.col("_id").alias(id_col),
        F.col("_digest").alias("text_sha256"),
        F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))


def _groups_of_documents(hashed: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each document to its group: by digest, and by text too where one digest has several texts."""
    spark = hashed.sparkSession
    clashes = groups.groupBy("_digest").count().where("count > 1").select("_digest")
    clashes = materialize(spark, clashes, "digest-clashes")
    if clashes.isEmpty():
        return hashed.join(broadcast_if_small(groups.drop("_text")), "_digest", "left")
    clear = groups.join(clashes, "_digest", "left_anti").drop("_text")
    by_digest = hashed.join(clashes, "_digest", "left_anti").join(clear, "_digest", "left")
    by_text = texts.join(clashes, "_digest", "left_semi").join(groups, ["_digest", "_text"])
    return by_digest.unionByName(by_text.drop("_text"))
