"""Stages of the corpus pipeline: each applies one operator to all documents it gets.

A stage is a function of ``(spark, docs, tables_dir)``.  All but packing return
the columns of ``docs``, whatever other columns there are.  Rows are judged by
their id and text together, so a null or repeated id costs no other document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.exact_dedup import exact_duplicates, sha256
from daytally.llm.mixing import mix_sources, repeat_copies
from daytally.llm.packing import pack_documents
from daytally.llm.queries import TOXIC_FROM, toxicity_model
from daytally.llm.simhash import simhash_groups
from daytally.llm.tables import broadcast_if_small, lower_ascii
from daytally.llm.toxicity import score_toxicity
from daytally.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model learned from the labels finds toxic."""
    scored = score_toxicity(_plain_names(docs, "text"), toxicity_model(spark, docs, tables_dir))
    return scored.where(F.col("score") < TOXIC_FROM).drop("score").toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the largest id, once if it is repeated."""
    found = materialize(spark, exact_duplicates(docs), "exact-groups")
    counted = found.groupBy(F.col("doc_id").alias("_of"), F.col("text_sha256").alias("_text_key"), "kept").count()
    counted = materialize(spark, counted.where("not kept or count > 1"), "exact-copies")
    key = sha256(lower_ascii(docs["text"]))
    left = _join(docs, counted, key, "left_anti")
    repeated = counted.where("kept")
    if repeated.isEmpty():
        return left
    once = _plain_names(_join(docs, repeated, key, "left_semi"), "doc_id", "text")
    once = once.withColumn("_text_key", sha256(lower_ascii(F.col("text")))).dropDuplicates(["doc_id", "_text_key"])
    return left.union(once.drop("_text_key").toDF(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (3-word shingles, 2 bits)."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("_key"), "text")
    groups = simhash_groups(keyed, id_col="_key", shingle=3, max_bits=2)
    copies = groups.where(~F.col("_key").eqNullSafe(F.col("component_id"))).select(
        F.col("_key.doc_id").alias("_of"), F.col("_key.text_key").alias("_text_key")
    )
    copies = materialize(spark, copies.distinct(), "near-copies")
    return _join(docs, copies, F.xxhash64(docs["text"]), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the words asks for."""
    plain = _plain_names(docs, "doc_id", "text", "source")
    return repeat_copies(mix_sources(plain)).select(plain.columns).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into batches of equal padded length."""
    return pack_documents(docs)


def _plain_names(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with other names for all but the ``used`` columns, so that none clashes with an added one."""
    return docs.toDF(*(name if name in used else f"_other_{i}" for i, name in enumerate(docs.columns)))


def _join(docs: DataFrame, keys: DataFrame, text_key: Column, how: str) -> DataFrame:
    """Join documents to ids (``_of``, null like a value) and text keys (``_text_key``)."""
    same = docs["doc_id"].eqNullSafe(keys["_of"]) & (text_key == keys["_text_key"])
    return docs.join(broadcast_if_small(keys), same, how)
