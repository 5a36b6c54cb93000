"""The corpus pipeline: from raw documents to training batches.

Each stage takes ``(spark, docs, tables_dir)`` with the documents that the stages
before it kept, and returns those that it keeps.  The last one returns batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.llm import stages
from daytally.session import materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_dedup", stages.drop_near_copies),
    ("source_mix", stages.mix),
    ("packing", stages.pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each one returns before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name)
    return docs
