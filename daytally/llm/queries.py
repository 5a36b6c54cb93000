"""The corpus operators applied to a folder of tables: documents, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.embedding_dedup import embedding_groups
from daytally.llm.exact_dedup import exact_duplicates
from daytally.llm.language_id import predict_language, train_language_id
from daytally.llm.language_model import score_texts
from daytally.llm.licenses import scan_licenses
from daytally.llm.mixing import mix_sources
from daytally.llm.packing import pack_documents
from daytally.llm.quality import add_perplexity, keep_familiar, train_trusted_model
from daytally.llm.simhash import simhash_groups
from daytally.llm.tables import broadcast_if_small, word_count
from daytally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from daytally.session import materialize

TOXIC_FROM = 0.3


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of all documents under a model of all those outside the held-out seventh."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out("doc_id", 7, 2)).withColumn("held_out", held_out("doc_id", 7, 2))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, and which one of each group stays."""
    return exact_duplicates(_read(spark, tables_dir, "documents"))


def simhash_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: 3-word shingles, fingerprints at most 2 bits apart."""
    return simhash_groups(_read(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """Learned from the labelled ones of ``docs`` outside the held-out quarter."""
    labels = _read(spark, tables_dir, "labels").select("doc_id", "toxic")
    training = docs.select("doc_id", "text").where(~held_out("doc_id", 4, 2))
    return train_toxicity(training.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out quarter."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", predicted.alias("predicted"))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut to at most 2,048 tokens and packed into batches of 65,536 padded tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(materialize(spark, docs, "document-sizes"), size=F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from those outside the held-out third."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    network = train_language_id(docs.where(~held_out("doc_id", 3, 1)))
    predicted = predict_language(docs.select("doc_id", "text"), network)
    return predicted.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that all documents are or state."""
    return scan_licenses(_read(spark, tables_dir, "documents"))


def quality_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like trusted text, by perplexity and the limits of their language.

    Half of the documents outside the held-out quarter that are labelled good
    train the model, the other half set the limits.
    """
    good = _read(spark, tables_dir, "labels").where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    good = broadcast_if_small(good)
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    trains = F.crc32(F.col("doc_id").cast("string")) % 8 < 4
    usable = docs.where(~held_out("doc_id", 4, 2)).join(good, F.col("doc_id") == F.col("_good"), "left_semi")
    scored = add_perplexity(docs, train_trusted_model(usable.where(trains))).drop("text")
    scored = materialize(spark, scored, "perplexities").withColumn("held_out", held_out("doc_id", 4, 2))
    marked = scored.join(good, F.col("doc_id") == F.col("_good"), "left").withColumn(
        "trusted", F.col("_good").isNotNull() & ~F.col("held_out") & ~trains
    )
    return keep_familiar(marked).select(
        "doc_id", "lang", "held_out", "n_tokens", "perplexity", "threshold", "kept"
    )


def embedding_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings with their near duplicates: links from a cosine of 0.95, and groups over links."""
    return embedding_groups(_read(spark, tables_dir, "embeddings"), min_cosine=0.95)
