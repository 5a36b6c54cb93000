"""Pipeline stages and operators on made-up documents with nulls, repeated ids, clashing names, and without rows."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from daytally.llm import queries, stages

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, _of string, _text_key string, kept string"
STORY = " ".join(f"word{i}" for i in range(300))


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, source, "s", "z", "o", "k", "c") for i, text, source in rows], SCHEMA)


def left(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


@pytest.fixture()
def folder(spark, scratch):
    texts = [(i, f"plain words of text {i % 7}" + " florp" * (i % 3 == 0), "a") for i in range(90)]  # a made-up insult
    table(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, 1, int(i % 3 == 0)) for i, _, _ in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    vectors.write.parquet(os.path.join(scratch, "embeddings.parquet"))
    return scratch


def test_exact_stage_judges_rows_by_id_and_text(spark):
    rows = [(1, "Copy", "a"), (2, "copy", "a"), (None, "copy", "a"), (None, "alone", "a"), (1, "other", "a"), (7, "twice", None), (7, "twice", None)]
    docs = table(spark, rows)
    kept = stages.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert left(kept) == Counter([(2, "copy"), (None, "alone"), (1, "other"), (7, "twice")])


def test_near_stage_judges_rows_by_id_and_text(spark):
    rows = [(3, STORY, "a"), (5, STORY.upper(), "a"), (5, "something else entirely", "a"), (None, "alone in the world", "a")]
    docs = table(spark, rows)
    kept = stages.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert left(kept) == Counter([(3, STORY), (5, "something else entirely"), (None, "alone in the world")])


def test_toxicity_and_mix_keep_all_columns(spark, folder):
    odd = [(1001, "plain words of text 5", "a"), (1002, "plain words fl0rp", "a"), (None, None, None), (1003, "", "b")]
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select(table(spark, []).columns).union(table(spark, odd))
    kept = stages.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert left(kept.where("doc_id is null or doc_id > 1000")) == Counter([odd[0][:2], odd[2][:2], odd[3][:2]])
    assert not kept.where("text like '%florp%'").count()
    assert {tuple(r)[4:] for r in kept.collect()} == {("s", "z", "o", "k", "c")}
    mixed = stages.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and set(left(mixed)) <= set(left(docs))


def test_every_stage_without_rows(spark, folder):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_queries_over_tables_without_rows(spark, scratch):
    table(spark, []).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<double>").write.parquet(os.path.join(scratch, "embeddings.parquet"))
    for query in (
        queries.language_model_scores, queries.simhash_duplicate_groups, queries.exact_duplicate_groups, queries.toxicity_scores,
        queries.packed_batches, queries.source_mix, queries.predicted_languages, queries.embedding_duplicate_groups,
        queries.quality_decisions, queries.document_licenses,
    ):
        assert query(spark, scratch).count() == 0, query.__name__


def test_pipeline_runs_over_a_folder(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] % 3 for r in packed.collect()} <= {1, 2}
    assert packed.count() > 0
