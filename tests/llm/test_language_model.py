"""Scores of the backoff automaton against the direct formula, on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daytally.llm import language_model
from daytally.llm.language_model import score_texts

SCHEMA = "doc_id long, text string"


def direct_scores(rows, learns, prior=2.0):
    """Both scores by the definition, with counts of all n-grams in dictionaries."""
    counts, contexts = Counter(), Counter()
    for i, text in rows:
        if learns(i):
            line = [None, *(text or "").lower().split(), None]
            for n in (1, 2, 3):
                for end in range(max(2, n), len(line) + 1):
                    gram = tuple(line[end - n : end])
                    counts[gram] += 1
                    contexts[gram[:-1]] += 1
    words = [g for g in counts if len(g) == 1]
    total = sum(counts[g] for g in words)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + len(words) + 1)
        return (counts[gram] + prior * chance(gram[1:])) / (contexts[gram[:-1]] + prior)

    found = []
    for i, text in rows:
        line = [None, *(text or "").lower().split(), None]
        grams = [tuple(line[max(0, j - 2) : j + 1]) for j in range(1, len(line))]
        known = sum(counts[g[-1:]] > 0 for g in grams)
        scores = (sum(math.log10(chance(g[-n:])) for g in grams) for n in (1, 3))
        found.append((i, len(grams), known, total, *scores))
    return found


def made_up_texts():
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["the", "Cat", "sat", "ÉTÉ", f"rare{i}", f"pair{i // 2}"], k=rng.randint(0, 60)))) for i in range(80)]
    return rows + [(90, None), (90, None), (91, ""), (92, " \t\n"), (93, "the cat " * 20_000), (None, "the cat sat"), (95, rows[3][1])]


@pytest.mark.parametrize("size", [None, 500])
def test_scores_equal_the_formula(spark, scratch, monkeypatch, size):
    if size:  # many slices and shards
        monkeypatch.setattr(language_model, "SLICE_BYTES", size)
        monkeypatch.setattr(language_model, "SHARD_BYTES", size)
        monkeypatch.setattr(language_model, "STEPS", 7)
    rows = made_up_texts()
    spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS slice", "2 AS score").repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    got = sorted((tuple(r) for r in score_texts(docs, F.col("doc_id") % 7 != 2).collect()), key=repr)
    want = sorted(direct_scores(rows, lambda i: i is not None and i % 7 != 2), key=repr)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [x for r in got for x in r[4:]] == pytest.approx([x for r in want for x in r[4:]])


def test_a_text_seen_once_in_training_scores_higher(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(300)], k=50)) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, texts[0])], SCHEMA)
    score = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert score[1000] == score[0] > 0.6 * max(score[i] for i in range(100, 200))


def test_no_training_text_and_no_text(spark):
    docs = spark.createDataFrame(made_up_texts()[:9], SCHEMA)
    rows = score_texts(docs, F.lit(False)).collect()
    assert [(r["n_known"], r["train_tokens"]) for r in rows] == [(0, 0)] * 9 and all(r["score"] <= 0 for r in rows)
    assert score_texts(docs.where("false")).collect() == []
