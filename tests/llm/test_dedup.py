"""Exact, fingerprint and embedding duplicates against brute force, on made-up rows with odd ones among them."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import embedding_dedup
from daytally.llm.components import connected_components
from daytally.llm.exact_dedup import exact_duplicates, sha256
from daytally.llm.simhash import fingerprint, simhash_groups
from daytally.session import materialize

TEXTS = [
    (1, "Some text of five words"), (2, "some TEXT of five words"), (3, "some text of five words "), (4, None), (5, ""),
    (6, "É"), (7, "é"), (8, "É"), (9, "long " * 50_000), (10, "LONG " * 50_000), (None, "alone"), (11, "twice"), (11, "twice"),
]
SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text).cast("string")], ids=["sha256", "clashing"])
def test_exact_duplicates(spark, digest):
    docs = spark.createDataFrame(TEXTS, SCHEMA).withColumn("keep_id", F.lit("clash")).withColumn("_text", F.lit(1))
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, digest=digest).collect())
    lowered = [(i, (t or "").encode().lower()) for i, t in TEXTS]
    want = []
    for i, text in lowered:
        group = [j for j, other in lowered if other == text]
        keep = max((j for j in group if j is not None), default=None)
        want.append((i or 0, keep, len(group), i == keep))
    assert got == sorted(want)


def test_exact_duplicates_digest_and_empty_table(spark):
    row = exact_duplicates(spark.createDataFrame([(1, "ÀB")], SCHEMA)).first()
    assert row["text_sha256"] == hashlib.sha256("Àb".encode()).hexdigest()
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def groups(links, nodes):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(links[:-1], {n for link in links[:-1] for n in link})
    assert got == want


@pytest.mark.parametrize("max_bits", [2, 3])
def test_simhash_groups(spark, max_bits):
    rng = random.Random(5)
    rows = [(0, None), (1, " \n"), (2, "one two"), (3, "One  two")]
    base = [rng.choice("abcdefgh") * 3 for _ in range(400)]
    for i in range(4, 80):  # families of texts that differ in a word
        words = list(base) if i % 3 else [str(i)] * 5 + base[i:]
        words[rng.randrange(len(words))] = "x"
        rows.append((i, " ".join(words)))
    rows.append(rows[-1])
    got = simhash_groups(spark.createDataFrame(rows, SCHEMA), max_bits=max_bits).collect()
    prints = {i: fingerprint(t) & (2**64 - 1) for i, t in rows}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits]
    want = groups(near, prints)
    assert len(got) == len(rows) and len(near) > 100
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(i, f"{prints[i]:016x}", want[i]) for i in prints}
    assert prints[0] == prints[1] == 0 and prints[2] == prints[3]


def test_embedding_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TREE_VECTORS", 60)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 16))
    rows = [centers[i % 12] + rng.normal(size=16) * (0.05 if i % 2 else 0.4) for i in range(300)]
    rows += [rows[0]] * 3 + [rows[1] * 5]
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    n = len(vectors)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    data = vectors + [(n + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in embedding_dedup.embedding_groups(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    want = groups([(int(a), int(b)) for a, b in zip(*np.nonzero(linked)) if a < b], range(n))
    assert len(got) == len(data) and 0 < linked.sum() - n
    assert all((got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, want[i]) for i in range(n))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(n, len(data)))


def test_pairs_of_trees_are_dealt_by_name(spark, monkeypatch):
    plans = {}

    def noted(session, df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(session, df, name)

    monkeypatch.setattr(embedding_dedup, "materialize", noted)
    rows = [(i, [float(i % 7), 1.0]) for i in range(20)]
    assert embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 20
    # Whole trees in this plan would be stored once for every pair.
    assert "other_part" in plans["vector-links"] and "tree" not in plans["vector-links"]
