"""Source targets, copies taken, and batches, on made-up documents."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from daytally.llm.mixing import mix_sources, repeat_copies
from daytally.llm.packing import best_boundaries, pack_documents


def targets(sizes, weights, most=3):
    """Share by weight; what a source cannot take goes to the others, again and again."""
    left, open_, found = sum(sizes), set(range(len(sizes))), {}
    while True:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        if not full:
            return [found.get(i, left * weights[i] / total) for i in range(len(sizes))]
        found |= {i: most * sizes[i] for i in full}
        left -= sum(most * sizes[i] for i in full)
        open_ -= full


def test_mix(spark):
    per_source = {"a": 400, "b": 300, "c": 12, "d": 90, None: 60}
    rows = [(i, " w" * (1 + i % 9), s, "x") for s, n in per_source.items() for i in range(n)] + [(1, None, "a", "x"), (2, "w", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(docs).collect()
    sizes = [sum(len((t or "").split()) for _, t, s, _ in rows if s == name) for name in per_source]
    want = dict(zip(per_source, targets(sizes, [1, 2, 3, 1, 2])))
    assert len(got) == len(rows)
    for name, size in zip(per_source, sizes):
        mine = [r for r in got if r["source"] == name]
        assert {r["source_size"] for r in mine} == {size}
        assert mine[0]["target"] == pytest.approx(want[name])
        assert sum(r["size"] * r["copies"] for r in mine) == pytest.approx(want[name], abs=9)
    assert {r["copies"] for r in got} <= {0, 1, 2, 3}
    again = mix_sources(docs)
    assert sorted(map(repr, got)) == sorted(map(repr, again.collect()))
    assert repeat_copies(again).count() == sum(r["copies"] for r in got)

    given = mix_sources(docs.withColumn("words", F.size(F.expr("filter(split(text, ' '), w -> w != '')"))).fillna(0, "words").drop("text"),
                        size=F.greatest("words", F.lit(0)).cast("long"))
    assert sorted(map(repr, given.drop("words").collect())) == sorted(map(repr, again.drop("text").collect()))


def test_mix_without_rows_or_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    row = mix_sources(spark.createDataFrame([(1, None, None)], schema)).first()
    assert (row["target"], row["copies"]) == (0, 0)


def test_best_boundaries_against_all_choices():
    lengths, counts = [1, 2, 3, 7, 8, 20, 21, 30], [5, 1, 9, 2, 2, 7, 1, 1]

    def waste(ends):
        return sum(n * (min(e for e in ends if e >= length) - length) for length, n in zip(lengths, counts))

    for buckets in (1, 2, 3, 4, 9):
        choices = [(*c, 30) for k in range(min(buckets, 8)) for c in combinations(lengths[:-1], k)]
        found = best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and waste(found) == min(map(waste, choices))
    assert best_boundaries([], [], 4) == []


def test_pack(spark):
    rows = [(i, "w " * (i * 7 % 45)) for i in range(200)] + [(500, None), (501, "w " * 1000), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = pack_documents(docs, max_length=64, buckets=4, batch_tokens=256).collect()
    pieces = [r for r in got if r["doc_id"] == 501]
    assert sorted((r["first_token"], r["n_tokens"]) for r in pieces) == [(i * 64, min(64, 1000 - i * 64)) for i in range(16)]
    assert sum(r["n_tokens"] for r in got) == sum(len((t or "").split()) for _, t in rows)
    batches = {}
    for r in got:
        if r["n_tokens"]:
            assert r["n_tokens"] <= r["padded_length"]
            batches.setdefault(r["padded_length"], {}).setdefault(r["batch"], []).append(r["place"])
        else:
            assert r["padded_length"] is r["batch"] is None
    for length, found in batches.items():
        full = 256 // length
        assert all(sorted(places) == list(range(len(places))) for places in found.values())
        assert all(len(found[b]) == full for b in range(len(found) - 1)) and len(found[len(found) - 1]) <= full
    assert pack_documents(docs.limit(0)).count() == 0
