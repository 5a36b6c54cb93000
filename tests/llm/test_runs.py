"""Periodic runs against a direct search over all starts and periods, on made-up texts."""

import random

import pytest

from daytally.llm.runs import collapse_runs


def brute_force(words, min_repeats=4, min_words=6):
    """All maximal runs, each with its smallest period only."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, min_repeats * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    # A stretch with period p has the periods 2p, 3p, ... too: the smallest was found first.
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Random words of few kinds, loops of all periods, loops next to and inside each other."""
    rng = random.Random(5)
    texts = [None, "", "  \t\n ", "one", "a " * 5, "a " * 6, "\n a a a a a  a a", "A a A a A a A a", "x " * 3000]
    for _ in range(150):
        words = []
        while len(words) < rng.randint(1, 150):
            period = [rng.choice("abc") * rng.randint(1, 2) for _ in range(rng.randint(1, 12))]
            words += (period * rng.randint(1, 7))[: rng.randint(1, 60)]
        texts.append(rng.choice([" ", "  ", "\r\n"]).join(words))
    inner = ["a"] * 7 + ["b"]
    return texts + [" ".join(inner * 6), " ".join(str(i % 700) for i in range(3200))]


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    rows = [(i, text) for i, text in enumerate(texts)] + [(9, texts[9]), (None, "b " * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("1 AS runs", "*", "2 AS collapsed").repartition(3)
    got = sorted(((r[0] is None, r[0] or 0), [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    want = []
    for i, text in rows:
        words = (text or "").replace("\r\n", " ").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = brute_force(words)
        want.append(((i is None, i or 0), runs, collapse(words, runs)))
    assert got == sorted(want)
    assert sum(len(runs) for _, runs, _ in got) > 100


def test_other_limits_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b a b a b c")], "doc_id long, text string")
    row = collapse_runs(docs, min_repeats=3, min_words=1).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 6, 2)] and row["collapsed"] == "a b c"
    assert collapse_runs(docs.where("false")).collect() == []
    with pytest.raises(ValueError, match="at least 3 repeats"):
        collapse_runs(docs, min_repeats=2)
