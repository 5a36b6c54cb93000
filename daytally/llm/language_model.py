"""Score texts with a backoff n-gram model of the whole corpus, run as an automaton.

Every n-gram of up to three words that occurs in the training texts is in the
model, however rare and however large the corpus.  No machine has to hold it: it
lies in shards by n-gram, and each task gets the states and arcs that its own
texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.files import store_and_path
from daytally.llm.words import slices, word_numbers
from daytally.session import work_path

SLICE_BYTES = 2 << 20
STEPS = 1 << 16
SHARD_BYTES = 3 << 20
# The end of a text, which is also what comes before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
# An n-gram's key is a hash of its words, with their number in the last two bits.  It
# has 56 bits, as keys are most of what is shuffled: of N n-grams about one in 2^54 / N
# shares its key with another, and both get the sum of their counts.
KEY_SHIFT = np.uint64(8)
ORDER_BITS = np.uint64(3)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of whole numbers over all 64 of them."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Slice:
    """Some texts in one line, an END before, between and after them, and the n-grams that end at each token."""

    def __init__(self, texts: pa.Array):
        words, numbers, starts = word_numbers(texts)
        hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False)) if len(words) else np.empty(0, np.uint64)
        line = np.insert(hashes[numbers], starts, END)
        self.size = np.diff(starts) + 1  # tokens of each text, its END among them
        self.first = np.insert(line == END, 0, False)[1:-1]  # whether a token follows an END
        two = _mixed(line[:-1]) + line[1:]
        three = _mixed(np.insert(two, 0, END)[:-1]) + line[1:]
        keys = [_mixed(x) >> KEY_SHIFT & ~ORDER_BITS | np.uint64(n) for n, x in enumerate((line[1:], two, three), 1)]
        self.keys, self.place = np.unique(np.concatenate([keys[0], keys[1], keys[2][~self.first]]), return_inverse=True)

    def counts_in(self, learns: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts that the model learns from."""
        counted = np.repeat(learns, self.size)
        counted = np.concatenate([counted, counted, counted[~self.first]])
        return np.bincount(self.place[counted], minlength=len(self.keys))

    def by_token(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The values of the keys of one, two and three words that end at each token; 0 where a text has no third."""
        n = len(self.first)
        three = np.zeros(n, dtype=values.dtype)
        three[~self.first] = values[self.place[2 * n :]]
        return values[self.place[:n]], values[self.place[n : 2 * n]], three


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed: first all their highest bytes, then the next, as sorted or small numbers share them."""
    return zstandard.compress(numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _count_shard(table: pa.Table) -> pa.Table:
    """Add up the counts of a shard's keys over all slices, and give each slice those of its own keys."""
    keys = [unpack(packed.as_py()) for packed in table["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([unpack(packed.as_py()) for packed in table["counts"]])).astype(np.uint64)
    answers = np.split(counts[place], np.cumsum([len(k) for k in keys])[:-1])
    words = counts[distinct & ORDER_BITS == 1]
    # The shard's totals go with its first row.
    totals = [[int(x), *[0] * (len(keys) - 1)] for x in (words.sum(), np.count_nonzero(words))]
    columns = [table["slice"], table["shard"], pa.array([pack(a) for a in answers], pa.binary()), *totals]
    return pa.table(columns, ["slice", "shard", "counts", "tokens", "distinct"])


class Automaton:
    """The states and arcs that a slice's texts can reach, one entry for each token.

    A state is an n-gram of up to two words that occurs in training.  It has an arc
    for each word that follows it there.  For any other word it fails over to the
    state without its first word, at the cost of its failure weight.  An n-gram's
    chance mixes its share of its context's count with the chance after the
    shorter context, which counts as ``prior`` more occurrences.
    """

    def __init__(self, part: Slice, counts: np.ndarray, tokens: int, distinct: int, prior: float):
        one, two, three = part.by_token(counts.astype(np.float64))
        ends = float(one[np.cumsum(part.size) - 1][0]) if len(part.size) else 0.0
        before = np.where(part.first, ends, np.insert(one, 0, 0.0)[:-1])  # how often the word before occurs
        pair_before = np.where(part.first, 0.0, np.insert(two, 0, 0.0)[:-1])
        self.known = one > 0
        chance = (one + 1) / (tokens + distinct + 1)
        self.arc_1 = np.log10(chance)
        chance = (two + prior * chance) / (before + prior)
        self.arc_2 = np.where(two > 0, np.log10(chance), np.nan)
        self.arc_3 = np.where(three > 0, np.log10((three + prior * chance) / (pair_before + prior)), np.nan)
        self.fail_1 = np.log10(prior / (before + prior))
        self.fail_2 = np.log10(prior / (pair_before + prior))

    def score(self, start: int, end: int) -> float:
        """Log10 probability of the tokens of a text, by one traversal from left to right."""
        columns = (self.arc_3, self.arc_2, self.arc_1, self.fail_2, self.fail_1, self.known)
        parts = (zip(*(x[at : min(end, at + STEPS)].tolist() for x in columns)) for at in range(start, end, STEPS))
        state, total = 1, 0.0  # the state's number of words; a text starts after an END
        for arc_3, arc_2, arc_1, fail_2, fail_1, known in chain.from_iterable(parts):
            if state == 2:
                if arc_3 == arc_3:  # not so for nan: no such arc
                    total += arc_3
                    continue
                total += fail_2
                state = 1
            if state == 1:
                if arc_2 == arc_2:
                    total += arc_2
                    state = 2
                    continue
                total += fail_1
            total += arc_1
            state = 1 if known else 0
        return total


def numbered_slices(
    batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of a task's texts, with numbers that no other task uses and that are the same on every run."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, column, limit):
            yield number, part
            number += 1


def score_texts(
    docs: DataFrame, learns: Column | None = None, id_col: str = "doc_id", text_col: str = "text", prior: float = 2.0
) -> DataFrame:
    """Log10 probability of each whole text under a model of those where ``learns`` holds (by default all).

    The texts are read twice.  First each slice of them sends its distinct n-grams,
    with their counts in training, to the shards, which add them up and send back
    the totals.  Then every slice builds its part of the automaton from these and
    its texts pass through it.  ``docs`` must give the same rows in the same order
    both times, as tables of files do; the job fails if it does not.

    Words are what blanks, tabs and line ends separate, A-Z in lower case.
    base_score is that of a plain model, where a token with count c has the
    probability (c + 1) / (tokens + distinct + 1).  A null text counts as empty and
    has only its END; a null in ``learns`` counts as false.  Repeated rows get a row each.
    Other columns of ``docs`` are not read.

    Returns ``id_col``, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score, score.
    """
    spark = docs.sparkSession
    rows = docs.select(id_col, text_col, F.coalesce(F.lit(True) if learns is None else learns, F.lit(False)).alias("_learns"))
    shards = 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // SHARD_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in numbered_slices(batches, 1):
            part = Slice(batch.column(1))
            counts = part.counts_in(batch.column(2).to_numpy(zero_copy_only=False))
            shard = ((part.keys >> np.uint64(24)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            asked = [[pack(x[a:b]) for a, b in zip(bounds, bounds[1:])] for x in (part.keys, counts)]
            names = ["slice", "shard", "keys", "counts"]
            yield pa.record_batch([pa.array([number] * (len(bounds) - 1)), shard[bounds[:-1]], *asked], names)

    asked = rows.mapInArrow(ask, "slice long, shard long, keys binary, counts binary")
    counted = asked.groupBy("shard").applyInArrow(_count_shard, "slice long, shard long, counts binary, tokens long, distinct long")
    path = work_path(spark, "ngram-counts")
    counted.repartition("slice").write.partitionBy("slice").parquet(path)
    tokens, distinct = (x or 0 for x in spark.read.schema("tokens long, distinct long").parquet(path).agg(F.sum("tokens"), F.sum("distinct")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_and_path(path)
        for number, batch in numbered_slices(batches, 1):
            part = Slice(batch.column(1))
            answers = pq.read_table(f"{root}/slice={number}", filesystem=store, columns=["shard", "counts"], partitioning=None)
            counts = np.concatenate([unpack(packed.as_py()) for packed in answers.sort_by("shard")["counts"]])
            if len(counts) != len(part.keys):
                raise ValueError("the texts came in another order when read again; write them to a table first")
            automaton = Automaton(part, counts, tokens, distinct, prior)
            bounds = np.concatenate([[0], np.cumsum(part.size)])
            scores = [automaton.score(a, b) for a, b in zip(bounds, bounds[1:])]
            known, base = (np.add.reduceat(x, bounds[:-1]) for x in (automaton.known.astype(np.int64), automaton.arc_1))
            yield pa.record_batch([batch.column(0), part.size, known, np.full(len(known), tokens), base, scores], names)

    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
