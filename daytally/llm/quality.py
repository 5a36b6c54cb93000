"""Filter texts by their perplexity under a Kneser-Ney model of trusted text.

The model counts every pair of words of all trusted texts, however many.  No machine
has to hold it: it lies in shards, and each task gets the counts that its own texts ask for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from daytally.llm.files import store_and_path
from daytally.llm.language_model import SHARD_BYTES, numbered_slices, pack, unpack
from daytally.llm.tables import broadcast_if_small
from daytally.llm.words import SLICE_BYTES, slices, word_numbers
from daytally.session import materialize, work_path

# What is known of a key: how often the pair, or the word as a first one, occurs; how many
# words follow it once, twice and more often; how many words it follows.
COUNTS = ["n", "once", "twice", "more", "contexts"]
# Keys are 47 bits of a hash and one that tells pairs from words: of N pairs about one in
# 2^47 / N shares its key with another.
KEY_SHIFT = 17
# Stands before the first and after the last word of a text.
EDGE = np.int64(0)


def _word_line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in one line with an EDGE before, between and after the texts; where each text starts."""
    words, numbers, starts = word_numbers(texts)
    hashes = np.array([xxhash.xxh64_intdigest(w.as_py() or "") for w in words], dtype=np.uint64).view(np.int64)
    return np.insert(hashes[numbers], starts, EDGE), starts + np.arange(len(starts))


def _pair_keys(line: np.ndarray) -> np.ndarray:
    """One hash for each word and its predecessor."""
    before, word = line[:-1].view(np.uint64), line[1:].view(np.uint64)
    mixed = (before ^ (before >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _keys(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a line's words and pairs, and the place of each word, then of each pair, among them."""
    hashes = np.concatenate([line, _pair_keys(line)]).view(np.uint64)
    keys = hashes >> np.uint64(KEY_SHIFT) << np.uint64(1)
    keys[len(line) :] += np.uint64(1)
    return np.unique(keys, return_inverse=True)


def _stored_key(hashed: str, pair: int) -> Column:
    return (F.shiftleft(F.shiftrightunsigned(hashed, KEY_SHIFT), 1) + pair).alias("key")


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from the numbers of n-grams seen 1 to 4 times."""
    y = n1 / max(1, n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / max(1, n1), 2 - 3 * y * n3 / max(1, n2), 3 - 4 * y * n4 / max(1, n3))
    return tuple(min(max(d, 0.1), i - 0.1) for i, d in enumerate(raw, 1))


def _cut(n: np.ndarray, cuts: tuple[float, float, float]) -> np.ndarray:
    """Counts less their discounts."""
    return n - np.array([0.0, *cuts])[np.minimum(n, 3).astype(np.int64)]


@dataclass(frozen=True)
class Smoothing:
    """What the interpolated probability of a word after another one needs besides their counts."""

    pair_cuts: tuple[float, float, float]
    word_cuts: tuple[float, float, float]
    contexts: int  # number of distinct pairs
    unseen: float  # the lowest order leaves its discounts to all words alike, one never seen among them

    def log_chances(self, counts: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log10 probability of every word of a line but the first, from the COUNTS of its keys."""
        size = len(place) // 2 + 1
        n, once, twice, more, _ = counts[:, place[: size - 1]]
        left_over = np.where(n > 0, np.dot(self.pair_cuts, [once, twice, more]) / np.maximum(n, 1), 1.0)
        lower = _cut(counts[4, place[1:size]], self.word_cuts) / max(1, self.contexts) + self.unseen
        return np.log10(_cut(counts[0, place[size:]], self.pair_cuts) / np.maximum(n, 1) + left_over * lower)


@dataclass(frozen=True)
class TrustedModel:
    """The COUNTS by key of all trusted texts, and how they are smoothed."""

    table: DataFrame
    smoothing: Smoothing

    def log_chances(self, line: np.ndarray) -> np.ndarray:
        """Log10 probability of every word of a short line but the first."""
        keys, place = _keys(line)
        found = self.table.where(F.col("key").isin(keys.tolist())).toArrow()
        counts = np.zeros((len(COUNTS), len(keys)))
        counts[:, np.searchsorted(keys, found["key"].to_numpy().astype(np.uint64))] = [found[name].to_numpy() for name in COUNTS]
        return self.smoothing.log_chances(counts, place)


def train_trusted_model(trusted: DataFrame, text_col: str = "text") -> TrustedModel:
    """Interpolated modified Kneser-Ney model of the word pairs of all trusted texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                line, _ = _word_line(part.column(0))
                pairs, at, n = np.unique(_pair_keys(line), return_index=True, return_counts=True)
                columns = [pa.array(line[:-1][at]), pa.array(line[1:][at]), pa.array(pairs), pa.array(n)]
                yield pa.record_batch(columns, ["first", "word", "pair", "n"])

    spark, n = trusted.sparkSession, F.col("n")
    parts = trusted.select(text_col).mapInArrow(work, "first long, word long, pair long, n long")
    pairs = materialize(spark, parts.groupBy("first", "word", "pair").agg(F.sum("n").alias("n")), "pair-counts")

    def side(key: Column, *counts: Column | int) -> Column:
        return F.struct(key, *(F.lit(x).cast("long").alias(name) for x, name in zip(counts, COUNTS)))

    sides = F.array(side(_stored_key("first", 0), n, n == 1, n == 2, n > 2, 0), side(_stored_key("word", 0), 0, 0, 0, 0, 1))
    words = pairs.select(F.inline(sides)).groupBy("key").agg(*(F.sum(name).alias(name) for name in COUNTS))
    words = materialize(spark, words, "word-counts")

    pair_cuts = discounts(*pairs.agg(*(F.count_if(n == i) for i in range(1, 5))).first())
    contexts = F.col("contexts")
    *seen, more, total, distinct = words.agg(
        *(F.count_if(contexts == i) for i in range(1, 5)), F.count_if(contexts > 2), F.sum("contexts"), F.count("key")
    ).first()
    word_cuts, total = discounts(*seen), total or 0
    left = float(np.dot(word_cuts, [*seen[:2], more])) / total if total else 1.0
    table = pairs.select(side(_stored_key("pair", 1), n, 0, 0, 0, 0).alias("_")).select("_.*").unionByName(words)
    return TrustedModel(table, Smoothing(pair_cuts, word_cuts, total, left / (distinct + 1)))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(16)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """The COUNTS of the keys that each slice asks for in a shard; 0 for those not stored."""
    keys = np.append(stored["key"].to_numpy(), np.iinfo(np.int64).max)
    order = np.argsort(keys)
    keys, counts = keys[order], np.array([np.append(stored[name].to_numpy(), 0)[order] for name in COUNTS], dtype=np.uint64)
    answers = []
    for packed in asked["keys"]:
        wanted = unpack(packed.as_py()).astype(np.int64)
        place = np.searchsorted(keys, wanted)
        answers.append(pack((counts[:, place] * (keys[place] == wanted).astype(np.uint64)).ravel()))
    return pa.table([asked["slice"], asked["shard"], pa.array(answers, pa.binary())], ["slice", "shard", "counts"])


def add_perplexity(docs: DataFrame, model: TrustedModel, text_col: str = "text") -> DataFrame:
    """Add n_tokens (words and the end) and perplexity for each token of the whole text; null counts as empty.

    The texts are read twice: first each slice of them asks the model's shards for the
    counts of its words and pairs, then it is scored with the answers.  ``docs`` must
    give the same rows in the same order both times, as tables of files do; the job
    fails if it does not.
    """
    docs = docs.drop("n_tokens", "perplexity")
    column, smoothing = docs.columns.index(text_col), model.smoothing
    shards = 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // SHARD_BYTES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in numbered_slices(batches, column, SLICE_BYTES):
            keys, _ = _keys(_word_line(part.column(column))[0])
            shard = _shard(keys, shards)
            bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            asked = [pack(keys[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([pa.array([number] * len(asked)), pa.array(shard[bounds[:-1]]), pa.array(asked)], ["slice", "shard", "keys"])

    asked = docs.mapInArrow(ask, "slice long, shard long, keys binary").groupBy("shard")
    shard = F.shiftrightunsigned(F.shiftrightunsigned("key", 16) * F.lit(shards), 32)
    stored = model.table.withColumn("shard", shard.cast("long")).groupBy("shard")
    answers = asked.cogroup(stored).applyInArrow(_answer, "slice long, shard long, counts binary")
    path = work_path(docs.sparkSession, "trusted-counts")
    answers.repartition("slice").write.partitionBy("slice").parquet(path)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_and_path(path)
        for number, part in numbered_slices(batches, column, SLICE_BYTES):
            line, starts = _word_line(part.column(column))
            keys, place = _keys(line)
            found = pq.read_table(f"{root}/slice={number}", filesystem=store, columns=["shard", "counts"], partitioning=None)
            counts = [unpack(packed.as_py()).reshape(len(COUNTS), -1) for packed in found.sort_by("shard")["counts"]]
            counts = np.concatenate(counts, axis=1).astype(np.float64)
            if counts.shape[1] != len(keys):
                raise ValueError("the texts came in another order when read again; write them to a table first")
            sums = np.add.reduceat(smoothing.log_chances(counts, place), starts[:-1])
            tokens = np.diff(starts)
            added = [pa.array(tokens), pa.array(10 ** (-sums / tokens))]
            yield pa.record_batch([*part.columns, *added], [*part.schema.names, "n_tokens", "perplexity"])

    added = [StructField("n_tokens", LongType()), StructField("perplexity", DoubleType())]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))


def keep_familiar(scored: DataFrame, trusted: str = "trusted", lang_col: str = "lang", quantile: float = 0.98) -> DataFrame:
    """Add threshold and kept: whether the perplexity is at most that of ``quantile`` of its language's trusted texts.

    ``trusted`` names a boolean column that marks trusted texts, best such that
    the model has not seen.  A language without any, null among them, has the
    threshold of all trusted texts; without any at all everything is kept.
    """
    marked = scored.where(F.col(trusted))
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("_limit")
    overall = marked.agg(limit).first()["_limit"]
    limits = materialize(scored.sparkSession, marked.groupBy(F.col(lang_col).alias("_lang")).agg(limit), "quality-limits")
    joined = scored.join(broadcast_if_small(limits), F.col(lang_col) == F.col("_lang"), "left")
    threshold = F.coalesce("_limit", F.lit(overall).cast("double"))
    return joined.withColumn("threshold", threshold).drop("_lang", "_limit").withColumn(
        "kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    )
