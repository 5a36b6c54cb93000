"""Mine hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor and one of its positives, hard negatives are the rows of other
labels that are most like the anchor, yet clearly less so than the positive.

Scores are integer inner products.  Candidates lie in blocks; for each dimension
a block keeps its rows sorted by their component.  An anchor reads all these
lists together, each from the end that its own component's sign favours, and
scores every row when it first meets it.  Many anchors do so at once.  The components reached so far bound
what any row not yet met can score, which tells when to stop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.session import materialize

CANDIDATE_ROWS = 8_192
ANCHOR_ROWS = 16_384
ANCHORS_TOGETHER = 64
# Whole numbers below these are exact in the type, and so are their sums.
EXACT = {np.float32: 2**24, np.float64: 2**53}


@dataclass(frozen=True)
class Wanted:
    """The ``count`` best rows with a score from ``low`` to ``high`` that have the anchor's label, or another one."""

    count: int
    low: int
    high: int
    same_label: bool


class SortedLists:
    """A block of candidates with one list per dimension, sorted by the component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)
        self.longest = _longest(self.vectors)
        self.typed = {}

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, wanted: list[Wanted]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of what one anchor wants, best first, of equal scores the smallest id first."""
        return self.search_together(np.array([anchor_id]), np.array([label]), anchor[None], [wanted])[0]

    def search_together(
        self, anchor_ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, wanted: list[list[Wanted]]
    ) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """The same for several anchors, which read the lists together.

        A row that one of them meets is scored for all that still read, by one
        matrix product.  Each anchor stops reading at its own threshold.
        """
        n, kind = len(self.ids), _exact_kind(self.longest * _longest(anchors))
        if kind not in self.typed:
            self.typed[kind] = self.vectors.astype(kind)
        vectors, typed = self.typed[kind], anchors.astype(kind)
        wide = np.int64 if kind is np.int64 else np.float64
        rising, falling = np.minimum(anchors, 0).astype(wide), np.maximum(anchors, 0).astype(wide)
        unmet = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        scores = np.full((len(anchors), n), unmet, dtype=kind)
        own = np.nonzero(anchor_ids[:, None] == self.ids)  # an anchor is not its own candidate
        least = np.array([min(w.low for w in entries) for entries in wanted])
        fits = [[(self.labels == label) == w.same_label for w in entries] for label, entries in zip(labels, wanted)]
        reading, met = np.arange(len(anchors)), np.zeros(n, dtype=bool)
        depth, reach = 0, max(1, n // 64)
        while depth < n and len(reading):
            reach = min(n, reach)
            new = np.full(n, not anchors[reading].any(axis=1).all())  # all rows score 0 for an anchor of zeros
            new[self.order[n - reach : n - depth, falling[reading].any(axis=0)]] = True
            new[self.order[depth:reach, rising[reading].any(axis=0)]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            scores[np.ix_(reading, new)] = typed[reading] @ vectors[new].T
            scores[own] = unmet
            thresholds = falling[reading] @ self.sorted[n - reach].astype(wide) + rising[reading] @ self.sorted[reach - 1].astype(wide)
            # No last place has more than the best score, so most anchors that go on need no closer look.
            may_stop = thresholds < np.maximum(scores[reading].max(axis=1), least[reading])
            for i in np.flatnonzero(may_stop):
                at = reading[i]
                may_stop[i] = all(thresholds[i] < self._needed(scores[at][fit], w) for fit, w in zip(fits[at], wanted[at]))
            reading = reading[~may_stop]
            depth, reach = reach, 4 * reach
        return [[self._first(scores[i], fit, w) for fit, w in zip(fits[i], wanted[i])] for i in range(len(anchors))]

    def _first(self, scores: np.ndarray, fit: np.ndarray, w: Wanted) -> tuple[np.ndarray, np.ndarray]:
        rows = np.flatnonzero(fit & (scores >= w.low) & (scores <= w.high))
        if len(rows) > w.count:
            found = scores[rows]
            rows = rows[found >= np.partition(found, -w.count)[-w.count]]
        rows = rows[np.argsort(-scores[rows], kind="stable")][: w.count]
        return self.ids[rows], scores[rows].astype(np.int64)

    @staticmethod
    def _needed(scores: np.ndarray, w: Wanted) -> int:
        """A row not yet met changes nothing if it scores less: the last place's score, or the window's lower end."""
        inside = scores[(scores >= w.low) & (scores <= w.high)]
        return w.low if len(inside) < w.count else int(np.partition(inside, -w.count)[-w.count])


def _longest(vectors: np.ndarray) -> float:
    """The length of the longest vector, rounded up."""
    return float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) * (1 + 1e-9) + 1


def _exact_kind(largest: float) -> type:
    """The fastest type in which inner products up to ``largest``, and all their partial sums, are exact."""
    return next((kind for kind, exact in EXACT.items() if largest < exact), np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column, short ones filled up with zeros."""
    vectors = np.zeros((len(column), width), dtype=np.int64)
    for i, row in enumerate(column):
        vectors[i, : len(row)] = row.values.to_numpy()
    return vectors


def _search_blocks(candidates: DataFrame, anchors: DataFrame, kind: str) -> DataFrame:
    """The best rows of each block for each entry of an anchor's ``wanted``: _anchor, entry, _id, score."""

    def search(rows: pa.Table, seekers: pa.Table) -> pa.Table:
        width = max((len(v) for side in (rows, seekers) for v in side["_vector"]), default=0)
        block = SortedLists(rows["_id"].to_numpy(), rows["_label"].to_numpy(), _matrix(rows["_vector"], width))
        vectors = _matrix(seekers["_vector"], width)
        found = []
        anchor_ids, labels = seekers["_id"].to_numpy(), seekers["_label"].to_numpy()
        wanted = [[Wanted(**w) for w in entries] for entries in seekers["wanted"].to_pylist()]
        for at in range(0, len(wanted), ANCHORS_TOGETHER):
            some = slice(at, at + ANCHORS_TOGETHER)
            for anchor_id, entries in zip(anchor_ids[some], block.search_together(anchor_ids[some], labels[some], vectors[some], wanted[some])):
                for entry, (ids, scores) in enumerate(entries):
                    found.append((np.full(len(ids), anchor_id), np.full(len(ids), entry), ids, scores))
        empty = (np.empty(0, dtype=np.int64),) * 4
        return pa.table([np.concatenate(c) for c in zip(empty, *found)], ["_anchor", "entry", "_id", "score"])

    def numbers(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    blocks, groups = (max(1, -(-df.count() // rows)) for df, rows in ((candidates, CANDIDATE_ROWS), (anchors, ANCHOR_ROWS)))
    block = F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int").alias("_block")
    group = F.pmod(F.xxhash64("_id"), F.lit(groups)).cast("int").alias("_group")
    left = candidates.select("_id", "_label", "_vector", block, numbers("_group", groups)).groupBy("_group", "_block")
    right = anchors.select("_id", "_label", "_vector", "wanted", group, numbers("_block", blocks)).groupBy("_group", "_block")
    return left.cogroup(right).applyInArrow(search, f"_anchor {kind}, entry long, _id {kind}, score long")


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` over all blocks, with their rank."""
    order = Window.partitionBy("_anchor", "entry").orderBy(F.desc("score"), "_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _wanted(count: int, low: Column, high: Column, same_label: bool) -> Column:
    parts = {"count": F.lit(count), "low": low, "high": high, "same_label": F.lit(same_label)}
    return F.struct(*(value.alias(name) for name, value in parts.items()))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    Components are made whole numbers, floor(``scale`` * x).  A row's score is its
    inner product with the anchor; the higher score comes first, of equal ones
    the smaller id.  The positives are the first rows of the anchor's label,
    the negatives of a positive the first rows of other labels whose score is
    within these ``percent`` of the positive's.  All rows are searched for every
    anchor, in blocks.  Scores must fit into 64 bits.

    Rows without an id, label or vector, or with a null or non-finite component,
    take no part.  Of rows with the same id one counts, that with the smallest
    label, then vector.  A shorter vector counts as filled up with zeros.  Anchors
    without positives, or positives without negatives, give no row.  ``id_col`` and
    ``label_col`` are whole numbers.  Other columns of ``vectors`` are not read.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    row = F.struct(F.col(label_col).cast("long").alias("_label"), whole.alias("_vector"), F.coalesce(is_anchor, F.lit(False)).alias("_seeks"))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    rows = usable.groupBy(F.col(id_col).alias("_id")).agg(F.min(row).alias("_row")).select("_id", "_row.*")
    rows = materialize(spark, rows, "scored-vectors")
    anchors = rows.where("_seeks")

    least, most = (F.lit(np.iinfo(np.int64).min // 2), F.lit(np.iinfo(np.int64).max // 2))
    first = materialize(spark, anchors.withColumn("wanted", F.array(_wanted(positives, least, most, True))), "anchors")
    near = _best(_search_blocks(rows, first, kind), positives)
    near = near.select("_anchor", F.col("_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = materialize(spark, near, "positives")

    low, high = percent
    score = F.col("positive_score").cast("decimal(20,0)")  # whole, also where a hundredfold exceeds 64 bits
    lowest, highest = F.ceil(score * low / 100), F.floor(score * high / 100)
    window = _wanted(negatives, lowest.cast("long"), highest.cast("long"), False)
    listed = near.groupBy("_anchor").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score", window.alias("w")))).alias("_p"))
    second = anchors.join(listed, F.col("_id") == F.col("_anchor")).withColumn("wanted", F.col("_p.w"))
    found = _best(_search_blocks(rows, materialize(spark, second, "anchors"), kind), negatives)
    return (
        found.join(listed, "_anchor")
        .withColumn("_p", F.element_at("_p", (F.col("entry") + 1).cast("int")))
        .select(
            F.col("_anchor").alias("anchor_id"),
            "_p.positive_id",
            "rank",
            F.col("_id").alias("negative_id"),
            "_p.positive_score",
            F.col("score").alias("negative_score"),
        )
    )
