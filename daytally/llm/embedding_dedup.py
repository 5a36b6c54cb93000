"""Near duplicates among embeddings: all pairs above a cosine, by cover trees traversed in pairs."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.components import connected_components
from daytally.llm.files import store_and_path
from daytally.llm.tables import broadcast_if_small, sample_by_id
from daytally.session import materialize, work_path

TREE_VECTORS = 4096
TOP_NODES = 256
# A tree is read once for about so many others that it meets.
PARTNERS = 8
# A task compares about half as many pairs of vectors, but there are at most so many tasks.
TASK_PAIRS = 64_000_000
MOST_TASKS = 2_000
# Whole vectors are broadcast up to so many components in all: some tens of MB.
BROADCAST_COMPONENTS = 3_200_000
_LEAF = 64


@dataclass
class Node:
    """A ball of unit vectors around one of them, and the nodes half its size that cover it.

    ``alone`` lists members whose node at the next level would hold no other.
    """

    center: int
    radius: float
    members: np.ndarray
    alone: np.ndarray
    nodes: list[Node]


def cover(vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Members of balls of this radius that cover all vectors; each ball's first member is its centre."""
    left, balls = np.arange(len(vectors)), []
    while len(left):
        near = vectors[left] @ vectors[left[0]] >= 1 - radius**2 / 2
        near[0] = True
        balls.append(left[near])
        left = left[~near]
    return balls


def build_tree(vectors: np.ndarray, members: np.ndarray, radius: float, smallest: float) -> Node:
    """A cover tree over some of the vectors, whose levels have halving radii down to ``smallest``."""
    own = vectors[members]
    reach = math.sqrt(max(0.0, 2 - 2 * float((own @ own[0]).min()))) + 1e-7
    if len(members) <= _LEAF or radius <= smallest:
        return Node(int(members[0]), reach, members, members, [])
    balls = [members[ball] for ball in cover(own, radius / 2)]
    alone = [ball for ball in balls if len(ball) == 1]
    nodes = [build_tree(vectors, ball, radius / 2, smallest) for ball in balls if len(ball) > 1]
    return Node(int(members[0]), reach, members, np.concatenate(alone) if alone else members[:0], nodes)


class Traversal:
    """Finds all links between the vectors of two trees."""

    def __init__(self, left: np.ndarray, right: np.ndarray, min_cosine: float):
        self.left, self.right, self.min_cosine = left, right, min_cosine
        self.distance = math.sqrt(2 - 2 * min_cosine)
        # Single precision, which is faster, tells which parts have no link; its error is below the margin.
        self.quick, self.margin = (left.astype(np.float32), right.astype(np.float32)), 1e-6 + 2e-7 * left.shape[1]
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # where links are dense

    def meet(self, a: Node, b: Node) -> None:
        """Compare what lies in both nodes, without those parts whose balls are too far apart."""
        self._compare(a.alone, b.alone)
        for node in a.nodes:
            self._compare(node.members, b.alone[self._close(self.left[node.center], self.right[b.alone], node.radius)])
        for node in b.nodes:
            self._compare(a.alone[self._close(self.right[node.center], self.left[a.alone], node.radius)], node.members)
        if a.nodes and b.nodes:
            centers = self.right[[node.center for node in b.nodes]]
            radii = np.array([node.radius for node in b.nodes])
            for node in a.nodes:
                for i in np.flatnonzero(self._close(self.left[node.center], centers, node.radius + radii)):
                    self.meet(node, b.nodes[i])

    def _close(self, center: np.ndarray, others: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
        reach = np.minimum(radius + self.distance, 2.0)
        return others @ center >= 1 - reach**2 / 2 - 1e-9

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a) and len(b) and (self.quick[0][a] @ self.quick[1][b].T).max() >= self.min_cosine - self.margin:
            linked = self.left[a] @ self.right[b].T >= self.min_cosine
            if np.count_nonzero(linked) > 8 * (len(a) + len(b)):
                self.blocks.append((a, b, linked))
            else:
                i, j = np.nonzero(linked)
                self.pairs.append((a[i], b[j]))

    def neighbours(self, left_copies: np.ndarray, right_copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector of either side, the copies of all vectors of the other side that it is linked to."""
        left, right = np.zeros(len(self.left), dtype=np.int64), np.zeros(len(self.right), dtype=np.int64)
        for a, b in self.pairs:
            np.add.at(left, a, right_copies[b])
            np.add.at(right, b, left_copies[a])
        for a, b, linked in self.blocks:
            left[a] += (linked @ right_copies[b].astype(np.float64)).astype(np.int64)
            right[b] += (left_copies[a].astype(np.float64) @ linked).astype(np.int64)
        return left, right

    def groups(self, labels: np.ndarray, right_from: int) -> np.ndarray:
        """The smallest label that each vector reaches; labels of the right side start at ``right_from``."""
        while True:
            before = labels.copy()
            for a, b in self.pairs:
                low = np.minimum(labels[a], labels[right_from + b])
                np.minimum.at(labels, a, low)
                np.minimum.at(labels, right_from + b, low)
            for a, b, linked in self.blocks:
                low = np.where(linked, labels[a][:, None], len(labels)).min(axis=0)
                labels[right_from + b] = np.minimum(labels[right_from + b], low)
                low = np.where(linked, labels[right_from + b][None], len(labels)).min(axis=1)
                labels[a] = np.minimum(labels[a], low)
            if (labels == before).all():
                return labels


def _unit(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision, short ones filled up with zeros."""
    vectors = np.zeros((len(column), width))
    for i, row in enumerate(column):
        vectors[i, : len(row)] = row.values.to_numpy(zero_copy_only=False)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def top_centers(sample: np.ndarray) -> np.ndarray:
    """Centres of the finest level over the sample that has at most ``TOP_NODES`` nodes."""
    radius, best = 2.0, [np.arange(min(1, len(sample)))]
    while len(balls := cover(sample, radius)) <= TOP_NODES and radius > 0.05:
        best, radius = balls, radius / 2
    return sample[[ball[0] for ball in best]]


def embedding_groups(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95
) -> DataFrame:
    """One row per vector: how many others are linked to it, and the smallest id reachable over links.

    All pairs with a cosine of at least ``min_cosine``, in double precision, are
    links; equal vectors are compared once.  The top of the cover tree comes from
    a sample, which only decides who is compared where: every vector belongs to
    its nearest top node, whose radius is measured over all its vectors.  A node
    with many vectors is dealt over several trees of about ``TREE_VECTORS``.
    Each tree is built once and meets those trees whose top nodes are near enough.

    Vectors that are null, empty or zero, or have a null or non-finite component,
    are linked to none.  A shorter vector counts as filled up with zeros.
    Repeated rows are vectors of their own with the same id.  Other columns of
    ``vectors`` are not read.

    Returns ``id_col``, n_links, component_id, kept (whether the id is that of its group).
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"))
    finite = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("_vector", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("_vector").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
    distinct = materialize(spark, distinct, "distinct-vectors")
    width = distinct.agg(F.max(F.size("_vector"))).first()[0] or 1

    centers = top_centers(_unit(sample_by_id(distinct, "_first", 2_000).select("_vector").toArrow()[0], width))
    placed = materialize(spark, _place(distinct, centers, width), "placed-vectors")
    tops = placed.groupBy("_top").agg(F.max("_distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    trees = _trees(placed, tops, width, min_cosine)
    met = materialize(spark, _meet(spark, trees, tops, centers, min_cosine), "vector-links")

    counts = met.groupBy("_first").agg((F.sum("copies") - 1).alias("n_links"))
    groups = connected_components(met, "_first", "reached").toDF("_first", "component_id")
    found = distinct.join(counts, "_first").join(groups, "_first", "left").select(
        "_vector", "n_links", F.coalesce("component_id", "_first").alias("component_id")
    )
    found = materialize(spark, found, "vector-groups")
    return (
        rows.withColumn("_vector", F.when(usable, F.col("_vector")))
        .join(broadcast_if_small(found, BROADCAST_COMPONENTS // width), "_vector", "left")
        .select(
            F.col("_id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "_id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def _place(distinct: DataFrame, centers: np.ndarray, width: int) -> DataFrame:
    """Add each vector's nearest top node and its distance from it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosines = _unit(batch.column(0), width) @ centers.T
                distance = np.sqrt(np.maximum(0, 2 - 2 * cosines.max(axis=1)))
                added = [pa.array(cosines.argmax(axis=1).astype(np.int32)), pa.array(distance)]
                yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, "_top", "_distance"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(work, f"{schema}, _top int, _distance double")


def _parts(n: int) -> int:
    return -(-n // TREE_VECTORS)


def _trees(placed: DataFrame, tops: list, width: int, min_cosine: float) -> str:
    """Write one file per tree, in a folder for its top node and its part of that node's vectors; returns the path."""
    smallest = math.sqrt(2 - 2 * min_cosine) / 4

    def build(table: pa.Table) -> pa.Table:
        vectors = _unit(table["_vector"], width)
        tree = build_tree(vectors, np.arange(len(vectors)), 2.0, smallest)
        packed = pickle.dumps((table["_first"].to_pylist(), table["_copies"].to_numpy(), vectors, tree))
        return pa.table({"top": table["_top"][:1], "part": table["_part"][:1], "tree": pa.array([packed], pa.binary())})

    parts = F.element_at(F.create_map(*(F.lit(x) for t in tops for x in (t["_top"], _parts(t["n"])))), F.col("_top")) if tops else F.lit(1)
    dealt = placed.withColumn("_part", F.pmod(F.xxhash64("_first"), parts).cast("int"))
    path = work_path(placed.sparkSession, "cover-trees")
    trees = dealt.groupBy("_top", "_part").applyInArrow(build, "top int, part int, tree binary")
    trees.write.partitionBy("top", "part").parquet(path)
    return path


def _meet(spark: SparkSession, trees: str, tops: list, centers: np.ndarray, min_cosine: float) -> DataFrame:
    """For each vector and each tree it has links in: the linked vectors' copies, and one vector reached.

    Only the names of trees are dealt over the tasks, which read the trees
    themselves, so what is shuffled and stored does not grow with the pairs of trees.
    """
    reach = math.sqrt(2 - 2 * min_cosine)
    near = [
        (a["_top"], _parts(a["n"]), b["_top"], _parts(b["n"]))
        for a in tops
        for b in tops
        if a["_top"] <= b["_top"]
        and math.dist(centers[a["_top"]], centers[b["_top"]]) <= a["radius"] + b["radius"] + reach + 1e-6
    ]

    def compare(side: tuple, other_side: tuple | None) -> pa.RecordBatch:
        (ids, copies, vectors, tree), (other_ids, other_copies, other_vectors, other_tree) = side, other_side or side
        traversal = Traversal(vectors, other_vectors, min_cosine)
        traversal.meet(tree, other_tree)
        left, right = traversal.neighbours(copies, other_copies)
        if other_side is None:
            labels, linked = traversal.groups(np.arange(len(ids)), 0), left
        else:
            labels = traversal.groups(np.arange(len(ids) + len(other_ids)), len(ids))
            ids, linked = ids + other_ids, np.concatenate([left, right])
        found = np.flatnonzero(linked)
        names = pa.array(ids, pa.int64())
        columns = [names.take(pa.array(found)), pa.array(linked[found]), names.take(pa.array(labels[found]))]
        return pa.record_batch(columns, ["_first", "copies", "reached"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_and_path(trees)

        def load(top: int, part: int) -> tuple | None:
            # A part that got no vector has no file.
            folder = f"{root}/top={top}/part={part}"
            if store.get_file_info(folder).type == fs.FileType.NotFound:
                return None
            return pickle.loads(pq.read_table(folder, filesystem=store, columns=["tree"], partitioning=None)["tree"][0].as_py())

        for row in (row for batch in batches for row in batch.to_pylist()):
            side = load(row["top"], row["part"])
            for other in row["others"] if side else ():
                if (other["top"], other["part"]) == (row["top"], row["part"]):
                    yield compare(side, None)
                elif other_side := load(other["top"], other["part"]):
                    yield compare(side, other_side)

    def numbers(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    pairs = spark.createDataFrame(near, "top int, parts int, other int, other_parts int")
    pairs = pairs.withColumn("part", numbers("parts")).withColumn("other_part", numbers("other_parts"))
    pairs = pairs.where("top < other OR part <= other_part")
    count = sum(_parts(t["n"]) for t in tops)
    shares = max(1, -(-count // PARTNERS))
    share = F.pmod(F.xxhash64("other", "other_part"), F.lit(shares)).alias("share")
    dealt = pairs.select("top", "part", share, F.struct(F.col("other").alias("top"), F.col("other_part").alias("part")).alias("_other"))
    # A set number of tasks, as these few bytes stand for much work.
    tasks = min(MOST_TASKS, 1 + sum(t["n"] for t in tops) ** 2 // TASK_PAIRS)
    rows = dealt.repartition(tasks, "top", "part", "share").groupBy("top", "part", "share").agg(F.collect_list("_other").alias("others"))
    return rows.drop("share").mapInArrow(work, "_first long, copies long, reached long")
