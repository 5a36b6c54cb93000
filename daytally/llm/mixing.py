"""Mix documents so that each source contributes its share of the words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.tables import broadcast_if_small, number_within, word_count
from daytally.session import materialize

MAX_REPEATS = 3
OFFSETS = 64


def cyclic_weights(source: str) -> Column:
    """Weights 1, 2, 3, 1, ... over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return ((place - 1) % 3 + 1).cast("double")


def source_targets(
    sizes: DataFrame, source: str, weight: Column, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Split the size of all sources by weight; no source gets over ``max_repeats`` times its own size.

    ``sizes`` has one row per source with its source_size.  What a source cannot
    take goes to the others by weight.  So each gets the lesser of its limit and
    its weight times one common level.  Taking the sources in the order in which
    they reach their limit, the level is the largest that the rest would need.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col(source).asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    others = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_level", left / F.sum("_weight").over(others))
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_limit", F.col("_level") * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: Column | None = None,
    weight: Column | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """Add to each row how many ``copies`` of it the mix takes (0 to ``max_repeats``).

    Sizes are words of the text unless ``size`` gives them (long, not null).  All columns
    are sorted, so where only the numbers are needed, pass documents without their
    texts but with their sizes.  Every document of a source is expected equally often:
    target / source_size times.  Along the documents of a source in random order,
    these expectations are added up from an offset, and a document is taken once
    for each whole number that the sum passes on it.  ``OFFSETS`` offsets are
    tried, spread evenly from a random one.  On average over all offsets a source
    takes exactly its target; it uses the one that comes nearest.

    Order and offsets come from ``seed``, so reruns agree.  Repeated
    rows are documents of their own.  Documents without words count 0 words and
    are taken like others of their source; a source without any word is left out.
    A null source is a source, last in the order.

    Returns the columns of ``docs`` (any named as one of the following is
    replaced) with size, source_size, target and copies.
    """
    spark = docs.sparkSession
    added = ["size", "source_size", "target", "copies"]
    sized = docs.withColumn("_size", word_count(F.col(text_col)) if size is None else size).withColumn("_source", F.col(source_col))
    order = [F.xxhash64(F.col(id_col), F.lit(seed)), F.col(id_col), F.col("_size")]
    numbered = number_within(sized.drop(*added), "_source", order)

    sizes = numbered.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    sizes = materialize(spark, sizes, "source-sizes")
    targets = source_targets(sizes, "_source", cyclic_weights("_source") if weight is None else weight, max_repeats)
    targets = materialize(spark, targets.withColumnRenamed("_source", "_of"), "source-targets")
    same = F.col("_source").eqNullSafe(F.col("_of"))
    expected = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))

    def copies(offset: Column) -> Column:
        part = expected - F.floor(expected)
        passed = F.floor(offset + part * (F.col("_row") + 1)) - F.floor(offset + part * F.col("_row"))
        return (F.floor(expected) + passed).cast("int")

    start = F.pmod(F.xxhash64(F.col("_source"), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    offsets = [start + F.lit(i / OFFSETS) for i in range(OFFSETS)]
    taken = numbered.join(broadcast_if_small(targets), same).groupBy("_of", "target").agg(
        F.first(start).alias("_start"), *(F.sum(F.col("_size") * copies(o)).alias(f"_{i}") for i, o in enumerate(offsets))
    )
    misses = [F.struct(F.abs(F.col(f"_{i}") - F.col("target")), F.col("_start") + F.lit(i / OFFSETS)) for i in range(OFFSETS)]
    nearest = taken.select(F.col("_of").alias("_with"), F.array_min(F.array(*misses))["col2"].alias("_offset"))
    targets = targets.join(nearest, F.col("_of").eqNullSafe(F.col("_with"))).drop("_with")
    targets = materialize(spark, targets, "source-offsets")

    return (
        numbered.join(broadcast_if_small(targets), same)
        .withColumn("copies", copies(F.col("_offset")))
        .withColumnRenamed("_size", "size")
        .drop("_source", "_of", "_row", "_offset")
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    taken = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.drop("_copy", "size", "source_size", "target", "copies")
