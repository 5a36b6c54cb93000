"""Near duplicates by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.components import connected_components
from daytally.llm.tables import broadcast_if_small
from daytally.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number.

    A-Z are lower-cased; words are separated by blanks, tabs and line ends.  Each
    run of ``shingle`` words, repeats included, votes with the bits of its XXH64.
    A shorter text is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
    votes, n = np.zeros(BITS, dtype=np.int64), len(digests) // 8
    octets = np.frombuffer(digests, dtype=np.uint8).reshape(n, 8)
    for i in range(0, n, 255):  # so many ones fit into a byte
        votes += np.unpackbits(octets[i : i + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``_id`` and ``_print`` of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["_id", "_print"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(work, f"_id {id_type}, _print long")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints: all that differ in at most ``max_bits`` bits are connected.

    Every fingerprint emits itself with up to half of ``max_bits`` bits flipped.
    Two that are close enough meet in the middle, at a variant of both.  Those
    who meet at a variant are linked to the smallest of them and the distance is
    verified.  A variant gathers no more fingerprints than a ball of half the
    radius holds (65 for 2 bits), however many documents there are.
    """
    half = (max_bits + 1) // 2
    flips = [sum(1 << bit for bit in bits) for n in range(half + 1) for bits in combinations(range(BITS), n)]
    flips = F.array(*(F.lit(flip - (1 << BITS) if flip >> (BITS - 1) else flip) for flip in flips))
    variants = prints.select("_print", F.explode(flips).alias("flip")).select(
        "_print", F.col("_print").bitwiseXOR(F.col("flip")).alias("variant")
    )
    if max_bits % 2:
        # Those who meet may be one bit too far apart, so the smallest does not speak for all.
        other = variants.withColumnRenamed("_print", "_other")
        met = variants.join(other, "variant").where("_print > _other").select("_print", "_other")
    else:
        smallest = F.min("_print").over(Window.partitionBy("variant"))
        met = variants.select("_print", smallest.alias("_other")).where("_print > _other")
    apart = F.bit_count(F.col("_print").bitwiseXOR(F.col("_other")))
    return met.distinct().where(apart <= max_bits).toDF("a", "b")


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """One row per document: its fingerprint and the smallest id reachable over near fingerprints.

    Texts without words have the fingerprint 0 and are grouped like any other.
    Repeated rows get equal results.  A document with a null id belongs to the
    group of its fingerprint; the group's id is null only if all its ids are.
    Other columns of ``docs`` are not read.

    Returns ``id_col``, fingerprint (16 hex digits), component_id.
    """
    spark = docs.sparkSession
    hashed = materialize(spark, fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    owners = hashed.groupBy("_print").agg(F.min("_id").alias("_owner"))
    owners = materialize(spark, owners, "fingerprint-owners")
    links = materialize(spark, near_links(owners, max_bits), "near-fingerprints")
    groups = materialize(spark, connected_components(links), "fingerprint-groups")
    grouped = owners.join(groups, owners._print == groups.node, "left").select(
        "_print", "_owner", F.coalesce("component", "_print").alias("_group")
    )
    grouped = materialize(spark, grouped, "grouped-owners")
    first = grouped.groupBy("_group").agg(F.min("_owner").alias("component_id"))
    first = materialize(spark, first, "group-ids")
    named = grouped.join(broadcast_if_small(first), "_group").select("_print", "component_id")
    named = materialize(spark, named, "named-fingerprints")
    return hashed.join(broadcast_if_small(named), "_print").select(
        F.col("_id").alias(id_col),
        F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
