"""Pack documents into batches of equal padded length with little padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.tables import number_within, word_count

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths that waste the fewest tokens on the given lengths.

    Dynamic programming over the sorted distinct lengths: the best split of the
    first j lengths into k buckets ends with a bucket over lengths i+1..j, all
    padded to the j-th.
    """
    order = np.argsort(lengths)
    length = np.asarray(lengths, dtype=np.float64)[order]
    rows = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64)[order])])
    tokens = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64)[order] * length)])
    n = len(length)
    waste = np.full(n + 1, np.inf)
    waste[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        new[0] = 0.0
        for j in range(1, n + 1):
            padded = waste[:j] + length[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(np.argmin(padded))
            new[j] = padded[cut[j]]
        waste = new
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(int(length[j - 1]))
            j = cut[j]
    return ends[::-1]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 7,
) -> DataFrame:
    """One row per piece of a document, with the batch that holds it.

    Tokens are words.  A document longer than ``max_length`` is cut into pieces
    of that length and a rest, so no token is lost.  The lengths of all pieces
    are counted (at most ``max_length`` different ones), and the bucket lengths
    that need the least padding are computed from the counts.  Inside a bucket the
    pieces, in random but repeatable order, fill batches of at most
    ``batch_tokens`` padded tokens; only a bucket's last batch may be smaller.

    A document without words gets one row without a bucket or batch.  Repeated
    rows are packed as often as they occur.  Other columns of ``docs`` are not
    read.

    Returns ``id_col``, first_token (from 0), n_tokens, padded_length,
    batch (numbered from 0 in each padded length), place (in the batch).
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must have room for a piece of the largest length")
    last = F.greatest(F.floor((F.col("_words") - 1) / max_length), F.lit(0))
    left = F.col("_words") - F.col("first_token")
    pieces = (
        docs.select(F.col(id_col).alias("_id"), word_count(F.col(text_col)).alias("_words"))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumn("first_token", F.col("_piece") * max_length)
        .select("_id", "first_token", F.least(left, F.lit(max_length)).cast("int").alias("n_tokens"))
    )
    counts = pieces.where("n_tokens > 0").groupBy("n_tokens").count().collect()
    ends = best_boundaries([r["n_tokens"] for r in counts], [r["count"] for r in counts], buckets)
    padded = F.lit(None).cast("int")
    for end in reversed(ends):
        padded = F.when(F.col("n_tokens") <= end, F.lit(end)).otherwise(padded)
    padded = F.when(F.col("n_tokens") > 0, padded)
    shuffled = [F.xxhash64("_id", "first_token", F.lit(seed)), F.col("_id"), F.col("first_token")]
    numbered = number_within(pieces.withColumn("padded_length", padded), "padded_length", shuffled)
    room = F.floor(F.lit(batch_tokens) / F.col("padded_length"))
    return numbered.select(
        F.col("_id").alias(id_col),
        "first_token",
        "n_tokens",
        "padded_length",
        F.floor(F.col("_row") / room).alias("batch"),
        F.when(room.isNotNull(), F.col("_row") % room).cast("int").alias("place"),
    )
