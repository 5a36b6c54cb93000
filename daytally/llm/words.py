"""Words of whole texts as numbers, for work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about ``limit`` bytes of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def word_numbers(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words, A-Z lower-cased, at blanks, tabs and line ends.

    Returns the distinct words, the number of each word of all texts in order,
    and the places where each text starts among them (one more than texts).
    Null counts as empty.
    """
    # A copy, as Arrow's cast of a slice leaves offsets that ascii_lower reads wrongly.
    texts = texts.take(pa.array(np.arange(len(texts))))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = lists.flatten().dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    # Blanks at either end of a text give empty words.
    empty = pc.index(coded.dictionary, "").as_py()
    real = numbers != empty
    before = np.concatenate([[0], np.cumsum(real)])
    offsets = lists.offsets.to_numpy()
    return coded.dictionary, numbers[real], before[offsets - offsets[0]]
