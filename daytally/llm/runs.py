"""Find passages that repeat their own words periodically, and take out the repeats.

A run is a stretch of words that is periodic: each word equals the one a fixed
number of words before it.  Broken pages and looping generators leave such runs.

The method is a dictionary of basic factors.  Every stretch of 1, 2, 4, 8, ...
words gets a number, equal for equal stretches of one text; those of one length are
pairs of the length before.  Where a stretch and its next occurrence lie as far
apart as those of its neighbours, they form an arithmetic progression, whose
step is the period of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daytally.llm.words import slices

RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(words: np.ndarray, ends: np.ndarray, min_repeats: int, min_words: int) -> np.ndarray:
    """All runs in texts that lie one behind the other: rows of (start, end, period) by start, then period.

    ``words`` holds a number for each word, ``ends`` the place where the text of
    each word ends.  A stretch that occurs once in its text is in no run, and
    neither is any longer one at its place, so such places are dropped early.
    A step of more than the stretch's length is left to the next length: shorter
    stretches may recur inside a period, those of a period's length cannot.
    """
    found = []
    places = np.arange(len(words))
    names = np.full(len(words), -1, dtype=np.int64)
    key, length = np.unique(ends * (words.max(initial=0) + 1) + words, return_inverse=True)[1], 1
    while len(places):
        order = np.argsort(key, kind="stable")
        at, same = places[order], np.diff(key[order]) == 0
        step = np.zeros(len(words), dtype=np.int64)
        step[at[:-1][same]] = np.diff(at)[same]
        found.append(_progressions(step, length, min_repeats, min_words))
        again = np.append(same, False) | np.insert(same, 0, False)[: len(order)]
        names[:] = -1
        names[at[again]] = np.cumsum(np.insert(~same, 0, True)[: len(order)])[again]
        places = np.sort(at[again])
        places = places[places + 2 * length <= ends[places]]
        places = places[names[places + length] >= 0]
        key = names[places] * (len(words) + 1) + names[places + length]
        length *= 2
    runs = np.concatenate([np.empty((0, 3), dtype=np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(step: np.ndarray, length: int, min_repeats: int, min_words: int) -> np.ndarray:
    """The runs shown by neighbouring places with one step, extended to their last word."""
    bounds = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    first, period = bounds[:-1], step[bounds[:-1]]
    end = bounds[1:] - 1 + length + period
    fits = (period <= length) & (2 * period > length) & (end - first >= np.maximum(min_words, min_repeats * period))
    return np.stack([first, end, period], axis=1)[fits]


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """One row per document with its runs and its text without their repeats.

    Words are what blanks, tabs and line ends separate, compared exactly.  A run
    has at least ``min_repeats`` periods and ``min_words`` words, its period is the
    smallest one, and no neighbouring word extends it.  Of every run the first
    period stays.  The words that stay are joined by one blank.

    Texts are worked on whole, some megabytes of them at a time.  A null text
    counts as empty: it has no runs and an empty result.  Repeated rows get a row
    each.  Other columns of ``docs`` are not read.

    Returns ``id_col``, runs (start, length and period in words, by start, then period), collapsed.
    """
    if min_repeats < 3 or min_words < 1:
        raise ValueError("a run needs at least 3 repeats and 1 word")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                runs, collapsed = _collapse(part.column(1), min_repeats, min_words)
                yield pa.record_batch([part.column(0), runs, collapsed], [id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(work, f"`{id_col}` {kind}, runs {RUNS_TYPE}, collapsed string")


def _collapse(texts: pa.Array, min_repeats: int, min_words: int) -> tuple[pa.Array, pa.Array]:
    """The runs and the collapsed form of each text."""
    # A copy, as Arrow's cast of a slice leaves offsets that later functions read wrongly.
    texts = texts.take(pa.array(np.arange(len(texts))))
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    # Blanks at either end of a text give empty words.
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
    words = words.filter(pa.array(real))
    coded = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    size = np.diff(starts)
    runs = find_runs(coded, np.repeat(starts[1:], size), min_repeats, min_words)

    begin, end, period = runs.T
    change = np.zeros(len(coded) + 1, dtype=np.int64)
    np.add.at(change, begin + period, 1)
    np.add.at(change, end, -1)
    stays = np.cumsum(change[:-1]) == 0
    kept = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(stays)])[starts], words.filter(pa.array(stays)))

    text = np.searchsorted(starts, begin, side="right") - 1
    rows = pa.StructArray.from_arrays([pa.array(begin - starts[text]), pa.array(end - begin), pa.array(period)], ["start", "length", "period"])
    per_text = np.searchsorted(begin, starts).astype(np.int32)
    return pa.ListArray.from_arrays(per_text, rows), pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())
