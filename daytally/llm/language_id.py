"""Tell the language of a text with a small convolutional network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
UNDETERMINED = "und"
# Windows whose convolutions are held at once (about 4 MB for each width).
_AT_ONCE = 256


def windows(text: str | None) -> np.ndarray:
    """All of a text's bytes, A-Z lower-cased, in rows of ``WINDOW``; the last one is filled with blanks."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW), dtype=np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Filters of several widths over bytes, the maximum of each over a window, and a softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]  # by width: (width, 256, FILTERS)
    dense: np.ndarray  # (len(WIDTHS) * FILTERS, languages)
    bias: np.ndarray

    def __post_init__(self) -> None:
        """Add up the filters of neighbouring bytes in advance, so that two bytes take one lookup."""
        self._pairs = [(f[0][:, None] + f[1][None]).reshape(-1, FILTERS).astype(np.float32) for f in self.filters]
        self._rest = [None, self.filters[1][2].astype(np.float32), None]
        self._rest[2] = (self.filters[2][2][:, None] + self.filters[2][3][None]).reshape(-1, FILTERS).astype(np.float32)

    def log_chances(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        return np.concatenate([self._some(rows[i : i + _AT_ONCE]) for i in range(0, len(rows), _AT_ONCE)])

    def _some(self, rows: np.ndarray) -> np.ndarray:
        pairs = rows[:, :-1].astype(np.int32) << 8 | rows[:, 1:]
        two = self._pairs[0].take(pairs, axis=0).max(axis=1)
        three = self._pairs[1].take(pairs[:, :-1], axis=0)
        three += self._rest[1].take(rows[:, 2:], axis=0)
        four = self._pairs[2].take(pairs[:, :-2], axis=0)
        four += self._rest[2].take(pairs[:, 2:], axis=0)
        pooled = np.maximum(np.concatenate([two, three.max(axis=1), four.max(axis=1)], axis=1), 0)
        return _log_softmax(pooled @ self.dense + self.bias)

    def classify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for whole texts: the mean over all windows decides."""
        has_letter = [any(c.isalpha() for c in text or "") for text in texts]
        answers = [(UNDETERMINED, 0.0)] * len(texts)
        chosen = [i for i, ok in enumerate(has_letter) if ok and self.languages]
        if not chosen:
            return answers
        rows = [windows(texts[i]) for i in chosen]
        starts = np.cumsum([0, *(len(r) for r in rows[:-1])])
        mean = np.add.reduceat(self.log_chances(np.concatenate(rows)), starts) / [[len(r)] for r in rows]
        chances = np.exp(_log_softmax(mean))
        for i, row in zip(chosen, chances):
            answers[i] = (self.languages[int(row.argmax())], float(row.max()))
        return answers


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit_network(
    rows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 7
) -> ByteNetwork:
    """Train on windows and the number of each one's language, with Adam on the cross entropy."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)) for w in WIDTHS]
    weights += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))), np.zeros(len(languages))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if len(rows) else 1):
        pick = rng.integers(0, len(rows), batch)
        x, y = rows[pick], labels[pick]
        best, at = [], []
        for width, f in zip(WIDTHS, weights):
            n = WINDOW - width + 1
            out = sum(f[k][x[:, k : k + n]] for k in range(width))
            at.append(out.argmax(axis=1))
            best.append(np.take_along_axis(out, at[-1][:, None], axis=1)[:, 0])
        pooled = np.maximum(np.concatenate(best, axis=1), 0)
        error = np.exp(_log_softmax(pooled @ weights[-2] + weights[-1]))
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ weights[-2].T) * (pooled > 0)
        slopes = []
        for i, width in enumerate(WIDTHS):
            slope = np.zeros_like(weights[i])
            part = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(width):  # only the byte run with the maximum counts
                np.add.at(slope[k], (np.take_along_axis(x, at[i] + k, axis=1), np.arange(FILTERS)[None]), part)
            slopes.append(slope)
        slopes += [pooled.T @ error, error.sum(axis=0)]
        for w, slope, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, weights[: len(WIDTHS)], weights[-2], weights[-1])


def sample_each_language(labelled: DataFrame, id_col: str, lang_col: str, about: int) -> DataFrame:
    """About ``about`` rows at most, as many of each language, or all of a rarer one; chosen by the hash of their id.

    The languages are the classes of the model, so they are few enough to list.
    """
    sizes = labelled.groupBy(lang_col).count().collect()
    each, parts = max(1, about // max(1, len(sizes))), 1 << 30
    if not sizes:
        return labelled
    limits = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, int(min(1.0, each / n) * parts))))
    return labelled.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(parts)) < limits[F.col(lang_col)])


def train_language_id(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 6_000,
    windows_each: int = 4,
) -> ByteNetwork:
    """Train on the texts with a language and a letter.

    About ``max_documents`` are used at most, as many of each language, so that a
    rare one has examples too, and ``windows_each`` evenly spread windows of each.
    Repeated rows count as often as they stand there.  Without any such text every
    answer is ``und``.
    """
    sample = sample_each_language(labelled.where(F.col(lang_col).isNotNull()), id_col, lang_col, max_documents)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, langs = [], []
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if any(c.isalpha() for c in text or ""):
                    found = windows(text)
                    picked = found[np.unique(np.linspace(0, len(found) - 1, windows_each).astype(int))]
                    rows += [row.tobytes() for row in picked]
                    langs += [lang] * len(picked)
            yield pa.record_batch([pa.array(rows, pa.binary()), pa.array(langs, pa.string())], ["bytes", "lang"])

    picked = sample.select(text_col, lang_col).mapInArrow(work, "bytes binary, lang string").toArrow().sort_by(
        [("lang", "ascending"), ("bytes", "ascending")]
    )
    languages = sorted(set(picked["lang"].to_pylist()))
    labels = np.array([languages.index(lang) for lang in picked["lang"].to_pylist()], dtype=int)
    rows = np.frombuffer(b"".join(picked["bytes"].to_pylist()), dtype=np.uint8).reshape(-1, WINDOW)
    return fit_network(rows, labels, languages)


def predict_language(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (its probability) for every whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Columns of
    ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    column = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 64) for i in range(0, batch.num_rows, 64)):
                found = network.classify(part.column(column).to_pylist())
                added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.record_batch([*part.columns, *added], [*part.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(work, StructType([*docs.schema.fields, *added]))
