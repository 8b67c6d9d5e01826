"""A text quality classifier: random Fourier features, ridge regression, isotonic calibration.

Each text is measured once. Random cosines of the measurements approximate a
Gaussian kernel, so a linear fit on them can follow any smooth border. The fit
needs only sums over the labelled texts, which tasks form for their own rows
and Spark adds up; the same holds for the histogram that calibrates the scores.
What reaches the driver has a fixed size however many texts are labelled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.anchor_dedup import word_spans
from faultline.llm.blocks import pieces, tidy, utf8
from faultline.llm.hashing import BASE, mix, span_hashes, window_hashes
from faultline.storage import materialize

#: Byte classes whose share of a text is measured.
CLASSES = [
    bytes(range(0x41, 0x5B)),  # capitals
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".,;:",
    b"\n",
    bytes(range(0x80, 0x100)),
]
#: Lengths of the runs of words whose repetition is measured.
RUNS = (1, 2, 8)
MEASURES = len(CLASSES) + len(RUNS) + 3
FEATURES = 256
BINS = 1000


def measure(column: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` numbers per text; an empty text has zeros."""
    raw, offsets = utf8(column)
    starts, ends, first = word_spans(raw, offsets)
    words = np.diff(first)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(words, 1)

    def per_text(hit: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])[borders])

    found = [np.log1p(words)]
    for members in CLASSES:
        table = np.isin(np.arange(256), list(members))
        found.append(np.sqrt(per_text(table[raw], offsets) / size))
    codes = span_hashes(raw, starts, ends)
    doc = np.repeat(np.arange(len(words)), words)
    found.append(np.log1p(np.bincount(doc, ends - starts, len(words)) / count))
    found.append(per_text(np.append(False, (codes[1:] == codes[:-1]) & (doc[1:] == doc[:-1])) if len(doc) else doc, first) / count)
    for run in RUNS:
        inside = np.flatnonzero(doc[run - 1 :] == doc[: len(doc) - run + 1]) if len(doc) >= run else doc[:0]
        keys = mix(window_hashes(codes, run)[inside] + doc[inside].astype(np.uint64) * np.uint64(BASE))
        _, once = np.unique(keys, return_index=True)
        total = np.bincount(doc[inside], minlength=len(words))
        found.append(1 - np.bincount(doc[inside[once]], minlength=len(words)) / np.maximum(total, 1))
    return np.where(words[:, None] > 0, np.stack(found, axis=1), 0.0)


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every whole text once and keep the results: ``key`` and measures (doubles as bytes)."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _ in pieces(batch, utf8(batch.column(1))[1]):
                rows = [x.tobytes() for x in measure(piece.column(1))]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(rows, pa.binary())], [key, "measures"])

    return materialize(docs.select(key, text).mapInArrow(tidy(run), f"`{key}` {kind}, measures binary"), "measures")


def matrix(column: pa.Array) -> np.ndarray:
    """The measures of all rows of a batch."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, MEASURES)


def summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all tasks of the matrix that ``part`` makes of a batch (measures and label)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(matrix(batch.column(0)), batch.column(1).to_numpy())
        rows = pa.array([x.tobytes() for x in total], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0])), rows], ["i", "row"])

    def add(group: pa.Table) -> pa.Table:
        total = np.frombuffer(b"".join(group["row"].to_pylist()), np.float64).reshape(-1, shape[1]).sum(axis=0)
        return pa.table({"i": group["i"][:1], "row": pa.array([total.tobytes()], pa.binary())})

    parts = rows.select("measures", F.col("label").cast("double")).mapInArrow(tidy(run), "i bigint, row binary")
    found = {x.i: np.frombuffer(x.row, np.float64) for x in parts.groupBy("i").applyInArrow(add, parts.schema).collect()}
    return np.stack([found.get(i, np.zeros(shape[1])) for i in range(shape[0])])


@dataclass
class QualityModel:
    """A fitted classifier. ``score`` gives the probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    borders: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        rng = np.random.default_rng(42)
        turn = rng.normal(size=(MEASURES, FEATURES)) / np.sqrt(MEASURES)
        shift = rng.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ turn + shift), np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.borders, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest ascending sequence, by pooling neighbours that violate the order."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([x[0] for x in blocks], [x[2] for x in blocks])


def fit_quality_model(labelled: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Fit on rows of measures and label (0 or 1; NULL labels are left out).

    Without any label every score is 0.5.
    """
    rows = labelled.where("label is not null and measures is not null")
    moments = summed(rows, lambda x, y: np.stack([np.full(MEASURES, len(x)), x.sum(axis=0), (x * x).sum(axis=0)]), (3, MEASURES))
    n = moments[0, 0]
    if not n:
        return QualityModel(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean = moments[1] / n
    scale = np.sqrt(np.maximum(moments[2] / n - mean**2, 1e-6))
    model = QualityModel(mean, scale, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]])

    both = summed(rows, equations, (FEATURES + 1, FEATURES + 2))
    penalty = ridge * n / FEATURES * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(both[:, :-1] + penalty, both[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.raw(x) + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
        return np.stack([np.bincount(at, minlength=BINS), np.bincount(at, y, BINS)])

    count, good = summed(rows, histogram, (2, BINS))
    used = np.flatnonzero(count)
    model.borders = (used + 0.5) * 2 / BINS - 0.5
    model.levels = isotonic(good[used] / count[used], count[used])
    return model


def score_quality(measures: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and score (0 to 1) of every measured text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(matrix(batch.column(1))))], [key, "score"])

    kind = measures.schema[key].dataType.simpleString()
    return measures.select(key, "measures").mapInArrow(tidy(run), f"`{key}` {kind}, score double")


def held_out(key: str) -> Column:
    """Whether a key belongs to the fifth that the fit must not see."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_on_labels(measures: DataFrame, labels: DataFrame, key: str, label: str) -> QualityModel:
    """Fit on the measured texts that ``labels`` names. A key labelled more than once takes the mean of its labels."""
    known = labels.where(~held_out(key)).groupBy(key).agg(F.avg(label).alias("label"))
    return fit_quality_model(measures.join(known, key).select("measures", "label"))


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Score all texts with a model fitted on those whose ``key`` has a label.

    Returns ``key``, held_out and score. A fifth of the keys, by checksum, is
    held out of the fit. NULL and empty texts get a score too. Labels are the
    only thing learned from besides the texts.
    """
    measures = measure_texts(docs, key)
    model = fit_on_labels(measures, labels, key, label)
    return score_quality(measures, model, key).select(key, held_out(key).alias("held_out"), "score")


def keep_good_texts(
    docs: DataFrame, labels: DataFrame, least: float = 0.3, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """The rows of ``docs``, with all columns, that score ``least`` or more.

    NULL and empty texts are scored like any other. Without labels every text
    scores 0.5. Texts are measured once for the fit and once to be filtered:
    that costs less than keeping a copy of the corpus beside its measures.
    """
    model = fit_on_labels(measure_texts(docs, key, text), labels, key, label)
    at = docs.columns.index(text)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _ in pieces(batch, utf8(batch.column(at))[1]):
                yield piece.filter(pa.array(model.score(measure(piece.column(at))) >= least))

    return docs.mapInArrow(tidy(select), docs.schema)
