"""Document quality by co-training a text view and a metadata view.

One classifier sees only the text, the other only what is known about the
document: source, language and length.  In each round both label the unlabelled
documents they are surest of, and the other one learns from those labels too.
Then both views are calibrated on labelled documents kept aside and combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.logistic import fit_dense, predict_dense, sigmoid
from urbanmetrics.session import ship_package

META_BUCKETS = 64


@dataclass
class QualityModel:
    text: np.ndarray
    meta: np.ndarray
    combined: np.ndarray


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of character kinds, word lengths and repetition, one row for each text."""
    data, offsets = arrow_text.text_buffer(texts)
    starts, ends, bounds = arrow_text.words(data, offsets)
    sizes, counts = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)

    def share(mask: np.ndarray, at: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at]) / total

    upper = (data >= 65) & (data <= 90)
    letter = upper | (data >= 97) & (data <= 122) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    space = (data == 32) | (data >= 9) & (data <= 13)
    short = ends - starts == 1
    hashes = arrow_text.span_hashes(data, starts, ends)
    distinct = np.array([len(set(hashes[a:b].tolist())) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    odd = ~(letter | digit | space | np.isin(data, np.frombuffer(b".,;:!?'\"()-", np.uint8)))
    columns = [share(upper, offsets, sizes), share(letter, offsets, sizes), share(digit, offsets, sizes),
               share(odd, offsets, sizes), share(short, bounds, counts), share(same, bounds, counts),
               distinct / counts, np.log1p(counts) / 10, sizes / counts / 10, distinct / counts * np.log1p(counts) / 10]
    return np.column_stack(columns)


def meta_view(table: pa.RecordBatch) -> np.ndarray:
    """Source and language as hashed indicators, and the length's magnitude."""
    rows = np.zeros((table.num_rows, META_BUCKETS + 2))
    for name in ("source", "lang"):
        values = table.column(name).cast(pa.string()).fill_null("")
        data, offsets = arrow_text.text_buffer(values)
        hashes = arrow_text.span_hashes(data, offsets[:-1], offsets[1:])
        rows[np.arange(len(rows)), (arrow_text.mix(hashes + np.uint64(len(name))) % np.uint64(META_BUCKETS)).astype(int)] = 1
    length = table.column("n_chars").cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    rows[:, -2] = np.log1p(np.maximum(length, 0)) / 10
    rows[:, -1] = rows[:, -2] ** 2
    return rows


def _views(docs: DataFrame, extra: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                views = [pa.array(v.tolist(), pa.list_(pa.float64())) for v in (text_view(part.column("text")), meta_view(part))]
                yield pa.RecordBatch.from_arrays([part.column(extra), *views], names=[extra, "of_text", "of_meta"])

    return docs.select(extra, "text", "source", "lang", "n_chars").mapInArrow(
        run, f"{extra} {dict(docs.dtypes)[extra]}, of_text array<double>, of_meta array<double>")


def fit_quality(docs: DataFrame, label_col: str = "quality", max_labelled: int = 4000, max_unlabelled: int = 8000,
                rounds: int = 5, share: float = 0.1) -> QualityModel:
    """Learn from documents with ``text``, ``source``, ``lang``, ``n_chars`` and a label where there is one.

    At most ``max_labelled`` labelled and ``max_unlabelled`` unlabelled documents
    are used, chosen by hash.  In each of ``rounds`` rounds a view passes on the
    labels of the ``share`` of unlabelled documents it is surest of, in the
    proportion of the known labels.
    """
    ship_package(docs.sparkSession)
    label = F.col(label_col).cast("double")

    def sample(rows: DataFrame, size: int) -> tuple[np.ndarray, ...]:
        rows = rows.withColumn("label", label).orderBy(F.xxhash64("text", "source"), "n_chars").limit(size)
        table = _views(rows, "label").toArrow()
        views = (np.array(table.column(c).to_pylist(), float) for c in ("of_text", "of_meta"))
        return *views, table.column("label").to_numpy()

    text, meta, y = sample(docs.where(label.isNotNull()), max_labelled)
    if len(set(y)) < 2:
        even = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return QualityModel(np.zeros(11), np.zeros(META_BUCKETS + 3), np.array([0.0, 0.0, even]))
    more = sample(docs.where(label.isNull()), max_unlabelled)[:2]
    aside = np.arange(len(y)) % 4 == 0
    views = [text, meta]
    pseudo = [np.full(len(more[0]), np.nan) for _ in views] if len(more[0]) else [np.zeros(0)] * 2

    def learn(k: int) -> np.ndarray:
        known = ~np.isnan(pseudo[k])
        x = np.vstack([views[k][~aside], more[k][known]]) if known.any() else views[k][~aside]
        weights = np.r_[np.ones((~aside).sum()), np.full(known.sum(), 0.3)]
        return fit_dense(x, np.r_[y[~aside], pseudo[k][known]], weights)

    for _ in range(rounds if len(more[0]) else 0):
        scores = [predict_dense(learn(k), more[k]) for k in (0, 1)]
        for k in (0, 1):
            # The other view's surest labels, as far as it is calibrated to be sure at all.
            other, order = scores[1 - k], np.argsort(scores[1 - k])
            n = int(share * len(order))
            low, high = order[:int(n * (1 - y.mean()))], order[len(order) - int(n * y.mean()):]
            pseudo[k][low[sigmoid(other[low]) < 0.1]] = 0
            pseudo[k][high[sigmoid(other[high]) > 0.9]] = 1
    betas = [learn(k) for k in (0, 1)]
    both = np.column_stack([predict_dense(b, v[aside]) for b, v in zip(betas, views)])
    return QualityModel(*betas, fit_dense(np.clip(both, -12, 12), y[aside], ridge=1e-2))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` with ``text_score``, ``meta_score`` and the combined ``quality_score``, each from 0 to 1.

    Missing texts count as empty, missing metadata as values of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                odds = np.column_stack([predict_dense(model.text, text_view(part.column("text"))),
                                        predict_dense(model.meta, meta_view(part))])
                joint = predict_dense(model.combined, np.clip(odds, -12, 12))
                yield pa.RecordBatch.from_arrays([part.column(id_col), *map(pa.array, sigmoid(np.c_[odds, joint]).T.copy())],
                                                 names=[id_col, "text_score", "meta_score", "quality_score"])

    ship_package(docs.sparkSession)
    return docs.select(id_col, "text", "source", "lang", "n_chars").mapInArrow(
        run, f"{id_col} {dict(docs.dtypes)[id_col]}, text_score double, meta_score double, quality_score double")
