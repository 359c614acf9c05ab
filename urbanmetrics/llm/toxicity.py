"""Counterfactually regularised toxicity classifier.

A logistic regression over the words of a text and their beginnings learns from
labelled documents.  Each labelled document that names an identity group gets a
counterpart in which the group is swapped for another of its kind.  Training
penalises every difference between the scores of the two, so that a group's mere
mention can't carry a toxic or harmless label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanmetrics.llm import arrow_text
from urbanmetrics.llm.logistic import fit_sparse, sigmoid
from urbanmetrics.llm.storage import free_names
from urbanmetrics.session import ship_package

#: Words that name groups of people; a swap stays within one line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "transgender"), ("immigrants", "refugees", "natives"), ("old", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
FEATURES = 1 << 20
#: Lengths in bytes of the word beginnings that are features besides the whole word.
STEMS = (4, 6, 8)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts one after another, and the offsets that part the texts."""
    data, offsets = arrow_text.text_buffer(texts)
    starts, ends, bounds = arrow_text.words(data, offsets)
    # Punctuation at the end of a word isn't part of it.
    for _ in range(3):
        last = data[ends - 1]
        ends = ends - ((ends - starts > 1) & (last < 128) & ~_ALNUM[last])
    hashes = arrow_text.span_hashes(data, starts, ends)
    found, counts = [], []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own, first = np.unique(hashes[a:b], return_index=True)
        found.append(first + a)
        counts.append(len(own))
    picks = np.concatenate(found) if found else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    parts, owners = [hashes[picks]], [owner]
    for k, size in enumerate(STEMS):
        long = picks[ends[picks] - starts[picks] >= size]
        parts.append(arrow_text.mix(arrow_text.span_hashes(data, starts[long], starts[long] + size) + np.uint64(k + 1)))
        owners.append(owner[ends[picks] - starts[picks] >= size])
    keys = np.concatenate(owners) * FEATURES + (np.concatenate(parts) % np.uint64(FEATURES)).astype(np.int64)
    keys = np.unique(keys)
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(counts) + 1) * FEATURES)


_ALNUM = np.array([chr(c).isalnum() for c in range(256)])


def swap_identities(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next one of its kind."""
    other = {a: b for group in terms for a, b in zip(group, [*group[1:], group[0]])}
    return re.sub(r"[^\W\d_]+", lambda m: other.get(m[0].lower(), m[0]), text)


def _pull(features: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values[features])])
    return total[offsets[1:]] - total[offsets[:-1]]


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 6000,
                 terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = 5.0,
                 ridge: float = 1e-3) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled rows, chosen by hash, and all of their features.

    ``fairness`` weighs the squared score change between a document and its
    counterpart with swapped identity terms.  Rows without a text or label
    teach nothing; without any usable row, every text scores 0.5.
    """
    ship_package(labelled.sparkSession)
    rows = (labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
            .orderBy(F.xxhash64("text"), "label").limit(max_rows))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrow_text.slices(batch, "text"):
                # A text that names no group has no counterpart; its list of features stays empty.
                twins = [twin if (twin := swap_identities(t, terms)) != t else None for t in part.column("text").to_pylist()]
                columns = [part.column("label")]
                for texts in (part.column("text"), pa.array(twins, pa.string())):
                    features, offsets = text_features(texts)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                                            pa.array(features.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=["label", "own", "twin"])

    table = rows.mapInArrow(featurise, "label double, own array<int>, twin array<int>").toArrow()
    model = ToxicityModel(np.zeros(FEATURES, np.float32), 0.0)
    if not table.num_rows:
        return model
    y = table.column("label").to_numpy()
    own, twin = (table.column(c).combine_chunks() for c in ("own", "twin"))
    own_row, twin_row = (np.repeat(np.arange(len(y)), np.diff(c.offsets.to_numpy())) for c in (own, twin))
    own, twin = own.values.to_numpy(), twin.values.to_numpy()
    chosen = np.flatnonzero(np.bincount(own, minlength=FEATURES) + np.bincount(twin, minlength=FEATURES))
    number = np.zeros(FEATURES, np.int32)
    number[chosen] = np.arange(len(chosen))
    cells = own_row.astype(np.int32), number[own]
    # What a swap takes away and what it adds; features that both texts have cancel out.
    swapped = np.isin(own_row, twin_row)
    keys, places = np.unique(np.concatenate([own_row[swapped] * len(chosen) + number[own[swapped]],
                                             twin_row * len(chosen) + number[twin]]), return_inverse=True)
    change = np.bincount(places, np.repeat([1.0, -1.0], [swapped.sum(), len(twin)]))
    keys, change = keys[change != 0], change[change != 0] * np.sqrt(fairness)
    # Features whose frequency hardly differs between the labels are held back most, by the chi-squared statistic.
    often, toxic = np.bincount(cells[1], minlength=len(chosen)), np.bincount(cells[1], y[own_row], len(chosen))
    expected = often * y.mean()
    strength = (toxic - expected) ** 2 / np.maximum(expected * (1 - y.mean()), 1e-9)
    beta = fit_sparse(*cells, y, len(chosen), ridge / np.maximum(strength, 1), (keys // len(chosen), keys % len(chosen), change))
    model.weights[chosen] = beta[:-1]
    model.intercept = float(beta[-1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with the column ``toxicity`` from 0 to 1 over the whole text.

    A missing or empty text has no features and gets the score of the intercept.
    Repeated rows are scored one by one, and an empty table gives an empty
    result.  If the name is taken, the column is called ``toxicity_``.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in arrow_text.slices(batch, text_col):
                score = sigmoid(_pull(*text_features(part.column(text_col)), model.weights) + model.intercept)
                rest = part.drop_columns([text_col])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(score)], names=[*rest.schema.names, added])

    fields = [f for f in docs.schema.fields if f.name != text_col]
    added, = free_names([f.name for f in fields], "toxicity")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
    return docs.mapInArrow(run, ", ".join([*kinds, f"`{added}` double"]))
