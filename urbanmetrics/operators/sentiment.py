"""Headline sentiment with a pluggable binary classifier.

A *model factory* is a picklable callable returning an object with
``predict(texts: list[str]) -> list[tuple[str, float]]`` (top label and its
probability).  It is called once per task inside an iterator pandas UDF, so a
heavy pretrained model loads once per task, not once per row, and texts move
in Arrow batches.  ``LABEL_0`` is the negative class; polarity is
``P(positive) - P(negative)``.

Distinct titles are scored once and joined back, since the same headline is
landed on many days and by both newspapers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from urbanmetrics.functions.links import polarity
from urbanmetrics.operators.joins import spread
from urbanmetrics.session import ship_package

# Baseline lexicon of Spanish news words with a clear tone.  It exists so that
# the jobs run without a downloaded model; plug in a pretrained classifier for
# real scores.
POSITIVE_WORDS = (
    "aprueba", "celebra", "crece", "éxito", "gana", "inaugura", "mejora", "premio", "reabre",
    "récord", "recupera", "renueva", "amplía", "ampliación", "ayuda", "acuerdo", "nuevo", "impulsa",
)
NEGATIVE_WORDS = (
    "accidente", "cierra", "crisis", "critica", "críticas", "denuncia", "falta", "incendio", "muere",
    "protesta", "retrasa", "ruido", "suspende", "contaminación", "atasco", "recorta", "niebla", "sin",
)


class LexiconClassifier:
    """Counts tone words; ties and neutral text lean slightly positive."""

    def __init__(self, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS):
        self.positive = set(positive)
        self.negative = set(negative)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        out = []
        for text in texts:
            words = re.findall(r"\w+", (text or "").lower())
            margin = sum(w in self.positive for w in words) - sum(w in self.negative for w in words)
            prob = 0.5 + 0.5 * math.tanh(abs(margin) / 2.0) * 0.98 + 0.01
            out.append(("LABEL_1" if margin >= 0 else "LABEL_0", float(min(prob, 1.0))))
        return out


def lexicon_model() -> LexiconClassifier:
    return LexiconClassifier()


def score_texts(df: DataFrame, text_col: str = "title",
                model_factory: Callable[[], object] = lexicon_model) -> DataFrame:
    """Add ``label``, ``score`` (float) and ``sentiment`` (float in [-1, 1]).

    A NULL text gets NULL label, score and sentiment.
    """
    ship_package(df.sparkSession)
    factory = model_factory

    @F.pandas_udf("label string, score float")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts in batches:
            present = texts.notna()
            labels = pd.Series([None] * len(texts), dtype=object)
            scores = pd.Series([float("nan")] * len(texts), dtype="float64")
            if present.any():
                preds = model.predict(texts[present].tolist())
                labels[present.values] = [p[0] for p in preds]
                scores[present.values] = [float(p[1]) for p in preds]
            yield pd.DataFrame({"label": labels, "score": scores.astype("float32")})

    scored = df.withColumn("_pred", classify(F.col(text_col)))
    scored = scored.select("*", F.col("_pred.label").alias("label"), F.col("_pred.score").alias("score")).drop("_pred")
    return scored.withColumn("sentiment", polarity(F.col("label"), F.col("score")))


def score_distinct(df: DataFrame, text_col: str = "title",
                   model_factory: Callable[[], object] = lexicon_model) -> DataFrame:
    """``(text, label, score, sentiment)`` for each distinct non-NULL text."""
    distinct = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    return score_texts(spread(distinct, text_col), text_col, model_factory)
