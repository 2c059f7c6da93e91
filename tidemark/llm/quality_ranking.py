"""Quality scores learned from preference pairs (Bradley-Terry).

Every pair holds a good and a poor document.  The chance that the good one is
preferred is the logistic function of the difference of their scores, and a
score is a weighted sum of the text's features, so the weights come from a
logistic loss on feature differences.  A quantile of the training scores then
separates the two classes and becomes the score 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labelled import held_out, labelled_sample

#: Bytes counted together: each class's share of a text is a feature.
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&", b"|<>", b"!?", b".,;:", b"\n",
                bytes(range(128, 256)))
SHARE_SCALE = 50.0


@dataclass(frozen=True)
class QualityModel:
    """Feature weights; raw scores are shifted by ``cut`` and divided by ``scale``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.spread @ self.weights


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of byte classes, repeated words, and word lengths of one whole text."""
    text = text or b""
    words = text.split()
    n = max(1, len(words))
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [seen[np.frombuffer(group, np.uint8)].sum() / max(1, len(text)) for group in BYTE_CLASSES]
    shares.append(sum(map(eq, words, words[1:])) / n)
    rest = [np.log1p(len(words)), len(set(words)) / n, len(text) / n / 10]
    return np.concatenate([np.log1p(SHARE_SCALE * np.array(shares)), rest])


def _fit_weights(better: np.ndarray, worse: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Newton's method for the logistic loss on ``better - worse``."""
    gaps = better - worse
    weights = np.zeros(gaps.shape[1])
    for _ in range(30):
        miss = 1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))
        slope = gaps.T @ miss / len(gaps) - ridge * weights
        curve = (gaps * (miss * (1 - miss))[:, None]).T @ gaps / len(gaps) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def quantile_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The score quantile that misplaces the fewest documents; the middle one of equals."""
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    order = np.sort(scores[good]), np.sort(scores[~good])
    wrong = np.searchsorted(order[0], cuts) + len(order[1]) - np.searchsorted(order[1], cuts)
    best = cuts[wrong == wrong.min()]
    return float((best[0] + best[-1]) / 2)


def fit_quality(sample: list[tuple[str, int]], pairs_per_document: int = 20, seed: int = 5) -> QualityModel | None:
    """Fit on (text, label) rows; None when either label is missing."""
    good = np.array([label == 1 for _, label in sample], bool)
    if good.all() or not good.any():
        return None
    features = np.array([text_features(text.encode()) for text, _ in sample])
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    scaled = (features - centre) / spread
    rng = np.random.default_rng(seed)
    fewer = min(good.sum(), (~good).sum())
    take = pairs_per_document * fewer
    weights = _fit_weights(scaled[rng.choice(np.flatnonzero(good), take)],
                           scaled[rng.choice(np.flatnonzero(~good), take)])
    scores = scaled @ weights
    cut = quantile_cut(scores, good)
    return QualityModel(centre, spread, weights, cut, max(1.0, float(np.abs(scores - cut).max()) / 20))


def quality_score(model: QualityModel | None) -> Column:
    """Score between 0 and 1 of column ``text``; 0.5 everywhere without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        raw = model.raw(np.array([text_features(text) for text in texts]))
        return pd.Series(1 / (1 + np.exp(-(raw - model.cut) / model.scale)))

    return score(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def rank_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> DataFrame:
    """Score the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``
    (1 good, 0 poor).  The model is fitted on at most ``sample_rows`` labelled
    documents that are not held out.  Null and empty texts get the score of an
    empty text.  Returns per row ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from 0.5 on).
    """
    model = fit_quality(labelled_sample(docs, labels, "quality", sample_rows))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
