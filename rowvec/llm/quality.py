"""Score text quality with a regularised quadratic discriminant.

A document is described by a few statistics of its characters and words, on
scales on which each class looks roughly normal. Each class gets a mean and a
covariance shrunk towards a multiple of the identity. The score follows from the
difference of the two log-densities; the Cholesky factors are computed once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowvec.llm.common import text_workers
from rowvec.llm.labelled import labelled_sample

# Kinds of bytes: 0 lower-case letters and all beyond ASCII, 1 capitals, 2 digits,
# 3 white space, 4 ordinary punctuation, 5 other symbols.
_KIND = np.array([0 if b >= 128 or chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
                  else 3 if chr(b).isspace() else 4 if chr(b) in ".,;:'\"-()?" else 5 for b in range(256)], dtype=np.uint8)


def _log_odds(part: float, whole: float, usual: float, weight: float) -> float:
    """Log-odds of a share, pulled towards its usual value while there is little text."""
    return math.log((part + weight * usual) / (whole - part + weight * (1 - usual)))


def text_statistics(text: bytes | None) -> list[float]:
    """Shares of capitals, digits, punctuation, symbols, repeated neighbours and repeated
    words as log-odds, and log mean word length. Words of repeated lines, such as
    headings and notices, count once. Null counts as empty."""
    text = text or b""
    kinds = np.bincount(_KIND[np.frombuffer(text, dtype=np.uint8)], minlength=6)
    letters = int(kinds.sum() - kinds[3])
    words = b"\n".join(dict.fromkeys(text.split(b"\n"))).split()
    n = len(words)
    return [
        _log_odds(kinds[1], letters, 0.03, 60), _log_odds(kinds[2], letters, 0.005, 60),
        _log_odds(kinds[4], letters, 0.03, 60), _log_odds(kinds[5], letters, 0.002, 60),
        _log_odds(sum(map(bytes.__eq__, words, words[1:])), n, 0.01, 12),
        _log_odds(n - len(set(words)), max(n, 1), 0.1, 12) - 0.4 * math.log((n + 12) / 300),
        math.log((sum(map(len, words)) + 12 * 5.5) / (n + 12)),
    ]


WIDTH = len(text_statistics(b""))


@dataclass
class Discriminant:
    """Two normal classes: mean, inverse Cholesky factor and log weight of each."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray, shrinkage: float = 0.05) -> Discriminant | float:
        """Fit to rows ``x``; with under 2 rows in a class, the smoothed share of label 1 instead."""
        counts = np.bincount(label, minlength=2)
        if counts.min() < 2:
            return float((counts[1] + 1) / (counts.sum() + 2))
        means, whiten, offsets = [], [], []
        scale = x.std(axis=0) + 1e-6
        for k in (0, 1):
            own = x[label == k] / scale
            spread = np.cov(own.T)
            # Few rows say little about a covariance, so shrink more.
            s = min(1.0, shrinkage + x.shape[1] / len(own))
            spread = (1 - s) * spread + s * np.eye(x.shape[1]) * max(np.trace(spread) / x.shape[1], 1e-3)
            factor = np.linalg.cholesky(spread)
            means.append(own.mean(axis=0) * scale)
            whiten.append(np.linalg.inv(factor) / scale)
            offsets.append(math.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiten), np.array(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        density = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=np.float64).reshape(len(texts), WIDTH)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_labelled: int = 50_000,
                  text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``score``, the probability that a document is of good quality (label 1).

    ``labels`` holds ``doc_id`` and 0 or 1 for some documents; about
    ``most_labelled`` of them are used at most. Only the text is scored, so
    equal texts score alike; null and empty texts get the score of a text of
    usual shares. An input column named ``score`` is replaced.
    """
    text_workers(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_of(texts)))

    sample = (labelled_sample(docs, labels, label, most_labelled, text, doc_id)
              .select("label", described(F.col("text").cast("binary")).alias("x")).toPandas())
    x = np.array(sample["x"].tolist(), dtype=np.float64).reshape(len(sample), WIDTH)
    model = Discriminant.fit(x, sample["label"].to_numpy(dtype=np.int64))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        return pd.Series(model.score(statistics_of(texts)))

    return docs.withColumn("score", score(F.col(text).cast("binary")))
