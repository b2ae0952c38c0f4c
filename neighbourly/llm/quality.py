"""Quality classifier: a regularised quadratic discriminant.

Each document is described by a few statistics of its text. Per class the
mean and covariance of these statistics are summed up by Spark over all
labelled rows; covariances are shrunk towards a sphere. A document's score is
the logistic of the difference between the two classes' log densities, taken
from Mahalanobis distances with Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.sources.tables import read_table

#: Share of the spherical target in each class covariance.
SHRINKAGE = 0.05
ACCEPTED = 0.3
STATISTICS = ("length", "word_length", "upper", "symbols", "digits", "marks", "variety", "repeats", "lines", "letters")
_UPPER = np.arange(65, 91)
_LETTERS = np.r_[65:91, 97:123, 128:256]
_DIGITS = np.arange(48, 58)
_MARKS = np.array([ord(c) for c in ".,"])
_SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'\"-:;()?"])


def statistics(texts: pd.Series) -> np.ndarray:
    """Transformed statistics, one row per text; null counts as empty."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        text = text or ""
        counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        size, words = max(1, int(counts.sum())), text.split()
        n = len(words)
        share = np.array([counts[_UPPER].sum(), counts[_SYMBOLS].sum(), counts[_DIGITS].sum(), counts[_MARKS].sum()]) / size
        rows[i, :2] = np.log1p(size), np.log1p(size / (n + 1))
        rows[i, 2:6] = np.log(share + 0.003)
        rows[i, 6] = np.log1p(len(set(words))) / np.log1p(n + 1)
        rows[i, 7] = np.log(sum(map(eq, words, words[1:])) / (n + 1) + 0.01)
        rows[i, 8] = np.log(counts[10] / (n + 1) + 0.01)
        rows[i, 9] = counts[_LETTERS].sum() / size
    return rows


@dataclass(frozen=True)
class Discriminant:
    """Two fitted classes: log weights, means and inverse Cholesky factors."""

    weights: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        log_density = []
        for weight, mean, factor in zip(self.weights, self.means, self.factors):
            distance = ((x - mean) @ factor.T) ** 2
            log_density.append(weight + np.log(np.diag(factor)).sum() - 0.5 * distance.sum(axis=1))
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def described(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the statistics ``x`` of each document's text."""
    describe = F.pandas_udf(lambda texts: pd.Series(list(statistics(texts))), "array<double>")
    return documents.select(*keep, describe(F.col("text").cast("string")).alias("x"))


def fit(examples: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | float:
    """Fit on all rows of ``examples`` (x, label 0 or 1; other labels are
    ignored). With fewer than two rows of a class there is nothing to
    separate: the share of class 1 (0.5 without any rows) is returned."""
    d = len(STATISTICS)
    rows = examples.where(F.col("label").isin(0, 1))
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = rows.groupBy("label").agg(F.count("*"), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    by_label = {row[0]: np.array(row[1:], float) for row in sums}
    counts = np.array([by_label[k][0] if k in by_label else 0.0 for k in (0, 1)])
    if counts.min() < 2:
        return counts[1] / counts.sum() if counts.sum() else 0.5
    means, factors = [], []
    for label in (0, 1):
        n, total, products = by_label[label][0], by_label[label][1 : d + 1], by_label[label][d + 1 :]
        mean, covariance = total / n, np.zeros((d, d))
        for (i, j), value in zip(pairs, products):
            covariance[i, j] = covariance[j, i] = value / n - mean[i] * mean[j]
        sphere = np.eye(d) * max(np.trace(covariance) / d, 1e-6)
        covariance = (1 - shrinkage) * covariance + shrinkage * sphere
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
    return Discriminant(np.log(counts / counts.sum()), np.array(means), np.array(factors))


def scorer(model: Discriminant | float) -> Callable[[Column], Column]:
    """A column function that scores texts; works over whole texts."""

    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        return pd.Series(model.score(statistics(texts)))

    return F.pandas_udf(score, "double")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> Discriminant | float:
    """Fit on the labelled documents outside the held-out fifth. Texts are
    described before the join, so only the statistics are shuffled."""
    learn = described(documents.where(~held_out(F.col("doc_id"))), "doc_id")
    return fit(learn.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its score and whether it is accepted."""
    documents = read_table(spark, data_dir, "documents")
    score = scorer(fit_on_labels(documents, read_table(spark, data_dir, "labels")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
