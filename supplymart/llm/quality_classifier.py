"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a normal distribution over transformed statistics.  A class
covariance is shrunk towards the pooled one and towards a multiple of the
identity, so that few rows of a class still give a usable inverse.  The score
is the difference of the two log densities (Mahalanobis distance through
cached Cholesky factors) plus the log prior, through a logistic curve.

Defined results: a null or empty text is scored like any other, from counts
of zero.  Without labels of both classes every score is the share of label 1
(0.5 without any label).  Labels, languages, sources and ids are never inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.text_stats import labelled_sample, quality_features, text_statistics

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QuadraticDiscriminant:
    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray  # (2, features)
    inverse_factors: np.ndarray  # (2, features, features): inverses of the Cholesky factors
    log_weights: np.ndarray  # (2,): log prior minus half the log determinant

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        if not len(self.means):
            return np.full(len(features), self.log_weights[0])
        x = (transform(features) - self.centre) / self.scale
        density = [
            weight - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for mean, factor, weight in zip(self.means, self.inverse_factors, self.log_weights)
        ]
        return density[1] - density[0]


def transform(features: np.ndarray) -> np.ndarray:
    """Square roots: they spread small rates and draw in the long right tails."""
    return np.sqrt(np.maximum(features, 0))


def fit_discriminant(features: np.ndarray, labels: np.ndarray, to_pooled: float = 0.1,
                     to_identity: float = 0.02) -> QuadraticDiscriminant:
    """Class means and shrunk covariances; the two weights say how far each covariance is drawn."""
    share = labels.mean() if len(labels) else 0.5
    if len(np.unique(labels)) < 2:
        edge = np.clip(share, 0.01, 0.99)
        none = np.zeros(0)
        return QuadraticDiscriminant(none, none, none, none, np.array([np.log(edge / (1 - edge))]))
    x = transform(features)
    centre, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    x = (x - centre) / scale
    classes = [x[labels == k] for k in (0, 1)]
    means = np.array([c.mean(axis=0) for c in classes])
    own = [(c - m).T @ (c - m) / len(c) for c, m in zip(classes, means)]
    pooled = sum(len(c) * s for c, s in zip(classes, own)) / len(x)
    factors, weights = [], []
    for c, s in zip(classes, own):
        s = (1 - to_pooled) * s + to_pooled * pooled
        s = (1 - to_identity) * s + to_identity * max(np.trace(s) / len(s), 1e-3) * np.eye(len(s))
        factor = np.linalg.cholesky(s)
        factors.append(np.linalg.inv(factor))
        weights.append(np.log(len(c) / len(x)) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(centre, scale, means, np.array(factors), np.array(weights))


def quality_score(text: str | Column, model: QuadraticDiscriminant) -> Column:
    """Chance-like score from 0 to 1 that a text is of good quality.

    Log-odds are drawn in smoothly beyond about +-8, which keeps the order of
    very clear cases apart where a plain logistic curve would round to 0 or 1.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = model.log_odds(quality_features(text_statistics(texts)))
        return pd.Series(1 / (1 + np.exp(-8 * np.arcsinh(odds / 8))), index=texts.index)

    return score(text)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def run_quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out third."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out("doc_id"))
    model = fit_discriminant(*labelled_sample(docs, labels, "quality", MAX_TRAINING_ROWS))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
