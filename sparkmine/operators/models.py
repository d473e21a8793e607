"""Classifiers on ``features array<double>, label`` tables.

MLlib does the distributed fitting where it has the model.  Full-batch
gradient descent for logistic regression is written here, for binned features:
rows with equal (features, label) contribute equal gradient terms, so Spark
first reduces the table to one weighted row per combination.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Add ``fvec`` (an MLlib vector) from an ``array<double>`` column."""
    return df.withColumn("fvec", array_to_vector(F.col(features)))


def fit_logistic(train: DataFrame, c: float = 1.0, l1: bool = False, max_iter: int = 100) -> LogisticRegressionModel:
    """Penalized logistic regression with intercept; ``c`` is the inverse penalty strength.

    The summed-loss objective with penalty 1/(2c) |w|^2 (or 1/c |w|_1) equals
    MLlib's mean-loss objective with ``regParam = 1 / (c * n)``.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol="fvec", labelCol="label", maxIter=max_iter, regParam=1.0 / (c * n),
                            elasticNetParam=1.0 if l1 else 0.0, standardization=False, fitIntercept=True, tol=1e-6)
    return lr.fit(as_vectors(train).withColumn("label", F.col("label").cast("double")))


def score_probability(model, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep..., probability`` of class 1 and ``prediction`` = probability > 0.5."""
    scored = model.transform(as_vectors(df))
    p1 = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p1.alias("probability"),
                         F.when(p1 > 0.5, F.lit(1)).otherwise(F.lit(0)).alias("prediction"))


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def gradient_descent_logistic(train: DataFrame, rate: float = 0.05, steps: int = 10_000,
                              eps: float = 1e-5) -> tuple[np.ndarray, list[float]]:
    """Full-batch gradient descent from zero weights, bias first.

    Features must be binned or categorical: one row per combination of their
    values reaches the driver, a number that the bins fix and more data do not raise.
    Returns the final weights and the loss after each step (loss computed with
    the updated weights, ``eps`` added inside the logarithms).
    """
    rows = train.groupBy("features", F.col("label").cast("double").alias("y")).agg(F.count("*").alias("n")).collect()
    x = np.array([[1.0, *r["features"]] for r in rows], dtype=float)
    y = np.array([r["y"] for r in rows], dtype=float)
    share = np.array([r["n"] for r in rows], dtype=float)
    share /= share.sum()
    theta, losses = np.zeros(x.shape[1]), []
    h = _sigmoid(x @ theta)
    for _ in range(steps):
        theta = theta - rate * (share * (h - y)) @ x
        h = _sigmoid(x @ theta)
        losses.append(float(-(share * (y * np.log(h + eps) + (1 - y) * np.log(1 - h + eps))).sum()))
    return theta, losses


def logistic_probability(features: str, theta: np.ndarray) -> F.Column:
    """sigmoid(bias + x . w) for literal weights, bias first."""
    z = F.lit(float(theta[0]))
    for j, t in enumerate(theta[1:]):
        z = z + F.col(features)[j] * F.lit(float(t))
    return 1.0 / (1.0 + F.exp(-z))
