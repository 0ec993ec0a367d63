"""A logistic classifier that goes on learning from new rows alone.

Each Newton step takes the gradient and curvature of the loss over all rows, summed by
the executors in one pass. A fit leaves its weights and their curvature. A later fit
starts from those weights and pays for leaving them, by as much as the rows behind them
would mind. So what was learnt is kept without reading those rows again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealframe.sources.tables import complete_versions, write_version

PENALTY = 1e-3
MAX_STEPS = 25
SMALL_STEP = 1e-6


@dataclass
class Classifier:
    """Weights, the last one for the constant, and the curvature of the loss that they were fitted to.

    `learnt_until` may say up to which log time rows have been learnt.
    """

    weights: np.ndarray
    curvature: np.ndarray
    learnt_until: datetime | None = None

    def probability(self, inputs: Column) -> Column:
        """The probability of label 1 for an array of inputs."""
        weights = F.array(*[F.lit(float(w)) for w in self.weights])
        score = F.aggregate(F.zip_with(F.concat(inputs, F.array(F.lit(1.0))), weights, lambda x, w: x * w),
                            F.lit(0.0), lambda a, b: a + b)
        return 1 / (1 + F.exp(-score))


def loss_sums(rows: DataFrame, weights: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Count, loss, gradient and curvature over all rows with `inputs` and `label`."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + size + size * size)
        for batch in batches:
            x = np.column_stack([batch.column(0).flatten().to_numpy().reshape(batch.num_rows, size - 1),
                                 np.ones(batch.num_rows)])
            y, score = batch.column(1).to_numpy(), x @ weights
            p = 1 / (1 + np.exp(-score))
            sums += np.concatenate([[len(y), (np.logaddexp(0, score) - y * score).sum()], x.T @ (p - y),
                                    ((x * (p * (1 - p))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

    sums = np.zeros(2 + size + size * size)
    parts = rows.select("inputs", F.col("label").cast("double")).mapInArrow(add, "place long, value double")
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[r.place] = r.value
    return int(sums[0]), float(sums[1]), sums[2:2 + size], sums[2 + size:].reshape(size, size)


def fit_classifier(rows: DataFrame, n_inputs: int, before: Classifier | None = None) -> Classifier:
    """Fit `inputs` (arrays of `n_inputs` numbers) to `label`, going on from `before` if given."""
    weights = np.zeros(n_inputs + 1) if before is None else before.weights.copy()
    start = weights.copy()
    held = None if before is None else before.curvature
    best, step = np.inf, np.zeros_like(weights)
    for _ in range(MAX_STEPS):
        n, loss, gradient, curvature = loss_sums(rows, weights)
        if held is None:
            held = PENALTY * max(n, 1) * np.eye(len(weights))
        away = weights - start
        loss += away @ held @ away / 2
        if loss > best * (1 + 1e-12):  # the step went too far
            step /= 2
            weights = weights - step
            continue
        best = loss
        step = -np.linalg.solve(curvature + held, gradient + held @ away)
        if np.abs(step).max() < SMALL_STEP:
            break
        weights = weights + step
    return Classifier(weights, curvature + held)


def save_classifier(spark: SparkSession, model: Classifier, folder: str) -> None:
    write_version(spark.createDataFrame(
        [(model.weights.tolist(), model.curvature.ravel().tolist(), model.learnt_until)],
        "weights array<double>, curvature array<double>, learnt_until timestamp_ntz"), folder)


def load_classifier(spark: SparkSession, folder: str) -> Classifier | None:
    """The newest classifier in `folder`, or None."""
    saved = complete_versions(spark, folder)
    if not saved:
        return None
    row = spark.read.parquet(saved[-1]).first()
    weights = np.array(row.weights)
    return Classifier(weights, np.array(row.curvature).reshape(len(weights), -1), row.learnt_until)
