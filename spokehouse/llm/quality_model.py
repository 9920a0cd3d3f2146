"""Classify text quality using regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a normal distribution with its own covariance. Following Friedman,
"Regularized Discriminant Analysis" (1989), it is shrunk toward the pooled covariance and then
toward a spherical one, so that a small sample or a constant feature cannot make it singular.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from spokehouse.functions.columns import exactly
from spokehouse.llm.labels import clean_labels, smoothed_log_odds, with_score
from spokehouse.llm.rows import (
    to_list_array,
    text_bytes,
    make_text_udf,
    with_struct_fields,
)
from spokehouse.llm.text_statistics import STATISTICS, compute_text_statistics

_NUM_FEATURES = len(STATISTICS)
# Lower bound on each feature's standard deviation, regardless of the training data.
_MIN_STDDEV = 0.1
_RIDGE = 1e-3


@dataclass(frozen=True, eq=False)
class MultivariateNormal:
    """A multivariate normal distribution, given by the Cholesky factor of its covariance."""

    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        whitened = np.einsum("ij,kj->ik", points - self.mean, self._whitening)
        return -0.5 * (whitened**2).sum(axis=1) - np.log(self.factor.diagonal()).sum()

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted, picklable quality classifier with a few hundred parameters."""

    poor: MultivariateNormal
    good: MultivariateNormal
    prior_log_odds: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the ``good`` class for each row of features."""
        log_likelihood_ratio = self.good.log_density(features) - self.poor.log_density(
            features
        )
        return log_likelihood_ratio + self.prior_log_odds

    def score(self, featurised_docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` columns to the output of ``with_statistics``.

        ``predicted`` is 1 when the score is at least ``threshold``. Identical texts get the same
        score, and empty texts are scored too. Existing columns with these names are overwritten.
        """

        def compute_margins(statistics: pa.Array) -> pa.Array:
            return pa.array(self.margins(_to_feature_matrix(statistics)))

        return with_score(
            featurised_docs,
            arrow_udf(compute_margins, "double")("statistics"),
            threshold,
        )


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add or replace ``statistics`` with each full text's ``STATISTICS``. Null counts as empty."""
    statistics_udf = make_text_udf(
        _compute_statistics_batch, "statistics array<double>"
    )
    return with_struct_fields(docs, statistics_udf(text_bytes(text_column)))


def fit_quality_model(
    featurised_docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    sphering: float = 0.1,
    label_column: str = "quality",
    id_column: str = "doc_id",
) -> QualityModel:
    """Fit a classifier on all rows from ``with_statistics`` with a label from ``clean_labels``.

    ``pooling`` and ``sphering`` are the shrinkage coefficients, each between 0 and 1. Each task
    emits one small moment matrix per class. If either class has no examples, every text is scored
    with the smoothed proportion of good examples.
    """
    features = featurised_docs.select(exactly(id_column).alias("id"), "statistics")
    examples = features.join(clean_labels(labels, id_column, label_column), "id")
    moment_sums = (
        examples.mapInArrow(_compute_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_index, value in moment_sums.collect():
        moments.flat[flat_index] = value
    return fit_discriminant(moments, pooling, sphering)


def fit_discriminant(
    moments: np.ndarray, pooling: float, sphering: float
) -> QualityModel:
    """Fit the model from per-class sums of the outer product of (1, statistics) with itself."""
    class_counts = moments[:, 0, 0]
    prior = smoothed_log_odds(class_counts[1], class_counts[0])
    if not class_counts.all():
        standard_normal = MultivariateNormal(
            np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES)
        )
        return QualityModel(standard_normal, standard_normal, prior)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    # The shrinkage target is spherical after scaling features by their overall standard deviation.
    variances = _mean_and_covariance(moments.sum(axis=0))[1].diagonal() + _MIN_STDDEV**2

    def build_regularised_normal(
        mean: np.ndarray, covariance: np.ndarray
    ) -> MultivariateNormal:
        blended = (1 - pooling) * covariance + pooling * pooled
        diagonal_scale = sphering * (blended.diagonal() / variances).mean() + _RIDGE
        regularised = (1 - sphering) * blended + np.diag(diagonal_scale * variances)
        return MultivariateNormal(mean, np.linalg.cholesky(regularised))

    return QualityModel(*map(build_regularised_normal, means, covariances), prior)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _compute_statistics_batch(texts: Sequence[bytes]) -> dict:
    return {"statistics": to_list_array(compute_text_statistics(texts))}


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        design_matrix = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
