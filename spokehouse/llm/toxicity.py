"""Linear toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). An n-gram's ratio compares its relative
frequency in toxic and non-toxic text. Scaling features by this ratio makes the logistic regression
regularise discriminative n-grams weakly and all others strongly.

Long texts take their maximum passage score, so benign content cannot dilute a toxic passage.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spokehouse.functions.columns import exactly
from spokehouse.llm.labels import clean_labels, smoothed_log_odds, with_score
from spokehouse.llm.rows import iter_chunk_slices, text_bytes, make_text_udf
from spokehouse.llm.words import replace_punctuation
from spokehouse.workspace import Materializer, scratch

_HASH_BITS = 22
# Two odd 32-bit multipliers with well-distributed bits.
_ROLL = np.uint32(0x9E3779B1)
_SCATTER = np.uint32(0x85EBCA6B)
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by ID hash. Feature selection
    keeps the top ``max_features`` toxicity-associated n-grams by G statistic. Each must occur in at
    least two toxic texts and have a G statistic of at least ``min_evidence``.
    """

    ngram_lengths: tuple[int, ...] = (4, 5, 6)
    max_examples: int = 200_000
    max_features: int = 4096
    min_evidence: float = 15.0
    smoothing: float = 4.0
    penalty: float = 1.0
    max_iterations: int = 60


@dataclass(frozen=True, eq=False)
class NgramFeatures:
    """Hash buckets and log-count ratios of the selected n-grams."""

    lengths: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices and scaled feature values for a text."""
        occurrences, _, num_chars = self._occurrences(text)
        indices, values = _saturated_counts(occurrences, num_chars)
        return indices, values * self.ratios[indices]

    def of_passages(
        self, text: bytes, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return passage IDs, feature indices and scaled values. Passage 0 is the full text.

        Texts longer than ``length`` characters are also split into passages of that length with
        50% overlap.
        """
        occurrences, positions, num_chars = self._occurrences(text)
        feature_counts = [_saturated_counts(occurrences, num_chars)]
        if num_chars > length:
            overlapping_ids = 2 * positions // length + np.array([[1], [2]])
            feature_counts.append(
                _saturated_counts(overlapping_ids << _HASH_BITS | occurrences, length)
            )
        keys, values = map(np.concatenate, zip(*feature_counts))
        passage_ids, indices = np.divmod(keys, 2**_HASH_BITS)
        return passage_ids, indices, values * self.ratios[indices]

    def _occurrences(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each occurrence's feature index and position, and the normalised text length."""
        buckets_by_length, num_chars = hash_ngrams(text, self.lengths)
        indices_by_length = [self._numbers[buckets] for buckets in buckets_by_length]
        positions = [np.flatnonzero(indices >= 0) for indices in indices_by_length]
        occurrences = np.concatenate(
            list(map(np.take, indices_by_length, positions)), dtype=np.int64
        )
        return occurrences, np.concatenate(positions), num_chars

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_index = np.full(
            2**_HASH_BITS, -1, np.min_scalar_type(-len(self.buckets) - 1)
        )
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_index


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted, picklable toxicity classifier whose size is bounded by ``max_features``."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.3,
        passage_chars: int = 2000,
        text_column: str = "text",
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1 and ``predicted``, which is 1 if ``score >= threshold``.

        The score is the maximum over the full text and its passages of length ``passage_chars``.
        It depends only on the text, so identical texts score the same. Null or empty texts have no
        features and are scored from the intercept alone. Existing output columns are overwritten.
        """

        def compute_margins(texts: Sequence[bytes]) -> dict:
            return {"margin": [self.margin(text, passage_chars) for text in texts]}

        margin = make_text_udf(compute_margins, "margin double")(
            text_bytes(text_column)
        )
        return with_score(docs, margin["margin"], threshold)

    def margin(self, text: bytes, passage_chars: int) -> float:
        """Return the log odds from which a text's ``score`` is computed."""
        passage_ids, indices, values = self.features.of_passages(text, passage_chars)
        passage_sums = np.bincount(
            passage_ids, self.weights[indices] * values, minlength=1
        )
        return self.intercept + passage_sums.max()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a classifier on the documents labelled 0 or 1; see ``clean_labels``.

    If either class is missing or no n-gram passes feature selection, the model scores every text
    with the smoothed proportion of toxic examples.
    """
    valid_labels = clean_labels(labels, id_column, label_column)
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id").limit(
        config.max_examples
    )
    texts = docs.select(exactly(id_column), text_bytes(text_column)).toDF("id", "text")
    with scratch(docs.sparkSession, "toxicity") as materialize:
        # The sample is bounded, so it is safe to broadcast. This is the only scan of the corpus.
        examples = texts.join(broadcast(materialize(sampled_labels, "labels")), "id")
        examples = materialize(examples.drop("id").hint("rebalance"), "examples")
        features = _select_features(examples, config, materialize)
        return _fit_logistic_regression(
            materialize(_vectorize(examples, features), "vectors"), features, config
        )


def hash_ngrams(text: bytes, lengths: Sequence[int]) -> tuple[list[np.ndarray], int]:
    """Return the hash buckets for each n-gram length in text order, and the normalised text length.

    Normalisation ignores case and punctuation and marks each word boundary with a single space.
    """
    padded = b" ".join([b"", *replace_punctuation(text).split(), b""])
    normalised = unicodedata.normalize(
        "NFKC", padded.decode(errors="replace")
    ).casefold()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    hashes, buckets_by_length = code_points, []
    for n in range(1, max(lengths) + 1):
        if n in lengths:
            buckets_by_length.append(hashes * _SCATTER >> (32 - _HASH_BITS))
        hashes = hashes[:-1] * _ROLL + code_points[n:]
    return buckets_by_length, len(code_points)


def _saturated_counts(
    occurrences: np.ndarray, num_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts with BM25-style term frequency saturation.

    A single occurrence in 2,000 characters has weight 1, weights always stay below 4, and an
    isolated occurrence in a very long text has a weight close to 0.
    """
    distinct, counts = np.unique(occurrences, return_counts=True)
    return distinct, 4 * counts / (counts + 1 + num_chars / 1000)


def _select_features(
    examples: DataFrame, config: ToxicityTrainingConfig, materialize: Materializer
) -> NgramFeatures:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2**_HASH_BITS, 3), np.float32)
        for labels, texts in _iter_labelled_chunks(batches):
            for label, text in zip(labels.to_pylist(), texts):
                buckets_by_length, num_chars = hash_ngrams(text, config.ngram_lengths)
                buckets, values = _saturated_counts(
                    np.concatenate(buckets_by_length), num_chars
                )
                totals[buckets, label] += values
                if label:
                    totals[buckets, 2] += 1
        seen = np.flatnonzero(totals[:, 0] + totals[:, 1]).astype(np.int32)
        yield pa.record_batch(
            [seen, *totals[seen].T], ["bucket", "clean", "toxic", "texts"]
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "bucket int, clean float, toxic float, texts float"
    )
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic", "texts")]
    counts = materialize(partial_counts.groupBy("bucket").agg(*sums), "ngram-counts")
    total_clean, total_toxic, _ = counts.agg(*sums).first()
    selected = []
    if total_clean and total_toxic:
        selected = _select_informative_ngrams(
            counts, total_toxic / (total_clean + total_toxic), config
        ).collect()
    buckets, ratios = np.array(selected, float).reshape(-1, 2).T
    return NgramFeatures(config.ngram_lengths, buckets.astype(np.int64), ratios)


def _select_informative_ngrams(
    counts: DataFrame, toxic_share: float, config: ToxicityTrainingConfig
) -> DataFrame:
    def smoothed_log_count(name: str, share: float) -> Column:
        return log(col(name) / share + config.smoothing)

    def g_test_term(name: str, share: float) -> Column:
        expected = (col("clean") + col("toxic")) * share
        return zeroifnull(2 * col(name) * log(col(name) / expected))

    log_ratio = smoothed_log_count("toxic", toxic_share) - smoothed_log_count(
        "clean", 1 - toxic_share
    )
    g_statistic = g_test_term("toxic", toxic_share) + g_test_term(
        "clean", 1 - toxic_share
    )
    is_informative = (
        (log_ratio > 0) & (col("texts") >= 2) & (g_statistic >= config.min_evidence)
    )
    top_ngrams = (
        counts.where(is_informative)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(config.max_features)
    )
    return top_ngrams.select("bucket", log_ratio)


def _vectorize(examples: DataFrame, features: NgramFeatures) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, texts in _iter_labelled_chunks(batches):
            extracted = map(features.of, texts)
            size = len(features.buckets)
            vectors = [
                (_SPARSE_VECTOR_TYPE, size, indices.astype(np.int32), values)
                for indices, values in extracted
            ]
            yield pa.record_batch(
                [labels, pa.array(vectors, vector_type)], ["label", "features"]
            )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize_batches, schema)


def _fit_logistic_regression(
    vectors: DataFrame, features: NgramFeatures, config: ToxicityTrainingConfig
) -> ToxicityModel:
    class_counts = dict(vectors.groupBy("label").count().collect())
    if not len(features.buckets):
        return ToxicityModel(
            features,
            np.zeros(0),
            smoothed_log_odds(class_counts.get(1, 0), class_counts.get(0, 0)),
        )
    model = LogisticRegression(
        regParam=config.penalty / sum(class_counts.values()),
        standardization=False,
        maxIter=config.max_iterations,
    ).fit(vectors)
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch["label"][chunk], batch["text"][chunk].to_pylist()
