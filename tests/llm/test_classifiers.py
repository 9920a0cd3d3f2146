"""Tests for the toxicity and quality classifiers, using held-out accuracy and reference formulas."""

import pickle
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.llm.jobs import quality_scores, toxicity_scores
from spokehouse.llm.labels import clean_labels
from spokehouse.llm.quality_model import (
    fit_discriminant,
    fit_quality_model,
    with_statistics,
)
from spokehouse.llm.text_statistics import STATISTICS, compute_text_statistics
from spokehouse.llm.toxicity import ToxicityTrainingConfig, fit_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_words
from tests.support import to_multiset, column, create_df, read_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def score_toxicity(docs, labels):
    return fit_toxicity_model(docs, labels).score(docs)


def score_quality(docs, labels):
    docs_with_stats = with_statistics(docs)
    return fit_quality_model(docs_with_stats, labels).score(docs_with_stats)


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold", "least_f1"),
    [(toxicity_scores, "toxic", 4, 2, 0.75), (quality_scores, "quality", 5, 0, 0.97)],
)
def test_job_meets_held_out_f1_without_label_leakage(
    spark, medium_data, tmp_path, job, label, folds, fold, least_f1
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    labels = read_rows(medium_data, "labels")
    docs = read_rows(medium_data, "documents")
    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    text_only_docs = [{"doc_id": row["doc_id"], "text": row["text"]} for row in docs]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(text_only_docs), tmp_path / "documents.parquet")

    predictions = {row.doc_id: row for row in job(spark, medium_data).collect()}
    assert len(predictions) == len(docs)
    for rerun_row in job(spark, str(tmp_path)).collect():
        assert rerun_row.score == pytest.approx(
            predictions[rerun_row.doc_id].score, abs=1e-3
        )
        assert rerun_row.held_out == is_held_out(rerun_row.doc_id)
        assert rerun_row.predicted == (rerun_row.score >= 0.3)
    confusion = to_multiset(
        (row[label], predictions[row["doc_id"]].predicted)
        for row in labels
        if is_held_out(row["doc_id"])
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )


def test_toxicity_model_generalizes_to_word_variants_at_any_position(spark):
    # "Grumblewort" is an insult made up for the test.
    rng = random.Random(1)
    texts = [random_words(rng, 60) + ["grumblewort"] * (n % 4 == 0) for n in range(400)]
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, None, int(n % 4 == 0)) for n in range(400)]
    )
    config = ToxicityTrainingConfig(max_examples=300, max_features=20)
    model = pickle.loads(
        pickle.dumps(
            fit_toxicity_model(create_documents_df(spark, texts), labels, config)
        )
    )
    assert len(model.weights) == 20
    assert (model.features.ratios > 1).all()
    clean = random_words(rng, 100_000)
    insults = ["grumblewort"] * 2
    toxic = [
        "you GRUMBLEWORTS!",
        insults + clean,
        clean + insults + clean,
        clean + insults,
    ]
    scored = model.score(create_documents_df(spark, [*toxic, clean, *EDGE_CASE_TEXTS]))
    assert column(scored.orderBy("doc_id"), "predicted") == [1, 1, 1, 1, 0] + [0] * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(3, 1, 1), (4, 1, 1)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, score, labels, expected
):
    scored = score(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    assert column(scored, "score") == pytest.approx([expected] * len(EDGE_CASE_TEXTS))


def test_clean_labels_drops_invalid_labels_and_deduplicates(spark):
    rows = [
        (None, 1, 1),
        (1, None, 0),
        (2, 7, 0),
        (3, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (4, 1, 0),
    ]
    cleaned = clean_labels(create_df(spark, LABELS_SCHEMA, rows), "doc_id", "quality")
    assert to_multiset(cleaned) == to_multiset([(3, 0), (4, 1)])


@pytest.mark.parametrize(("copies", "counts"), [(2, False), (6, True)])
def test_repetition_statistics_ignore_a_single_duplicate_line(copies, counts):
    line = " ".join(random_words(random.Random(3), 12))
    statistics = dict(
        zip(
            STATISTICS,
            compute_text_statistics(["\n".join([line] * copies).encode()])[0],
        )
    )
    assert (
        (statistics["repeated_lines"] > 0)
        == (statistics["repeated_phrases"] > 0)
        == counts
    )


def test_text_length_does_not_inflate_repeated_phrases():
    text = " ".join(random_words(random.Random(4), 200_000, vocabulary=80)).encode()
    assert (
        dict(zip(STATISTICS, compute_text_statistics([text])[0]))["repeated_phrases"]
        < 0.01
    )


def compute_moments(*class_samples):
    augmented = [np.insert(points, 0, 1, axis=1) for points in class_samples]
    return np.array([points.T @ points for points in augmented])


def test_margin_without_shrinkage_matches_gaussian_log_odds():
    rng = np.random.default_rng(1)
    negatives = rng.normal(size=(500, len(STATISTICS))) * 3
    positives = rng.normal(size=(1500, len(STATISTICS))) + rng.normal(size=(1500, 1))

    def log_density(points, examples):
        covariance = np.cov(examples.T, bias=True)
        centered = points - examples.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return -(mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2

    model = fit_discriminant(
        compute_moments(negatives, positives), pooling=0, sphering=0
    )
    expected = (
        log_density(positives, positives)
        - log_density(positives, negatives)
        + np.log(3)
    )
    assert model.margins(positives) == pytest.approx(expected, abs=0.1)
    # The classes have the same mean, so only their covariances distinguish them.
    assert (model.margins(negatives) < 0).mean() > 0.95


def test_distributed_fit_matches_local_fit(spark, many_tasks):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, 20 + n)) for n in range(30)] + [
        "$$$ WIN!! " * 30
    ] * 2
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, int(n < 30), None) for n in range(32)]
    )
    statistics = compute_text_statistics(
        [(text or "").encode() for text in texts + EDGE_CASE_TEXTS]
    )
    model = fit_discriminant(
        compute_moments(statistics[30:32], statistics[:30]), 0.05, 0.1
    )
    expected = np.exp(-np.logaddexp(0, -model.margins(statistics)))
    scored = score_quality(
        create_documents_df(spark, texts + EDGE_CASE_TEXTS), labels
    ).orderBy("doc_id")
    assert column(scored, "score") == pytest.approx(expected, abs=1e-6)
    assert column(scored, "predicted")[:32] == [1] * 30 + [0] * 2
