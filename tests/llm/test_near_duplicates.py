"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from spokehouse.llm import near_duplicates
from spokehouse.llm.jobs import near_duplicates as near_duplicates_job
from spokehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from spokehouse.llm.similarity_sketch import compute_fast_sketches
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    random_words,
    words_of,
)
from tests.support import to_multiset, create_df, read_rows


def brute_force_groups(texts):
    def get_shingles(text):
        words = words_of((text or "").encode().lower().decode())
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        n_common = len(left & right)
        if (
            right_id not in groups[left_id]
            and left
            and 100 * n_common >= 75 * (len(left) + len(right) - n_common)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return to_multiset(
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    )


def assert_matches_brute_force(spark, texts, config=SimilarityConfig()):
    docs_df = create_documents_df(spark, texts)
    assert to_multiset(group_near_duplicates(docs_df, config)) == brute_force_groups(
        dict(docs_df.collect())
    )


def random_hashes(count, seed):
    return np.random.default_rng(seed).integers(2**63, size=count, dtype=np.uint64)


@pytest.mark.parametrize("size", [1, 2, 40, 5000])
def test_sketch_fills_all_bins_and_is_independent_of_batch(size):
    hashes = random_hashes(size, 1)
    sketch = compute_fast_sketches([hashes], 160)[0]
    assert (sketch < 2**60).all()
    assert (
        compute_fast_sketches([random_hashes(3, 2), hashes[::-1], hashes[:0]], 160)[1]
        == sketch
    ).all()


@pytest.mark.parametrize("union", [4, 100, 4000])
def test_sketches_estimate_jaccard_at_least_as_well_as_minhash(union):
    def estimate_jaccard(seed):
        elements = random_hashes(union, seed)
        full_sketch, subset_sketch = compute_fast_sketches(
            [elements, elements[: union * 3 // 4]], 160
        )
        return (full_sketch == subset_sketch).mean()

    estimates = np.array([estimate_jaccard(seed) for seed in range(60)])
    assert estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert estimates.std() < 1.2 * (0.75 * 0.25 / 160) ** 0.5


def test_groups_edited_chained_and_edge_case_texts(spark, many_tasks):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "É",
        "é",
        "a b c d",
        "a b c d e",
    ]
    for length in (8, 30, 120, 400):
        source = random_words(rng, length)
        texts += [
            replace_random_words(rng, source, rng.randrange(length // 25 + 2))
            for _ in range(25)
        ]
    chain_words = random_words(rng, 500)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 13)]
    threshold_words = random_words(rng, 104)
    texts += [
        threshold_words,
        threshold_words[:79],
        threshold_words[::-1],
        threshold_words[::-1][:78],
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_finds_pairs_that_do_not_match_bucket_representative(spark, many_tasks):
    # With one single-row LSH band, most of these texts share a bucket and cannot match in any other.
    rng = random.Random(2)
    single_band_config = SimilarityConfig(bands=1, band_rows=1)
    passage = random_words(rng, 100)
    suffixes = [random_words(rng, 40) for _ in range(60)]
    texts = [
        passage + suffix + [last_word] for suffix in suffixes for last_word in "xy"
    ]
    sketches = single_band_config.sketch([" ".join(words).encode() for words in texts])
    buckets = sketches["buckets"].to_pylist()
    largest_bucket = max(buckets, key=buckets.count)
    assert_matches_brute_force(
        spark,
        [t for t, bucket in zip(texts, buckets) if bucket == largest_bucket],
        single_band_config,
    )


def test_skewed_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(3)
    base = random_words(rng, 130)
    template = random_words(rng, 100)
    variant = base[:105] + random_words(rng, 25)
    texts = [base, variant]
    texts += [
        replace_random_words(rng, words, 1)
        for words in (base, variant)
        for _ in range(400)
    ]
    texts += [template + random_words(rng, 25) for _ in range(800)] + [
        template[::-1]
    ] * 800
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert (
        group_near_duplicates(create_documents_df(spark, texts)).filter("kept").count()
        == 2 + 800 + 1
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
        (7, "c d"),
        (8, "C D"),
        (9, None),
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    assert to_multiset(group_near_duplicates(docs_df)) == to_multiset(
        [(None, 1, None, True)] * 2
        + [(7, 1, 7, True)] * 3
        + [(8, 1, 7, False), (9, 0, 9, True)]
    )
    expected = [(None, "a b"), (7, "a b"), (7, "c d"), (9, None)]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(expected)


def test_job_groups_all_documents(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")}
    assert to_multiset(near_duplicates_job(spark, small_data)) == brute_force_groups(
        texts
    )
