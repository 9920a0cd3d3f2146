"""Test benchmark overlap detection against a brute-force n-gram comparison."""

import random

import pytest

from spokehouse.llm import decontamination
from spokehouse.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)
from spokehouse.llm.jobs import contamination_report
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    random_words,
)
from tests.support import to_multiset, column, create_df, read_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = (
    "Which of the four rivers, if any, flows north past the old café in early spring?"
)


def overlaps(words, item_words):
    def get_ngrams(tokens):
        return list(zip(*(tokens[offset:] for offset in range(13))))

    return not set(words).isdisjoint(item_words) and any(
        sum(map(str.__ne__, left, right)) <= 2
        for left in get_ngrams(words)
        for right in get_ngrams(item_words)
    )


def create_benchmark_df(spark, texts):
    return create_df(spark, BENCHMARK_SCHEMA, enumerate(texts))


def get_contamination_flags(spark, texts, items):
    flagged_df = flag_contaminated(
        create_documents_df(spark, texts), create_benchmark_df(spark, items)
    )
    return column(flagged_df.orderBy("doc_id"), "contaminated")


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_overlaps_match_brute_force(spark, many_tasks, monkeypatch, filter_is_full):
    if filter_is_full:
        build_filter = decontamination._seed_filter
        monkeypatch.setattr(
            decontamination, "_seed_filter", lambda seeds: build_filter(seeds) | 255
        )
    rng = random.Random(1)
    items = [random_words(rng, rng.randint(13, 30)) for _ in range(12)]

    def make_noisy_excerpt():
        excerpt = rng.choice(items)[rng.randrange(3) :][: rng.randint(11, 18)]
        return random_words(rng, rng.randrange(4)) + replace_random_words(
            rng, excerpt, rng.randrange(5)
        )

    texts = [make_noisy_excerpt() + make_noisy_excerpt() for _ in range(400)]
    benchmark_df = create_benchmark_df(spark, map(" ".join, items))
    rows = sorted(
        flag_contaminated(create_documents_df(spark, texts), benchmark_df).collect()
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if overlaps(words, item)]
        for words in texts
    ]
    assert [[overlap.item_id for overlap in row.overlaps] for row in rows] == expected
    assert [row.contaminated for row in rows] == list(map(bool, expected))
    assert 50 < sum(map(bool, expected)) < 350


def test_detection_ignores_case_punctuation_and_position(spark):
    reformatted = QUESTION.upper().replace(" ", " —\n“").replace("É", "É")
    long_text = " ".join(random_words(random.Random(2), 150_000)) + " " + QUESTION
    texts = [reformatted, long_text, *EDGE_CASE_TEXTS]
    assert get_contamination_flags(spark, texts, [None, "", QUESTION]) == [
        True,
        True,
    ] + [False] * len(EDGE_CASE_TEXTS)


def test_short_items_require_full_match(spark):
    texts = [
        "x a b c d e f g h i y",
        "a b c d e f g h",
        "a b c d e f g h z",
        "yes or no",
    ]
    assert get_contamination_flags(
        spark, texts, ["a b c d e f g h i", "yes or no"]
    ) == [True, False, False, False]


def test_flags_rows_by_text_and_deduplicates_benchmark_items(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, QUESTION), (None, QUESTION), *clean_rows]
    )
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(5, QUESTION), (5, QUESTION), (None, QUESTION)]
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        clean_rows
    )
    contaminated_df = flag_contaminated(docs_df, benchmark_df).filter("contaminated")
    assert column(contaminated_df, "overlaps.item_id") == [[None, 5]] * 2
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == to_multiset(docs_df)


def test_drop_records_one_overlap_for_passage_shared_by_many_items(spark, monkeypatch):
    rng = random.Random(3)
    materialized_dfs = []
    original_materialize = decontamination.materialize

    def materialize_spy(df, purpose):
        materialized_dfs.append(original_materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    preamble = random_words(rng, 40)
    items = [" ".join(preamble + random_words(rng, 5)) for _ in range(200)]
    docs_df = create_documents_df(
        spark, [preamble[:10] + random_words(rng, 20), *[preamble[:20]] * 50]
    )
    assert column(
        drop_contaminated(docs_df, create_benchmark_df(spark, items)), "doc_id"
    ) == [0]
    assert list(map(len, column(materialized_dfs[0], "overlaps"))) == [1] * 50


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("######",))
    assert SpacedSeeds(masks=("####",))


def test_report_flags_only_documents_containing_benchmark_items(spark, medium_data):
    items = [row["text"] for row in read_rows(medium_data, "benchmark")]
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    flags_df = contamination_report(spark, medium_data).select("doc_id", "contaminated")
    report = dict(flags_df.collect())
    assert report == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
