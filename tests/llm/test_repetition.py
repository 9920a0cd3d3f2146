"""Test the repetition rules against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from spokehouse.llm.jobs import repetition_report
from spokehouse.llm.repetition import RepetitionRules, check_repetition, drop_repetitive
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    words_of,
)
from tests.support import column, read_rows


def reference_repetition_metrics(text):
    words = words_of(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
        "line_coverage": len("".join(words_of(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for size in range(5, 11):
        seen, covered = set(), set()
        for start in range(len(words) - size + 1):
            ngram = tuple(words[start : start + size])
            if ngram in seen:
                covered.update(range(start, start + size))
            seen.add(ngram)
        metrics[f"coverage_{size}gram"] = sum(len(words[i]) for i in covered) / max(
            word_chars, 1
        )
    return metrics


def assert_metrics_match_reference(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        expected = reference_repetition_metrics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (not row.failed_rules)
        assert not (row.kept and row.base_failed)


def test_metrics_match_reference_for_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "é ", "b\n", "#|", "\n", "\t", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += EDGE_CASE_TEXTS + [" ".join(random_words(rng, 120_000, vocabulary=12))]
    assert_metrics_match_reference(
        check_repetition(create_documents_df(spark, texts)).drop("text").collect(),
        texts,
    )


def test_report_matches_reference_for_all_documents(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")}
    assert_metrics_match_reference(
        repetition_report(spark, small_data).collect(), texts
    )


@pytest.mark.parametrize(
    ("repeated", "fresh", "failed"),
    [(0, 49, True), (0, 50, False), (15, 30, False), (15, 29, True)],
)
def test_base_rules_at_threshold_boundaries(repeated, fresh, failed):
    words = random_words(random.Random(2), repeated + fresh)
    result = RepetitionRules().judge([" ".join(words + words[:repeated]).encode()])
    assert result["base_failed"].tolist() == [failed]


def test_coverage_rules_reject_documents_that_pass_base_rules(spark):
    words = random_words(random.Random(3), 200)
    footer = "\n" + "-" * 200
    documents_df = create_documents_df(
        spark, [words, words + words[:30], " ".join(words) + footer * 4]
    )
    failed_rules = column(
        check_repetition(documents_df).orderBy("doc_id"), "failed_rules"
    )
    assert failed_rules[0] == []
    assert (
        "coverage_10gram" in failed_rules[1] and "coverage_5gram" not in failed_rules[1]
    )
    assert failed_rules[2] == ["line_coverage"]
    assert column(drop_repetitive(documents_df), "doc_id") == [0]
    lenient_rules = RepetitionRules(max_ngram_coverage={2: 0.5}, max_line_coverage=0.5)
    assert drop_repetitive(documents_df, lenient_rules).count() == 3


@pytest.mark.parametrize(("line_chars", "kept"), [(120, True), (121, False)])
def test_short_text_allows_duplicate_line_within_tolerance(line_chars, kept):
    footer = "a b c d e f g h i " + "j" * (line_chars - 9)
    text = "\n".join(
        [footer, " ".join(random_words(random.Random(4), 40)), footer]
    ).encode()
    assert RepetitionRules().judge([text])["kept"].tolist() == [kept]
    assert RepetitionRules(tolerated_chars=0).judge([text])["kept"].tolist() == [False]
