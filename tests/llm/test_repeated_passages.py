"""Test passage deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import pytest

from spokehouse.llm.jobs import repeated_passage_report
from spokehouse.llm.recompression import build_compound_symbols, select_window_anchors
from spokehouse.llm.repeated_passages import remove_repeated_passages
from spokehouse.llm.words import WordBatch
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    random_words,
    words_of,
)
from tests.support import to_multiset, create_df, read_rows


def reference_deduplicate_passages(texts, window):
    texts = list(map(words_of, texts))
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for words, ngrams in zip(texts, ngrams_per_doc):
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_indices = {start + k for start in starts for k in range(window)}
        yield len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def generate_overlapping_texts(rng, window):
    """Generate duplicates, edited copies, runs, periodic text and shared passages near the window size."""
    source = random_words(rng, 600)
    texts = [source, source, replace_random_words(rng, source, 12), source[::-1]]
    for length in [window - 1, window, window + 1, 2 * window] * 6:
        passage = random_words(rng, length, vocabulary=rng.choice([2, 5, 50_000]))
        for _ in range(2):
            texts.append(
                random_words(rng, rng.randrange(20)) + passage + random_words(rng, 9)
            )
    for period in (1, 2, 3, 7, window):
        for extra in (-1, 0, 40):
            pattern = random_words(rng, period)
            texts.append(
                random_words(rng, 5)
                + (pattern * 200)[: window + period + extra]
                + ["end"]
            )
    texts += [
        random_words(rng, 3000, vocabulary=2),
        random_words(rng, 300, vocabulary=3),
    ]
    return [rng.choice(" \n\t").join(words) for words in texts]


@pytest.mark.parametrize("window", [1, 2, 9, 20, 35, 50])
def test_identical_windows_select_the_same_anchor(window):
    rng, anchor_by_window = random.Random(window), {}
    texts = [text.encode() for text in generate_overlapping_texts(rng, window)]
    for batch in [texts, texts[::-1], *([text] for text in texts)]:
        words = WordBatch(batch)
        hashes = words.hashes()
        starts = words.window_starts(window)
        for start, anchor_hash, *positions in zip(
            starts, *select_window_anchors(hashes, starts, window)
        ):
            anchor = (anchor_hash, *(position - start for position in positions))
            assert (
                anchor_by_window.setdefault(
                    hashes[start : start + window].tobytes(), anchor
                )
                == anchor
            )
            assert 0 <= min(anchor[1:]) and max(anchor[1:]) <= window


def test_symbol_hashes_uniquely_identify_content():
    words = (
        ["a"] * 3
        + ["b"]
        + ["c"] * 6
        + random_words(random.Random(1), 5000, vocabulary=4)
    )
    symbols = build_compound_symbols(
        WordBatch([" ".join(words).encode()]).hashes(), max_context=17
    )
    words_by_hash = {}
    for symbol_hash, start, end in zip(symbols.name, symbols.start, symbols.end):
        assert (
            words_by_hash.setdefault(symbol_hash, words[start:end]) == words[start:end]
        )
    assert ["c"] * 6 in words_by_hash.values()
    assert max(map(len, words_by_hash.values())) >= 10


def test_anchors_are_sparse():
    words = WordBatch([" ".join(random_words(random.Random(2), 20_000)).encode()])
    anchors = select_window_anchors(words.hashes(), words.window_starts(35), 35)
    assert len(set(anchors.name)) < len(words) / 8


@pytest.mark.parametrize("window", [4, 35])
def test_removal_matches_brute_force(spark, many_tasks, window):
    texts = generate_overlapping_texts(random.Random(5), window) + EDGE_CASE_TEXTS
    rows = sorted(
        remove_repeated_passages(create_documents_df(spark, texts), window).collect()
    )
    assert len(rows) == len(texts)
    for row, (n_words, kept_words) in zip(
        rows, reference_deduplicate_passages(texts, window)
    ):
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(kept_words))
        assert row.kept_text == " ".join(kept_words)
        removed_indices = {i for start, end in row.removed for i in range(start, end)}
        assert [
            word
            for i, word in enumerate(words_of(row.text))
            if i not in removed_indices
        ] == kept_words


def test_detects_passage_at_end_of_long_document(spark):
    rng = random.Random(6)
    passage = random_words(rng, 35)
    texts = [random_words(rng, 200_000) + passage] + [
        [str(i), *passage] for i in range(500)
    ]
    removed_counts_df = remove_repeated_passages(
        create_documents_df(spark, texts)
    ).select("n_removed")
    assert to_multiset(removed_counts_df) == {(35,): 501}


def test_counts_occurrences_per_row_with_null_or_duplicate_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "c d"), (2, "e f")]
    rows += [(None, "c d"), (None, "g h"), (0, "i j")]
    cleaned_df = remove_repeated_passages(
        create_df(spark, DOCUMENTS_SCHEMA, rows), window=2
    )
    assert to_multiset(cleaned_df.select("doc_id", "kept_text")) == to_multiset(
        [(1, ""), (1, ""), (2, ""), (2, "e f"), (None, ""), (None, "g h"), (0, "i j")]
    )


def test_report_hashes_deduplicated_text_for_all_documents(spark, small_data):
    documents = read_rows(small_data, "documents")
    expected = reference_deduplicate_passages([row["text"] for row in documents], 35)
    assert to_multiset(repeated_passage_report(spark, small_data)) == to_multiset(
        (
            row["doc_id"],
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for row, (n_words, kept_words) in zip(documents, expected)
    )
