"""Quality filters that reject texts with too much internal repetition."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from spokehouse.llm.rows import text_bytes, make_text_udf, with_struct_fields
from spokehouse.llm.words import (
    RollingHash,
    WordBatch,
    window_coverage_mask,
    is_repeated,
    mix_hash,
)

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of characters in repeated n-grams, keyed by n. The thresholds for 5 to 10 words
# and for duplicate lines are from Rae et al., "Scaling Language Models" (2021), table A1.
_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

# Number of characters in one long line, excluding whitespace.
LINE_CHARS = 120

_BASE_WINDOW = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. A value equal to its threshold passes.

    A coverage rule only fails if the repeated characters also exceed ``tolerated_chars``.
    Otherwise a short text would be rejected for a single duplicated title or footer line.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    tolerated_chars: int = LINE_CHARS
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(default_factory=_NGRAM_LIMITS.copy)

    def fields(self) -> str:
        """Return the DDL schema of the columns produced by ``judge``."""
        coverage_fields = "".join(
            f"coverage_{n}gram double, " for n in self.max_ngram_coverage
        )
        return (
            "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, line_coverage double, "
            f"{coverage_fields}failed_rules array<string>"
        )

    def judge(self, texts: Sequence[bytes]) -> dict[str, Sequence]:
        """Return the repetition metrics and rule results for each text."""
        metrics = compute_repetition_metrics(
            WordBatch(texts), list(self.max_ngram_coverage)
        )
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        failures = {
            "n_words": n_words < self.min_words,
            "n_repeat_words": 100 * n_repeated > self.max_repeat_word_percent * n_words,
        }
        base_failed = failures["n_words"] | failures["n_repeat_words"]
        thresholds = {
            "line_coverage": self.max_line_coverage,
            **{
                f"coverage_{n}gram": threshold
                for n, threshold in self.max_ngram_coverage.items()
            },
        }
        tolerated_fraction = self.tolerated_chars / np.maximum(metrics["word_chars"], 1)
        for name, threshold in thresholds.items():
            failures[name] = metrics[name] > np.maximum(threshold, tolerated_fraction)
        rule_names = np.array(list(failures))
        failed = np.column_stack(list(failures.values()))
        return metrics | {
            "base_failed": base_failed,
            "kept": ~failed.any(axis=1),
            "failed_rules": [rule_names[row].tolist() for row in failed],
        }


def check_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and rule results to each row, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``line_coverage`` is their
      fraction of ``word_chars``.
    - ``n_repeat_words``: words in 3-word windows that occur more than once.
    - ``coverage_<n>gram``: the fraction of ``word_chars`` in n-grams that occurred earlier.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``kept``, ``failed_rules``: whether all rules pass, and the names of the failing metrics.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    A null text is treated as empty: its metrics are zero and it is rejected. Existing columns with
    these names are replaced.
    """
    return with_struct_fields(
        docs, make_text_udf(rules.judge, rules.fields())(text_bytes(text_column))
    )


def drop_repetitive(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``check_repetition``, with their columns unchanged."""
    result = make_text_udf(rules.judge, "kept boolean")(text_bytes(text_column))
    return docs.filter(result["kept"])


def compute_repetition_metrics(
    words: WordBatch, ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the metrics described in ``check_repetition`` for the given n-gram sizes."""
    word_lengths = words.characters()
    word_chars = words.per_text(word_lengths)
    n_dup_lines, dup_line_chars = _count_repeated_lines(words, word_lengths)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": words.per_text(words.count_bytes(SYMBOLS)),
        "n_dup_lines": n_dup_lines,
        "line_coverage": dup_line_chars / np.maximum(word_chars, 1),
    }
    for n, starts, hashes in _find_repeated_ngrams(
        words, sorted({_BASE_WINDOW, *ngram_sizes})
    ):
        if n == _BASE_WINDOW:
            metrics["n_repeat_words"] = words.per_text(
                window_coverage_mask(starts, n, len(words))
            )
        if n in ngram_sizes:
            duplicate_starts = np.delete(
                starts, np.unique(hashes, return_index=True)[1]
            )
            covered_indices = np.flatnonzero(
                window_coverage_mask(duplicate_starts, n, len(words))
            )
            repeated_chars = words.per_text(
                word_lengths[covered_indices], covered_indices
            )
            metrics[f"coverage_{n}gram"] = repeated_chars / np.maximum(word_chars, 1)
    return metrics


def _find_repeated_ngrams(
    words: WordBatch, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, hashes)`` for n-grams that repeat within their text.

    ``ngram_sizes`` must be ascending. An n-gram can only repeat if its prefix does, so each size
    only sorts the candidates left by the previous one.
    """
    hasher = RollingHash(words.hashes())
    starts = np.arange(len(words))
    for n in ngram_sizes:
        starts = starts[starts + n <= words.bounds[words.owners[starts] + 1]]
        hashes = hasher.of(starts, starts + n) ^ mix_hash(words.owners[starts])
        is_duplicate = is_repeated(hashes)
        starts = starts[is_duplicate]
        yield n, starts, hashes[is_duplicate]


def _count_repeated_lines(
    words: WordBatch, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that repeat an earlier line, and their word characters."""
    line_starts = words.line_starts()
    lines = (line for line in words.data.split(b"\n") if line.strip())
    first_seen = {}
    is_duplicate = np.array(
        [
            first_seen.setdefault(key, index) != index
            for index, key in enumerate(zip(words.owners[line_starts].tolist(), lines))
        ],
        bool,
    )
    line_chars = np.add.reduceat(word_lengths, line_starts)
    return words.per_text(is_duplicate, line_starts), words.per_text(
        line_chars * is_duplicate, line_starts
    )
