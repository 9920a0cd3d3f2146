"""Language-independent text statistics, transformed to be approximately normally distributed."""

import string
from collections.abc import Sequence

import numpy as np

from spokehouse.llm.repetition import LINE_CHARS, SYMBOLS, compute_repetition_metrics
from spokehouse.llm.words import WordBatch, mix_hash

# For each character class: its characters and their typical fraction in prose.
_CHARACTER_CLASS_PRIORS = {
    "capitals": (string.ascii_uppercase.encode(), 0.02),
    "digits": (string.digits.encode(), 0.0),
    "symbols": (SYMBOLS, 0.0),
    "exclamations": (b"!?", 0.0),
    "stops": (b".,;:", 0.03),
}
_PRIOR_WORD_LENGTH = 5.5
_SHORT_WORD_CHARS = 3
_LOOKBACK_WORDS = 16
# Shorter phrases repeat by chance, especially in longer texts.
_PHRASE_WORDS = 6
# Additive smoothing: compute fractions as if each text had this many extra words of typical prose.
# Otherwise sampling noise would make very short texts look like outliers.
_PRIOR_WORDS = 30

STATISTICS = (
    "words",
    "word_length",
    *_CHARACTER_CLASS_PRIORS,
    "short_words",
    "lines",
    "echoes",
    "repeated_phrases",
    "repeated_lines",
)


def compute_text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text.

    Sizes are log-transformed, and fractions use the arcsine square root transform. ``echoes``
    measures words that match one of the previous sixteen. Phrase and line repetition only count
    beyond an allowance of one duplicated line, which also occurs in high-quality texts.
    """
    words = WordBatch(texts)
    repetition = compute_repetition_metrics(words, [_PHRASE_WORDS])
    n_words = words.counts
    n_chars = repetition["word_chars"]

    def smooth_per_word(count: np.ndarray, prior: float) -> np.ndarray:
        return (count + prior * _PRIOR_WORDS) / (n_words + _PRIOR_WORDS)

    def smooth_per_char(count: np.ndarray, prior: float) -> np.ndarray:
        prior_chars = _PRIOR_WORDS * _PRIOR_WORD_LENGTH
        return (count + prior * prior_chars) / (n_chars + prior_chars)

    def compute_excess_coverage(metric: str) -> np.ndarray:
        return smooth_per_char(
            np.maximum(repetition[metric] * n_chars - LINE_CHARS, 0), 0.0
        )

    fractions = [
        smooth_per_char(
            np.array([len(text) - len(text.translate(None, chars)) for text in texts]),
            prior,
        )
        for chars, prior in _CHARACTER_CLASS_PRIORS.values()
    ]
    fractions += [
        smooth_per_word(words.per_text(words.characters() <= _SHORT_WORD_CHARS), 0.35),
        smooth_per_word(words.per_text(None, words.line_starts()), 0.02),
        smooth_per_word(words.per_text(_find_recent_repeats(words)), 0.1),
        compute_excess_coverage(f"coverage_{_PHRASE_WORDS}gram"),
        compute_excess_coverage("line_coverage"),
    ]
    sizes = [n_words + 1, smooth_per_word(n_chars, _PRIOR_WORD_LENGTH)]
    return np.column_stack(
        [*np.log(sizes), *np.arcsin(np.sqrt(np.minimum(fractions, 1)))]
    )


def _find_recent_repeats(words: WordBatch) -> np.ndarray:
    hashes = words.hashes() ^ mix_hash(words.owners)
    is_repeat = np.zeros(len(words), bool)
    for lag in range(1, _LOOKBACK_WORDS + 1):
        is_repeat[lag:] |= hashes[lag:] == hashes[:-lag]
    return is_repeat
