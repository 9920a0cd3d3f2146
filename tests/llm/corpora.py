"""Small synthetic text corpora for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "no\xa0break space\x1cand\x85next line",
    "İstanbul STRASSE Straße é é 😀 漢字",
    "x" * 70_000,
    "x" * 69_999 + "y",
    "a\n\na\r\na\n a\na",
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, length: int, vocabulary: int = 50_000
) -> list[str]:
    """Sample ``length`` words, with replacement, from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with new words at ``num_edits`` random positions."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"e{rng.getrandbits(40)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a multi-partition DataFrame from strings or word lists, with ``doc_id`` starting at 0."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(joined)).repartition(
        3, "doc_id"
    )
