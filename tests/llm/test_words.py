"""Tests for word tokenization, hashing and text chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.rows import iter_chunk_slices
from spokehouse.llm.words import RollingHash, WordBatch
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = st.sampled_from([*"ab é\x00\n\t\x1c😀", "12345678", "long" * 8])
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = WordBatch([text.encode() for text in texts])
    expected = [word for text in texts for word in words_of(text)]
    assert batch.counts.tolist() == [len(words_of(text)) for text in texts]
    assert batch.characters().tolist() == list(map(len, expected))
    hashes = batch.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_rolling_hash_depends_on_word_order_but_not_offset():
    rolling_hash = RollingHash(WordBatch([b"a b c", b"x a b c b a"]).hashes())
    base_hash, shifted_hash, reversed_hash = rolling_hash.of(
        np.array([0, 4, 6]), np.array([3, 7, 9])
    )
    assert base_hash == shifted_hash != reversed_hash


def test_chunks_are_size_bounded_and_contain_each_text_once():
    texts = pa.array([b"x" * size for size in (0, 3, 50, 4, 4, 4, 0, 9, 1)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 10 for chunk in chunks)
