"""Test encoding against the reference tokenizer, and packing against brute force and its lower bound."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokehouse.llm import tokens
from spokehouse.llm.bin_slack import solve_subset_sum, pack_minimum_slack
from spokehouse.llm.jobs import VOCABULARY_FILENAME, packed_pieces, get_vocabulary_path
from spokehouse.llm.packing import assemble_sequences, pack_pieces
from spokehouse.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
)
from tests.support import to_multiset, create_df, read_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def assert_packed_without_gaps(rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(VOCABULARY_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    rng = random.Random(1)
    fragments = [
        *"aAsZéÉßİΣ'.,!^<|1 \n\t\x0b\x0c\r\x00\x1c\x85\xa0̸́😀漢",
        "The ",
        "'ll",
        "'S",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(
        get_vocabulary_path().replace(VOCABULARY_FILENAME, name)
    )
    encoder = CachingEncoder(tokenizer)
    assert encoder.by_word == by_word
    for batch in (texts, [text.replace("^", "") for text in texts], [""]):
        chunks = encoder.encode(pa.array(["", *batch])[1:])
        encoded = [ids for chunk in chunks for ids in chunk.tolist()]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize("memory", [0, 300, 10**6])
def test_token_ids_are_independent_of_cache_size(monkeypatch, ids_of, memory):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", memory)
    rng = random.Random(4)
    encoder = CachingEncoder(Tokenizer.from_file(get_vocabulary_path()))
    for _ in range(30):
        text = "".join(rng.choices("abÉİ1, ", k=60))
        (encoded,) = encoder.encode(pa.array([text]))
        assert encoded.tolist() == [ids_of(text)[:-1]]


def test_subset_sum_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        items = rng.choices(rng.sample(range(1, 40), 4), k=9)
        capacity, available = rng.randrange(100), Counter(items)
        selected = solve_subset_sum(sorted(available), available, capacity)
        sums = (
            sum(subset) for size in range(10) for subset in combinations(items, size)
        )
        assert selected <= available
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_minimum_slack_finds_exact_fits_that_greedy_packing_misses():
    plan = list(
        pack_minimum_slack({5: 10**12, 4: 2 * 10**12, 3: 10**12, 2: 2 * 10**12}, 10)
    )
    assert sum(n_bins for _, n_bins in plan) == 2 * 10**12
    plan = list(pack_minimum_slack({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


def test_documents_round_trip_through_packed_sequences(spark, many_tasks, ids_of):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, rng.randrange(30))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, *["the same text"] * 200]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, texts), get_vocabulary_path(), 64
        ),
        64,
    )
    rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(restored.values()) == list(map(ids_of, texts))
    assert (
        assert_packed_without_gaps(rows, 64)
        <= 1.01 * sum(row.length for row in rows) / 64
    )


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a b"), (1, "a b"), (None, None), (None, None)]
    )
    rows = pack_pieces(
        tokenize_into_pieces(docs_df, get_vocabulary_path()), 4
    ).collect()
    assert to_multiset((row.doc_id, row.length) for row in rows) == {
        (1, 3): 2,
        (None, 1): 2,
    }
    assert assert_packed_without_gaps(rows, 4) == 2


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_df(spark, "length int", [(5,), (length,)]), 10)


def test_job_packs_all_documents_into_fewest_sequences(spark, small_data, ids_of):
    expected = []
    for document in read_rows(small_data, "documents"):
        token_ids = np.array(ids_of(document["text"]), "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    document["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    rows = packed_pieces(spark, small_data).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert assert_packed_without_gaps(rows, 4096) == -(
        -sum(row.length for row in rows) // 4096
    )
