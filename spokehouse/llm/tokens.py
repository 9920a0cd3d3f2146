"""Tokenize documents with a ``tokenizers`` definition file and split the token ids into pieces."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from spokehouse.functions.columns import exactly
from spokehouse.llm.rows import iter_chunk_slices
from spokehouse.llm.words import spread

TOKEN_TYPE = np.dtype("<u4")

# Larger chunks have a smaller fraction of distinct words to encode.
_VOCABULARY_BYTES = 1 << 25
_REMEMBERED_BYTES = 1 << 26
_OUTPUT_TEXTS = 256
_WORDS_PER_CALL = 128
_ID_LISTS = pa.list_(pa.uint32())
_STEM_AND_MARKS = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"

# Per-word encoding is only enabled if it matches whole-text encoding on this synthetic text.
_PROBE = "  Don't STOP, Zoë!!\tIt's 12.5%\n\n(or so)...\x0b\x0c\r McCoy's end' <|endoftext|>x 漢字 "


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Returns the id, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``token_ids``
    (little-endian unsigned 32-bit integers). A null or empty text produces only ``end_id``.
    Every row produces its own pieces, even if its id is null or duplicated. Other columns are
    dropped. The tokenizer file only needs to exist on the driver. No shuffle is required.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    text = make_valid_utf8(coalesce(exactly(text_column).cast("string"), lit("")))
    texts = docs.select(exactly(id_column), text)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            encoder = _get_worker_encoder(vocabulary)
            for chunk_slice in iter_chunk_slices(batch[1], _VOCABULARY_BYTES):
                doc_ids = batch[0][chunk_slice]
                for encoded in encoder.encode(batch[1][chunk_slice]):
                    yield _split_into_pieces(
                        doc_ids[: len(encoded)], encoded, max_tokens, end_id
                    )
                    doc_ids = doc_ids[len(encoded) :]

    added_schema = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema[0], *added_schema])
    )


class CachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once, when that gives the same output.

    Encodings are cached across calls, and the cache is cleared when it exceeds 64 MiB.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        tokens = (
            tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
        )
        self._ends_word = np.array(
            [bool(suffix) and token.endswith(suffix) for token in tokens]
        )
        self._forget()
        self.by_word = bool(suffix) and (
            next(self._by_word(pa.array([_PROBE]))).to_pylist() == self._ids([_PROBE])
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in small batches."""
        if self.by_word:
            return self._by_word(texts)
        return (
            self._encode_singly(texts[chunk_slice])
            for chunk_slice in iter_chunk_slices(texts)
        )

    def _forget(self) -> None:
        self._parts, self._ids_of_parts = pa.array([], pa.string()), pa.array(
            [], _ID_LISTS
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.values.dictionary_encode()
        words = pa.ListArray.from_arrays(words.offsets, dict_array.indices)
        word_token_ids = self._encode_words(dict_array.dictionary)
        for start in range(0, len(words), _OUTPUT_TEXTS):
            yield _concat_selected_lists(
                word_token_ids, words[start : start + _OUTPUT_TEXTS]
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, splitting "Word," into "word" and "," to improve the cache hit rate."""
        if self._parts.nbytes + self._ids_of_parts.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = pc.extract_regex(words, _STEM_AND_MARKS)
        stems = pc.coalesce(pc.ascii_lower(pc.struct_field(matches, "stem")), words)
        punctuation = pc.struct_field(matches, "marks").fill_null("")
        # Dictionary indices follow first appearance, so cached parts keep their indices.
        n_cached = len(self._parts)
        dict_array = pa.concat_arrays(
            [self._parts, stems, punctuation]
        ).dictionary_encode()
        token_ids = pa.concat_arrays(
            [self._ids_of_parts, self._encode_parts(dict_array.dictionary[n_cached:])]
        )
        self._parts, self._ids_of_parts = dict_array.dictionary, token_ids
        part_indices = dict_array.indices[n_cached:].to_numpy().reshape(2, -1).T.ravel()
        return _concat_selected_lists(
            token_ids,
            pa.ListArray.from_arrays(
                np.arange(0, len(part_indices) + 1, 2), part_indices
            ),
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode each part, joining alphabetic parts into batches for the tokenizer."""
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        alpha_parts = parts.filter(is_alpha)
        other_parts = parts.filter(~is_alpha)
        batches = (
            alpha_parts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(alpha_parts), _WORDS_PER_CALL)
        )
        encoded = [self._encode_singly(other_parts), *map(self._encode_joined, batches)]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one string, then split the token ids after each end-of-word token."""
        token_ids = np.array(self._ids([" ".join(words.to_pylist())])[0], np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[token_ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_singly(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), token_ids)

    def _encode_singly(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._ids(texts.to_pylist()), _ID_LISTS)


def _get_worker_encoder(vocabulary: Broadcast) -> CachingEncoder:
    """Get or create the encoder for this Python worker.

    A worker keeps its copy of a broadcast value between tasks, so its tasks share one encoder.
    """
    worker_cache = vocabulary.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = CachingEncoder(
            Tokenizer.from_str(worker_cache["definition"])
        )
    return worker_cache["encoder"]


def _concat_selected_lists(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the ``lists`` at those indices."""
    selected = lists.take(indices.flatten())
    offsets = indices.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        selected.offsets.take(offsets - offsets[0]), selected.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
        TOKEN_TYPE
    )
    token_counts = np.diff(doc_offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    piece_indices = spread(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    byte_offsets = (np.append(0, np.cumsum(lengths)) * TOKEN_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.binary(), len(piece_indices), buffers
            ),
        }
    )
