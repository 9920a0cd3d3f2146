"""Remove every passage that occurs more than once in a corpus, using recompression.

1. Recompression assigns each window an anchor symbol, the same for equal windows. Adjacent windows
   that share an anchor form a *segment*, so only about one row per twelve words is shuffled.
2. Segments are counted by anchor and content. If an anchor has only one distinct content, its
   count applies to all of its windows: they are unique if it is 1, and duplicates otherwise.
3. If an anchor has several distinct contents, as at the boundaries of a shared passage, one copy
   of each is expanded into windows, which are compared individually.

The job searches for *unique* windows, since a group with a count of 1 retains its own position.
Nothing is joined back to the copies of a frequent passage, which aggregate to one row per task.
"""

from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, first, flatten, when

from spokehouse.llm.recompression import select_window_anchors
from spokehouse.llm.rows import (
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    flat_map_texts,
    text_bytes,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from spokehouse.llm.words import (
    RollingHash,
    WordBatch,
    combine_hashes,
    window_coverage_mask,
    concat_with_source_indices,
    spread,
)
from spokehouse.operators.keyed import null_safe_join
from spokehouse.workspace import materialize, scratch

# `first` is the word offset of a segment's first window in its text; `windows` is its window count.
_SEGMENT_SCHEMA = "anchor long, content long, first int, windows int, copies long"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string, removed array<struct<start long, end long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first, both within and across texts. Adds
    ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single spaces) and
    ``removed`` (word index ranges, end exclusive). Existing columns with these names are replaced.

    Null texts are treated as empty, and texts shorter than the window keep all their words. Every
    row counts as an occurrence and gets a result, even if its id is null or duplicated, so two
    identical rows both lose their passages. Windows are considered equal if their two 64-bit
    hashes, anchor and content, match.
    """
    if not 1 <= window <= 4096:
        raise ValueError("window must be from 1 to 4096 words")
    texts = select_keyed_texts(docs, id_column, text_column)
    with scratch(docs.sparkSession, "stretches") as store_segments:
        with scratch(docs.sparkSession, "stretch-counts") as store_counts:
            segment_counts = store_counts(
                _get_distinct_segments(texts, window), "distinct"
            )
            segments = store_segments(
                _filter_unique_or_mixed_segments(segment_counts), "open"
            )
        unique_segments = segments.filter(~col("mixed"))
        unique_windows = _find_unique_windows(texts, segments.filter("mixed"), window)
        all_unique = unique_segments.unionByName(
            unique_windows, allowMissingColumns=True
        )
        all_unique = materialize(
            _pack_segments_per_text(all_unique, "first", "windows"), "single-windows"
        )

    temp_column = unique_column_name(docs, "_single")
    remove_udf = make_text_udf(
        partial(_remove_repeated_spans, window=window), _RESULT_SCHEMA
    )
    joined = join_by_row_key(docs, all_unique, temp_column, id_column, text_column)
    return with_struct_fields(
        joined, remove_udf(text_bytes(text_column), col(temp_column)["stretches"])
    ).drop(temp_column)


def _get_distinct_segments(texts: DataFrame, window: int) -> DataFrame:
    segment_fn = partial(_compute_segments, window=window)
    return _count_occurrences(
        flat_map_texts(texts, ROW_KEY, ["text"], segment_fn, _SEGMENT_SCHEMA)
    )


def _filter_unique_or_mixed_segments(segment_counts: DataFrame) -> DataFrame:
    """Keep segments that occur once or whose anchor has several distinct contents (``mixed``)."""
    anchors = segment_counts.groupBy("anchor").agg((count("*") > 1).alias("mixed"))
    return (
        null_safe_join(segment_counts, anchors.filter("mixed"), ["anchor"], "left")
        .fillna({"mixed": False})
        .filter(col("mixed") | (col("copies") == 1))
        .withColumn("anchor", when(col("mixed"), col("anchor")))
    )


def _find_unique_windows(
    texts: DataFrame, mixed_segments: DataFrame, window: int
) -> DataFrame:
    """Expand mixed segments into windows and return the windows that occur once."""
    joined = texts.join(
        _pack_segments_per_text(mixed_segments, "first", "windows", "anchor", "copies"),
        ROW_KEY,
    )
    expand_fn = partial(_expand_to_windows, window=window)
    windows = flat_map_texts(
        joined, ROW_KEY, ["text", "stretches"], expand_fn, _SEGMENT_SCHEMA
    )
    return _count_occurrences(windows).filter(col("copies") == 1)


def _count_occurrences(stretches: DataFrame) -> DataFrame:
    """Count occurrences by anchor and content, keeping the position of one occurrence.

    Any occurrence is valid, so it is safe for a retried task to pick a different one.
    """
    position_aggs = (first(name).alias(name) for name in (*ROW_KEY, "first"))
    grouped = stretches.groupBy("anchor", "content", "windows")
    return grouped.agg(*position_aggs, F.sum("copies").alias("copies")).drop("content")


def _pack_segments_per_text(stretches: DataFrame, *columns: str) -> DataFrame:
    """Collect each text's segment ``columns`` into one flat array, bounded by the text's length."""
    values = array(*(col(name).cast("long") for name in columns))
    return stretches.groupBy(*ROW_KEY).agg(
        flatten(collect_list(values)).alias("stretches")
    )


def _compute_segments(texts: Sequence[bytes], window: int) -> tuple[np.ndarray, dict]:
    words = WordBatch(texts)
    hashes = words.hashes()
    starts = words.window_starts(window)
    anchors = select_window_anchors(hashes, starts, window)
    is_segment_start = np.ones(len(starts), bool)
    is_segment_start[1:] = (np.diff(anchors.start) != 0) | (np.diff(anchors.end) != 0)
    first_indices = np.flatnonzero(is_segment_start)
    window_counts = np.diff(first_indices, append=len(starts))
    anchors = anchors.take(first_indices)
    starts = starts[first_indices]
    hasher = RollingHash(hashes)
    text_indices = words.owners[starts]
    return text_indices, {
        "anchor": combine_hashes(
            anchors.name, hasher.of(anchors.low, anchors.high)
        ).view(np.int64),
        "content": hasher.of(starts, starts + window_counts + window - 1).view(
            np.int64
        ),
        "first": starts - words.bounds[text_indices],
        "windows": window_counts,
        "copies": np.ones(len(starts), np.int64),
    }


def _expand_to_windows(
    texts: Sequence[bytes], stretches: Sequence[list[int]], window: int
) -> tuple[np.ndarray, dict]:
    words = WordBatch(texts)
    text_indices, (offsets, window_counts, anchors, copies) = _unpack_segments(
        stretches, 4
    )
    text_indices = np.repeat(text_indices, window_counts)
    offsets = spread(offsets, window_counts)
    starts = words.bounds[text_indices] + offsets
    return text_indices, {
        "anchor": np.repeat(anchors, window_counts),
        "content": RollingHash(words.hashes())
        .of(starts, starts + window)
        .view(np.int64),
        "first": offsets,
        "windows": np.ones(len(starts), np.int32),
        "copies": np.repeat(copies, window_counts),
    }


def _remove_repeated_spans(
    texts: Sequence[bytes], single: Sequence[list[int] | None], window: int
) -> dict:
    words = WordBatch(texts)
    text_indices, (offsets, window_counts) = _unpack_segments(single, 2)
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[words.window_starts(window)] = True
    is_duplicate[spread(words.bounds[text_indices] + offsets, window_counts)] = False
    removal_mask = window_coverage_mask(
        np.flatnonzero(is_duplicate), window, len(words)
    )

    kept_texts, removed_spans = [], []
    for text, is_removed in zip(texts, np.split(removal_mask, words.bounds[1:-1])):
        kept_words = compress(text.split(), (~is_removed).tolist())
        kept_texts.append(b" ".join(kept_words).decode(errors="replace"))
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        removed_spans.append(list(zip(boundaries[0::2], boundaries[1::2])))
    return {
        "n_words": words.counts,
        "n_removed": words.per_text(removal_mask),
        "kept_text": kept_texts,
        "removed": removed_spans,
    }


def _unpack_segments(
    stretches: Sequence[list[int] | None], n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_pack_segments_per_text``, returning the segments' text indices and columns."""
    tables = [
        np.array(packed or [], np.int64).reshape(-1, n_columns) for packed in stretches
    ]
    text_indices, rows = concat_with_source_indices(tables)
    return text_indices, rows.T
