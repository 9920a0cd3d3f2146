"""Detect benchmark passages in training documents, tolerating word substitutions.

A *seed* is the hash of the words a mask selects at a given position. The masks contain gaps and
are chosen so that at least one avoids the substituted words, wherever they fall in an overlap.
Document seeds are joined to benchmark seeds, and each candidate is verified against its context.
"""

import operator
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from spokehouse.llm.rows import (
    ROW_KEY,
    join_by_row_key,
    select_keyed_texts,
    to_list_array,
    flat_map_texts,
    text_bytes,
    unique_column_name,
)
from spokehouse.llm.words import WordBatch, combine_hashes, replace_punctuation
from spokehouse.operators.keyed import broadcast_if_small
from spokehouse.workspace import materialize, scratch

# The bitset that drops non-matching seeds before the shuffle ranges from 32 KiB to 64 MiB.
_FILTER_BITS = range(18, 30)
_BITS_PER_SEED = 4096
_FILTER_BLOCK = 32768

_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_SEED = "seed long, position int, around array<long>"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, symbol in enumerate(mask) if symbol == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Matcher for overlaps: ``window`` aligned words with at most ``substitutions`` mismatches.

    In a mask, ``#`` selects a word and ``-`` skips it. Masks that can miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self):
        if not self.substitutions < self.window <= 32:
            raise ValueError(
                "window must be more than substitutions, and at most 32 words"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap whose words {replaced} are replaced"
                )

    def find(self, texts: Sequence[bytes], wanted: Broadcast | None = None) -> tuple:
        """Extract seeds from texts, optionally filtered by the broadcast bitset ``wanted``.

        ``around`` holds the hashes of all words reachable by a window covering the seed,
        zero-padded beyond the text boundaries.
        """
        words = WordBatch([normalise_text(text) for text in texts])
        hashes = words.hashes()
        mask_results = []
        for mask in self.masks:
            starts = words.window_starts(len(mask))
            seeds = combine_hashes(
                *(hashes[offset:][starts] for offset in _mask_offsets(mask))
            ).view(np.int64)
            selected = (
                slice(None) if wanted is None else _in_bit_filter(seeds, wanted.value)
            )
            mask_results.append((starts[selected], seeds[selected]))
        starts, seeds = map(np.concatenate, zip(*mask_results))
        text_indices = words.owners[starts]
        context_indices = starts[:, None] + np.arange(1 - self.window, self.window)
        in_bounds = (context_indices >= words.bounds[text_indices, None]) & (
            context_indices < words.bounds[text_indices + 1, None]
        )
        around = np.where(in_bounds, hashes[context_indices * in_bounds], 0).view(
            np.int64
        )
        position = starts - words.bounds[text_indices]
        return text_indices, {
            "seed": seeds,
            "position": position,
            "around": to_list_array(around),
        }

    def verified(self, around: Column, item_around: Column) -> Column:
        """Check that a hit is in an overlap, or fully matches an item shorter than the window."""

        def to_bitmask(predicate) -> Column:
            flags = zip_with(
                around, item_around, lambda a, b: predicate(a, b).cast("long")
            )
            return aggregate(
                flags, lit(0).cast("long"), lambda acc, flag: acc * 2 + flag
            )

        def is_match(bitmasks: Column) -> Column:
            def count_window_bits(name: str, start: int) -> Column:
                return bit_count(
                    bitmasks[name].bitwiseAND((2**self.window - 1) << start)
                )

            window_matches = (
                (count_window_bits("beyond", start) == 0)
                & (count_window_bits("differ", start) <= self.substitutions)
                for start in range(self.window)
            )
            matches_whole_item = (bit_count(bitmasks["item"]) < self.window) & (
                bitmasks["differ"].bitwiseAND(bitmasks["item"]) == 0
            )
            return reduce(operator.or_, window_matches, matches_whole_item)

        bitmasks = struct(
            to_bitmask(lambda a, b: a != b).alias("differ"),
            to_bitmask(lambda a, b: (a == 0) | (b == 0)).alias("beyond"),
            to_bitmask(lambda a, b: b != 0).alias("item"),
        )
        return exists(array(bitmasks), is_match)


def normalise_text(text: bytes) -> bytes:
    """Apply NFKC normalisation and case folding, and replace punctuation with spaces."""
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _OTHER_SEPARATORS.sub(_keep_combining_marks, casefolded).encode()
    return replace_punctuation(text.lower())


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag documents as ``contaminated`` if they overlap a benchmark (``item_id``, ``text``).

    ``overlaps`` lists each matched item with the word offsets of its first and last verified
    seeds. Matching ignores case and punctuation. An item shorter than the window must match in
    full, without substitutions; one shorter than every mask is too short to count as evidence.

    Null text on either side is treated as empty and never matches. Each row is evaluated on its
    own text, even if its id is null or duplicated. Duplicate items count once. Existing columns
    with the output names are overwritten.
    """
    match_column = unique_column_name(docs_df, "_found")
    overlaps_df = _find_overlaps(
        select_keyed_texts(docs_df, id_column, text_column), benchmark_df, seeds
    )
    overlaps = col(match_column)["overlaps"]
    new_columns = {
        "contaminated": overlaps.isNotNull(),
        "overlaps": coalesce(overlaps, array()),
    }
    return (
        join_by_row_key(docs_df, overlaps_df, match_column, id_column, text_column)
        .withColumns(new_columns)
        .drop(match_column)
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the columns unchanged.

    Item ids are ignored, so a passage shared by many items is verified only once.
    Text is not shuffled unless more than a million documents are contaminated.
    """
    match_column = unique_column_name(docs_df, "_found")
    items_df = benchmark_df.withColumn("item_id", lit(0))
    overlaps_df = _find_overlaps(
        select_keyed_texts(docs_df, id_column, text_column), items_df, seeds
    )
    keys_df = broadcast_if_small(overlaps_df.select(*ROW_KEY), limit=1_000_000)
    return (
        join_by_row_key(docs_df, keys_df, match_column, id_column, text_column)
        .filter(isnull(match_column))
        .drop(match_column)
    )


def _find_overlaps(
    texts_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return one row per contaminated text, with its benchmark overlaps."""
    items_df = benchmark_df.select("item_id", text_bytes("text").alias("text"))
    with scratch(texts_df.sparkSession, "decontamination") as materializer:
        item_seeds_df = flat_map_texts(
            items_df, ["item_id"], ["text"], seeds.find, _SEED
        )
        item_seeds_df = item_seeds_df.select(
            "seed", "item_id", col("around").alias("item_around")
        )
        item_seeds_df = materializer(item_seeds_df.distinct(), "benchmark-seeds")
        broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(
            _seed_filter(item_seeds_df)
        )
        find_candidates = partial(seeds.find, wanted=broadcast_filter)
        matches_df = (
            flat_map_texts(texts_df, ROW_KEY, ["text"], find_candidates, _SEED)
            .join(item_seeds_df, "seed")
            .filter(seeds.verified(col("around"), col("item_around")))
        )
        item_spans_df = matches_df.groupBy(*ROW_KEY, "item_id").agg(
            F.min("position").alias("first_word"), F.max("position").alias("last_word")
        )
        overlaps = sort_array(
            collect_list(struct("item_id", "first_word", "last_word"))
        )
        return materialize(
            item_spans_df.groupBy(*ROW_KEY).agg(overlaps.alias("overlaps")), "overlaps"
        )


def _seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a bounded bitset of the seeds: a single-hash Bloom filter, with no false negatives.

    An oversized benchmark only increases the number of false positives that reach the join.
    """
    log2_size = (item_seeds.count() * _BITS_PER_SEED).bit_length()
    num_bits = 2 ** min(max(log2_size, _FILTER_BITS[0]), _FILTER_BITS[-1])
    bit_index = pmod("seed", lit(num_bits))
    blocks = item_seeds.groupBy(floor(bit_index / _FILTER_BLOCK))
    bitset = np.zeros((num_bits // _FILTER_BLOCK, _FILTER_BLOCK // 8), np.uint8)
    for block, bitmap in blocks.agg(
        bitmap_construct_agg(bit_index % _FILTER_BLOCK)
    ).collect():
        bitset[block] = np.frombuffer(bitmap, np.uint8)
    return bitset.ravel()


def _in_bit_filter(seeds: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    bit_index = seeds & (8 * len(bitset) - 1)
    return (bitset[bit_index >> 3] >> (bit_index & 7) & 1).astype(bool)


def _keep_combining_marks(match: re.Match) -> str:
    """Keep vowel signs and accents, which are part of a word; replace the rest with a space."""
    return match[0] if unicodedata.category(match[0])[0] == "M" else " "
