"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.columns import exactly
from spokehouse.llm.bin_slack import pack_minimum_slack
from spokehouse.session import get_fixed_partition_count
from spokehouse.workspace import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "offset",
)


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    One packing plan is computed for the whole corpus by running minimum bin slack on the length
    histogram, which has at most ``capacity`` entries. Pieces of equal length are interchangeable,
    so each is assigned a slot by its rank among them. Ranks are computed within hash shards to
    avoid skew, since most pieces may have the same length.

    Every row is assigned, including duplicates, and assignments are deterministic across task
    retries. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces.sparkSession
    source = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(*(exactly(name).cast("string") for name in source.columns))
    rows = source.select(struct("*"), col("length").cast("long"), row_hash)
    rows = materialize(rows.toDF("row", "length", "order"), "pieces")
    rows = rows.withColumn(
        "shard", pmod("order", lit(get_fixed_partition_count(spark)))
    )

    is_valid_length = col("length").between(1, capacity)
    histogram = dict(
        rows.groupBy(when(is_valid_length, col("length")).otherwise(0))
        .count()
        .collect()
    )
    slots = broadcast(_build_packing_plan(spark, histogram, capacity))

    shard_window = Window.partitionBy("length").orderBy("shard")
    preceding_count = F.sum(F.count("*")).over(shard_window) - F.count("*")
    shard_offsets = rows.groupBy("length", "shard").agg(preceding_count.alias("before"))
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("order")
    )
    ranked = rows.join(shard_offsets, ["length", "shard"])
    ranked = ranked.withColumn("rank", col("before") + rank_in_shard - 1)

    slot_index = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_index, col("per_sequence")
    )
    offset = col("offset") + slot_index % col("per_sequence") * col("length")
    return (
        ranked.join(slots, "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per sequence, with ``token_ids`` concatenated in order and piece offsets."""
    piece_struct = struct("offset", exactly(id_column).alias("id"), "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(piece_struct)).alias("members"),
    )
    token_ids = aggregate(
        "members.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("token_ids"),
        col("members.id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def _build_packing_plan(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Map each length's rank ranges to runs of sequences that share a packing pattern.

    After each run, some length has fewer pieces left than the pattern requires, so the bound on
    the number of runs depends only on ``capacity``.
    """
    slots = []
    assigned_counts = dict.fromkeys(histogram, 0)
    sequence_id = 0
    for pattern, num_sequences in pack_minimum_slack(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += num_sequences * count
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += length * count
        sequence_id += num_sequences
    schema = pa.struct([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(slots, schema)))
