"""Group near-duplicate documents whose shingle sets are similar, directly or transitively.

Locality-sensitive hashing (LSH) assigns likely matches to the same buckets, and each match is
verified against the full word shingle sets. A bucket may contain a third of the corpus, so an
all-pairs comparison is avoided as follows:

1. Documents with identical shingle sets are collapsed into one node before bucketing.
2. Each bucket member is compared with the bucket's *hub*, its most central member. Nodes that match
   the same hub form a *cluster* (the ``family`` column), so the work is linear in cluster size.
3. Members of buckets that still span clusters go through an exact prefix filter (Xiao et al.,
   "Efficient Similarity Joins for Near Duplicate Detection", 2008), across clusters only. It prunes
   texts that only share a passage or narrowly fail to match a cluster, without generating their
   pairs. A candidate is pruned only if it provably cannot meet the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.columns import exactly
from spokehouse.llm.rows import (
    to_list_array,
    flat_map_texts,
    text_bytes,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from spokehouse.llm.similarity_sketch import (
    compute_lsh_buckets,
    compute_fast_sketches,
    hashed_shingle_sets,
    shingle_set,
)
from spokehouse.llm.words import concat_with_source_indices
from spokehouse.operators.components import connected_components
from spokehouse.operators.keyed import null_safe_join
from spokehouse.workspace import Materializer, materialize, scratch


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard similarity threshold and the LSH parameters for candidate generation.

    A pair with similarity s shares no bucket with a probability of about
    ``(1 - s ** band_rows) ** bands``: one in four million at 0.75, and far lower above that.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 4

    def suffices(self, overlap: int | Column, size_sum: int | Column) -> bool | Column:
        """Return whether two sets meet the Jaccard threshold, given their overlap and size sum."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def sketch(self, texts: Sequence[bytes]) -> dict:
        """Compute the size, 128-bit digest and LSH buckets of each text's shingle set."""
        shingle_sets = hashed_shingle_sets(texts, self.shingle_words)
        sketches = compute_fast_sketches(shingle_sets, self.bands * self.band_rows)
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": to_list_array(compute_lsh_buckets(sketches, self.bands)),
        }

    def shingles(self, texts: Sequence[bytes]) -> tuple:
        """Explode each text into one row per distinct shingle, with the size of its shingle set."""
        text_indices, shingles = concat_with_source_indices(
            hashed_shingle_sets(texts, self.shingle_words)
        )
        return text_indices, {
            "shingle": shingles.view(np.int64),
            "size": np.bincount(text_indices)[text_indices],
        }

    def compare(self, texts: Sequence[bytes], other_texts: Sequence[bytes]) -> dict:
        """Check each pair of texts against the threshold using their exact word shingles."""
        matches, previous_text, shingles = [], None, set()
        for text, other_text in zip(texts, other_texts):
            if text != previous_text:
                previous_text = text
                shingles = shingle_set(text, self.shingle_words)
            other_shingles = shingle_set(other_text, self.shingle_words)
            matches.append(
                bool(shingles)
                and self.suffices(
                    len(shingles & other_shingles), len(shingles) + len(other_shingles)
                )
            )
        return {"linked": matches}


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Texts that are null or have no words never match. Rows that share an id count as one document,
    which can match through any of its texts. A row with a null id never matches, has a null
    component and is kept. Other columns are ignored.
    """
    texts = docs.select(exactly(id_column).cast("long"), text_bytes(text_column)).toDF(
        "id", "text"
    )
    sketch_udf = make_text_udf(
        similarity.sketch, "size long, digest binary, buckets array<long>"
    )
    is_matchable = isnotnull("id") & (col("size") > 0)
    with scratch(docs.sparkSession, "near-duplicates") as materializer:
        sketches = materialize(
            with_struct_fields(texts, sketch_udf("text")).drop("text"), "sketches"
        )
        nodes = sketches.filter(is_matchable).groupBy("digest")
        nodes = nodes.agg(F.min("id").alias("id"), first("buckets").alias("buckets"))
        nodes = materialize(nodes, "nodes")
        components = _find_duplicate_components(nodes, texts, similarity, materializer)

    roots = _with_label(nodes.select("digest", "id"), components, "component").drop(
        "id"
    )
    component_id = when(is_matchable, col("component")).otherwise(col("id"))
    return null_safe_join(sketches, roots, ["digest"], "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with their columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    groups = group_near_duplicates(docs, similarity, id_column, text_column)
    grouped_by_id = groups.toDF("id", "size", "component", "kept").groupBy("id")
    duplicate_ids = grouped_by_id.agg(bool_or("kept").alias("kept")).filter(
        ~col("kept")
    )
    row_number_column = unique_column_name(docs, "_copy")
    key_column = unique_column_name(docs, "_gone")
    # Distribute null ids by text hash. The window and the join then share one shuffle.
    join_key = coalesce(
        exactly(id_column).cast("long"), xxhash64(text_bytes(text_column))
    )
    dedup_window = Window.partitionBy(
        key_column, xxhash64(text_bytes(text_column))
    ).orderBy(key_column)
    keyed_docs = docs.withColumn(key_column, join_key)
    return (
        keyed_docs.join(
            duplicate_ids, keyed_docs[key_column] == duplicate_ids["id"], "left_anti"
        )
        .withColumn(row_number_column, row_number().over(dedup_window))
        .filter(col(row_number_column) == 1)
        .drop(row_number_column, key_column)
    )


def _find_duplicate_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Map each matched node (``high``) to the smallest id in its connected component (``low``)."""
    members = materializer(
        _get_shared_bucket_members(nodes, materializer), "bucket-members"
    )
    texts = materializer(
        texts.join(members, "id", "left_semi").distinct(), "candidate-texts"
    )

    non_hub_members = members.filter(col("id") != col("hub"))
    hub_pairs = non_hub_members.select("id", col("hub").alias("other"), "centrality")
    edges = materializer(_confirm(hub_pairs, texts, similarity), "hub-links")

    clusters = materializer(_assign_clusters(edges), "families")
    unresolved = materializer(
        _find_unresolved_members(_with_label(non_hub_members, clusters, "family")),
        "unsettled",
    )
    if not unresolved.isEmpty():
        prefixes = materializer(
            _build_prefix_index(texts.join(unresolved, "id"), similarity), "prefixes"
        )
        cross_cluster_edges = _confirm(
            _find_cross_cluster_candidates(prefixes, similarity), texts, similarity
        )
        edges = edges.unionByName(cross_cluster_edges, allowMissingColumns=True)
    endpoints = greatest("id", "other").alias("high"), least("id", "other").alias("low")
    return connected_components(edges.select(*endpoints))


def _get_shared_bucket_members(
    nodes: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's ``hub``.

    The hub is the member with the most collisions across all its buckets. Among edited copies this
    is the original, which is similar to all of them even if they are dissimilar to each other.
    """
    entries = nodes.select("id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    centrality = F.sum(col("crowd") - 1).over(Window.partitionBy("id"))
    members = null_safe_join(entries, bucket_sizes, ["bucket"]).withColumn(
        "centrality", centrality
    )
    members = materializer(members.drop("crowd"), "shared-buckets")
    hubs = members.groupBy("bucket").agg(
        _most_central_node("id").alias("hub"), F.max("centrality").alias("centrality")
    )
    return null_safe_join(members.drop("centrality"), hubs, ["bucket"])


def _most_central_node(node_column: str) -> Column:
    return max_by(node_column, struct("centrality", node_column))


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``id``, ``other``) pairs that match. Work is partitioned by ``id``."""
    with_other_text = null_safe_join(
        pairs.distinct(), texts.toDF("other", "other_text"), ["other"]
    )
    compare_udf = make_text_udf(similarity.compare, "linked boolean")
    with_both_texts = null_safe_join(with_other_text, texts, ["id"])
    return with_both_texts.filter(compare_udf("text", "other_text")["linked"]).select(
        *pairs.columns
    )


def _assign_clusters(edges: DataFrame) -> DataFrame:
    """Label each node with its most central matching hub, or that hub's parent hub if any."""
    hubs = edges.groupBy("id").agg(_most_central_node("other").alias("hub"))
    with_parent_hub = null_safe_join(hubs, hubs.toDF("hub", "above"), ["hub"], "left")
    return with_parent_hub.select("id", coalesce("above", "hub").alias("family"))


def _with_label(df: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Add a label column from an (id, label) lookup table, defaulting to the id itself."""
    joined = df.join(labels.toDF("id", name), "id", "left")
    return joined.withColumn(name, coalesce(name, "id"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the id and cluster of each member of a bucket that spans multiple clusters."""
    buckets = members.groupBy("bucket").agg(_spans_clusters()).filter("spans")
    return (
        null_safe_join(members, buckets, ["bucket"], "left_semi")
        .select("id", "family")
        .distinct()
    )


def _spans_clusters() -> Column:
    return (F.min("family") != F.max("family")).alias("spans")


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest shared with a new match.

    Only shingles that occur in multiple clusters are considered. ``rest`` counts them from the
    current one onward, in ascending frequency order, and is an upper bound on the overlap.
    """
    key_columns = ["id", "family"]
    schema = "shingle long, size long"
    shingles = flat_map_texts(texts, key_columns, ["text"], similarity.shingles, schema)
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), _spans_clusters()
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "shingle")
    return (
        null_safe_join(shingles, counts.filter("spans"), ["shingle"])
        .select(
            *shingles.columns,
            row_number().over(frequency_window).cast("long").alias("rest")
        )
        .filter(100 * col("rest") >= similarity.min_percent * col("size"))
    )


def _find_cross_cluster_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-cluster candidate pairs that pass the prefix and positional filters.

    The smaller text in a pair has a stricter lower bound on ``rest``. These texts are first
    aggregated by size and cluster, so cluster members are never paired with each other, or
    individually with a text that narrowly misses the threshold.
    """
    smaller = prefixes.filter(similarity.suffices(col("rest"), 2 * col("size")))
    group_keys = ["shingle", "size", "family"]
    group_bounds = smaller.groupBy(*group_keys).agg(F.max("rest").alias("rest"))
    larger = prefixes.select(
        "shingle", struct("id", "family", "size", "rest").alias("larger")
    )
    can_match = similarity.suffices(
        least("rest", "larger.rest"), col("size") + col("larger.size")
    )
    candidate_groups = (
        larger.join(group_bounds, "shingle")
        .filter(col("family") != col("larger.family"))
        .filter((col("size") <= col("larger.size")) & can_match)
    )
    pairs = candidate_groups.drop("rest").join(smaller, group_keys).filter(can_match)
    return pairs.select("larger.id", col("id").alias("other"))
