"""Shortest paths, chains and cycles in a directed graph of any depth.

A graph is an edge list with ``source``, ``target`` and a positive ``length``. Nodes are never null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.operators.components import connected_components
from spokehouse.operators.keyed import null_safe_join
from spokehouse.session import get_fixed_partition_count
from spokehouse.sources.batch_table import BatchTable
from spokehouse.workspace import IterationState, materialize, new_scratch_path

# Maximum number of path pairs that one task may join through a single node.
PAIRS_PER_TASK = 100_000

# Path cost is encoded as length * _LENGTH_UNIT + hop count, so ties are broken by fewest hops.
_LENGTH_UNIT = 2**31


def compute_all_pairs_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest distance from each node to every other node reachable from it.

    Uses path doubling: once all shortest paths of up to n hops are known, a longer one of up to 2n
    is a path of exactly n hops followed by a known path. The hop limit doubles each iteration, and
    cycles need no special handling.
    """
    state = IterationState(edges.sparkSession, "distances")
    hop_count = col("cost") % _LENGTH_UNIT
    paths = edges.select(
        "source", "target", (col("length") * _LENGTH_UNIT + 1).alias("cost")
    )
    hop_limit = 1
    while True:
        pairs = paths.filter(col("source") != col("target")).groupBy("source", "target")
        paths, metrics = state.step(
            pairs.agg(F.min("cost").alias("cost")), most=F.max(hop_count)
        )
        if (metrics["most"] or 0) < hop_limit:
            length = call_function("div", "cost", lit(_LENGTH_UNIT))
            return paths.select("source", "target", length.alias("length"))
        paths = paths.unionByName(
            _join_paths(paths.filter(hop_count == hop_limit), paths)
        )
        hop_limit *= 2


def compute_distances_to_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest ``length`` from each ``source`` to any node in ``targets``.

    ``targets`` has the same two columns. Chains of nodes with one outgoing edge are compressed
    first. Each iteration then writes only the nodes whose distance improved, and those nodes form
    the frontier for the next iteration.
    """
    edges = materialize(_compress_linear_paths(edges, targets), "shortcuts")
    distances = BatchTable(
        edges.sparkSession,
        new_scratch_path(edges.sparkSession, "reached"),
        targets.schema,
    )
    frontier = distances.write(targets, 0)
    while not frontier.isEmpty():
        paths_by_source = edges.join(frontier.toDF("target", "rest"), "target").groupBy(
            "source"
        )
        candidates = paths_by_source.agg(
            F.min(col("length") + col("rest")).alias("length")
        )
        not_improved = [col("source") == col("node"), col("known") <= col("length")]
        improved = candidates.join(
            distances.read().toDF("node", "known"), not_improved, "left_anti"
        )
        frontier = distances.write(improved, distances.next_batch_id())
    return distances.read().groupBy("source").agg(F.min("length").alias("length"))


def find_shortest_cycles(edges: DataFrame) -> DataFrame:
    """Return each edge on a cycle, with the length of its shortest cycle as ``circle_length``.

    Edges must be distinct. Non-branching chains are contracted to single edges, which resolves
    non-branching cycles of any size. Distances are then needed only between branching nodes in the
    same strongly connected component.
    """
    # A node on a cycle has both incoming and outgoing edges, which prunes most edges up front.
    for endpoint, opposite_endpoint in (("source", "target"), ("target", "source")):
        nodes = edges.select(col(opposite_endpoint).alias(endpoint)).distinct()
        edges = materialize(
            null_safe_join(edges, nodes, [endpoint], "left_semi"), "inner-links"
        )
    edges = materialize(_with_chain_id(edges), "chained-links")
    chains = edges.groupBy("chain").agg(
        F.max(when(~col("follows"), col("source"))).alias("source"),
        F.max(when(~col("goes_on"), col("target"))).alias("target"),
        F.sum("length").alias("length"),
    )
    chains = materialize(chains, "chains")
    is_cycle = col("source").eqNullSafe(col("target"))
    return_paths = compute_all_pairs_distances(
        _filter_intra_component_edges(chains.filter(~is_cycle).drop("chain"))
    )
    cycles = chains.join(
        return_paths.toDF("target", "source", "back"), ["source", "target"], "left"
    )
    cycle_length = col("length") + when(is_cycle, 0).otherwise(col("back"))
    cycle_lengths = cycles.select("chain", cycle_length.alias("circle_length")).dropna()
    return null_safe_join(edges, cycle_lengths, ["chain"]).select(
        "source", "target", "circle_length"
    )


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each prefix path with every suffix path that starts at its target.

    A small input can produce a very large join output, which Spark's skew handling does not
    detect. Hub nodes are therefore salted according to their measured fan-out.
    """
    left = prefixes.toDF("source", "via", "before")
    right = suffixes.toDF("via", "target", "cost")
    in_degree = count("before")
    out_degree = count("cost")
    required_salts = least(
        in_degree, ceil(in_degree / PAIRS_PER_TASK * out_degree)
    ).alias("slices")
    salt_counts = (
        left.unionByName(right, allowMissingColumns=True)
        .groupBy("via")
        .agg(required_salts)
    )
    hubs, join_keys = salt_counts.filter(col("slices") > 1), ["via"]
    if not hubs.isEmpty():
        join_keys, num_partitions = ["via", "slice"], get_fixed_partition_count(
            left.sparkSession
        )
        num_salts = coalesce("slices", lit(1))
        hash_salt = pmod(xxhash64("source"), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        left, right = (
            null_safe_join(df, hubs, ["via"], "left")
            .withColumn("slice", salt)
            .repartition(num_partitions, *join_keys)
            for df, salt in ((left, hash_salt), (right, all_salts))
        )
    cost = col("before") + col("cost")
    return left.join(right, join_keys).select("source", "target", cost.alias("cost"))


def _compress_linear_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Use pointer jumping to skip chains of nodes with out-degree 1 that are not in ``targets``."""
    out_edges = edges.unionByName(targets, allowMissingColumns=True).groupBy("source")
    out_edges = out_edges.agg(
        count("*").alias("ways"), F.max("target"), F.max("length")
    )
    shortcuts = out_edges.filter("ways = 1").drop("ways").toDF(*edges.columns).dropna()
    state = IterationState(edges.sparkSession, "jumps")
    prev_update_count = None
    shortcuts, metrics = state.step(shortcuts, moved=count("*"))
    # If the update count is unchanged, the remaining updates are in cycles that contain no target.
    while metrics["moved"] not in (0, prev_update_count):
        prev_update_count = metrics["moved"]
        shortcuts = shortcuts.select(*edges.columns)
        extended = (
            shortcuts.join(shortcuts.toDF("target", "beyond", "more"), "target", "left")
            .withColumn("target", coalesce("beyond", "target"))
            .withColumn("length", col("length") + zeroifnull("more"))
        )
        shortcuts, metrics = state.step(extended, moved=count("more"))
    shortcuts = shortcuts.select(*edges.columns)
    return edges.join(shortcuts, "source", "left_anti").unionByName(shortcuts)


def _with_chain_id(edges: DataFrame) -> DataFrame:
    """Add a ``chain`` id shared by edges connected through nodes with in- and out-degree 1."""
    edge_id = concat_ws(":", F.length("source"), "source", "target")
    edges_with_id = edges.withColumn("link", edge_id)
    endpoints = stack(lit(2), "target", "link", lit(None), "source", lit(None), "link")
    nodes = edges_with_id.select(endpoints.alias("node", "enters", "leaves")).groupBy(
        "node"
    )
    is_interior = (count("enters") == 1) & (count("leaves") == 1)
    interior_nodes = nodes.agg(F.max("enters"), F.max("leaves"), is_interior).toDF(
        "node", "a", "b", "passes"
    )
    interior_nodes = materialize(interior_nodes.filter("passes"), "joints")
    chains = connected_components(
        interior_nodes.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
    )
    return (
        edges_with_id.join(chains.toDF("link", "chain"), "link", "left")
        .join(
            interior_nodes.select("a", "passes").toDF("link", "goes_on"), "link", "left"
        )
        .join(
            interior_nodes.select("b", "passes").toDF("link", "follows"), "link", "left"
        )
        .withColumn("chain", coalesce("chain", "link"))
        .fillna(False)
    )


def _filter_intra_component_edges(edges: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints are in the same strongly connected component.

    Such endpoints share the same minimum reachable node both forward and backward, so all other
    edges can be dropped. Once every node's forward and backward labels match, each remaining
    component is strongly connected.
    """
    state = IterationState(edges.sparkSession, "strong-components")
    edges, metrics = state.step(edges, open=count("*"))
    while metrics["open"]:
        edges = edges.select("source", "target", "length")
        labels = (
            _find_min_reachable_nodes(edges)
            .groupBy("node")
            .agg(
                struct(
                    max_by("least", "ahead").alias("a"),
                    min_by("least", "ahead").alias("b"),
                )
            )
        )
        labelled = null_safe_join(edges, labels.toDF("source", "own"), ["source"])
        labelled = null_safe_join(labelled, labels.toDF("target", "other"), ["target"])
        unresolved_count = count_if(col("own.a") != col("own.b"))
        edges, metrics = state.step(
            labelled.filter(col("own") == col("other")), open=unresolved_count
        )
    return edges.select("source", "target", "length")


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's minimum reachable node by hash order, forward (``ahead``) and backward."""
    both_directions = stack(
        lit(2), lit(True), "source", "target", lit(False), "target", "source"
    )
    adjacency = edges.select(both_directions.alias("ahead", "node", "next"))
    nodes = adjacency.select(
        "ahead", explode(array("node", "next")).alias("node")
    ).distinct()
    state = IterationState(edges.sparkSession, "least-reached")
    initial_columns = {
        "least": struct(xxhash64("node").alias("rank"), "node"),
        "is_new": lit(True),
    }
    labels, metrics = state.step(
        nodes.withColumns(initial_columns), changed=bool_or("is_new")
    )
    while metrics["changed"]:
        # Add a shortcut to each node's current minimum so labels propagate faster on long paths.
        neighbours = adjacency.union(labels.select("ahead", "node", "least.node"))
        frontier = labels.filter("is_new").withColumnRenamed("node", "next")
        candidates = neighbours.join(frontier, ["ahead", "next"]).select(
            "ahead", "node", "least"
        )
        current = labels.select("ahead", "node", "least", col("least").alias("known"))
        updated = current.unionByName(candidates, allowMissingColumns=True).groupBy(
            "ahead", "node"
        )
        updated = updated.agg(F.min("least"), F.min("least") < F.min("known")).toDF(
            *labels.columns
        )
        labels, metrics = state.step(updated, changed=bool_or("is_new"))
    return labels
