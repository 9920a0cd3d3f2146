"""Weighted PageRank on the graph of trips between stations."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from spokehouse.operators.keyed import null_safe_join
from spokehouse.workspace import IterationState, materialize

# History columns hold each station's unnormalized score for the last few iterations, oldest first.
# A residual is the difference between two consecutive iterations.
_STEPS_PER_PASS = 10
_HISTORY_COLUMNS = [f"visits_{n}" for n in range(_STEPS_PER_PASS + 1)]
_RESIDUAL_EXPRS = [
    f"({after} - {before})"
    for before, after in zip(_HISTORY_COLUMNS, _HISTORY_COLUMNS[1:])
]
_LAST_STEP_WEIGHTS = np.eye(_STEPS_PER_PASS)[-1]


def compute_station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each station's PageRank ``score``, with a total L1 error of at most ``tolerance``.

    Trips are scanned once and aggregated into weighted routes. The scores are proportional to the
    solution of ``v = (1 - damping) + damping * (weighted sum of v over incoming routes)``. This
    formulation needs no special handling for dangling nodes (stations without departures).

    Power iteration converges slowly on loosely connected clusters, so each pass runs several
    iterations and then applies reduced rank extrapolation (Sidi, "Vector extrapolation methods
    with applications to solution of large systems of equations and to PageRank computations").
    """
    if not 0 <= damping < 1 or tolerance < 1e-12:
        raise ValueError(
            "The damping must lie in [0, 1), and the tolerance be at least 1e-12"
        )
    routes = materialize(_build_weighted_routes(trips), "routes")
    scores = routes.filter("is_anchor").select("station_id", lit(1.0).alias("score"))
    if scores.isEmpty():
        return scores
    state = IterationState(trips.sparkSession, "station-rank")
    while True:
        history, _ = state.step(_run_power_iterations(routes, scores, damping))
        residual_norm, total_score, weights = _select_extrapolation_weights(history)
        scores = history.select(
            "station_id", _weighted_sum(_HISTORY_COLUMNS[1:], weights).alias("score")
        )
        # A geometric series bounds the remaining error; normalizing the scores can double it.
        if 2 * residual_norm * damping / (1 - damping) <= tolerance * total_score:
            return scores.withColumn("score", col("score") / total_score)


def _build_weighted_routes(trips: DataFrame) -> DataFrame:
    """Return each route's ``share`` of its station's departures, plus one anchor row per station.

    An anchor is a zero-weight self-loop. It retains stations without arrivals in each iteration's
    output and carries the station's score history forward.
    """
    edges = (
        trips.select("start_station_id", "end_station_id")
        .dropna()
        .toDF("station_id", "target")
    )
    route_counts = materialize(
        edges.groupBy("station_id", "target").count(), "route-counts"
    )
    departures = route_counts.groupBy("station_id").agg(
        F.sum("count").alias("departures")
    )
    weighted_routes = null_safe_join(route_counts, departures, ["station_id"]).select(
        "station_id", "target", (col("count") / col("departures")).alias("share")
    )
    stations = route_counts.select(
        explode(array("station_id", "target")).alias("station_id")
    )
    self_loops = stations.distinct().select("station_id", "station_id", lit(0.0))
    return weighted_routes.union(self_loops).withColumn("is_anchor", col("share") == 0)


def _run_power_iterations(
    routes: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    shifted_history = [
        expr(f"max(if(is_anchor, {newer}, NULL)) AS {older}")
        for older, newer in zip(_HISTORY_COLUMNS, _HISTORY_COLUMNS[1:])
    ]
    incoming_score = F.sum(col("share") * col(_HISTORY_COLUMNS[-1]))
    updated_score = (1 - damping + damping * incoming_score).alias(_HISTORY_COLUMNS[-1])
    target = col("target").alias("station_id")
    history = scores.selectExpr(
        "station_id", *(f"score AS {name}" for name in _HISTORY_COLUMNS)
    )
    for _ in range(_STEPS_PER_PASS):
        history = (
            routes.join(history, "station_id")
            .groupBy(target)
            .agg(*shifted_history, updated_score)
        )
    return history


def _select_extrapolation_weights(
    history: DataFrame,
) -> tuple[float, float, np.ndarray]:
    """Return the L1 residual, total score and weights of the candidate with the lowest residual.

    The last iteration alone is also a candidate, so a pass is never worse than power iteration.
    """
    candidates = [_LAST_STEP_WEIGHTS, _solve_least_squares_weights(history)]
    metric_exprs = (
        struct(
            F.sum(F.abs(_weighted_sum(_RESIDUAL_EXPRS, weights))),
            F.sum(_weighted_sum(_HISTORY_COLUMNS[1:], weights)),
        )
        for weights in candidates
    )
    metrics = history.agg(*metric_exprs).first()
    residual_norm, total_score = min(metrics)
    return (
        residual_norm,
        total_score,
        candidates[metrics.index((residual_norm, total_score))],
    )


def _solve_least_squares_weights(history: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the L2 norm of the weighted residual sum."""
    rows, columns = np.triu_indices(_STEPS_PER_PASS)
    dot_products = (
        f"sum({_RESIDUAL_EXPRS[row]} * {_RESIDUAL_EXPRS[column]})"
        for row, column in zip(rows, columns)
    )
    gram = np.empty((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram[rows, columns] = gram[columns, rows] = history.selectExpr(
        *dot_products
    ).first()
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return _LAST_STEP_WEIGHTS
    scaled_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(_STEPS_PER_PASS)
    weights = np.linalg.solve(scaled_gram, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(terms: list[str], weights: np.ndarray) -> Column:
    return expr(
        " + ".join(f"{weight:.17e} * {term}" for weight, term in zip(weights, terms))
    )
