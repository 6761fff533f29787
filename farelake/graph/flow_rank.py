"""PageRank of locations: the stationary distribution of a random walk along passenger trips.

The rank of dangling nodes (locations without departures) is spread uniformly, like teleportation.
Dropping it and normalizing at the end gives the same result without a global sum in every step.

Plain power iteration can need about 170 joins. To speed it up, every few steps the scores are
replaced by the combination of iterates with the smallest residual (reduced rank extrapolation).
"""

import math
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farelake.functions.trips import has_route
from farelake.runtime.scratch import materialize
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_trips

DAMPING = 0.85

# Convergence threshold for one step's L1 change in the scores, relative to their sum.
TOLERANCE = 1e-12

# Number of steps per Spark plan before the scores are materialized and checked for convergence.
STEPS_PER_ROUND = 8


def rank_locations(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each location's outbound and inbound trip counts and its trip-weighted PageRank."""
    edges = (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "trips")
    )
    edges = materialize(edges, "edges")
    endpoints_sql = (
        "stack(2, source, trips, 0L, target, 0L, trips) AS (location_id, sent, got)"
    )
    locations = (
        edges.selectExpr(endpoints_sql)
        .groupBy("location_id")
        .agg(F.sum("sent").alias("trips_out"), F.sum("got").alias("trips_in"))
    )
    # Zero-weight self-loops keep locations without inbound trips from being dropped.
    links = (
        edges.join(locations.withColumnRenamed("location_id", "source"), "source")
        .selectExpr("source AS location_id", "target", "trips / trips_out AS share")
        .unionAll(locations.selectExpr("location_id", "location_id", "0D"))
    )
    scores = _iterate_until_converged(materialize(links, "links"), damping, tolerance)
    return locations.join(scores, "location_id")


def _iterate_until_converged(
    links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    delta_exprs = [
        f"(score_{step + 1} - score_{step})" for step in range(STEPS_PER_ROUND)
    ]
    gram_exprs = [
        f"sum({left} * {right})" for left, right in product(delta_exprs, repeat=2)
    ]
    last_col = f"score_{STEPS_PER_ROUND}"
    scores = links.filter("share = 0").selectExpr("location_id", "1D AS score_0")
    prev_residual, should_extrapolate = math.inf, True
    while True:
        iterates = materialize(_run_power_iterations(links, scores, damping), "scores")
        sums = iterates.selectExpr(
            f"sum({last_col})", f"sum(abs({delta_exprs[-1]}))", *gram_exprs
        ).first()
        total, residual, *gram = sums
        if total is None or residual <= tolerance * total:
            return iterates.select(
                "location_id", (col(last_col) / total).alias("score")
            )
        # Power iteration guarantees this convergence rate. Stop extrapolating if it is not met.
        should_extrapolate &= residual <= prev_residual * damping**STEPS_PER_ROUND
        start_sql = (
            _build_extrapolation_sql(np.reshape(gram, (STEPS_PER_ROUND, -1)))
            if should_extrapolate
            else last_col
        )
        scores = iterates.selectExpr("location_id", f"{start_sql} AS score_0")
        prev_residual = residual


def _run_power_iterations(
    links: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Add one score column per step. Zero-weight self-loops carry the earlier columns forward."""
    for step in range(STEPS_PER_ROUND):
        prev_score_exprs = (
            f"max(if(share = 0, {name}, NULL)) AS {name}" for name in scores.columns[1:]
        )
        next_score = expr(f"sum(score_{step} * share)") * damping + (1 - damping)
        scores = (
            links.join(scores, "location_id")
            .groupBy(col("target").alias("location_id"))
            .agg(*map(expr, prev_score_exprs), next_score.alias(f"score_{step + 1}"))
        )
    return scores


def _build_extrapolation_sql(gram: np.ndarray) -> str:
    """Build SQL for the weighted mean of the iterates that minimizes the combined residual norm."""
    scales = 1 / np.sqrt(gram.diagonal())
    scaled_gram = gram * np.outer(scales, scales) + 1e-14 * np.eye(len(gram))
    weights = scales * np.linalg.solve(scaled_gram, scales)
    weights /= weights.sum()
    last_col = f"score_{len(weights)}"
    terms = (
        f"{weight!r}D * (score_{n} - {last_col})"
        for n, weight in enumerate(weights.tolist(), 1)
    )
    return f"{last_col} + ({' + '.join(terms)})"


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank on the trip graph."""
    return rank_locations(read_trips(spark, data_dir))
