"""Community detection for service districts: groups of locations within which trips tend to stay.

Implements the Louvain method (Blondel et al., 2008) with parallel node moves. A *sweep* is one
Spark plan that computes every node's best move and, from the same sums, the current modularity.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from farelake.runtime.scratch import materialize
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_trips

# The search stops when no node move or community merge improves modularity by more than this.
MIN_GAIN = 1e-6

# Number of random two-way splits to try if starting from singletons finds no community structure.
RANDOM_STARTS = 8


class _SweepResult(NamedTuple):
    """`moves` has each node's `source`, `degree` and `label`, its best `new_label` and `gain`."""

    moves: DataFrame
    modularity: float
    best_gain: float
    best_node: int


def undirected_edges(trips: DataFrame) -> DataFrame:
    """Build symmetric edges between distinct locations, weighted by trips in either direction."""
    return (
        trips.filter("pickup_location_id != dropoff_location_id")
        .groupBy(least(*ROUTE_KEY).alias("low"), greatest(*ROUTE_KEY).alias("high"))
        .count()
        .selectExpr(
            "stack(2, low, high, high, low) AS (source, target)", "count AS weight"
        )
    )


def find_communities(edges: DataFrame) -> DataFrame:
    """Cluster locations so that no single node move or community merge improves modularity.

    Each community is identified by its smallest location ID.
    """
    edges = materialize(edges, "edges")
    nodes = materialize(_degrees(edges), "nodes")
    members = nodes.withColumn("label", col("source"))
    if total_degree := nodes.agg(F.sum("degree")).first()[0]:
        members, modularity = _optimize_modularity(edges, members, total_degree)
        for seed in range(RANDOM_STARTS):
            if modularity <= MIN_GAIN**2:
                random_split = nodes.withColumn("label", _hash_bucket(seed, 2))
                members, modularity = _optimize_modularity(
                    edges, random_split, total_degree
                )
    community_ids = members.groupBy("label").agg(F.min("source").alias("community"))
    return members.join(community_ids, "label").selectExpr(
        "source AS location_id", "degree AS linked_trips", "community"
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(F.sum("weight").alias("degree"))


def _hash_bucket(seed: int, num_buckets: int) -> Column:
    return pmod(xxhash64("source", lit(seed)), lit(num_buckets))


def _optimize_modularity(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> tuple[DataFrame, float]:
    """Alternate local moves on the location graph and the community graph until convergence."""
    while True:
        members, modularity = _run_local_moves(edges, members, total_degree)
        community_edges = materialize(
            _aggregate_community_edges(edges, members), "groups"
        )
        singletons = _degrees(community_edges).withColumn("label", col("source"))
        merged, _ = _run_local_moves(community_edges, singletons, total_degree)
        if merged is singletons:
            return members, modularity
        relabelled = members.join(
            merged.selectExpr("source AS label", "label AS merged"), "label"
        )
        members = relabelled.selectExpr("source", "degree", "merged AS label")


def _aggregate_community_edges(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Collapse each community into one node. Intra-community edges become a self-loop."""
    labels = members.select("source", "label")
    return (
        edges.join(labels.toDF("source", "source_label"), "source")
        .join(labels.toDF("target", "target_label"), "target")
        .groupBy(
            col("source_label").alias("source"), col("target_label").alias("target")
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _run_local_moves(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> tuple[DataFrame, float]:
    """Move nodes until no move improves modularity. Return `members` itself if no node moved.

    Parallel moves can cancel each other out. Whenever modularity fails to improve, half as many
    are tried, down to the single best move, which always improves it.
    """
    current = _evaluate_moves(edges, members, total_degree)
    num_buckets = 1
    for iteration in count():
        if current.best_gain <= MIN_GAIN:
            return members, current.modularity
        is_selected = (
            (_hash_bucket(iteration, num_buckets) == 0)
            & col("unopposed")
            & (col("gain") > MIN_GAIN)
        )
        should_move = is_selected | (col("source") == current.best_node)
        label = when(should_move, col("new_label")).otherwise(col("label"))
        candidate_members = current.moves.select(
            "source", "degree", label.alias("label")
        )
        candidate = _evaluate_moves(edges, candidate_members, total_degree)
        if candidate.modularity > current.modularity + MIN_GAIN / 2:
            members = candidate_members
            current = candidate
            num_buckets = max(num_buckets // 2, 1)
        else:
            num_buckets *= 2


def _evaluate_moves(
    edges: DataFrame, members: DataFrame, total_degree: int
) -> _SweepResult:
    """Compute each node's best move and the current modularity.

    Weights are summed as integers, so summation order never affects which candidate is chosen.
    """
    community_degrees = (
        members.groupBy("label").agg(F.sum("degree")).toDF("new_label", "group_degree")
    )
    is_own_community = col("new_label") == col("label")
    degree_fraction = col("degree") / total_degree
    others_degree = col("group_degree") - when(
        is_own_community, col("degree")
    ).otherwise(0)
    candidates = (
        edges.join(
            members.selectExpr("source AS target", "label AS new_label"), "target"
        )
        .selectExpr("source", "new_label", "weight", "source = target AS is_loop")
        .unionAll(members.selectExpr("source", "label", "0L", "true"))
        .groupBy("source", "new_label")
        .agg(
            expr("sum(if(is_loop, 0, weight)) AS linked"),
            expr("sum(if(is_loop, weight, 0)) AS looped"),
        )
        .join(members, "source")
        .join(community_degrees, "new_label")
        .withColumn(
            "pull", (col("linked") - degree_fraction * others_degree) / total_degree
        )
    )
    current_score = F.max(when(is_own_community, col("pull")))
    best = F.max(struct("pull", "group_degree", "new_label"))
    # Two singletons joining each other would only swap labels, so a singleton does not join a
    # lower-degree community.
    is_singleton = bool_or(is_own_community & (others_degree == 0))
    is_target_larger = array(best["group_degree"], best["new_label"]) > array(
        "degree", "label"
    )
    moves = candidates.groupBy("source", "degree", "label").agg(
        best["new_label"].alias("new_label"),
        (2 * (best["pull"] - current_score)).alias("gain"),
        (is_target_larger | ~is_singleton).alias("unopposed"),
        (
            current_score
            + F.sum("looped") / total_degree
            - degree_fraction * degree_fraction
        ).alias("modularity"),
    )
    moves = materialize(moves, "moves")
    modularity, best_move = moves.agg(
        F.sum("modularity"), F.max(struct("gain", "source"))
    ).first()
    return _SweepResult(moves, modularity, *best_move)


def location_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into service districts."""
    return find_communities(undirected_edges(read_trips(spark, data_dir)))
