"""Check the graph jobs against brute-force reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from farelake.graph.communities import (
    find_communities,
    location_communities,
    undirected_edges,
)
from farelake.graph.flow_rank import location_flow_rank, rank_locations
from farelake.graph.paths import fastest_location_paths, fastest_paths, observed_legs
from farelake.runtime.frames import create_small_df
from farelake.schemas import ROUTE_KEY
from tests.builders import trip, make_trips_df, collect_tuples

LEGS_SCHEMA = "from_location_id bigint, to_location_id bigint, direct_seconds bigint"


def make_route_trips_df(spark, routes):
    return make_trips_df(
        spark, [trip(pulocationid=src, dolocationid=dst) for src, dst in routes]
    )


def assert_pagerank_equations_hold(trips_df, ranks_df, tolerance):
    route_counts = Counter(collect_tuples(trips_df.select(*ROUTE_KEY).dropna()))
    ids = sorted({node for route in route_counts for node in route})
    counts = np.array([[route_counts[src, dst] for dst in ids] for src in ids])
    uniform = np.full(len(ids), 1 / len(ids))
    transition_matrix = np.array(
        [row / row.sum() if row.any() else uniform for row in counts]
    )
    expected = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T, 0.15 * uniform
    )

    actual = sorted(collect_tuples(ranks_df))
    assert [row[:3] for row in actual] == list(
        zip(ids, counts.sum(1), counts.sum(0), strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(expected, abs=tolerance)


def test_pagerank_handles_self_loops_dangling_nodes_and_source_nodes(spark):
    routes = [
        (1, 2),
        (1, 2),
        (1, 1),
        (2, 1),
        (2, -3),
        (4, 2),
        (1, -3),
        (None, 1),
        (5, None),
    ]
    trips_df = make_route_trips_df(spark, routes)
    assert_pagerank_equations_hold(trips_df, rank_locations(trips_df), 1e-11)


def test_pagerank_converges_on_worst_case_cycle_for_power_iteration(spark):
    trips_df = make_route_trips_df(spark, [(1, 2), (2, 3), (3, 1), (4, 1), (5, 4)])
    assert_pagerank_equations_hold(trips_df, rank_locations(trips_df), 1e-11)


def test_leg_duration_is_lower_median_of_whole_seconds(spark):
    durations_by_route = {
        (1, 2): [9.9, 5, 30, 40],
        (2, 1): [5, 6, 0.9],
        (3, 3): [5] * 3,
        (None, 1): [5] * 3,
    }
    rows = [
        trip(minutes=seconds / 60, pulocationid=src, dolocationid=dst)
        for (src, dst), durations in durations_by_route.items()
        for seconds in durations
    ]
    assert collect_tuples(observed_legs(make_trips_df(spark, rows))) == [(1, 2, 9)]


def test_fastest_paths_match_floyd_warshall(spark):
    rng = random.Random(1)
    legs = {tuple(rng.sample(range(-3, 12), 2)): rng.randint(1, 4) for _ in range(40)}
    legs |= {(50, 51): 1, (51, 52): 1, (50, 52): 2}
    nodes = {node for leg in legs for node in leg}
    shortest = {
        pair: (legs.get(pair, math.inf), 1) for pair in product(nodes, repeat=2)
    }
    for via, src, dst in product(nodes, repeat=3):
        shortest[src, dst] = min(
            shortest[src, dst], tuple(np.add(shortest[src, via], shortest[via, dst]))
        )

    legs_df = create_small_df(
        spark, [(*leg, seconds) for leg, seconds in legs.items()], LEGS_SCHEMA
    )
    assert sorted(collect_tuples(fastest_paths(legs_df))) == sorted(
        (src, dst, *cost, legs.get((src, dst)))
        for (src, dst), cost in shortest.items()
        if src != dst and cost[0] < math.inf
    )


def assert_local_optimum(edges, assignments):
    ids, degrees, labels = map(np.array, zip(*sorted(assignments), strict=True))
    weights = np.zeros((len(ids), len(ids)))
    for src, dst, weight in edges:
        weights[np.searchsorted(ids, src), np.searchsorted(ids, dst)] = weight
    assert list(degrees) == list(weights.sum(1))
    modularity_matrix = (
        weights / weights.sum() - np.outer(degrees, degrees) / weights.sum() ** 2
    )

    def compute_modularity(membership):
        return modularity_matrix[membership[:, None] == membership].sum()

    communities = set(labels)
    assert all(label == ids[labels == label].min() for label in communities)
    moves = (
        np.where(ids == node, label, labels) for node in ids for label in communities
    )
    merges = (np.where(labels == a, b, labels) for a, b in combinations(communities, 2))
    assert (
        max(map(compute_modularity, (*moves, *merges)))
        <= compute_modularity(labels) + 1e-6
    )
    assert compute_modularity(labels) > 0


def test_loosely_connected_cliques_form_separate_communities(spark):
    clique_edges = [
        pair
        for start in (10, 20, 30)
        for pair in combinations(range(start, start + 4), 2)
    ]
    routes = clique_edges * 2 + [(10, 20), (30, 21), (5, 33), (7, 7), (None, 10)]
    edges_df = undirected_edges(make_route_trips_df(spark, routes))
    assignments = sorted(collect_tuples(find_communities(edges_df)))
    assert [row[2] for row in assignments] == [5] + [10] * 4 + [20] * 4 + [5] * 4
    assert_local_optimum(collect_tuples(edges_df), assignments)


@pytest.mark.parametrize(
    "job", [location_flow_rank, fastest_location_paths, location_communities]
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
