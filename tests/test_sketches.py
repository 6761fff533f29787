"""Tests that sketch estimates meet their error bounds and sampling is unbiased and deterministic."""

import math
from collections import Counter

import numpy as np
import pytest

from farelake.runtime.frames import union_all
from farelake.schemas import ROUTE_KEY
from farelake.sketches.amounts import (
    approx_fare_quantiles,
    estimate_quantiles,
    sketch_amounts,
)
from farelake.sketches.route_counts import (
    approx_distinct_routes,
    approx_heavy_routes,
    find_heavy_routes,
)
from farelake.sketches.sample import (
    DETAIL_COLUMNS,
    STRATUM_KEY,
    draw_stratified_sample,
    stratified_trip_sample,
)
from farelake.sources.tables import read_trips
from tests.builders import trip, make_trips_df, collect_tuples


@pytest.fixture(params=["usual_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles_close(trips_df, estimates_df):
    amounts_by_location = {}
    for location, amount in collect_tuples(
        trips_df.dropna(subset="total_amount"), ROUTE_KEY[0], "total_amount"
    ):
        amounts_by_location.setdefault(location, []).append(amount)
    estimates = collect_tuples(estimates_df)
    assert Counter(row[:2] for row in estimates) == Counter(
        (k, len(v)) for k, v in amounts_by_location.items()
    )
    for location, row_count, *quantiles in estimates:
        amounts = np.array(amounts_by_location[location])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (amounts < estimate).sum() <= (probability + 0.02) * row_count + 1
            assert (amounts <= estimate).sum() >= (probability - 0.02) * row_count - 1


def test_sketch_size_is_bounded_for_high_volume_location(spark):
    trips_df = spark.range(200_000).selectExpr(
        "1L AS pickup_location_id",
        "2025 AS data_year",
        "id % 3 + 1 AS data_month",
        "exp(randn(1)) * (id % 3 + 1) AS total_amount",
    )
    sketches_df = sketch_amounts(trips_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 25_000
    assert_quantiles_close(trips_df, estimate_quantiles(sketches_df))


def assert_heavy_routes_found(trips_df, report_df):
    exact_counts = Counter(collect_tuples(trips_df.select(*ROUTE_KEY).dropna()))
    estimates = {
        (origin, destination): stats
        for origin, destination, *stats in collect_tuples(report_df)
    }
    total_trips = exact_counts.total()
    assert {
        route for route, n in exact_counts.items() if n >= 0.002 * total_trips
    } <= set(estimates)
    for route, (estimate, reported_total) in estimates.items():
        assert (
            reported_total == total_trips and exact_counts[route] >= 0.001 * total_trips
        )
        assert abs(estimate - exact_counts[route]) <= 0.001 * total_trips


def test_finds_heavy_hitters_when_route_cardinality_exceeds_sketch_capacity(spark):
    def make_routes_df(row_count, origin_expr, destination_expr):
        return (
            spark.range(row_count)
            .selectExpr(origin_expr, destination_expr)
            .toDF(*ROUTE_KEY)
        )

    heavy_df = make_routes_df(6300, "id % 10", "-1L")
    below_threshold_df = make_routes_df(3000, "id % 10", "-2L")
    trips_df = union_all(
        [heavy_df, make_routes_df(300_000, "id", "id"), below_threshold_df]
    )
    assert_heavy_routes_found(trips_df, find_heavy_routes(trips_df))


def test_weighted_sample_approximates_population_proportions(spark, usual_data):
    conditions = ["day(pickup_datetime) < 16", "fare_amount > 17", "vendor_id = 2"]
    proportion_exprs = [
        f"sum(if({condition}, weight, 0)) / sum(weight)" for condition in conditions
    ]
    trips_df = read_trips(spark, usual_data).selectExpr("*", "1 AS weight")
    estimates = (
        stratified_trip_sample(spark, usual_data).selectExpr(*proportion_exprs).first()
    )
    assert list(estimates) == pytest.approx(
        list(trips_df.selectExpr(*proportion_exprs).first()), abs=0.06
    )


def test_duplicate_and_unique_trips_have_equal_sampling_probability(spark):
    fares = [1, 1, 1, 2, 3]
    rows = [
        trip(pulocationid=location, fare_amount=fare)
        for location in range(2000)
        for fare in fares
    ]
    sample_counts = Counter(
        row.fare_amount
        for row in draw_stratified_sample(make_trips_df(spark, rows)).collect()
    )
    assert [sample_counts[fare] / 2000 for fare in (1, 2, 3)] == pytest.approx(
        [0.6, 0.2, 0.2], abs=0.04
    )
