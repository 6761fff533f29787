"""Tests for staging, enrichment and marts on a month of edge cases with hand-computed results."""

from datetime import date

import pytest

from farelake.models.incremental import (
    LOCATION_MART,
    DAILY_MART,
    merge_months,
    rebuild_marts,
)
from farelake.models.marts import describe_models, publish_models
from farelake.operators.measures import (
    daily_revenue,
    location_summary,
    order_by_date,
    order_by_trips,
)
from farelake.operators.staging import enrich, rename_trips
from farelake.quality.data_tests import check_not_null
from farelake.warehouse.catalog import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    NAN,
    make_fact_df,
    trip,
    make_trips_df,
    collect_tuples,
    write_tables,
)
from tests.comparing import assert_same_rows


def make_priced_trip(pickup, minutes, distance, origin, fare, tip, total, **overrides):
    amounts = {"fare_amount": fare, "tip_amount": tip, "total_amount": total}
    attributes = {
        "trip_distance": distance,
        "pulocationid": origin,
        "data_year": 2025,
        "data_month": 1,
    }
    return trip(pickup, minutes, **amounts, **attributes, **overrides)


EDGE_CASES = [
    make_priced_trip("2025-01-05 00:00", 10.5, 2, 10, 10, 2, 15),
    make_priced_trip("2025-01-05 00:00", 10.5, 2, 10, 10, 2, 15),
    make_priced_trip("2025-01-05 23:50", 30, 5, 10, 20, 0, 25),
    make_priced_trip("2025-01-11 12:00", -5, 1, 20, 6, None, 8, vendorid=None),
    make_priced_trip(
        "2024-12-31 23:59",
        0,
        4,
        10,
        12,
        3,
        18,
        tpep_dropoff_datetime=None,
        dolocationid=None,
    ),
    make_priced_trip(None, 0, 2, None, 8, 1, -4),
    *(trip(fare_amount=fare) for fare in (0, -10, None, NAN)),
    *(trip(trip_distance=distance) for distance in (0, -1, None, NAN)),
]


def test_enriches_valid_trips(spark):
    enriched_df = make_trips_df(spark, EDGE_CASES)
    assert collect_tuples(enriched_df, *enriched_df.columns[-5:]) == [
        (10.5, 7.5, True, 0, 0),
        (10.5, 7.5, True, 0, 0),
        (30, 5, False, 23, 0),
        (-5, 8, None, 12, 6),
        (None, 4.5, True, 23, 2),
        (None, -2, True, None, None),
    ]


@pytest.mark.parametrize("distance", [0, -1, None, NAN])
def test_revenue_per_mile_is_zero_for_invalid_distance(spark, distance):
    unfiltered_df = rename_trips(make_fact_df(spark, [trip(trip_distance=distance)]))
    assert enrich(unfiltered_df).first().revenue_per_mile == 0


@pytest.mark.parametrize(
    "pickup", ["2025-03-09 01:50", "2025-03-09 02:30", "2024-11-03 01:30"]
)
def test_duration_ignores_dst_transitions(spark, pickup):
    assert make_trips_df(spark, [trip(pickup, 80)]).first().trip_duration_minutes == 80


def test_daily_mart_sorted_by_date(spark):
    assert collect_tuples(
        order_by_date(daily_revenue(make_trips_df(spark, EDGE_CASES)))
    ) == [
        (date(2024, 12, 31), 1, 18, 12, 4, None, 3),
        (date(2025, 1, 5), 3, 55, 40 / 3, 3, 17, 4),
        (date(2025, 1, 11), 1, 8, 6, 1, -5, None),
        (None, 1, -4, 8, 2, None, 1),
    ]


def test_location_mart_sorted_by_trip_count_descending(spark):
    assert collect_tuples(
        order_by_trips(location_summary(make_trips_df(spark, EDGE_CASES)))
    ) == [
        (10, 4, 73, 13, 3.25, 17),
        (20, 1, 8, 6, 1, -5),
        (None, 1, -4, 8, 2, None),
    ]


def test_not_null_checks_count_failures(spark):
    assert collect_tuples(check_not_null(make_trips_df(spark, EDGE_CASES))) == [
        ("vendor_id", 6, 1, False),
        ("pickup_datetime", 6, 1, False),
        ("fare_amount", 6, 0, True),
        ("trip_distance", 6, 0, True),
        ("pickup_location_id", 6, 1, False),
        ("dropoff_location_id", 6, 1, False),
    ]


def test_rerun_overwrites_models_and_registers_them_in_catalog(
    spark, warehouse, tmp_path
):
    for name, rows in (
        ("old", [trip("2020-01-01", pulocationid=99)]),
        ("new", EDGE_CASES),
    ):
        publish_models(warehouse, write_tables(tmp_path / name, yellow_taxi=rows))

    assert collect_tuples(describe_models(warehouse)) == [
        ("staged", "view", 6, 6, 77),
        ("enriched", "view", 6, 6, 77),
        ("daily_revenue", "table", 4, 6, 77),
        ("location_summary", "table", 3, 6, 77),
    ]
    assert (
        spark.sql(
            f"SELECT max(pickup_hour) FROM {warehouse.database}.enriched"
        ).first()[0]
        == 23
    )
    assert spark.sql(f"SELECT * FROM {warehouse.database}.daily_revenue").count() == 4


def assert_marts_match_full_rebuild(warehouse, rows):
    trips_df = make_trips_df(warehouse.spark, rows)
    assert_same_rows(warehouse.table(DAILY_MART.name), daily_revenue(trips_df))
    assert_same_rows(warehouse.table(LOCATION_MART.name), location_summary(trips_df))


def test_month_merge_upserts_late_arriving_trips_and_is_idempotent(spark, warehouse):
    rebuild_marts(warehouse, make_fact_df(spark, EDGE_CASES))
    february_rows = [
        trip("2025-02-01"),
        trip("2025-01-05", data_month=2),
        trip(None, data_month=2),
    ]

    merged_df = merge_months(warehouse, make_fact_df(spark, february_rows), [FEBRUARY])[
        DAILY_MART
    ]
    assert collect_tuples(order_by_date(merged_df), "total_trips", "change") == [
        (1, "unchanged"),
        (4, "updated"),
        (1, "unchanged"),
        (1, "inserted"),
        (2, "updated"),
    ]
    reopened_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_later")
    merge_months(reopened_warehouse, make_fact_df(spark, february_rows), [FEBRUARY])
    assert_marts_match_full_rebuild(reopened_warehouse, EDGE_CASES + february_rows)


@pytest.mark.parametrize(
    "reissue", [[trip(pulocationid=30), trip()], [trip(fare_amount=0)]]
)
def test_reissued_month_replaces_previous_trips(spark, warehouse, reissue):
    february_rows = [trip("2025-02-01")]
    rebuild_marts(warehouse, make_fact_df(spark, EDGE_CASES + february_rows))

    merge_months(warehouse, make_fact_df(spark, reissue), [JANUARY])
    assert_marts_match_full_rebuild(warehouse, reissue + february_rows)
    merge_months(warehouse, make_fact_df(spark, february_rows), [FEBRUARY])
    assert_marts_match_full_rebuild(warehouse, reissue + february_rows)
