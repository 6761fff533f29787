"""Boundary tests for each report, using small inputs with hand-computed results."""

import math
from datetime import date, datetime
from itertools import count

import pytest

from farelake.analytics import demand, fleet, refunds, revenue, routes
from farelake.functions.numbers import cents
from farelake.quality import (
    cleaning,
    completeness,
    data_tests,
    drift,
    outliers,
    profile,
    vendors,
)
from farelake.runtime.frames import create_small_df
from farelake.schemas import LEDGER, ZONE
from farelake.warehouse import lookups
from tests.builders import NAN, refund_of, trip, write_tables

MICROSECOND_IN_MINUTES = 1 / 60_000_000
ZONES = [
    (10, "North", "Hill", "Core"),
    (20, "North", "Hill", "Airports"),
    (30, None, None, None),
]


def parse_timestamp(text):
    return datetime.fromisoformat(text)


def make_route_trip(origin, destination, *time_args, **overrides):
    return trip(*time_args, pulocationid=origin, dolocationid=destination, **overrides)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a report on fact rows and returns sorted tuples, nulls last."""
    run_ids = count()

    def run_report(report, rows, **tables):
        zones = [dict(zip(ZONE.names, zone, strict=True)) for zone in ZONES]
        data_dir = tmp_path / str(next(run_ids))
        result_df = report(
            spark, write_tables(data_dir, yellow_taxi=rows, taxi_zones=zones, **tables)
        )
        rounded_rows = [
            tuple(
                round(value, 10) if isinstance(value, float) else value for value in row
            )
            for row in result_df.collect()
        ]
        return sorted(
            rounded_rows, key=lambda row: [(value is None, value) for value in row]
        )

    return run_report


def test_borough_rollup_averages_over_trips_at_every_level(run):
    rows = [
        trip(fare_amount=4),
        trip(fare_amount=4),
        trip("2025-02-01", fare_amount=16),
    ]
    rows += [
        trip(pulocationid=location, total_amount=None) for location in (30, 99, None)
    ]
    assert run(revenue.borough_revenue_rollup, rows) == [
        ("all", None, None, None, 6, 36, 9, 2, 10),
        ("borough", "North", None, None, 3, 36, 8, 2, 10),
        ("borough", "Unknown", None, None, 3, None, 10, 2, 10),
        ("month", "North", 2025, 1, 2, 24, 4, 2, 10),
        ("month", "North", 2025, 2, 1, 12, 16, 2, 10),
        ("month", "Unknown", 2025, 1, 3, None, 10, 2, 10),
    ]


def test_revenue_trend_uses_calendar_day_window_and_resets_running_total_monthly(run):
    totals = {"2025-01-25": 1, "2025-01-26": 10, "2025-01-31": None, "2025-02-01": 100}
    rows = [trip(day, total_amount=total) for day, total in totals.items()]
    assert run(
        revenue.daily_revenue_trend, [*rows, trip(None), trip(pulocationid=None)]
    ) == [
        (10, date(2025, 1, 25), 1, 1, 1, 1, None),
        (10, date(2025, 1, 26), 1, 10, 11, 11, None),
        (10, date(2025, 1, 31), 1, 0, 11, 11, None),
        (10, date(2025, 2, 1), 1, 100, 110, 100, 1),
    ]


def test_tied_values_share_a_decile(run):
    rows = [trip(total_amount=total) for total in (-2, 4, 4, 4, 6, None, math.inf)]
    assert run(revenue.revenue_per_mile_deciles, rows) == [
        (1, 1, -1, -1, -2, 2),
        (3, 3, 2, 2, 12, 2),
        (9, 1, 3, 3, 6, 2),
    ]


def test_missing_tip_is_not_treated_as_zero(run):
    rows = [trip(tip_amount=tip) for tip in (3, 0, None)]
    rows += [trip(payment_type=None, tip_amount=NAN)]
    assert run(revenue.tipping_by_payment_type, rows) == [
        (1, 12, 3, 0.75, 1, 0.5, 3, 0.3),
        (None, 12, 1, 0.25, 0, None, None, None),
    ]


def test_each_refund_cancels_at_most_one_trip(run):
    undated_trip = trip(None, vendorid=None)
    rows = [trip()] * 3 + [refund_of(trip(), data_month=6)] * 2
    rows += [refund_of(trip(), total_amount=-1)]
    rows += [
        undated_trip,
        refund_of(undated_trip),
        refund_of(undated_trip),
        refund_of(trip("2025-01-11")),
    ]
    assert run(refunds.cancel_refunded_trips, rows) == [
        (date(2025, 1, 10), 3, 2, 36, 12),
        (None, 1, 1, 12, 0),
    ]


def test_demand_covers_every_hour_of_week_and_speed_requires_positive_duration(run):
    rows = [trip("2025-01-05 23:59:59.999999", minutes) for minutes in (10, 30, 0, -5)]
    result = run(demand.hour_weekday_demand, [*rows, trip(None)])
    assert [row[:2] for row in result] == [
        (day, hour) for day in range(7) for hour in range(24)
    ]
    assert result[23] == (0, 23, 4, 48, 6, 8) and result[24] == (
        1,
        0,
        0,
        None,
        None,
        None,
    )


def test_ties_share_a_rank_and_growth_is_null_after_missing_month(run):
    rows = [trip("2024-12-31", pulocationid=location) for location in (1, 1, 2, 2, 3)]
    rows += [trip(pulocationid=3)] * 3 + [
        trip("2025-02-01", pulocationid=1, data_month=1)
    ]
    assert run(demand.location_monthly_growth, rows) == [
        (1, date(2024, 12, 1), 2, 1, None, None, None),
        (1, date(2025, 2, 1), 1, 1, None, None, None),
        (2, date(2024, 12, 1), 2, 1, None, None, None),
        (3, date(2024, 12, 1), 1, 3, None, None, None),
        (3, date(2025, 1, 1), 3, 1, 1, 3, 2),
    ]


def test_route_summary_includes_reverse_route_trip_count(run):
    location_pairs = [(10, 20), (10, 20), (20, 10), (10, 10), (10, 99), (10, None)]
    assert run(
        routes.route_summary, [make_route_trip(*route) for route in location_pairs]
    ) == [
        (10, 10, "Hill", "Hill", 1, 12, 10, 2, 10, 1),
        (10, 20, "Hill", "Hill", 2, 24, 10, 2, 10, 1),
        (10, 99, "Hill", None, 1, 12, 10, 2, 10, 0),
        (20, 10, "Hill", "Hill", 1, 12, 10, 2, 10, 2),
    ]


def test_top_destinations_breaks_ties_by_id_and_computes_shares_before_limit(run):
    rows = [
        make_route_trip(10, destination) for destination in (50, 50, 40, 30, 10, None)
    ]
    assert run(routes.top_destinations, rows) == [
        (10, 12, 1, 50, 2, 0.4),
        (10, 12, 2, 10, 1, 0.2),
        (10, 12, 3, 30, 1, 0.2),
    ]


def test_percentiles_interpolate_and_weekend_starts_at_midnight(run):
    rows = [trip("2025-01-10 23:59:59", minutes) for minutes in (10, 20, 120, 0)]
    assert run(routes.route_duration_percentiles, [*rows, trip("2025-01-11", 7)]) == [
        (10, 20, False, 3, 20, 100, 118),
        (10, 20, True, 1, 7, 7, 7),
    ]


def test_route_is_flagged_when_majority_of_post_launch_trips_pay_congestion_fee(run):
    before = "2025-01-04 23:59:59.999999"
    after = "2025-01-05"
    rows = [
        make_route_trip(1, 2, before),
        make_route_trip(3, 4, before),
        make_route_trip(5, 6, after),
    ]
    rows += [
        make_route_trip(1, 2, after, 4 + 4 * n, cbd_congestion_fee=n or None)
        for n in (0, 1)
    ]
    rows += [
        make_route_trip(3, 4, after, 20, cbd_congestion_fee=fee) for fee in (1, 1, 0)
    ]
    assert run(routes.congestion_fee_impact, rows) == [
        (False, "after", 1, 2, 1, 12, 3),
        (False, "before", 1, 1, 0, 12, 5),
        (True, "after", 1, 3, 2, 12, 10),
        (True, "before", 1, 1, 0, 12, 5),
    ]


def test_cumulative_net_flow_resets_at_midnight(run):
    rows = [
        make_route_trip(1, 2, "2025-01-10 22:00", 0),
        make_route_trip(1, 2, "2025-01-10 23:50", 10),
    ]
    assert run(
        fleet.location_hourly_net_flow, [*rows, trip(minutes=-MICROSECOND_IN_MINUTES)]
    ) == [
        (1, parse_timestamp("2025-01-10 22:00"), 1, 0, -1, -1),
        (1, parse_timestamp("2025-01-10 23:00"), 1, 0, -1, -2),
        (2, parse_timestamp("2025-01-10 22:00"), 0, 1, 1, 1),
        (2, parse_timestamp("2025-01-11 00:00"), 0, 1, 1, 1),
    ]


def test_back_to_back_trips_are_not_concurrent(run):
    rows = [
        trip("2025-01-10 12:00"),
        trip("2025-01-10 12:10"),
        trip("2025-01-10 12:05", 0),
    ]
    rows += [
        trip("2025-01-11 12:00", 10 + MICROSECOND_IN_MINUTES),
        trip("2025-01-11 12:10"),
    ]
    rows += [trip("2025-01-12 23:55")] * 2 + [trip("2025-01-13 09:00")]
    assert run(fleet.peak_concurrent_trips, rows) == [
        (date(2025, 1, 10), 2, 1, parse_timestamp("2025-01-10 12:00")),
        (date(2025, 1, 11), 2, 2, parse_timestamp("2025-01-11 12:10")),
        (date(2025, 1, 12), 2, 2, parse_timestamp("2025-01-12 23:55")),
        (date(2025, 1, 13), 1, 2, parse_timestamp("2025-01-13 00:00")),
    ]


def test_pickup_wait_is_strictly_positive_and_at_most_one_hour(run):
    arrivals = [
        make_route_trip(1, 2, "2025-01-10 11:00", minutes)
        for minutes in (70 - MICROSECOND_IN_MINUTES, 70, 110, 130)
    ]
    assert run(
        fleet.next_pickup_wait, [*arrivals, make_route_trip(2, 3, "2025-01-10 13:10")]
    ) == [
        (2, 12, 3, 2, 40, 60),
        (2, 13, 1, 0, None, None),
        (3, 13, 1, 0, None, None),
    ]


def test_trips_exactly_five_minutes_apart_are_shareable(run):
    rows = [trip("2025-01-31 23:58")] * 2 + [trip("2025-01-31 23:58", vendorid=None)]
    rows += [trip("2025-02-01 00:03"), trip("2025-02-01 00:08:00.000001")]
    rows += [trip("2025-02-01 00:03", dolocationid=30)]
    assert run(fleet.shareable_trips, rows) == [(10, 5, 3, 3, 0.6)]


def test_column_profile_distinguishes_missing_from_unusual_values(run):
    values = [("N", 1), ("n", -3), (" ", 1), ("", NAN), (None, None)]
    rows = [trip(store_and_fwd_flag=flag, fare_amount=fare) for flag, fare in values]
    column_stats = {row[2]: row[3:] for row in run(profile.profile_trip_columns, rows)}
    assert len(column_stats) == 20 and column_stats["extra"] == (
        5,
        5,
        0,
        None,
        None,
        None,
    )
    assert column_stats["store_and_fwd_flag"] == (5, 2, 3, None, None, None)
    assert column_stats["fare_amount"] == (5, 2, 2, -3, 1, round(-1 / 3, 10))


def test_cents_rounds_decimal_representation_half_away_from_zero(spark):
    expected = {
        10.075: 1008,
        2.675: 268,
        1.005: 101,
        -0.125: -13,
        0.0049: 0,
        -7.26: -726,
    }
    amounts_df = create_small_df(
        spark, zip([*expected, math.inf, NAN]), "amount double"
    )
    assert [row[0] for row in amounts_df.select(cents("amount")).collect()] == [
        *expected.values(),
        *[None] * 2,
    ]


def test_fare_audit_compares_whole_cents_and_handles_large_amounts(run):
    rows = [
        trip(total_amount=total) for total in (12.004, 12.005, 11.5, math.inf, None)
    ]
    rows += [trip(extra=NAN), trip(fare_amount=1e17, total_amount=1e17)]
    assert run(vendors.fare_component_audit, rows) == [(2025, 1, 1, 7, 2, 1, 2, 1, 250)]


def test_scorecard_treats_trips_at_thresholds_as_valid(run):
    valid_rows = [
        trip(minutes=360),
        trip(minutes=60, trip_distance=100),
        trip("2025-01-31 23:59:59"),
    ]
    invalid_rows = [
        trip(minutes=360 + MICROSECOND_IN_MINUTES),
        trip(minutes=0),
        trip(minutes=60, trip_distance=100.001),
    ]
    invalid_rows += [
        trip(None, dolocationid=99),
        trip("2025-02-01", data_month=1, pulocationid=None),
    ]
    assert run(vendors.vendor_quality_scorecard, valid_rows + invalid_rows) == [
        (2025, 1, 1, 8, 1, 2, 1, 2, 1, 3, 0.375)
    ]


def test_reporting_gap_must_exceed_six_hours(run):
    times = [
        "2025-01-31 12:00",
        "2025-01-31 18:00",
        "2025-02-01 00:00:00.0036",
        "2025-02-01 06:00",
    ]
    rows = [
        *map(trip, times),
        trip("2025-01-31 21:00", data_month=2),
        trip(vendorid=None),
    ]
    assert run(vendors.vendor_reporting_gaps, rows) == [
        (1, parse_timestamp(times[1]), parse_timestamp(times[2]), 6.000001)
    ]


def test_fare_at_iqr_threshold_is_not_an_outlier(run):
    fares = [3.99, 4, 10, 10, 11, 11, 12, 12, 18, 18.01]
    rows = [trip(fare_amount=fare) for fare in fares]
    rows += [make_route_trip(1, 2, fare_amount=fare) for fare in [10] * 8 + [500]]
    assert [row[4:] for row in run(outliers.route_fare_outliers, rows)] == [
        (399, 1000, 1200),
        (1801, 1000, 1200),
    ]


def test_daily_volume_at_50_or_150_percent_of_baseline_is_normal(run):
    daily_counts = dict.fromkeys(range(1, 22), 4) | {22: 2, 23: 1, 24: 6, 25: 7}
    rows = [
        trip(datetime(2025, 2, day))
        for day, trip_count in daily_counts.items()
        for _ in range(trip_count)
    ]
    result = run(outliers.daily_volume_anomalies, rows)
    assert len(result) == 28 and [row[1:] for row in result[20:26]] == [
        (4, None, None),
        (2, 4, "normal"),
        (1, 4, "low"),
        (6, 4, "normal"),
        (7, 4, "high"),
        (0, 4, "low"),
    ]


def test_drift_skips_missing_months_and_handles_tied_values(run):
    rows = [trip("2024-11-01", fare_amount=fare) for fare in (1, 2, 2, 3)]
    rows += [trip(fare_amount=fare, total_amount=None) for fare in (2, 9)]
    assert run(drift.monthly_distribution_drift, rows) == [
        ("duration", 2025, 1, 2024, 11, 2, 0),
        ("fare_amount", 2025, 1, 2024, 11, 2, 0.5),
        ("trip_distance", 2025, 1, 2024, 11, 2, 0),
    ]


def test_repartitioning_by_pickup_month_reports_lag_in_calendar_months(run):
    pickups = ["2024-12-31 23:59:59", "2025-01-01", "2025-01-01", "2077-01-01", None]
    rows = [
        trip(pickup, data_year=2025, data_month=1, fare_amount=-1) for pickup in pickups
    ]
    assert [row[2:] for row in run(cleaning.refile_stray_trips, rows)] == [
        (2024, 12, 1, 1),
        (2025, 1, 2, 0),
        (2077, 1, 1, -624),
        (None, None, 1, None),
    ]


def test_month_completeness_increases_with_late_arriving_data(run):
    rows = [trip("2025-02-01", data_month=month) for month in (1, 2, 2)]
    rows += [trip("2025-02-01", data_month=5, total_amount=None), trip(None)]
    assert run(completeness.revenue_completeness, rows) == [
        (date(2025, 2, 1), 0, 3, 36, 36, 0.75),
        (date(2025, 2, 1), 3, 1, 0, 36, 1),
    ]


def test_staging_rules_accept_boundary_values_and_nulls(run):
    boundary_row = trip(minutes=0, payment_type=5, tip_amount=0, total_amount=10)
    null_row = make_route_trip(
        None, None, None, payment_type=0, passenger_count=NAN, total_amount=None
    )
    invalid_row = make_route_trip(
        98,
        99,
        minutes=-MICROSECOND_IN_MINUTES,
        payment_type=6,
        passenger_count=0,
        tip_amount=-0.01,
    )
    result = run(
        data_tests.staging_rule_tests,
        [boundary_row, null_row, invalid_row | {"total_amount": 9.99}],
    )
    assert result == [(rule, 3, 1, False) for rule in sorted(data_tests.RULES)]


def test_preview_sorts_nulls_last_and_gives_ties_distinct_row_numbers(run):
    rows = [trip(None), trip(vendorid=None), trip(total_amount=NAN), trip(), trip()]
    result = run(
        lookups.preview_trips, [*rows, trip("2025-01-09", vendorid=9, fare_amount=0)]
    )
    assert [(row[2], row[3], row[5]) for row in result] == [
        (1, 9, 12),
        (2, 1, 12),
        (3, 1, 12),
        (4, 1, None),
        (5, None, 12),
    ]


def test_time_range_lookup_includes_start_and_excludes_end(run):
    times = [
        "2024-12-27 23:59:59.999999",
        "2024-12-28",
        "2024-12-31 23:59:59.999999",
        "2025-01-01",
    ]
    rows = [trip(times[0]), trip(times[1], payment_type=3, trip_distance=NAN)]
    rows += [
        trip(times[2], data_year=2025, data_month=1),
        trip(times[3], dolocationid=None),
    ]
    assert run(lookups.clustered_trip_lookups, rows) == [
        (
            "dropoff_location",
            3,
            4,
            parse_timestamp(times[0]),
            parse_timestamp(times[2]),
        ),
        ("month", 2, 4, parse_timestamp(times[2]), parse_timestamp(times[3])),
        ("payment_type", 1, None, parse_timestamp(times[1]), parse_timestamp(times[1])),
        ("pickup_location", 0, None, None, None),
        ("pickup_time", 2, 2, parse_timestamp(times[1]), parse_timestamp(times[2])),
    ]
