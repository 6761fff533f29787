"""Tests that the ML models beat naive baselines on held-out trips without data leakage."""

import math
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from farelake.ml.anomalies import score_anomalies, trip_anomaly_scores
from farelake.ml.duration import (
    fit_duration_model,
    predict_minutes,
    predict_trip_duration,
)
from farelake.ml.fare import predict_fare
from farelake.ml.forecast import forecast_location_demand, forecast_week
from farelake.ml.profiles import (
    cluster_location_profiles,
    cluster_profiles,
    build_hourly_profiles,
)
from farelake.ml.tipping import predict_tipping
from farelake.sources.tables import read_trips
from tests import awkward
from tests.builders import trip, make_trips_df, collect_tuples, write_tables

PREDICTORS = [predict_trip_duration, predict_fare, predict_tipping]


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_error_vs_median_baseline(actual, predicted):
    """Return MAE relative to predicting the median, the strongest constant baseline."""
    return (actual - predicted).abs().mean() / (actual - actual.median()).abs().mean()


def test_duration_model_beats_median_baseline(spark, usual_data):
    result_pdf = to_pandas(predict_trip_duration(spark, usual_data))
    assert (
        compute_error_vs_median_baseline(
            result_pdf.actual_minutes, result_pdf.predicted_minutes
        )
        < 0.5
    )


def test_fare_model_beats_median_baseline(spark, usual_data):
    result_pdf = to_pandas(predict_fare(spark, usual_data).where("fare_amount <= 500"))
    assert (
        compute_error_vs_median_baseline(
            result_pdf.fare_amount, result_pdf.predicted_fare
        )
        < 0.5
    )


def test_tipping_model_meets_auc_threshold_and_is_calibrated(spark, usual_data):
    result_pdf = to_pandas(predict_tipping(spark, usual_data))
    num_positive = result_pdf.tipped.sum()
    num_negative = (~result_pdf.tipped).sum()
    auc = (
        result_pdf.tip_probability.rank()[result_pdf.tipped].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert auc > 0.68
    assert result_pdf.tip_probability.mean() == pytest.approx(
        result_pdf.tipped.mean(), abs=0.03
    )


@pytest.mark.parametrize("predict", PREDICTORS)
def test_predictors_handle_edge_cases_without_label_leakage(spark, tmp_path, predict):
    train_rows = awkward.generate_fact_rows(size=500, infinities=True)
    unseen_features = {"pulocationid": 777, "dolocationid": -888, "trip_distance": 1e9}
    label_sets = [{"minutes": 2, "tip_amount": 0}, {"minutes": 170, "tip_amount": 9}]
    if predict is predict_fare:
        label_sets[1]["fare_amount"] = 400

    predictions = []
    for index, labels in enumerate(label_sets):
        test_rows = [
            trip("2025-04-01", **features, **labels)
            for features in ({"pulocationid": 1}, unseen_features)
        ]
        data_dir = write_tables(
            tmp_path / str(index), yellow_taxi=train_rows + test_rows
        )
        predictions.append(
            sorted(row[-1] for row in predict(spark, data_dir).collect())
        )
    assert len(predictions[0]) == 2 and all(
        0 < value < math.inf for value in predictions[0]
    )
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-6)


@pytest.mark.parametrize(
    ("predict", "expected"), list(zip(PREDICTORS, [10, 10, 1], strict=True))
)
def test_predictors_fit_single_row_and_return_null_without_training_data(
    spark, tmp_path, predict, expected
):
    single_train_dir = write_tables(
        tmp_path / "one", yellow_taxi=[trip("2024-12-01"), trip()]
    )
    empty_train_dir = write_tables(tmp_path / "none", yellow_taxi=[trip()])
    assert [row[-1] for row in predict(spark, single_train_dir).collect()] == [
        pytest.approx(expected)
    ]
    assert [row[-1] for row in predict(spark, empty_train_dir).collect()] == [None]


@pytest.mark.parametrize(
    "job",
    [
        *PREDICTORS,
        forecast_location_demand,
        cluster_location_profiles,
        trip_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_known_locations_get_distinct_weights_and_unseen_get_neutral_weight(spark):
    minutes_by_location = {10: 4, 11: 16, 10 + 271 * 2**40: 64}
    train_rows = [
        trip(minutes=minutes, pulocationid=location)
        for location, minutes in minutes_by_location.items()
    ]
    test_df = make_trips_df(
        spark,
        [trip(pulocationid=location) for location in (*minutes_by_location, 281, 282)],
    )
    result_df = predict_minutes(
        fit_duration_model(make_trips_df(spark, train_rows)), test_df
    )
    expected = minutes_by_location | {281: 16, 282: 16}
    assert dict(
        collect_tuples(result_df, "pickup_location_id", "predicted_minutes")
    ) == pytest.approx(expected, rel=0.01)


def test_forecast_is_robust_to_missing_month(spark):
    january_rows = [
        trip(datetime(2025, 1, day)) for day in range(1, 32) for _ in range(20)
    ]
    sparse_february_rows = [trip(datetime(2025, 2, day)) for day in range(1, 29)]
    result_df = forecast_week(
        make_trips_df(spark, january_rows + sparse_february_rows), date(2025, 3, 25)
    )
    assert [row.forecast_trips for row in result_df.collect()] == pytest.approx(
        [20] * 7
    )


def test_forecast_beats_previous_week_baseline(spark, usual_data):
    result_pdf = to_pandas(forecast_location_demand(spark, usual_data))
    assert set(result_pdf.groupby("pickup_location_id").size()) == {7}
    squared_error = ((result_pdf.forecast_trips - result_pdf.actual_trips) ** 2).sum()
    assert (
        squared_error
        < 0.8 * ((result_pdf.week_before_trips - result_pdf.actual_trips) ** 2).sum()
    )


def test_forecast_uses_only_historical_data(spark):
    history_rows = [
        trip("2025-01-18"),
        trip("2025-01-24 23:59"),
        trip("1001-01-01", pulocationid=5),
    ]
    future_rows = [trip("2025-01-25")] * 3 + [
        trip("2025-02-01"),
        trip("2025-01-26", pulocationid=6),
    ]

    def run_forecast(rows):
        return sorted(
            collect_tuples(forecast_week(make_trips_df(spark, rows), date(2025, 1, 25)))
        )

    result = run_forecast(history_rows + future_rows)
    assert [row[:4] for row in result if any(row[2:4])] == [
        (10, date(2025, 1, 25), 3, 1),
        (10, date(2025, 1, 31), 0, 1),
    ]
    assert len(result) == 14 and all(0 <= row[4] < math.inf for row in result)
    assert [row[4] for row in result] == [row[4] for row in run_forecast(history_rows)]


def test_profiles_are_assigned_to_nearest_centroid(spark, usual_data):
    clusters_df = cluster_location_profiles(spark, usual_data)
    profiles_df = build_hourly_profiles(read_trips(spark, usual_data)).select(
        "pickup_location_id", "profile"
    )
    result_pdf = to_pandas(clusters_df.join(profiles_df, "pickup_location_id"))
    profiles = np.stack(result_pdf.profile)
    cluster_ids = result_pdf.groupby("cluster_id").pickup_location_id.min()
    assert len(cluster_ids) == 4 and list(cluster_ids) == list(cluster_ids.index)

    centroids = np.stack(
        [
            profiles[result_pdf.cluster_id == cluster_id].mean(0)
            for cluster_id in cluster_ids
        ]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(1)
    assert result_pdf.centre_distance.to_numpy() == pytest.approx(min_distances)
    assert (min_distances**2).sum() < 0.5 * ((profiles - profiles.mean(0)) ** 2).sum()
    assert list(result_pdf.peak_hour) == list(profiles.argmax(1))


@pytest.mark.parametrize("hours", [[7] * 3, [7, 7, 8], [7] * 20 + [8, 9, 10]])
def test_cluster_count_matches_distinct_profile_count(spark, hours):
    rows = [
        trip(datetime(2025, 1, 1, hour), pulocationid=n) for n, hour in enumerate(hours)
    ]
    profiles_df = build_hourly_profiles(
        make_trips_df(spark, rows * 50 + [trip(pulocationid=99)] * 49)
    )
    result_df = cluster_profiles(profiles_df).orderBy("pickup_location_id")
    assert collect_tuples(result_df, "cluster_id", "centre_distance") == [
        (hours.index(h), 0) for h in hours
    ]


def test_injected_anomalies_get_high_scores_and_expected_reasons(spark, usual_data):
    normal_rows = pq.read_table(f"{usual_data}/yellow_taxi.parquet").to_pylist()
    anomalies = {
        "fare_for_distance": {"fare_amount": 900, "total_amount": 905},
        "duration_for_distance": {"minutes": 900},
        "total_for_fare": {"total_amount": 700},
        "clock": {"pickup": "1999-01-08 12:00", "data_year": 2025},
    }
    injected_rows = [
        trip(vendorid=100 + n, **overrides)
        for n, overrides in enumerate(anomalies.values())
    ]
    trips_df = make_trips_df(spark, normal_rows + injected_rows)

    result_pdf = to_pandas(score_anomalies(trips_df))
    assert (
        len(result_pdf) == trips_df.count()
        and result_pdf.anomaly_score.between(0, 100).all()
    )
    injected_pdf = result_pdf[result_pdf.vendor_id >= 100].sort_values("vendor_id")
    assert list(injected_pdf.main_reason) == list(anomalies)
    assert (injected_pdf.anomaly_score > result_pdf.anomaly_score.quantile(0.98)).all()
