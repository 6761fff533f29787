"""Predict trip duration from distance, pickup and dropoff locations, and pickup time.

Traffic and location have multiplicative effects, so this is a ridge regression on log duration.
"""

import math
from itertools import pairwise

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, log

from farelake.functions.missing import is_finite
from farelake.functions.numbers import clamp, value_band
from farelake.functions.trips import has_route, is_weekend, pickup_hour
from farelake.ml.holdout import split_train_test, latest_month, add_null_prediction
from farelake.ml.linear import Features, Weights
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_fact, read_trips

PLAUSIBLE_MINUTES = (1.0, 180.0)

# Knots in miles. Log duration is piecewise linear in log distance, and flat outside this range.
DISTANCE_KNOTS = (0.1, 0.5, 1, 2, 4, 8, 16, 64)

RIDGE = 0.002


def _build_features() -> Features:
    log_miles = log("trip_distance")
    distance_segments = {
        f"stretch_{index}": clamp(log_miles, math.log(low), math.log(high))
        for index, (low, high) in enumerate(pairwise(DISTANCE_KNOTS))
    }
    categorical_features = {
        "origin": col("pickup_location_id"),
        "destination": col("dropoff_location_id"),
        "traffic_hour": pickup_hour() + is_weekend().cast("int") * 24,
    }
    return Features(categorical_features, distance_segments)


def fit_duration_model(trips: DataFrame) -> Weights | None:
    """Fit the model on enriched trips with positive durations. Return None for empty input."""
    estimator = LinearRegression(regParam=RIDGE)
    distance_band = value_band("trip_distance", resolution=8)
    return _build_features().fit(
        estimator, trips, log("trip_duration_minutes"), distance_band
    )


def predict_minutes(model: Weights | None, trips: DataFrame) -> DataFrame:
    """Add `predicted_minutes` to trips that have a pickup time, a route and a distance."""
    if model is None:
        return add_null_prediction(trips, "predicted_minutes")
    log_predictions = _build_features().with_score(model, trips, "predicted_minutes")
    minutes = clamp(exp("predicted_minutes"), *PLAUSIBLE_MINUTES)
    return log_predictions.withColumn("predicted_minutes", minutes)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier months and predict trip durations for the latest month."""
    valid_trips = read_trips(spark, data_dir).filter(
        has_route()
        & is_finite("trip_distance")
        & col("trip_duration_minutes").between(*PLAUSIBLE_MINUTES)
    )
    training, test = split_train_test(
        valid_trips, latest_month(read_fact(spark, data_dir))
    )
    test_inputs = test.selectExpr(
        "pickup_datetime",
        *ROUTE_KEY,
        "trip_distance",
        "trip_duration_minutes AS actual_minutes",
    )
    return predict_minutes(fit_duration_model(training), test_inputs)
