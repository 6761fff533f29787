"""Predict tip probability for card-paid trips with logistic regression on categorical features.

Other payment types are excluded because cash tips are not recorded.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from farelake.functions.numbers import value_band
from farelake.functions.trips import pickup_hour
from farelake.ml.holdout import split_train_test, latest_month, add_null_prediction
from farelake.ml.linear import Features, Weights
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_fact, read_trips

CARD_PAYMENT_TYPE = 1
INPUT_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    *ROUTE_KEY,
    "trip_distance",
    "fare_amount",
)

RIDGE = 0.02


def _build_features() -> Features:
    return Features(
        {
            "vendor": col("vendor_id"),
            "hour": pickup_hour(),
            "origin": col("pickup_location_id"),
            "destination": col("dropoff_location_id"),
            "distance_band": value_band("trip_distance", resolution=3),
            "fare_band": value_band("fare_amount", resolution=6),
        }
    )


def fit_tipping_model(trips: DataFrame) -> Weights | None:
    """Fit the model on enriched trips with a known tip. Return None if `trips` is empty."""
    estimator = LogisticRegression(family="binomial", regParam=RIDGE)
    label = col("tipped_amount").cast("double")
    return _build_features().fit(estimator, trips, label, keep_apart=label)


def score_tipping(model: Weights | None, trips: DataFrame) -> DataFrame:
    """Add `tip_probability` to `trips`. Requires `INPUT_COLUMNS`, any of which may be null."""
    if model is None:
        return add_null_prediction(trips, "tip_probability")
    log_odds_df = _build_features().with_score(model, trips, "tip_probability")
    return log_odds_df.withColumn(
        "tip_probability", 1 / (1 + exp(-col("tip_probability")))
    )


def predict_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months and score the latest month's card-paid trips."""
    labeled_df = read_trips(spark, data_dir).filter(
        f"payment_type = {CARD_PAYMENT_TYPE} AND tip_amount IS NOT NULL"
    )
    train_df, test_df = split_train_test(
        labeled_df, latest_month(read_fact(spark, data_dir))
    )
    scoring_df = test_df.selectExpr(*INPUT_COLUMNS, "tipped_amount AS tipped")
    return score_tipping(fit_tipping_model(train_df), scoring_df)
