"""Predict a fare before the ride, using only the pickup and dropoff locations and pickup time.

The prediction is a product of factors fitted from coarse to fine. Each is fitted to the residuals
of the previous ones and shrunk towards 1 where trips are few. An unseen route therefore falls back
to its endpoints, and an unknown location to the citywide mean. Trips are scanned once and
aggregated by route and hour, and the model is a small set of lookup tables.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit, log

from farelake.functions.missing import is_finite
from farelake.functions.numbers import clamp
from farelake.functions.trips import has_pickup, has_route, is_weekend, pickup_hour
from farelake.ml.holdout import split_train_test, latest_month, add_null_prediction
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_fact, read_trips

# Fares are clamped to this range so that meter errors cannot dominate a prediction.
PLAUSIBLE_FARES = (1.0, 500.0)

# Maps each factor's key to its shrinkage: the trip count at which its effect is halved.
FACTORS = {
    ("is_local", "one_end"): 3.0,
    ("is_local", "other_end"): 3.0,
    ("one_end", "other_end"): 0.1,
    ("is_weekend", "hour"): 20.0,
}


class FareModel(NamedTuple):
    """The citywide mean log fare and one lookup table per factor, mapping keys to `effect`."""

    base: float
    factors: list[DataFrame]


def _keys() -> dict[str, Column]:
    """Return the factor keys. Routes are undirected, since both directions are similar in length."""
    return {
        "is_local": col(ROUTE_KEY[0]) == col(ROUTE_KEY[1]),
        "one_end": least(*ROUTE_KEY),
        "other_end": greatest(*ROUTE_KEY),
        "is_weekend": is_weekend(),
        "hour": pickup_hour(),
    }


def _apply_factor(df: DataFrame, factor: DataFrame) -> DataFrame:
    joined = df.join(factor, factor.drop("effect").columns, "left")
    return joined.withColumn("log_quote", expr("log_quote + nvl(effect, 0)")).drop(
        "effect"
    )


def fit_fare_model(trips: DataFrame) -> FareModel | None:
    """Fit the model on staged trips with a pickup time and route. Return None for empty input."""
    log_fare = log(clamp("fare_amount", *PLAUSIBLE_FARES))
    aggregates = trips.groupBy(*(key.alias(name) for name, key in _keys().items())).agg(
        count("*").alias("trips"), F.sum(log_fare).alias("log_fares")
    )
    aggregates = materialize(aggregates, "fare-cells")
    mean_log_fare = aggregates.selectExpr("sum(log_fares) / sum(trips)").first()[0]
    if mean_log_fare is None:
        return None

    predictions = aggregates.withColumn("log_quote", lit(mean_log_fare))
    factors = []
    for key, shrinkage in FACTORS.items():
        effect = expr("sum(log_fares - trips * log_quote)") / (
            F.sum("trips") + shrinkage
        )
        factor = materialize(
            predictions.groupBy(*key).agg(effect.alias("effect")), "fare-factor"
        )
        factors.append(broadcast_if_small(factor))
        predictions = _apply_factor(predictions, factors[-1])
    return FareModel(mean_log_fare, factors)


def predict_fares(model: FareModel | None, trips: DataFrame) -> DataFrame:
    """Add `predicted_fare` to trips that have a pickup time and a route."""
    if model is None:
        return add_null_prediction(trips, "predicted_fare")
    predictions = trips.withColumns({**_keys(), "log_quote": lit(model.base)})
    for factor in model.factors:
        predictions = _apply_factor(predictions, factor)
    return predictions.select(*trips.columns, exp("log_quote").alias("predicted_fare"))


def predict_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier months and predict fares for the latest month."""
    is_valid = has_pickup() & has_route() & is_finite("fare_amount")
    valid_trips = read_trips(spark, data_dir).filter(is_valid)
    training, test = split_train_test(
        valid_trips, latest_month(read_fact(spark, data_dir))
    )
    test_inputs = test.select("pickup_datetime", *ROUTE_KEY, "fare_amount")
    return predict_fares(fit_fare_model(training), test_inputs)
