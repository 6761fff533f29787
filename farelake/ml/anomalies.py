"""Unsupervised anomaly scoring for trips.

The model is a set of conditional histograms: fare given distance, distance given route, and so
on. Counts are robust to the outliers being detected, treat missing values as a separate category,
and allow each score to be attributed to a reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from farelake.functions.numbers import value_band
from farelake.functions.trips import months_late
from farelake.operators.staging import enrich, rename_trips
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize
from farelake.runtime.threads import run_concurrently
from farelake.schemas import ROUTE_KEY, STORED_MONTH
from farelake.sources.tables import read_fact

# Maps each aspect of a trip to (conditioning features, scored feature).
ASPECTS = {
    "distance": ((), "distance_band"),
    "distance_for_route": (ROUTE_KEY, "distance_band"),
    "fare_for_distance": (("distance_band",), "fare_band"),
    "total_for_fare": (("fare_band",), "total_band"),
    "duration_for_distance": (("distance_band",), "duration_band"),
    "route": (ROUTE_KEY[:1], ROUTE_KEY[1]),
    "time_of_week": (("pickup_day_of_week",), "pickup_hour"),
    "clock": ((), "months_late"),
}

OUTPUT_COLUMNS = (
    *STORED_MONTH,
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEY,
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration_minutes",
)

# A step of 0.25 on the log scale makes each band about 28% wide.
BAND_RESOLUTION = 4


def _add_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "distance_band": value_band("trip_distance", BAND_RESOLUTION),
            "fare_band": value_band("fare_amount", BAND_RESOLUTION),
            "total_band": value_band("total_amount", BAND_RESOLUTION),
            "duration_band": value_band("trip_duration_minutes", BAND_RESOLUTION),
            "months_late": months_late(),
        }
    )


def _feature_join_key(aspect: str, *features: str) -> Column:
    """Hash feature values into one join key, with null flags because `xxhash64` skips nulls."""
    hash_args = "".join(f", {feature}, isnull({feature})" for feature in features)
    return expr(f"xxhash64('{aspect}'{hash_args})")


def compute_surprisals(trips: DataFrame) -> DataFrame:
    """Compute each histogram cell's surprisal as ln(max count in its context / cell count)."""
    cells = [
        struct(
            lit(aspect).alias("aspect"),
            _feature_join_key(aspect, *context).alias("context"),
            _feature_join_key(aspect, *context, feature).alias("cell"),
        )
        for aspect, (context, feature) in ASPECTS.items()
    ]
    observations = _add_features(trips).select(inline(array(*cells)))
    counts = observations.groupBy("aspect", "context", "cell").count()
    max_counts = counts.groupBy("aspect", "context").agg(
        F.max("count").alias("commonest")
    )
    return counts.join(max_counts, ["aspect", "context"]).selectExpr(
        "aspect", "cell", "ln(commonest / count) AS surprise"
    )


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each enriched trip's `anomaly_score` (0 is most typical) and most anomalous aspect.

    The score is the Euclidean norm of the surprisals, so one large anomaly outweighs many small ones.
    """
    surprisals = materialize(compute_surprisals(trips), "surprises")

    def build_lookup(aspect: str) -> DataFrame:
        aspect_surprisals = surprisals.filter(col("aspect") == aspect)
        return broadcast_if_small(
            aspect_surprisals.selectExpr("cell", f"surprise AS {aspect}")
        )

    scored = _add_features(trips)
    lookups = run_concurrently(trips.sparkSession, build_lookup, ASPECTS)
    for lookup, (aspect, (context, feature)) in zip(
        lookups, ASPECTS.items(), strict=True
    ):
        scored = scored.withColumn(
            "cell", _feature_join_key(aspect, *context, feature)
        ).join(lookup, "cell")
    sum_of_squares = " + ".join(f"{aspect} * {aspect}" for aspect in ASPECTS)
    when_clauses = " ".join(f"WHEN {aspect} THEN '{aspect}'" for aspect in ASPECTS)
    return scored.selectExpr(
        *OUTPUT_COLUMNS,
        f"sqrt({sum_of_squares}) AS anomaly_score",
        f"CASE greatest({', '.join(ASPECTS)}) WHEN 0 THEN NULL {when_clauses} END AS main_reason",
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip, valid or not, by its fare, distance, duration, route and time."""
    return score_anomalies(
        enrich(rename_trips(read_fact(spark, data_dir), STORED_MONTH))
    )
