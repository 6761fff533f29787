"""All-pairs shortest paths by travel time over observed routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, lit, when

from farelake.functions.trips import duration_micros
from farelake.functions.wallclock import SECOND
from farelake.operators.order_statistics import (
    quantile_position,
    compute_order_statistics,
)
from farelake.runtime.scratch import materialize
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_trips

LOCATION_PAIR_KEY = ["from_location_id", "to_location_id"]
MIN_LEG_TRIPS = 3


def observed_legs(trips: DataFrame, min_trips: int = MIN_LEG_TRIPS) -> DataFrame:
    """Compute the median duration, in whole seconds, of each route between distinct locations.

    Routes with fewer than `min_trips` valid trips are dropped.
    """
    valid_trips = (
        trips.filter("pickup_location_id != dropoff_location_id")
        .withColumn("seconds", call_function("div", duration_micros(), lit(SECOND)))
        .filter("seconds >= 1")
    )
    return (
        compute_order_statistics(
            valid_trips,
            ROUTE_KEY,
            "seconds",
            {"direct_seconds": quantile_position(1, 2)},
        )
        .filter(col("value_count") >= min_trips)
        .drop("value_count")
        .toDF(*LOCATION_PAIR_KEY, "direct_seconds")
    )


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Return each reachable pair's minimum travel time, fewest legs at that time and direct time.

    Runs Bellman-Ford from all origins at once. Each iteration is one join, which adds one leg to
    only those paths that improved in the previous iteration.
    """
    paths = materialize(
        legs.selectExpr(
            *LOCATION_PAIR_KEY,
            "direct_seconds AS path_seconds",
            "1 AS legs",
            "direct_seconds",
        ),
        "legs",
    )
    next_legs = paths.select(*LOCATION_PAIR_KEY, "path_seconds").toDF(
        "to_location_id", "next_id", "leg_seconds"
    )
    num_legs = 1
    while not (frontier := paths.filter(col("legs") == num_legs)).isEmpty():
        num_legs += 1
        extended_paths = (
            frontier.join(next_legs, "to_location_id")
            .filter("from_location_id != next_id")
            .selectExpr(
                LOCATION_PAIR_KEY[0],
                "next_id",
                "path_seconds + leg_seconds",
                "NULL",
                "NULL",
            )
        )
        is_existing_best = expr(
            "min(path_seconds) = min(nvl2(legs, path_seconds, NULL))"
        )
        best_paths = (
            paths.unionAll(extended_paths)
            .groupBy(*LOCATION_PAIR_KEY)
            .agg(
                F.min("path_seconds").alias("path_seconds"),
                when(is_existing_best, F.min("legs")).otherwise(num_legs).alias("legs"),
                F.min("direct_seconds").alias("direct_seconds"),
            )
        )
        paths = materialize(best_paths, "paths")
    return paths


def fastest_location_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel-time matrix, including location pairs with few direct trips."""
    return fastest_paths(observed_legs(read_trips(spark, data_dir)))
