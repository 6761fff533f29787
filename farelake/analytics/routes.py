"""Reports on traffic, prices and travel times by route (origin-destination pair)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, row_number

from farelake.functions.trips import (
    has_pickup,
    has_route,
    is_weekend,
    pickup_date,
    has_positive_duration,
)
from farelake.operators.measures import TRIP_MEASURES, trip_count, trip_measures
from farelake.operators.order_statistics import compute_percentiles
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_trips, read_zones

FEE_START = date(2025, 1, 5)


def summarize_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mart measures per route, with zone names and the reverse route's trip count."""
    two_way_count = F.sum("total_trips").over(
        Window.partitionBy(least(*ROUTE_KEY), greatest(*ROUTE_KEY))
    )
    outbound_count = expr(
        "if(pickup_location_id = dropoff_location_id, 0, total_trips)"
    )
    zone_names = zones.select("locationid", "zone_name")
    return (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEY)
        .agg(*trip_measures())
        .withColumn("return_trips", two_way_count - outbound_count)
        .join(
            zone_names.toDF("pickup_location_id", "pickup_zone"),
            "pickup_location_id",
            "left",
        )
        .join(
            zone_names.toDF("dropoff_location_id", "dropoff_zone"),
            "dropoff_location_id",
            "left",
        )
        .select(
            *ROUTE_KEY, "pickup_zone", "dropoff_zone", *TRIP_MEASURES, "return_trips"
        )
    )


def rank_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` destinations per pickup location and hour, with their share of trips."""
    origin_window = Window.partitionBy("pickup_location_id", "pickup_hour")
    rank_window = origin_window.orderBy(desc("total_trips"), "dropoff_location_id")
    return (
        trips.filter(has_pickup() & has_route())
        .groupBy(*ROUTE_KEY, "pickup_hour")
        .agg(trip_count())
        .select(
            "pickup_location_id",
            "pickup_hour",
            row_number().over(rank_window).alias("destination_rank"),
            "dropoff_location_id",
            "total_trips",
            (col("total_trips") / F.sum("total_trips").over(origin_window)).alias(
                "trip_share"
            ),
        )
        .filter(col("destination_rank") <= top_n)
    )


def compute_route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per route, separately for weekdays and weekends."""
    valid_trips = trips.filter(has_route() & has_positive_duration()).withColumn(
        "is_weekend", is_weekend()
    )
    quantiles = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    percentiles = compute_percentiles(
        valid_trips, [*ROUTE_KEY, "is_weekend"], "trip_duration_minutes", quantiles
    )
    return percentiles.withColumnRenamed("value_count", "total_trips")


def compare_fee_periods(trips: DataFrame, fee_start: date = FEE_START) -> DataFrame:
    """Compare trips, prices and pace before and from `fee_start`, on routes active in both periods.

    A route is `charged` if most of its trips from `fee_start` onwards paid the fee.
    `trips` must include the `cbd_congestion_fee` column.
    """
    valid_trips = trips.filter(has_route() & has_positive_duration()).select(
        *ROUTE_KEY,
        "total_amount",
        (pickup_date() >= fee_start).alias("is_after"),
        expr("coalesce(cbd_congestion_fee, 0) AS fee"),
        expr("trip_duration_minutes / trip_distance AS pace"),
    )
    route_periods = materialize(_aggregate_route_periods(valid_trips), "route-periods")

    group_keys = ["charged", "is_after"]
    totals = route_periods.groupBy(*group_keys).agg(
        expr("count(*) AS routes"),
        expr("sum(trips) AS total_trips"),
        expr("sum(fees) AS total_fees"),
        expr("try_divide(sum(amount), sum(priced_trips)) AS avg_total_amount"),
    )
    eligible_routes = route_periods.filter("is_after").select(*ROUTE_KEY, "charged")
    matched_trips = valid_trips.join(
        broadcast_if_small(eligible_routes), list(ROUTE_KEY)
    )
    paces = compute_percentiles(
        matched_trips, group_keys, "pace", {"median_minutes_per_mile": 0.5}
    )
    return totals.join(paces, group_keys).selectExpr(
        "charged",
        "if(is_after, 'after', 'before') AS period",
        *totals.columns[len(group_keys) :],
        "median_minutes_per_mile",
    )


def _aggregate_route_periods(trips: DataFrame) -> DataFrame:
    """Aggregate by route and period, flag `charged` routes, and keep routes with both periods."""
    route_window = Window.partitionBy(*ROUTE_KEY)
    return (
        trips.groupBy(*ROUTE_KEY, "is_after")
        .agg(
            trip_count("trips"),
            expr("count_if(fee > 0) AS charged_trips"),
            expr("sum(fee) AS fees"),
            expr("sum(total_amount) AS amount"),
            expr("count(total_amount) AS priced_trips"),
        )
        .withColumns(
            {
                "periods": count("*").over(route_window),
                "charged": F.max(expr("is_after AND 2 * charged_trips > trips")).over(
                    route_window
                ),
            }
        )
        .filter("periods = 2")
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the origin-destination matrix."""
    return summarize_routes(read_trips(spark, data_dir), read_zones(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most frequent destinations per pickup location and hour of day."""
    return rank_destinations(read_trips(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median, p90 and p99 travel times for each route."""
    return compute_route_duration_percentiles(read_trips(spark, data_dir))


def congestion_fee_impact(
    spark: SparkSession, data_dir: str, fee_start: date = FEE_START
) -> DataFrame:
    """Compare charged and uncharged routes before and after the congestion fee took effect."""
    return compare_fee_periods(
        read_trips(spark, data_dir, keep=["cbd_congestion_fee"]), fee_start
    )
