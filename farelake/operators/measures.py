"""Shared mart measures and the daily revenue and location summary aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count, desc, try_divide

from farelake.functions.trips import pickup_date

TRIP_MEASURES = (
    "total_trips",
    "total_revenue",
    "avg_fare",
    "avg_trip_distance",
    "avg_trip_duration_minutes",
)


def trip_count(name: str = "total_trips") -> Column:
    return count("*").alias(name)


def trip_measures() -> list[Column]:
    """Return `TRIP_MEASURES` over enriched trips. Sums and averages of no values are null."""
    return [
        trip_count(),
        F.sum("total_amount").alias("total_revenue"),
        avg("fare_amount").alias("avg_fare"),
        avg("trip_distance").alias("avg_trip_distance"),
        avg("trip_duration_minutes").alias("avg_trip_duration_minutes"),
    ]


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Aggregate trip measures and tips by pickup date, regardless of stored month."""
    return trips.groupBy(pickup_date().alias("pickup_date")).agg(
        *trip_measures(), F.sum("tip_amount").alias("total_tips")
    )


def location_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trip measures by pickup location."""
    return trips.groupBy("pickup_location_id").agg(*trip_measures())


def order_by_date(df: DataFrame) -> DataFrame:
    """Sort by pickup date ascending, with nulls last."""
    return df.orderBy(asc_nulls_last("pickup_date"))


def order_by_trips(df: DataFrame) -> DataFrame:
    """Sort by trip count descending, breaking ties by ascending location ID."""
    return df.orderBy(desc("total_trips"), asc_nulls_last("pickup_location_id"))


def compute_subtotals(trips: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute sums and counts per group. Unlike averages, these are additive across groups."""
    return trips.groupBy(*keys).agg(
        trip_count(),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("fare_amount").alias("total_fares"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("trip_duration_minutes").alias("total_minutes"),
        count("trip_duration_minutes").alias("timed_trips"),
        F.sum("tip_amount").alias("total_tips"),
    )


def measures_from_subtotals() -> list[Column]:
    """Return aggregates that roll up `compute_subtotals` output into `TRIP_MEASURES` and tips."""
    total_trips = F.sum("total_trips")
    avg_duration = try_divide(F.sum("total_minutes"), F.sum("timed_trips"))
    return [
        total_trips.alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        (F.sum("total_fares") / total_trips).alias("avg_fare"),
        (F.sum("total_distance") / total_trips).alias("avg_trip_distance"),
        avg_duration.alias("avg_trip_duration_minutes"),
        F.sum("total_tips").alias("total_tips"),
    ]
