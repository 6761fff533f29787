"""Trip demand reports by time and pickup location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, month, rank, trunc, year

from farelake.functions.trips import (
    has_pickup,
    has_pickup_location,
    pickup_date,
    speed_mph,
)
from farelake.operators.measures import trip_count
from farelake.operators.order_statistics import compute_percentiles
from farelake.sources.tables import read_trips

HOUR_OF_WEEK = ["pickup_day_of_week", "pickup_hour"]


def summarize_by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and exact median speed for each of the 168 hours of the week."""
    all_hours = trips.sparkSession.range(0, 7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) AS pickup_day_of_week", "int(id % 24) AS pickup_hour"
    )
    trips_with_speed = trips.filter(has_pickup()).withColumn("speed", speed_mph())
    totals = trips_with_speed.groupBy(*HOUR_OF_WEEK).agg(
        trip_count(),
        F.sum("total_amount").alias("total_revenue"),
        avg("revenue_per_mile").alias("avg_revenue_per_mile"),
    )
    speeds = compute_percentiles(
        trips_with_speed, HOUR_OF_WEEK, "speed", {"median_speed_mph": 0.5}
    )
    return (
        all_hours.join(totals, HOUR_OF_WEEK, "left")
        .join(speeds.drop("value_count"), HOUR_OF_WEEK, "left")
        .fillna(0, "total_trips")
    )


def rank_locations_by_month(trips: DataFrame) -> DataFrame:
    """Rank locations by trip count per pickup month and compare with the prior calendar month."""
    monthly_counts = (
        trips.filter(has_pickup() & has_pickup_location())
        .groupBy(
            "pickup_location_id", trunc(pickup_date(), "month").alias("month_start")
        )
        .agg(trip_count())
    )
    rank_window = Window.partitionBy("month_start").orderBy(desc("total_trips"))
    previous_month_window = (
        Window.partitionBy("pickup_location_id")
        .orderBy(year("month_start") * 12 + month("month_start"))
        .rangeBetween(-1, -1)
    )
    return (
        monthly_counts.withColumn("trip_rank", rank().over(rank_window))
        .withColumns(
            {
                "previous_trips": F.max("total_trips").over(previous_month_window),
                "previous_rank": F.max("trip_rank").over(previous_month_window),
            }
        )
        .withColumn("growth", expr("(total_trips - previous_trips) / previous_trips"))
    )


def hour_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, revenue per mile and traffic speed for each hour of the week."""
    return summarize_by_hour_of_week(read_trips(spark, data_dir))


def location_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes in trip count and rank for each pickup location."""
    return rank_locations_by_month(read_trips(spark, data_dir))
