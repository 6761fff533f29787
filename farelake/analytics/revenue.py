"""Revenue reports by location and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    grouping,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
)

from farelake.functions.missing import is_finite
from farelake.functions.trips import has_pickup, has_pickup_location, pickup_date
from farelake.operators.measures import (
    TRIP_MEASURES,
    measures_from_subtotals,
    compute_subtotals,
    trip_count,
)
from farelake.operators.order_statistics import (
    quantile_position,
    compute_order_statistics,
)
from farelake.schemas import STORED_MONTH
from farelake.sources.tables import read_trips, read_zones


def roll_up_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up the mart measures by borough and stored month, by borough, and overall.

    Trips are pre-aggregated by location, so the lookup join and grouping sets run on a small table.
    """
    boroughs = zones.selectExpr("locationid AS pickup_location_id", "borough")
    group_keys = ("borough", *STORED_MONTH)
    level = (
        when(grouping("borough") == 1, "all")
        .when(grouping("data_year") == 1, "borough")
        .otherwise("month")
    )
    return (
        compute_subtotals(trips, ["pickup_location_id", *STORED_MONTH])
        .join(boroughs, "pickup_location_id", "left")
        .fillna({"borough": "Unknown"})
        .groupingSets([group_keys, ["borough"], []], *group_keys)
        .agg(level.alias("level"), *measures_from_subtotals())
        .select("level", *group_keys, *TRIP_MEASURES)
    )


def compute_daily_revenue_trends(trips: DataFrame) -> DataFrame:
    """Compute daily revenue per location, with rolling 7-day, month-to-date and 7-day lag values."""
    daily_totals = (
        trips.filter(has_pickup() & has_pickup_location())
        .groupBy("pickup_location_id", pickup_date().alias("pickup_date"))
        .agg(trip_count(), expr("coalesce(sum(total_amount), 0) AS total_revenue"))
    )
    day = unix_date("pickup_date")
    month = trunc("pickup_date", "month")
    location_window = Window.partitionBy("pickup_location_id").orderBy(day)
    month_to_date_window = Window.partitionBy("pickup_location_id", month).orderBy(day)
    revenue = F.sum("total_revenue")
    return daily_totals.withColumns(
        {
            "revenue_7d": revenue.over(location_window.rangeBetween(-6, 0)),
            "revenue_month_to_date": revenue.over(month_to_date_window),
            "revenue_week_before": revenue.over(location_window.rangeBetween(-7, -7)),
        }
    )


def summarize_revenue_deciles(trips: DataFrame) -> DataFrame:
    """Summarize trips by exact decile of revenue per mile. Tied values share a decile.

    A trip is above decile k if its value exceeds the one at position ceil(k * n / 10), so nine
    order statistics are enough to assign every trip without sorting the trips.
    """
    finite_trips = trips.filter(is_finite("revenue_per_mile"))
    positions = {f"cut_{k}": quantile_position(k, 10) for k in range(1, 10)}
    cutoffs = (
        compute_order_statistics(finite_trips, [], "revenue_per_mile", positions)
        .drop("value_count")
        .first()
        or ()
    )
    decile = sum(
        ((col("revenue_per_mile") > cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )
    return finite_trips.groupBy(decile.alias("decile")).agg(
        trip_count(),
        F.min("revenue_per_mile").alias("min_revenue_per_mile"),
        F.max("revenue_per_mile").alias("max_revenue_per_mile"),
        F.sum("total_amount").alias("total_revenue"),
        avg("trip_distance").alias("avg_trip_distance"),
    )


def summarize_tipping(trips: DataFrame) -> DataFrame:
    """Summarize payment mix and tips by payment type and hour. Null tips do not count as zero."""
    trips_in_hour = F.sum("total_trips").over(Window.partitionBy("pickup_hour"))
    return (
        trips.groupBy("payment_type", "pickup_hour")
        .agg(
            trip_count(),
            expr("count_if(tipped_amount) AS tipped_trips"),
            expr("count(tip_amount) AS known_tips"),
            expr("sum(tip_amount) AS total_tips"),
            expr("sum(tip_amount) FILTER (WHERE tipped_amount) AS given_tips"),
            expr("sum(fare_amount) FILTER (WHERE tipped_amount) AS tipped_fares"),
        )
        .select(
            "payment_type",
            "pickup_hour",
            "total_trips",
            (col("total_trips") / trips_in_hour).alias("hour_share"),
            "tipped_trips",
            try_divide("tipped_trips", "known_tips").alias("tipped_share"),
            "total_tips",
            try_divide("given_tips", "tipped_fares").alias("tip_rate"),
        )
    )


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by borough and stored month, with borough subtotals and a grand total."""
    return roll_up_boroughs(read_trips(spark, data_dir), read_zones(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue and rolling totals for each pickup location."""
    return compute_daily_revenue_trends(read_trips(spark, data_dir))


def revenue_per_mile_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip metrics by exact decile of revenue per mile."""
    return summarize_revenue_deciles(read_trips(spark, data_dir))


def tipping_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tip frequency and amounts by payment type and hour of day."""
    return summarize_tipping(read_trips(spark, data_dir))
