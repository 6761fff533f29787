"""Detect fare outliers and anomalies in daily trip volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    expr,
    percentile,
    unix_date,
    when,
)

from farelake.functions.missing import is_finite
from farelake.functions.numbers import cents
from farelake.functions.trips import has_route, pickup_date
from farelake.operators.measures import trip_count
from farelake.operators.order_statistics import (
    quantile_position,
    compute_order_statistics,
)
from farelake.operators.staging import stage
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize
from farelake.schemas import ROUTE_KEY, STORED_MONTH
from farelake.sources.tables import read_fact, read_trips

BASELINE_WEEKS = 4
MIN_BASELINE_DAYS = 3


def find_fare_outliers(
    trips: DataFrame, min_route_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than `iqr_multiplier` IQRs outside the route's quartiles."""
    fares = trips.filter(has_route() & is_finite("fare_amount")).select(
        *ROUTE_KEY,
        "vendor_id",
        "pickup_datetime",
        cents("fare_amount").alias("fare_cents")
    )
    positions = {
        "q1_cents": quantile_position(1, 4),
        "q3_cents": quantile_position(3, 4),
    }
    quartiles = (
        compute_order_statistics(fares, ROUTE_KEY, "fare_cents", positions)
        .filter(col("value_count") >= min_route_trips)
        .drop("value_count")
    )
    quartile_distance = expr("greatest(fare_cents - q3_cents, q1_cents - fare_cents)")
    return fares.join(
        broadcast_if_small(materialize(quartiles, "quartiles")), list(ROUTE_KEY)
    ).filter(quartile_distance > expr("q3_cents - q1_cents") * iqr_multiplier)


def classify_daily_volumes(
    fact: DataFrame, low_ratio: float = 0.5, high_ratio: float = 1.5
) -> DataFrame:
    """Classify daily trip counts in the stored months against a trailing same-weekday median."""
    date_spine = (
        fact.select(*STORED_MONTH)
        .distinct()
        .selectExpr("make_date(data_year, data_month, 1) AS first_day")
        .selectExpr(
            "explode(sequence(0, day(last_day(first_day)) - 1)) AS step", "first_day"
        )
        .selectExpr("date_add(first_day, step) AS pickup_date")
    )
    daily_counts = (
        stage(fact).groupBy(pickup_date().alias("pickup_date")).agg(trip_count())
    )
    baseline_window = (
        Window.partitionBy(dayofweek("pickup_date"))
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    has_history = count("*").over(baseline_window) >= MIN_BASELINE_DAYS
    volume = col("total_trips")
    baseline = col("baseline")
    volume_status = (
        when(volume < baseline * low_ratio, "low")
        .when(volume > baseline * high_ratio, "high")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        date_spine.join(daily_counts, "pickup_date", "left")
        .fillna(0, "total_trips")
        .withColumn(
            "baseline", when(has_history, percentile(volume, 0.5).over(baseline_window))
        )
        .withColumn("verdict", volume_status)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fares may indicate overcharging or a faulty meter."""
    return find_fare_outliers(read_trips(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually low or high trip volume, including days with no trips."""
    return classify_daily_volumes(read_fact(spark, data_dir))
