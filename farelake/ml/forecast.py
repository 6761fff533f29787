"""Forecast daily pickups per location, one week ahead.

Daily counts per location are noisy, but the citywide total and each location's share are stable.
The total is forecast as a weighted median of the same weekday, which is robust to holidays and
missing files, and the share as a weighted average. Both use all history with exponential decay.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    expr,
    lit,
    try_divide,
    when,
)

from farelake.functions.trips import has_pickup, has_pickup_location, pickup_date
from farelake.ml.holdout import latest_month
from farelake.months import Month
from farelake.runtime.scratch import materialize
from farelake.sources.tables import read_fact, read_trips

LEVEL_HALF_LIFE_DAYS = 21
SHARE_HALF_LIFE_DAYS = 90

# Expected trips on a weekday at which a location's own weekday pattern gets 50% weight.
WEEKDAY_SHRINKAGE = 30


def forecast_week(trips: DataFrame, week_start: date) -> DataFrame:
    """Forecast the seven days starting at `week_start` from earlier trips, alongside actuals."""
    daily = (
        trips.filter(has_pickup() & has_pickup_location())
        .groupBy(
            "pickup_location_id", datediff(pickup_date(), lit(week_start)).alias("day")
        )
        .agg(count("*").alias("trips"))
        .withColumn("weekday", expr("pmod(day, 7)"))
    )
    daily = materialize(daily, "daily-pickups")
    actuals = daily.groupBy("pickup_location_id", "weekday").agg(
        expr("sum(if(day = weekday, trips, 0)) AS actual_trips"),
        expr("sum(if(day = weekday - 7, trips, 0)) AS week_before_trips"),
    )
    history = daily.filter("day < 0")
    latest_day = history.agg(F.max("day")).first()[0] or 0
    history = history.withColumn("age", latest_day - col("day"))
    return (
        _estimate_location_shares(history)
        .join(_estimate_city_levels(history), "weekday", "left")
        .join(actuals, ["pickup_location_id", "weekday"], "left")
        .fillna(0)
        .select(
            "pickup_location_id",
            date_add(lit(week_start), col("weekday")).alias("pickup_date"),
            "actual_trips",
            "week_before_trips",
            expr("share * level AS forecast_trips"),
        )
    )


def _estimate_city_levels(history: DataFrame) -> DataFrame:
    """Return the weighted median of citywide daily trips for each weekday.

    Days are weighted by recency and trip count, so stray trips in a missing month have little effect.
    """
    daily_totals = history.groupBy("weekday", "age").agg(F.sum("trips").alias("trips"))
    weight = F.sum(col("trips") * F.pow(0.5, col("age") / LEVEL_HALF_LIFE_DAYS))
    weekday_window = Window.partitionBy("weekday")
    in_upper_half = 2 * weight.over(weekday_window.orderBy("trips")) >= weight.over(
        weekday_window
    )
    return (
        daily_totals.withColumn("in_upper_half", in_upper_half)
        .filter("in_upper_half")
        .groupBy("weekday")
        .agg(F.min("trips").alias("level"))
    )


def _estimate_location_shares(history: DataFrame) -> DataFrame:
    """Estimate each location's share of citywide trips for all seven days of the week."""
    decayed_trips = col("trips") * F.pow(0.5, col("age") / SHARE_HALF_LIFE_DAYS)
    weekday_totals = (
        F.sum(when(col("weekday") == day, decayed_trips).otherwise(0))
        for day in range(7)
    )
    weekday_window = Window.partitionBy("weekday")
    base_share = try_divide("all_week", F.sum("all_week").over(weekday_window))
    expected_trips = base_share * F.sum("that_day").over(weekday_window)
    weekday_factor = (col("that_day") + WEEKDAY_SHRINKAGE) / (
        expected_trips + WEEKDAY_SHRINKAGE
    )
    return (
        history.groupBy("pickup_location_id")
        .agg(
            F.sum(decayed_trips).alias("all_week"), array(*weekday_totals).alias("days")
        )
        .selectExpr(
            "pickup_location_id", "all_week", "posexplode(days) AS (weekday, that_day)"
        )
        .select(
            "pickup_location_id",
            "weekday",
            (base_share * weekday_factor).alias("share"),
        )
    )


def last_week_start(month: Month) -> date:
    return date(*month, calendar.monthrange(*month)[1]) - timedelta(days=6)


def forecast_location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last seven days of the latest stored month using all earlier trips."""
    month = latest_month(read_fact(spark, data_dir))
    week_start = last_week_start(month) if month else date.today()
    return forecast_week(read_trips(spark, data_dir), week_start)
