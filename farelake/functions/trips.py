"""Derived columns and row-level predicates for staged trips."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, month, when, year

from farelake.functions.wallclock import HOUR, MICROSECOND, MINUTE, micros_between

# Columns added during enrichment. Defined as SQL so that persistent views can reuse them.
DERIVED_COLUMNS = {
    "trip_duration_minutes": f"((dropoff_datetime - pickup_datetime) div {MICROSECOND}) / {MINUTE}",
    "revenue_per_mile": (
        "if(trip_distance > 0 AND NOT isnan(trip_distance), total_amount / trip_distance, 0)"
    ),
    "tipped_amount": "tip_amount > 0",
    "pickup_hour": "hour(pickup_datetime)",
    "pickup_day_of_week": "dayofweek(pickup_datetime) - 1",
}


def duration_micros() -> Column:
    return micros_between("pickup_datetime", "dropoff_datetime")


def trip_duration_minutes() -> Column:
    """Return wall-clock duration in fractional minutes; negative if dropoff precedes pickup."""
    return expr(DERIVED_COLUMNS["trip_duration_minutes"])


def revenue_per_mile() -> Column:
    """Return the total amount per mile, or 0 if the distance is missing or not positive."""
    return expr(DERIVED_COLUMNS["revenue_per_mile"])


def is_tipped() -> Column:
    """Return whether the trip was tipped; null if `tip_amount` is null."""
    return expr(DERIVED_COLUMNS["tipped_amount"])


def pickup_hour() -> Column:
    return expr(DERIVED_COLUMNS["pickup_hour"])


def pickup_day_of_week() -> Column:
    """Return the pickup day of week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(DERIVED_COLUMNS["pickup_day_of_week"])


def pickup_date() -> Column:
    return col("pickup_datetime").cast("date")


def months_late() -> Column:
    """Return the number of calendar months from the pickup month to the stored month."""
    year_diff = col("data_year") - year("pickup_datetime")
    return year_diff * 12 + col("data_month") - month("pickup_datetime")


def is_weekend() -> Column:
    return pickup_day_of_week().isin(0, 6)


def speed_mph() -> Column:
    """Return the average speed in miles per hour; null unless the duration is positive."""
    hours = duration_micros() / HOUR
    return when(has_positive_duration(), col("trip_distance") / hours)


def has_positive_duration() -> Column:
    return col("dropoff_datetime") > col("pickup_datetime")


def has_pickup() -> Column:
    return col("pickup_datetime").isNotNull()


def has_pickup_location() -> Column:
    return col("pickup_location_id").isNotNull()


def has_route() -> Column:
    return has_pickup_location() & col("dropoff_location_id").isNotNull()
