"""Staging transformations: filter valid trips, rename columns and add derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelake.functions import trips as trip
from farelake.operators.conform import null_out_nans
from farelake.schemas import TRIP

# Maps each staged column to its source column in the fact table, in output order.
STAGED_COLUMNS = {
    "vendor_id": "vendorid",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "payment_type": "payment_type",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
}

# Spark treats NaN as greater than any number, so it must be excluded explicitly.
_IS_VALID = " AND ".join(
    f"{name} > 0 AND NOT isnan({name})" for name in ("fare_amount", "trip_distance")
)


def is_valid_trip() -> Column:
    return expr(_IS_VALID)


def filter_valid_trips(fact: DataFrame) -> DataFrame:
    """Keep rows with a positive fare and distance. Duplicates and anomalous timestamps remain."""
    return fact.filter(is_valid_trip())


def rename_trips(fact: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the twelve staged columns followed by `extra_cols`, replacing NaN with null."""
    renamed = (f"{source} AS {name}" for name, source in STAGED_COLUMNS.items())
    return null_out_nans(fact.selectExpr(*renamed, *extra_cols))


def stage(fact: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return valid trips with staged column names, filtering first to allow predicate pushdown."""
    return rename_trips(filter_valid_trips(fact), extra_cols)


def enrich(staged: DataFrame) -> DataFrame:
    """Add duration, revenue per mile, the tipped flag, and the pickup hour and day of week."""
    return staged.withColumns(
        {
            "trip_duration_minutes": trip.trip_duration_minutes(),
            "revenue_per_mile": trip.revenue_per_mile(),
            "tipped_amount": trip.is_tipped(),
            "pickup_hour": trip.pickup_hour(),
            "pickup_day_of_week": trip.pickup_day_of_week(),
        }
    )


def build_staging_query(fact_table: str) -> str:
    """Build the SQL equivalent of `stage`."""
    columns = (
        (
            f"nanvl({source}, NULL) AS {name}"
            if TRIP[source].dataType.simpleString() == "double"
            else f"{source} AS {name}"
        )
        for name, source in STAGED_COLUMNS.items()
    )
    return f"SELECT {', '.join(columns)} FROM {fact_table} WHERE {_IS_VALID}"


def build_enrichment_query(staged_view: str) -> str:
    """Build the SQL equivalent of `enrich`."""
    columns = (
        f"{expression} AS {name}" for name, expression in trip.DERIVED_COLUMNS.items()
    )
    return f"SELECT *, {', '.join(columns)} FROM {staged_view}"
