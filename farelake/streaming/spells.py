"""Gap-based sessionization of pickups per location.

Each micro-batch's sessions are merged with the stored ones, so trips may arrive out of order and a
late trip may bridge two sessions. Trips are pre-aggregated by location and 15-minute bucket before
any shuffle, which limits skew: a hot location costs no more than one with a trip in every bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.wallclock import (
    MINUTE,
    floor_to,
    micros_between,
    month_key,
    to_micros,
)
from farelake.operators.measures import trip_count
from farelake.operators.staging import stage
from farelake.schemas import STORED_MONTH
from farelake.streaming.runner import start, filter_in_month_trips
from farelake.streaming.sinks import (
    MONTH_COLUMN,
    build_incremental_aggregate_writer,
    read_output,
)
from farelake.warehouse.catalog import Warehouse

SESSIONS_TABLE = "pickup_spells"

# Inclusive: a gap of exactly this length does not start a new session.
SESSION_GAP = 15 * MINUTE


def _build_partial_sessions(fact: DataFrame) -> DataFrame:
    """Aggregate pickups by location and time bucket. A bucket is too short to span two sessions."""
    time_bucket = floor_to(to_micros("pickup_datetime"), SESSION_GAP).alias("slot")
    return (
        filter_in_month_trips(stage(fact, STORED_MONTH))
        .groupBy("pickup_location_id", time_bucket)
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trip_count(),
            F.sum("fare_amount").alias("total_fares"),
        )
        .drop("slot")
        .withColumn(MONTH_COLUMN, month_key("first_pickup"))
    )


def _merge_sessions(sessions_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial sessions that overlap or are at most `SESSION_GAP` apart."""
    group_keys = ["pickup_location_id", *extra_keys]
    window_spec = Window.partitionBy(*group_keys).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "is_new", micros_between(previous_end, "first_pickup") > SESSION_GAP
        )
        .withColumn("spell", count_if("is_new").over(window_spec))
        .groupBy(*group_keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_fares").alias("total_fares"),
        )
        .drop("spell")
    )


def start_tracking_spells(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the sessions table, with one row per month a session spans."""
    path = warehouse.path(SESSIONS_TABLE)
    writer = build_incremental_aggregate_writer(
        stream,
        path,
        _build_partial_sessions,
        lambda df: _merge_sessions(df, MONTH_COLUMN),
    )
    return start(writer, warehouse, SESSIONS_TABLE, every)


def read_spells(warehouse: Warehouse) -> DataFrame:
    """Return all sessions as of the last completed batch, including those still open."""
    return _merge_sessions(
        read_output(warehouse, SESSIONS_TABLE, _build_partial_sessions)
    )
