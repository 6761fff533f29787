"""Pickup demand per location over one-hour sliding windows with a 15-minute slide.

Each micro-batch's aggregates are merged into the stored totals, so trips may arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.wallclock import in_stored_month, month_key
from farelake.operators.measures import trip_count
from farelake.operators.staging import stage
from farelake.schemas import STORED_MONTH
from farelake.streaming.runner import start, filter_in_month_trips
from farelake.streaming.sinks import (
    MONTH_COLUMN,
    build_incremental_aggregate_writer,
    build_append_writer,
    read_output,
)
from farelake.warehouse.catalog import Warehouse

WINDOWS_TABLE = "demand_windows"
OUT_OF_RANGE_TABLE = "demand_strays"

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "15 minutes"


def _aggregate_demand_windows(fact: DataFrame) -> DataFrame:
    return (
        filter_in_month_trips(stage(fact, STORED_MONTH))
        .groupBy(
            "pickup_location_id", window("pickup_datetime", WINDOW_LENGTH, WINDOW_SLIDE)
        )
        .agg(trip_count(), F.sum("total_amount").alias("total_revenue"))
        .select(
            "pickup_location_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "total_trips",
            "total_revenue",
        )
        .withColumn(MONTH_COLUMN, month_key("window_start"))
    )


def _aggregate_window_totals(windows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("total_trips", "total_revenue"))
    return windows.groupBy(
        MONTH_COLUMN, "pickup_location_id", "window_start", "window_end"
    ).agg(*sum_exprs)


def _filter_out_of_month_trips(fact: DataFrame) -> DataFrame:
    return stage(fact, STORED_MONTH).filter(
        ~in_stored_month("pickup_datetime").eqNullSafe(True)
    )


def start_demand_windows(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the demand windows table, including windows still open."""
    writer = build_incremental_aggregate_writer(
        stream,
        warehouse.path(WINDOWS_TABLE),
        _aggregate_demand_windows,
        _aggregate_window_totals,
    )
    return start(writer, warehouse, WINDOWS_TABLE, every)


def start_setting_strays_aside(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Quarantine valid trips excluded from the windows for a null or out-of-month pickup time."""
    writer = build_append_writer(
        _filter_out_of_month_trips(stream), warehouse.path(OUT_OF_RANGE_TABLE)
    )
    return start(writer, warehouse, OUT_OF_RANGE_TABLE, every)


def read_demand_windows(warehouse: Warehouse) -> DataFrame:
    """Return the trip count and revenue for each location and window with at least one trip."""
    return read_output(warehouse, WINDOWS_TABLE, _aggregate_demand_windows).drop(
        MONTH_COLUMN
    )


def read_out_of_month_trips(warehouse: Warehouse) -> DataFrame:
    return read_output(warehouse, OUT_OF_RANGE_TABLE, _filter_out_of_month_trips)
