"""Incremental updates to the enriched trips and daily revenue mart from a stream of fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.measures import daily_revenue, order_by_date
from farelake.operators.staging import enrich, stage
from farelake.streaming.runner import start
from farelake.streaming.sinks import (
    build_append_writer,
    read_output,
    build_upsert_writer,
)
from farelake.warehouse.catalog import Warehouse

ENRICHED_TABLE = "live_enriched_trips"
DAILY_TABLE = "live_daily_revenue"


def _build_enriched_trips(fact: DataFrame) -> DataFrame:
    return enrich(stage(fact))


def _build_daily_revenue(fact: DataFrame) -> DataFrame:
    year = coalesce(F.year("pickup_date"), lit(0))
    return daily_revenue(_build_enriched_trips(fact)).withColumn("pickup_year", year)


def start_enriching(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that enriches valid trips and appends them to the enriched trips table."""
    writer = build_append_writer(
        _build_enriched_trips(stream), warehouse.path(ENRICHED_TABLE)
    )
    return start(writer, warehouse, ENRICHED_TABLE, every)


def read_enriched(warehouse: Warehouse) -> DataFrame:
    return read_output(warehouse, ENRICHED_TABLE, _build_enriched_trips)


def start_daily_revenue(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each batch's changed dates into the daily revenue mart.

    There is no watermark, so late trips are never dropped. The state holds one row per date.
    """
    writer = build_upsert_writer(
        _build_daily_revenue(stream),
        warehouse.path(DAILY_TABLE),
        ["pickup_date"],
        "pickup_year",
    )
    return start(writer, warehouse, DAILY_TABLE, every)


def read_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the daily revenue mart as of the last completed batch, ordered by date."""
    return order_by_date(
        read_output(warehouse, DAILY_TABLE, _build_daily_revenue).drop("pickup_year")
    )
