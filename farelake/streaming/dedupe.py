"""Streaming trip deduplication, with no limit on how late a duplicate can arrive.

The output table holds every trip seen, so it also serves as the stream's `history`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.conform import conform_trips
from farelake.runtime.scratch import stored
from farelake.schemas import TRIP_COLUMNS
from farelake.streaming.history import (
    LOOKUP_COLUMNS,
    PARTITIONS,
    add_lookup_columns,
    lookup_history,
)
from farelake.streaming.runner import start
from farelake.streaming.sinks import read_output
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.partitions import overwrite_partitions, read_or_empty

FIRST_ARRIVALS_TABLE = "first_arrivals"


def _prepare_arrivals(fact: DataFrame, batch_id: int = 0) -> DataFrame:
    return add_lookup_columns(
        conform_trips(fact), "tpep_pickup_datetime", TRIP_COLUMNS, batch_id
    )


def store_first_arrivals(path: str, batch: DataFrame, batch_id: int) -> None:
    """Write the batch's distinct trips that do not appear in any earlier batch.

    Replaying a batch is idempotent because it overwrites the same partitions. Only the batch and
    the history rows with a matching hash are shuffled and compared.
    """
    incoming_df = _prepare_arrivals(batch, batch_id)
    history_df = read_or_empty(batch.sparkSession, path, incoming_df.schema)
    prior_batches_df = history_df.filter(col("batch_id") < batch_id)
    with (
        stored(incoming_df.select(*LOOKUP_COLUMNS), "addresses") as lookup_keys_df,
        stored(
            lookup_history(prior_batches_df.select(*LOOKUP_COLUMNS), lookup_keys_df),
            "hits",
        ) as matched_keys_df,
    ):
        new_trips_df = (
            incoming_df.unionByName(lookup_history(prior_batches_df, matched_keys_df))
            .groupBy(*TRIP_COLUMNS, *LOOKUP_COLUMNS)
            .agg(F.min("batch_id").alias("batch_id"))
            .filter(col("batch_id") == batch_id)
        )
        overwrite_partitions(new_trips_df, path, PARTITIONS)


def start_deduplicating(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends the first occurrence of every trip, valid or not, to a table."""
    path = warehouse.path(FIRST_ARRIVALS_TABLE)
    writer = stream.writeStream.foreachBatch(
        lambda *batch: store_first_arrivals(path, *batch)
    )
    return start(writer, warehouse, FIRST_ARRIVALS_TABLE, every)


def read_first_arrivals(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated output, with one row per distinct trip received."""
    return read_output(warehouse, FIRST_ARRIVALS_TABLE, _prepare_arrivals).select(
        *TRIP_COLUMNS
    )
