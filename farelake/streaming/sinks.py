"""Idempotent Parquet sinks: replaying a micro-batch does not duplicate its output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from farelake.operators.staging import STAGED_COLUMNS
from farelake.runtime.frames import create_small_df
from farelake.runtime.scratch import stored
from farelake.schemas import FACT, STORED_MONTH
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.partitions import (
    overwrite_partitions,
    get_partition_values,
    read_or_empty,
    upsert_partitions,
)

type Step = Callable[[DataFrame], DataFrame]

# Partition column of incrementally aggregated tables.
MONTH_COLUMN = "month"


def build_append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build a file sink writer. Readers see only files committed to the sink's metadata log."""
    return rows.writeStream.format("parquet").option("path", path)


def build_upsert_writer(
    totals_df: DataFrame, path: str, key_columns: Sequence[str], partition_column: str
) -> DataStreamWriter:
    """Build a writer that upserts the results of a streaming aggregation.

    Batches contain totals rather than increments, so replays are idempotent.
    """

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df.persist()
        try:
            upsert_partitions(updates_df, path, key_columns, partition_column)
        finally:
            updates_df.unpersist()

    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def build_incremental_aggregate_writer(
    fact: DataFrame, path: str, aggregate_fn: Step, merge_fn: Step
) -> DataStreamWriter:
    """Build a writer that aggregates each batch and merges it into the affected month partitions.

    The table replaces streaming state, so no watermark is needed and late rows are never dropped.
    Each partition is overwritten in full and records its latest batch ID, so a replay can skip it.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        aggregated_df = aggregate_fn(batch).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        with stored(aggregated_df, "summary") as incoming_df:
            is_affected_month = col(MONTH_COLUMN).isin(
                get_partition_values(incoming_df, MONTH_COLUMN)
            )
            existing_df = read_or_empty(
                batch.sparkSession, path, incoming_df.schema
            ).filter(is_affected_month)
            committed_months = get_partition_values(
                existing_df.filter(col("batch_id") == batch_id), MONTH_COLUMN
            )
            merged_df = merge_fn(
                existing_df.unionByName(incoming_df).filter(
                    ~col(MONTH_COLUMN).isin(committed_months)
                )
            )
            output_df = merged_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            overwrite_partitions(output_df, path, [MONTH_COLUMN])

    return select_staging_columns(fact).writeStream.foreachBatch(merge_batch)


def select_staging_columns(fact: DataFrame) -> DataFrame:
    """Prune unused columns up front, because `foreachBatch` reads every column of the stream."""
    return fact.select(*STAGED_COLUMNS.values(), *STORED_MONTH)


def read_output(warehouse: Warehouse, table: str, transform_fn: Step) -> DataFrame:
    """Read a job's current output, using the schema that `transform_fn` produces from fact rows."""
    schema = transform_fn(create_small_df(warehouse.spark, [], FACT)).schema
    return read_or_empty(warehouse.spark, warehouse.path(table), schema)
