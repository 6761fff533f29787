"""Helpers for reading the trip stream and managing the lifecycle of streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.functions.trips import has_pickup_location
from farelake.functions.wallclock import in_stored_month
from farelake.runtime.session import is_local_mode, setting
from farelake.schemas import FACT
from farelake.warehouse.catalog import Warehouse

# By default, the file source ignores files more than a week older than the newest one it has seen.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_trip_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream fact rows from Parquet files anywhere under `source_dir`, oldest file first."""
    reader = spark.readStream.schema(FACT).options(**FILE_SOURCE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def filter_in_month_trips(trips_df: DataFrame) -> DataFrame:
    """Return staged trips with a pickup location and a pickup time within their stored month."""
    return trips_df.filter(has_pickup_location() & in_stored_month("pickup_datetime"))


def get_checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    """Return a job's checkpoint path, colocated with the tables it must stay consistent with."""
    return f"{warehouse.root}/_streams/{job_name}"


def start(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query. It stops once caught up, unless `every` sets a trigger interval."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with setting(
        warehouse.spark,
        _SHUFFLE_PARTITIONS_KEY,
        _get_state_partition_count(warehouse.spark),
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=get_checkpoint_path(warehouse, job_name)
        )


def _get_state_partition_count(spark: SparkSession) -> str:
    """Return the number of state store partitions.

    Each partition writes files in every batch, so local mode is capped at one per core.
    """
    shuffle_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    if is_local_mode(spark):
        return str(min(int(shuffle_partitions), spark.sparkContext.defaultParallelism))
    return shuffle_partitions


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop them all."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
