"""Small-file compaction for month partitions fragmented by frequent appends."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from farelake.functions.missing import nan_to_null
from farelake.months import MAX_MONTHS, Month, files_by_month, stored_month_filter
from farelake.operators.layout import date_of_pickup
from farelake.runtime.frames import collect_bounded, create_small_df
from farelake.runtime.threads import run_concurrently
from farelake.schemas import FACT_TABLE, STORED_MONTH
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import scan_current_trips, scan_trips
from farelake.warehouse.partitions import overwrite_partitions

TARGET_ROWS_PER_FILE = 1_000_000


def compact_months(
    warehouse: Warehouse, rows_per_file: int = TARGET_ROWS_PER_FILE
) -> DataFrame:
    """Compact each month that exceeds its target file count into exactly that many files.

    Each compacted month is sorted by pickup time and replaced atomically; other months are left
    untouched. Returns each month's file counts before and after, along with summary statistics.
    """
    fact = scan_current_trips(warehouse)
    files_before = files_by_month(fact)
    month_counts = collect_bounded(fact.groupBy(*STORED_MONTH).count(), MAX_MONTHS)
    target_file_counts = {
        Month(year, month): math.ceil(row_count / rows_per_file)
        for year, month, row_count in month_counts
    }

    def compact_partition(month: Month) -> None:
        # The row ID breaks ties so that a heavily skewed pickup time can span several files.
        sorted_df = (
            fact.filter(stored_month_filter([month]))
            .withColumn("_serial", monotonically_increasing_id())
            .repartitionByRange(
                target_file_counts[month], "tpep_pickup_datetime", "_serial"
            )
            .sortWithinPartitions(*STORED_MONTH, "tpep_pickup_datetime")
            .select(*fact.columns, date_of_pickup())
        )
        overwrite_partitions(
            sorted_df, warehouse.path(FACT_TABLE), STORED_MONTH, rows_per_file=0
        )

    try:
        run_concurrently(
            warehouse.spark,
            compact_partition,
            [
                m
                for m in target_file_counts
                if len(files_before[m]) > target_file_counts[m]
            ],
        )
    finally:
        warehouse.refresh(FACT_TABLE)
    return _collect_partition_stats(scan_trips(warehouse), files_before)


def _collect_partition_stats(
    fact: DataFrame, files_before: dict[Month, list[str]]
) -> DataFrame:
    file_counts_df = create_small_df(
        fact.sparkSession,
        [
            (*month, len(files_before[month]), len(files_after))
            for month, files_after in files_by_month(fact).items()
        ],
        "data_year int, data_month int, files_before bigint, files_after bigint",
    )
    stats_df = fact.groupBy(*STORED_MONTH).agg(
        count("*").alias("row_count"),
        F.sum(nan_to_null("total_amount")).alias("stored_amount"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )
    return file_counts_df.join(stats_df, list(STORED_MONTH))
