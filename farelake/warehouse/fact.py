"""The fact table: all loaded rows, partitioned by stored month."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    spark_partition_id,
    str_to_map,
    when,
)

from farelake.functions.missing import nan_to_null
from farelake.months import Month, stored_month_filter
from farelake.operators.conform import add_stored_month
from farelake.operators.layout import repartition_for_write
from farelake.runtime import storage
from farelake.runtime.session import setting
from farelake.runtime.threads import run_concurrently
from farelake.schemas import FACT, FACT_TABLE, STORED_MONTH
from farelake.sources.tables import read_fact, read_requested_months
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.partitions import overwrite_partitions

# A task keeps one file writer open per month. At this limit, Spark sorts its remaining rows.
MAX_OPEN_FILES = 16
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def ensure_trips_table(warehouse: Warehouse) -> None:
    """Create the month-partitioned fact table if it does not exist."""
    warehouse.ensure_table(FACT_TABLE, FACT, STORED_MONTH)


def ensure_month_partitions(warehouse: Warehouse, months: Iterable[Month]) -> None:
    """Add an empty partition for each month that does not already have one."""
    specs = [
        f"PARTITION (data_year = {year:d}, data_month = {month:d})"
        for year, month in months
    ]
    if specs:
        ensure_trips_table(warehouse)
        table = warehouse.full_name(FACT_TABLE)
        warehouse.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")


def scan_trips(warehouse: Warehouse) -> DataFrame:
    """Read all month partitions of the fact table."""
    ensure_trips_table(warehouse)
    return warehouse.table(FACT_TABLE).selectExpr(*FACT.names)


def scan_current_trips(warehouse: Warehouse) -> DataFrame:
    """Like `scan_trips`, but first recover any partitions added by other sessions."""
    ensure_trips_table(warehouse)
    warehouse.recover_partitions(FACT_TABLE)
    return scan_trips(warehouse)


def is_month_loaded(fact: DataFrame, month: Month) -> bool:
    """Return whether the month has any rows. An empty partition or ledger entry does not count."""
    return not fact.filter(stored_month_filter([month])).isEmpty()


def filter_months_with_rows(fact: DataFrame, months: Sequence[Month]) -> list[Month]:
    """Return the months that have rows in `fact`. Each check stops at the first row found."""
    loaded_flags = run_concurrently(
        fact.sparkSession, lambda month: is_month_loaded(fact, month), months
    )
    return [
        month
        for month, is_loaded in zip(months, loaded_flags, strict=True)
        if is_loaded
    ]


def get_loaded_months(warehouse: Warehouse, months: Sequence[Month]) -> list[Month]:
    """Return the subset of `months` already loaded. Partitions without files need no Spark job."""
    path = warehouse.path(FACT_TABLE)
    months_with_files = [
        m
        for m in months
        if storage.list_names(warehouse.spark, f"{path}/{m.partition}")
    ]
    ensure_month_partitions(warehouse, months_with_files)
    return filter_months_with_rows(scan_trips(warehouse), months_with_files)


def write_month(warehouse: Warehouse, month: Month, df: DataFrame) -> None:
    """Atomically overwrite the month's partition with `df`."""
    ensure_month_partitions(warehouse, [month])
    overwrite_partitions(
        add_stored_month(df, month), warehouse.path(FACT_TABLE), STORED_MONTH
    )
    warehouse.refresh(FACT_TABLE)


def bootstrap_trips_table(warehouse: Warehouse, fact: DataFrame) -> None:
    """Seed the fact table with externally loaded rows if it is empty."""
    if scan_trips(warehouse).isEmpty():
        overwrite_month_partitions(warehouse, fact)


def overwrite_month_partitions(warehouse: Warehouse, fact: DataFrame) -> None:
    """Overwrite the month partitions present in `fact`.

    Concurrent writers send each row directly to its month's file. By default, a task would first
    sort its whole input split by month, using ten times the split's size in memory. If a split has
    too many months to keep a file open for each, rows are repartitioned by month into small tasks.
    """
    ensure_trips_table(warehouse)
    df = fact.select(*FACT.names)
    if _exceeds_open_file_limit(df):
        df = repartition_for_write(df, STORED_MONTH)
    with setting(fact.sparkSession, _MAX_OPEN_FILES_KEY, str(MAX_OPEN_FILES)):
        overwrite_partitions(df, warehouse.path(FACT_TABLE), STORED_MONTH)
    warehouse.recover_partitions(FACT_TABLE)


def _exceeds_open_file_limit(fact: DataFrame) -> bool:
    """Return whether any input split would reach the open file limit.

    The per-split count is skipped when the data spans fewer months than the limit.
    """
    month_index = expr("bigint(data_year) * 12 + data_month")
    month_span = fact.agg(F.max(month_index) - F.min(month_index) + 1).first()[0]
    if month_span is None or month_span < MAX_OPEN_FILES:
        return False
    split_months_df = fact.select(
        spark_partition_id().alias("split"), *STORED_MONTH
    ).distinct()
    return (
        not split_months_df.groupBy("split")
        .count()
        .filter(col("count") >= MAX_OPEN_FILES)
        .isEmpty()
    )


def compute_month_totals(fact: DataFrame) -> DataFrame:
    """Return the row count and total amount for each stored month."""
    return fact.groupBy(*STORED_MONTH).agg(
        count("*").alias("rows_stored"),
        F.sum(nan_to_null("total_amount")).alias("stored_amount"),
    )


def list_partitions(warehouse: Warehouse) -> DataFrame:
    """List each month partition with its name, exclusive upper bound and row count."""
    counts_df = scan_trips(warehouse).groupBy(*STORED_MONTH).count()
    specs_df = warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.full_name(FACT_TABLE)}")
    spec = str_to_map("partition", lit("/"), lit("="))
    partitions_df = specs_df.select(
        *(spec[name].cast("int").alias(name) for name in STORED_MONTH)
    )
    year, month = (col(name) for name in STORED_MONTH)
    return partitions_df.join(counts_df, list(STORED_MONTH), "left").select(
        year,
        month,
        format_string(f"{FACT_TABLE}_y%dm%02d", year, month).alias("partition_name"),
        when(month == 12, year + 1).otherwise(year).alias("next_year"),
        (month % 12 + 1).alias("next_month"),
        coalesce("count", lit(0)).alias("row_count"),
        col("count").isNotNull().alias("is_loaded"),
    )


def month_partition_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Set up the fact table with a partition per valid requested month, and list all partitions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bootstrap_trips_table(warehouse, read_fact(spark, data_dir))
    requested_months = read_requested_months(spark, data_dir)
    ensure_month_partitions(
        warehouse, [month for month in requested_months if month.is_valid]
    )
    return list_partitions(warehouse)
