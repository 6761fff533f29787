"""Selective queries on the fact table and previews of loaded data."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, row_number

from farelake.functions.missing import nan_to_null
from farelake.months import Month, stored_month_filter
from farelake.operators.conform import null_out_nans
from farelake.operators.layout import BY_LOOKUP_COLUMNS, PICKUP_DATE, cluster_trips
from farelake.runtime.frames import collect_if_small, union_all
from farelake.schemas import FACT, FACT_TABLE, STORED_MONTH
from farelake.sources.tables import read_fact, read_table, read_zones
from farelake.warehouse.catalog import Warehouse

CLUSTERED_TABLE = "clustered_trips"

NO_CHARGE_PAYMENT_TYPE = 3
MAX_IN_LIST_SIZE = 1_000


def read_for_lookups(warehouse: Warehouse, table: str = FACT_TABLE) -> DataFrame:
    """Read the fact table or a copy of it, with the pickup date column used for data skipping."""
    schema = f"{FACT.toDDL()}, {PICKUP_DATE} date"
    return read_table(warehouse.spark, warehouse.root, table, schema)


def filter_by_pickup_range(
    trips_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return trips with a pickup time in [`start`, `end`), across all month partitions.

    Files written without the pickup date column are scanned in full.
    """
    start_ts, end_ts = (
        lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    pickup_ts = col("tpep_pickup_datetime")
    pickup_date = col(PICKUP_DATE)
    date_filter = pickup_date.between(start.date(), end.date()) | pickup_date.isNull()
    return trips_df.filter(date_filter & (pickup_ts >= start_ts) & (pickup_ts < end_ts))


def filter_by_values(
    fact: DataFrame,
    column: str,
    values_df: DataFrame,
    max_in_list_size: int = MAX_IN_LIST_SIZE,
) -> DataFrame:
    """Return rows whose `column` value appears in the single-column DataFrame `values_df`.

    Small value sets become an IN predicate that the scan can use for data skipping. Larger ones
    use a semi join.
    """
    value_rows = collect_if_small(values_df, max_in_list_size)
    if value_rows is None:
        return fact.join(values_df.toDF(column), column, "left_semi").select(
            *fact.columns
        )
    return fact.filter(col(column).isin([row[0] for row in value_rows]))


def summarize_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per named lookup, including lookups that match no rows."""
    measures = [
        count("*").alias("row_count"),
        F.sum(nan_to_null("trip_distance")).alias("total_distance"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    ]
    return union_all(
        df.agg(lit(name).alias("lookup"), *measures) for name, df in lookups.items()
    )


def preview_months(
    fact: DataFrame, columns: Sequence[str], rows_per_month: int = 5
) -> DataFrame:
    """Return the first rows of each stored month, ordered by `columns` with nulls last.

    Each task applies the limit locally before the shuffle, so no task receives a whole month.
    """
    window_spec = Window.partitionBy(*STORED_MONTH).orderBy(
        *map(asc_nulls_last, columns)
    )
    return (
        null_out_nans(fact.select(*STORED_MONTH, *columns))
        .withColumn("row_no", row_number().over(window_spec))
        .filter(col("row_no") <= rows_per_month)
    )


def clustered_trip_lookups(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    favour: Sequence[str] = BY_LOOKUP_COLUMNS,
) -> DataFrame:
    """Publish a clustered copy of the fact table and summarize five typical lookups against it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    clustered_df = cluster_trips(read_fact(spark, data_dir), favour=favour)
    warehouse.publish_table(CLUSTERED_TABLE, clustered_df, STORED_MONTH)

    trips_df = read_for_lookups(warehouse, CLUSTERED_TABLE)
    airports_df = (
        read_zones(spark, data_dir)
        .filter("service_zone = 'Airports'")
        .select("locationid")
    )
    return summarize_lookups(
        {
            "pickup_time": filter_by_pickup_range(
                trips_df, datetime(2024, 12, 28), datetime(2025, 1, 1)
            ),
            "pickup_location": filter_by_values(trips_df, "pulocationid", airports_df),
            "dropoff_location": filter_by_values(trips_df, "dolocationid", airports_df),
            "payment_type": trips_df.filter(
                col("payment_type") == NO_CHARGE_PAYMENT_TYPE
            ),
            "month": trips_df.filter(stored_month_filter([Month(2025, 1)])),
        }
    )


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest trips of each stored month, with their vendor and total amount."""
    sort_columns = ["tpep_pickup_datetime", "vendorid", "total_amount"]
    preview_df = preview_months(read_fact(spark, data_dir), sort_columns)
    return preview_df.select(
        *STORED_MONTH, "row_no", "vendorid", "tpep_pickup_datetime", "total_amount"
    )
