"""Build cleaned copies of the fact table: deduplicated, validated or partitioned by pickup month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, month, when, year

from farelake.operators.conform import conform_trips, null_out_nans
from farelake.operators.layout import repartition_out_of_month_rows
from farelake.operators.measures import trip_count
from farelake.runtime.threads import run_concurrently
from farelake.schemas import FACT, STORED_MONTH, TRIP_COLUMNS
from farelake.sources.tables import read_fact
from farelake.warehouse.catalog import Warehouse

DISTINCT_TABLE = "distinct_trips"
CLEAN_TABLE = "clean_trips"
QUARANTINE_TABLE = "quarantined_trips"
PICKUP_MONTH_TABLE = "trips_by_pickup_month"

PICKUP_MONTH = ("pickup_year", "pickup_month")


def deduplicate_trips(fact: DataFrame) -> DataFrame:
    """Return one row per distinct trip, with its earliest stored month and number of `copies`.

    Duplicates are aggregated before the shuffle, so heavily duplicated rows do not cause skew.
    """
    return (
        conform_trips(fact, FACT)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            expr("min(data_year * 12 + data_month - 1) AS earliest"),
            trip_count("copies"),
        )
        .selectExpr(
            *TRIP_COLUMNS,
            "int(earliest div 12) AS data_year",
            "earliest % 12 + 1 AS data_month",
            "copies",
        )
    )


def rejection_reason() -> Column:
    """Return the reason a fact row fails the staging filter or a not-null test; null if valid."""
    return (
        when(isnull("fare_amount"), "fare_missing")
        .when(col("fare_amount") <= 0, "fare_not_positive")
        .when(isnull("trip_distance"), "distance_missing")
        .when(col("trip_distance") <= 0, "distance_not_positive")
        .when(isnull("vendorid"), "vendor_missing")
        .when(isnull("tpep_pickup_datetime"), "pickup_missing")
        .when(isnull("pulocationid"), "pickup_location_missing")
        .when(isnull("dolocationid"), "dropoff_location_missing")
    )


def split_rejected(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `fact` into valid rows and rejected rows with a `reason`. No rows are dropped."""
    with_reason = null_out_nans(fact).withColumn("reason", rejection_reason())
    return with_reason.filter("reason IS NULL").drop("reason"), with_reason.filter(
        "reason IS NOT NULL"
    )


def partition_by_pickup_month(fact: DataFrame) -> DataFrame:
    """Add pickup year and month columns, and repartition for a write partitioned by them."""
    pickup_col = "tpep_pickup_datetime"
    return repartition_out_of_month_rows(fact).withColumns(
        {"pickup_year": year(pickup_col), "pickup_month": month(pickup_col)}
    )


def count_late_rows(trips: DataFrame) -> DataFrame:
    """Count rows by stored month and pickup month, and add the arrival delay in months."""
    months_late = expr("(data_year - pickup_year) * 12 + data_month - pickup_month")
    return (
        trips.groupBy(*STORED_MONTH, *PICKUP_MONTH)
        .agg(count("*").alias("row_count"))
        .withColumn("months_late", months_late)
    )


def dedupe_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and return a deduplicated copy of the fact table.

    The aggregation tasks write their output directly, so the table is shuffled only once.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    deduplicated = deduplicate_trips(read_fact(spark, data_dir))
    published = warehouse.publish_table(DISTINCT_TABLE, deduplicated, STORED_MONTH)
    return published.select(*deduplicated.columns)


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and rejected rows to separate tables; return the rejected rows with reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    valid, rejected = split_rejected(read_fact(spark, data_dir))
    tables = {CLEAN_TABLE: valid, QUARANTINE_TABLE: rejected}
    run_concurrently(
        spark, lambda name: warehouse.publish_table(name, tables[name]), tables
    )
    return warehouse.table(QUARANTINE_TABLE)


def refile_stray_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all rows partitioned by pickup month; return counts by stored and pickup month."""
    warehouse = warehouse or Warehouse.scratch(spark)
    repartitioned = partition_by_pickup_month(read_fact(spark, data_dir))
    return count_late_rows(
        warehouse.publish_table(PICKUP_MONTH_TABLE, repartitioned, PICKUP_MONTH)
    )
