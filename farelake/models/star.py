"""Star schema of valid trips for reporting: a fact table with date and location dimensions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    count,
    explode,
    last_day,
    lit,
    lpad,
    sequence,
    trunc,
)

from farelake.functions.hashing import row_hash
from farelake.functions.trips import pickup_date
from farelake.operators.repeats import repeat_rows
from farelake.runtime.frames import broadcast_if_small, collect_bounded, union_all
from farelake.runtime.threads import run_concurrently
from farelake.schemas import ROUTE_KEY, STORED_MONTH
from farelake.sources.tables import read_trips, read_zones
from farelake.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

FACTS_TABLE = "fact_trips"
DATES_TABLE = "dim_dates"
LOCATIONS_TABLE = "dim_locations"
TESTS_TABLE = "star_schema_tests"

PRIMARY_KEYS = {
    FACTS_TABLE: "trip_id",
    DATES_TABLE: "calendar_date",
    LOCATIONS_TABLE: "location_id",
}
FOREIGN_KEYS = {"pickup_date": DATES_TABLE} | dict.fromkeys(ROUTE_KEY, LOCATIONS_TABLE)

_VENDOR_AND_TIME_COLUMNS = ("vendor_id", "pickup_datetime", "dropoff_datetime")
_MEASURES = (
    "payment_type",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


def build_trip_facts(trips: DataFrame) -> DataFrame:
    """Build one row per trip, with a surrogate key that depends only on its month's rows.

    `trip_id` combines the stored month, a 128-bit row hash and a sequence number for duplicates.
    """
    value_cols = (*_VENDOR_AND_TIME_COLUMNS, *ROUTE_KEY, *_MEASURES)
    numbered_df = repeat_rows(
        trips.groupBy(*STORED_MONTH, *value_cols).count(), "count"
    )
    digest = concat(
        *(lpad(F.hex(row_hash(value_cols, seed)), 16, "0") for seed in (1, 2))
    )
    trip_id = concat_ws("-", *STORED_MONTH, digest, "copy")
    return numbered_df.select(
        trip_id.alias("trip_id"),
        pickup_date().alias("pickup_date"),
        *value_cols,
        *STORED_MONTH,
    )


def build_date_dimension(fact_df: DataFrame) -> DataFrame:
    """Build one row per day of each month with a pickup, so reports can show days without trips."""
    months = (
        fact_df.select(trunc("pickup_date", "month").alias("month_start"))
        .dropna()
        .distinct()
    )
    days = explode(sequence("month_start", last_day("month_start")))
    return months.select(days.alias("calendar_date"), "month_start").selectExpr(
        "*",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "dayofweek(calendar_date) - 1 AS day_of_week",
        "dayofweek(calendar_date) IN (1, 7) AS is_weekend",
    )


def build_location_dimension(fact_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return all locations in the zone lookup, plus any unlisted ones referenced by trips."""
    referenced_ids = (
        fact_df.select(explode(array(*ROUTE_KEY)).alias("location_id"))
        .dropna()
        .distinct()
    )
    zone_lookup = zones.withColumnRenamed("locationid", "location_id").withColumn(
        "listed", lit(True)
    )
    return zone_lookup.join(referenced_ids, "location_id", "full").fillna(
        {"listed": False}
    )


def check_star_schema(warehouse: Warehouse) -> DataFrame:
    """Count null or duplicate primary key values and orphaned foreign key values."""

    def count_failures(
        test_name: str, table: str, column: str, violations_df: DataFrame
    ) -> DataFrame:
        result_df = violations_df.agg(
            *map(lit, (test_name, table, column)), count("*"), count("*") == 0
        )
        return result_df.toDF("test", "table_name", "column_name", "failures", "passed")

    results = []
    for table, key in PRIMARY_KEYS.items():
        invalid_keys = (
            warehouse.table(table)
            .groupBy(key)
            .count()
            .filter(f"count > 1 OR {key} IS NULL")
        )
        results.append(count_failures("unique", table, key, invalid_keys))
    for column, table in FOREIGN_KEYS.items():
        referenced_keys = (
            warehouse.table(FACTS_TABLE)
            .select(column)
            .dropna()
            .distinct()
            .toDF(PRIMARY_KEYS[table])
        )
        orphaned_keys = referenced_keys.join(
            warehouse.table(table), PRIMARY_KEYS[table], "left_anti"
        )
        results.append(count_failures("resolves", FACTS_TABLE, column, orphaned_keys))
    return union_all(results)


def publish_star_schema(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame
) -> None:
    """Publish the fact table, dimensions and integrity test results, and log any failures."""
    fact_df = warehouse.publish_table(
        FACTS_TABLE, build_trip_facts(trips), STORED_MONTH
    )
    dimensions = {
        DATES_TABLE: build_date_dimension(fact_df),
        LOCATIONS_TABLE: build_location_dimension(fact_df, zones),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.publish_table(name, dimensions[name]),
        dimensions,
    )
    results = warehouse.publish_table(TESTS_TABLE, check_star_schema(warehouse))
    for failure in collect_bounded(
        results.filter("NOT passed"), len(PRIMARY_KEYS) + len(FOREIGN_KEYS)
    ):
        log.warning("the test '%s' fails for %s.%s on %d values", *failure[:4])


def denormalize_trips(warehouse: Warehouse) -> DataFrame:
    """Join the stored fact table to its dimensions to add the weekday, boroughs and zones."""
    dates = broadcast_if_small(
        warehouse.table(DATES_TABLE).select("calendar_date", "day_of_week")
    )
    locations = warehouse.table(LOCATIONS_TABLE).select(
        "location_id", "borough", "zone_name"
    )
    locations = broadcast_if_small(locations)
    lookups = [dates.toDF("pickup_date", "pickup_day_of_week")] + [
        locations.toDF(f"{prefix}_location_id", f"{prefix}_borough", f"{prefix}_zone")
        for prefix in ("pickup", "dropoff")
    ]
    joined_df = warehouse.table(FACTS_TABLE)
    for lookup in lookups:
        joined_df = joined_df.join(lookup, lookup.columns[0], "left")
    dimension_cols = (name for lookup in lookups for name in lookup.columns)
    return joined_df.select(
        "trip_id", *STORED_MONTH, *_VENDOR_AND_TIME_COLUMNS, *dimension_cols, *_MEASURES
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish trip facts with stable keys and both dimensions; return the denormalized trips."""
    warehouse = warehouse or Warehouse.scratch(spark)
    publish_star_schema(
        warehouse, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return denormalize_trips(warehouse)
