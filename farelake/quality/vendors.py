"""Data quality checks per meter vendor: fare reconciliation, trip validity and reporting gaps."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    when,
)

from farelake.functions.numbers import ORDINARY_AMOUNT, cents, exact_cents
from farelake.functions.trips import duration_micros, speed_mph
from farelake.functions.wallclock import (
    HOUR,
    floor_to,
    in_stored_month,
    micros_between,
    to_micros,
)
from farelake.operators.measures import trip_count
from farelake.operators.zones import mark_listed_locations
from farelake.schemas import STORED_MONTH
from farelake.sources.tables import read_fact, read_trips, read_zones

# Fare components that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

MAX_TRIP_HOURS = 6
MAX_SPEED_MPH = 100
MAX_SILENT_HOURS = 6


def audit_totals(fact_df: DataFrame) -> DataFrame:
    """Summarize discrepancies between trip totals and their summed charges, by month and vendor."""

    def compute_discrepancy(to_cents: Callable[[str], Column]) -> Column:
        charges = (coalesce(to_cents(name), lit(0)) for name in CHARGES)
        return to_cents("total_amount") - reduce(add, charges)

    is_in_range = greatest(*map(F.abs, ("total_amount", *CHARGES))) < ORDINARY_AMOUNT
    return (
        fact_df.withColumn(
            "gap",
            when(is_in_range, compute_discrepancy(cents)).otherwise(
                compute_discrepancy(exact_cents)
            ),
        )
        .groupBy(*STORED_MONTH, col("vendorid").alias("vendor_id"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(gap IS NULL) AS no_total_rows"),
            expr("count_if(gap > 0) AS over_rows"),
            expr("count_if(gap < 0) AS under_rows"),
            expr("try_cast(sum(greatest(gap, 0)) AS bigint) AS over_cents"),
            expr("try_cast(sum(greatest(-gap, 0)) AS bigint) AS under_cents"),
        )
    )


def score_vendors(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Count the valid trips that fail each check and those that pass all, by month and vendor."""
    failure_conditions = {
        "missing_time": isnull("pickup_datetime") | isnull("dropoff_datetime"),
        "bad_duration": ~duration_micros().between(1, MAX_TRIP_HOURS * HOUR),
        "too_fast": speed_mph() > MAX_SPEED_MPH,
        "unknown_location": ~col("pickup_location_listed")
        | ~col("dropoff_location_listed"),
        "stray_pickup": ~in_stored_month("pickup_datetime"),
    }
    return (
        mark_listed_locations(trips_df, zones_df)
        .withColumns(
            {name: cond.eqNullSafe(True) for name, cond in failure_conditions.items()}
        )
        .groupBy(*STORED_MONTH, "vendor_id")
        .agg(
            trip_count(),
            *(count_if(name).alias(name) for name in failure_conditions),
            count_if(~greatest(*failure_conditions)).alias("clean_trips"),
        )
        .withColumn("clean_share", expr("clean_trips / total_trips"))
    )


def find_reporting_gaps(
    fact_df: DataFrame, max_gap_hours: float = MAX_SILENT_HOURS
) -> DataFrame:
    """Find gaps longer than `max_gap_hours` between each vendor's consecutive pickups.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    pickup are needed. The window sorts a few rows per day, regardless of the vendor's trip volume.
    """
    max_gap_micros = int(max_gap_hours * HOUR)
    pickup = col("tpep_pickup_datetime")
    buckets_df = (
        fact_df.filter(col("vendorid").isNotNull() & in_stored_month(pickup))
        .groupBy(
            col("vendorid").alias("vendor_id"),
            floor_to(to_micros(pickup), max_gap_micros),
        )
        .agg(F.min(pickup).alias("gap_end"), F.max(pickup).alias("last_pickup"))
    )
    previous_pickup = lag("last_pickup").over(
        Window.partitionBy("vendor_id").orderBy("gap_end")
    )
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        buckets_df.select("vendor_id", previous_pickup.alias("gap_start"), "gap_end")
        .filter(gap_micros > max_gap_micros)
        .withColumn("gap_hours", gap_micros / HOUR)
    )


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the total of every fact row is the sum of its charges."""
    return audit_totals(read_fact(spark, data_dir))


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the implausible trips that pass the staging filters and reach the marts."""
    return score_vendors(read_trips(spark, data_dir), read_zones(spark, data_dir))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no pickups from a vendor, which suggest outages or missing files."""
    return find_reporting_gaps(read_fact(spark, data_dir))
