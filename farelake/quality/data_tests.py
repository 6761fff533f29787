"""Data tests for staged trips. Failures are reported without dropping rows or failing the run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    isnull,
    when,
)

from farelake.operators.staging import stage
from farelake.operators.zones import mark_listed_locations
from farelake.sources.tables import read_fact, read_zones
from farelake.warehouse.catalog import Warehouse

FAILURES_TABLE = "rule_failures"

# Staged columns that are expected to be non-null.
NOT_NULL_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "fare_amount",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
)

# Validation rules for staged trips. A rule that evaluates to null is not a violation.
RULES = {
    "known_payment_type": "payment_type BETWEEN 0 AND 5",
    "known_pickup_location": "pickup_location_listed OR pickup_location_id IS NULL",
    "known_dropoff_location": "dropoff_location_listed OR dropoff_location_id IS NULL",
    "has_passengers": "passenger_count >= 1",
    "dropoff_not_before_pickup": "dropoff_datetime >= pickup_datetime",
    "tip_not_negative": "tip_amount >= 0",
    "total_covers_fare": "total_amount >= fare_amount",
}


def count_failures(
    df: DataFrame, failure_conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count failures in a single pass, returning one row per test with its name in `label_col`."""
    counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        df.agg(count("*").alias("rows_tested"), *counts)
        .unpivot("rows_tested", list(failure_conditions), label_col, "failures")
        .selectExpr(label_col, "rows_tested", "failures", "failures = 0 AS passed")
    )


def check_not_null(
    staged: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS
) -> DataFrame:
    """Return one row per column with its null count."""
    return count_failures(
        staged, {name: isnull(name) for name in columns}, "column_name"
    )


def check_rules(df: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return one row per rule with its violation count."""
    return count_failures(
        df, {name: ~expr(rule) for name, rule in rules.items()}, "rule"
    )


def find_rule_violations(df: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Return the rows that violate any rule, with the rule names in `broken_rules`."""
    violated_rules = array(*(when(~expr(rule), name) for name, rule in rules.items()))
    has_violation = " OR ".join(f"NOT ({rule})" for rule in rules.values())
    return df.filter(has_violation).withColumn(
        "broken_rules", array_compact(violated_rules)
    )


def staging_not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six not-null tests on the staged trips."""
    return check_not_null(stage(read_fact(spark, data_dir)))


def staging_rule_tests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate codes, lookups and ranges on the staged trips, and store the trips that fail."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staged = mark_listed_locations(
        stage(read_fact(spark, data_dir)), read_zones(spark, data_dir)
    )
    warehouse.publish_table(FAILURES_TABLE, find_rule_violations(staged))
    return check_rules(staged)
