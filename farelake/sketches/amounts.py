"""Approximate quantiles of total_amount, from persisted KLL sketches that merge across months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from farelake.functions.missing import is_finite
from farelake.operators.measures import trip_count
from farelake.schemas import STORED_MONTH
from farelake.sources.tables import read_trips
from farelake.warehouse.catalog import Warehouse

SKETCH_TABLE = "amount_sketches"

# A sketch of this size takes about 20 KB and has a rank error of about 0.004.
SKETCH_SIZE = 800

QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def sketch_amounts(trips_df: DataFrame) -> DataFrame:
    """Build a KLL sketch of total_amount for each pickup location and stored month."""
    return (
        trips_df.filter(is_finite("total_amount"))
        .groupBy("pickup_location_id", *STORED_MONTH)
        .agg(
            trip_count(),
            kll_sketch_agg_double("total_amount", SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_quantiles(sketches_df: DataFrame) -> DataFrame:
    """Estimate each location's quantiles across all months in `sketches_df`."""
    merged_df = sketches_df.groupBy("pickup_location_id").agg(
        F.sum("total_trips").alias("total_trips"),
        kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(probability))
        for name, probability in QUANTILES.items()
    }
    return merged_df.withColumns(estimates).drop("sketch")


def approx_fare_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the monthly sketches, and estimate each location's quantiles from them alone."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches_df = sketch_amounts(read_trips(spark, data_dir))
    return estimate_quantiles(warehouse.publish_table(SKETCH_TABLE, sketches_df))
