"""Approximate distinct route counts and heavy hitters, computed in bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    trunc,
    xxhash64,
)

from farelake.functions.trips import has_pickup, has_route, pickup_date
from farelake.operators.measures import trip_count
from farelake.schemas import ROUTE_KEY
from farelake.sources.tables import read_trips
from farelake.warehouse.catalog import Warehouse

SKETCH_TABLE = "route_sketches"

# 2 ** 14 registers take 16 KB and give a standard error of 0.8%.
REGISTER_BITS = 14

# Number of intermediate groups for merging per-task frequent-items sketches before the final merge.
MERGE_GROUPS = 100


def sketch_daily_routes(trips_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the routes served on each pickup date."""
    return (
        trips_df.filter(has_pickup() & has_route())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            trip_count(),
            hll_sketch_agg(xxhash64(*ROUTE_KEY), REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct routes per day, per month and overall."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'all' END"
    )
    distinct_routes = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches_df.withColumn("month_start", trunc("pickup_date", "month"))
        .rollup("month_start", "pickup_date")
        .agg(
            level.alias("level"),
            coalesce("pickup_date", "month_start").alias("period_start"),
            F.sum("total_trips").alias("total_trips"),
            distinct_routes.alias("distinct_routes"),
        )
        .drop("month_start", "pickup_date")
    )


def find_heavy_routes(
    trips_df: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return all routes with at least `min_share` of the trips, and none below `min_share - error`.

    Uses frequent-items sketches in a single pass. With m counters, the count error is at most
    3.5 / m of all trips, regardless of row order; m is chosen to keep that under half of `error`.
    """
    counters = math.ceil(8 / error)
    return (
        trips_df.filter(has_route())
        .select(
            concat_ws(" ", *ROUTE_KEY).alias("route"),
            (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            trip_count("trips"),
            expr(f"approx_top_k_accumulate(route, {counters}) AS sketch"),
        )
        # Without a grouping key, Spark's merge fails in a task that has no sketch.
        .groupBy(lit("all"))
        .agg(
            F.sum("trips").alias("all_trips"),
            expr(f"approx_top_k_combine(sketch, {counters}) AS sketch"),
        )
        .selectExpr("all_trips", f"inline(approx_top_k_estimate(sketch, {counters}))")
        .filter(col("count") >= col("all_trips") * (min_share - error / 2))
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) AS pickup_location_id",
            "bigint(split_part(item, ' ', 2)) AS dropoff_location_id",
            "count AS estimated_trips",
            "all_trips",
        )
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the daily sketches, and estimate distinct routes per day, per month and overall."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches_df = sketch_daily_routes(read_trips(spark, data_dir))
    return estimate_distinct_routes(warehouse.publish_table(SKETCH_TABLE, sketches_df))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes with their approximate trip counts."""
    return find_heavy_routes(read_trips(spark, data_dir))
