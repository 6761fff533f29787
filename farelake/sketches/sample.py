"""Deterministic, weighted trip samples, stratified by stored month and pickup location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    median,
    pmod,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from farelake.operators.joins import join_null_safe
from farelake.operators.repeats import CHUNK_ROWS, repeat_rows
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize
from farelake.schemas import STORED_MONTH
from farelake.sources.tables import read_trips

STRATUM_KEY = (*STORED_MONTH, "pickup_location_id")
DETAIL_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

# Number of hash buckets per stratum. A 1% sample spans three or four of them.
HASH_BUCKETS = 256
# A bucket this many standard deviations above its stratum's median size is skewed by duplicates.
SKEW_THRESHOLD_STDDEVS = 6

_BUCKET_KEY = (*STRATUM_KEY, "cell")


def draw_stratified_sample(
    trips_df: DataFrame,
    sampling_interval: int = 100,
    seed: int = 0,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Sample exactly ceil(n / sampling_interval) of each stratum's n trips, with equal probability.

    Each stratum is ordered by a seeded hash of the trip values, and a contiguous range is taken
    from a seeded offset. The sample is therefore independent of row order and file layout.
    The first scan counts trips per hash bucket (the `cell` column); the second keeps only the
    buckets that overlap the range, before any shuffle.

    A contiguous range would include nearly all or none of a heavily duplicated trip. Buckets skewed
    by such trips are sorted first and sampled systematically, at regular intervals, instead.
    """
    hashed_df = trips_df.withColumn("place", _seeded_hash(seed, DETAIL_COLUMNS))
    hashed_df = hashed_df.withColumn("cell", pmod("place", lit(HASH_BUCKETS)))
    buckets_df = broadcast_if_small(
        materialize(
            _select_sampled_buckets(hashed_df, sampling_interval, seed), "cells"
        )
    )

    # Collapse duplicates into one row with a count. Sort a bucket of n trips in sqrt(n) slices.
    slice_number = pmod(shiftright("place", 32), ceil(sqrt("cell_size")))
    trip_counts_df = (
        join_null_safe(hashed_df, buckets_df, _BUCKET_KEY)
        .groupBy(
            *buckets_df.columns, slice_number.alias("slice"), "place", *DETAIL_COLUMNS
        )
        .count()
    )
    trip_counts_df = materialize(trip_counts_df, "drawn-cells")
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_BUCKET_KEY).orderBy("slice")
    )
    slice_offsets_df = (
        trip_counts_df.groupBy(*_BUCKET_KEY, "slice")
        .agg(F.sum("count").alias("count"))
        .select(
            *_BUCKET_KEY,
            "slice",
            (cumulative_count - col("count")).alias("ahead_in_cell"),
        )
    )
    slice_window = Window.partitionBy(*_BUCKET_KEY, "slice").orderBy(
        "place", *DETAIL_COLUMNS
    )
    sampled_df = (
        join_null_safe(trip_counts_df, slice_offsets_df, [*_BUCKET_KEY, "slice"])
        .withColumn(
            "through", expr("ahead + ahead_in_cell") + F.sum("count").over(slice_window)
        )
        .withColumn(
            "times",
            _count_samples_in_prefix("through")
            - _count_samples_in_prefix("through - count"),
        )
        .filter("times > 0")
        .selectExpr(*STRATUM_KEY, "size / draws AS weight", *DETAIL_COLUMNS, "times")
    )
    return repeat_rows(sampled_df, "times", chunk_rows).drop("copy")


def _select_sampled_buckets(
    hashed_df: DataFrame, sampling_interval: int, seed: int
) -> DataFrame:
    """Return the buckets containing sampled trips, with row offsets (`ahead`) and stratum stats."""
    stratum_window = Window.partitionBy(*STRATUM_KEY)
    bucket_size = col("cell_size")
    expected_size = least(
        median(bucket_size).over(stratum_window),
        F.sum(bucket_size).over(stratum_window) / HASH_BUCKETS,
    )
    return (
        hashed_df.groupBy(*_BUCKET_KEY)
        .agg(count("*").alias("cell_size"))
        .withColumn(
            "crowded",
            bucket_size
            > expected_size + SKEW_THRESHOLD_STDDEVS * sqrt(expected_size + 1),
        )
        .withColumns(
            {
                "size": F.sum(bucket_size).over(stratum_window),
                "front": F.sum(when(col("crowded"), bucket_size).otherwise(0)).over(
                    stratum_window
                ),
                "ahead": F.sum(bucket_size).over(
                    stratum_window.orderBy(desc("crowded"), "cell")
                )
                - bucket_size,
            }
        )
        .withColumns(
            {
                "draws": expr(
                    f"(size + {sampling_interval - 1:d}) div {sampling_interval:d}"
                ),
                "first_step": pmod(_seeded_hash(seed, STRATUM_KEY), "size"),
                "ring": expr("greatest(size - front, 1)"),
            }
        )
        .withColumn("turn", pmod(_seeded_hash(~seed, STRATUM_KEY), "ring"))
        .withColumn("run", col("draws") - _count_steps_in_prefix("front"))
        .filter(
            _count_samples_in_prefix("ahead + cell_size")
            > _count_samples_in_prefix("ahead")
        )
    )


def _seeded_hash(seed: int, columns: tuple[str, ...]) -> Column:
    return xxhash64(lit(seed), *columns)


def _count_steps_in_prefix(prefix_length: str) -> Column:
    """Count the systematic sampling points in a stratum's first `prefix_length` trips.

    Uses DECIMAL because the intermediate product can overflow 64 bits.
    """
    return expr(f"(CAST({prefix_length} AS DECIMAL(19)) * draws + first_step) div size")


def _count_samples_in_prefix(prefix_length: str) -> Column:
    """Count the samples in a stratum's first `prefix_length` trips, plus a per-stratum constant.

    The trips after the skewed buckets form a circular sequence. It is rotated by `turn`, and its
    first `run` trips are sampled.
    """
    rotated_position = f"(greatest({prefix_length} - front, 0) + turn)"
    range_sample_count = expr(
        f"{rotated_position} div ring * run + least({rotated_position} % ring, run)"
    )
    return _count_steps_in_prefix(f"least({prefix_length}, front)") + range_sample_count


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a weighted 1% sample of the valid trips, for exploration."""
    return draw_stratified_sample(read_trips(spark, data_dir), seed=seed)
