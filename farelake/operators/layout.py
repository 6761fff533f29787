"""Cluster trips within monthly partitions to improve data skipping.

Parquet has no indexes, but it stores min/max column statistics for each row group and page.
Colocating similar values lets a selective filter skip most row groups and pages.

Spark does not use these statistics for TIMESTAMP_NTZ, even though its plans list such filters as
pushed down. Files therefore carry an extra pickup date column so time queries can still skip data.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from farelake.functions.wallclock import in_stored_month, month_key
from farelake.schemas import STORED_MONTH

PICKUP_DATE = "pickup_date"

BY_PICKUP_TIME = ("tpep_pickup_datetime",)
BY_LOOKUP_COLUMNS = (
    "tpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "payment_type",
)

# Each clustering column gets 2 ** RANK_BITS quantile bins, with relative error 1 / QUANTILE_ACCURACY.
RANK_BITS = 4
QUANTILE_ACCURACY = 100

# This many trips take about 250 MB to sort and 20 MB on disk. Small inputs still get MIN_TASKS.
ROWS_PER_TASK = 1_000_000
MIN_TASKS = 8

# A function that lays out fact rows for writing, given the DataFrame and its row count.
type Layout = Callable[[DataFrame, int], DataFrame]


def estimate_task_count(row_count: int) -> int:
    """Estimate how many tasks are needed for each task's rows to fit in memory."""
    return max(MIN_TASKS, math.ceil(row_count / ROWS_PER_TASK))


def cluster_trips(
    trips: DataFrame,
    row_count: int | None = None,
    favour: Sequence[str] = BY_PICKUP_TIME,
) -> DataFrame:
    """Range-partition and sort trips by stored month and the clustering columns in `favour`.

    A single column is sorted directly. Multiple columns are Z-ordered, because a lexicographic sort
    would only benefit the first. Pass `row_count`, if known, to avoid an extra count.
    """
    z_order_cols = {}
    if len(favour) > 1:
        row_count, z_order_cols["_curve"] = _z_order(trips, favour)
    elif row_count is None:
        row_count = trips.count()
    sort_cols = [*STORED_MONTH, *z_order_cols, favour[0]]
    # By default Spark sizes tasks by compressed bytes, so all duplicates of a row land in one task.
    num_tasks = estimate_task_count(row_count)
    # Break ties by input partition ID to spread a skewed value across many write tasks.
    return (
        trips.withColumns({**z_order_cols, "_split": spark_partition_id()})
        .repartitionByRange(num_tasks, *sort_cols, "_split")
        .sortWithinPartitions(*sort_cols)
        .select(*trips.columns, date_of_pickup())
    )


def date_of_pickup() -> Column:
    """Return the pickup date column that data files store in addition to the fact columns."""
    return col("tpep_pickup_datetime").cast("date").alias(PICKUP_DATE)


def cluster_for_lookups(trips: DataFrame, row_count: int) -> DataFrame:
    """Z-order trips for lookups by pickup time, pickup or dropoff location, and payment type."""
    return cluster_trips(trips, row_count, BY_LOOKUP_COLUMNS)


def _z_order(trips: DataFrame, favour: Sequence[str]) -> tuple[int, Column]:
    """Return the row count and Z-order expression, from one pass over the clustering columns.

    Timestamps are ranked by day of month, since the partition already determines the month.
    """
    timestamp_cols = [
        name for name, dtype in trips.select(*favour).dtypes if dtype == "timestamp_ntz"
    ]
    axes = [
        dayofmonth(name) if name in timestamp_cols else col(name) for name in favour
    ]
    probabilities = [step / 2**RANK_BITS for step in range(1, 2**RANK_BITS)]
    quantile_exprs = (
        percentile_approx(axis, probabilities, QUANTILE_ACCURACY) for axis in axes
    )
    row_count, *quantiles = trips.agg(count("*"), *quantile_exprs).first()
    axis_bounds = [bounds or [] for bounds in quantiles]
    terms = []
    for offset, (axis, bounds) in enumerate(
        zip(reversed(axes), reversed(axis_bounds), strict=True)
    ):
        codes = [
            _spread_bits(rank, len(favour)) << offset for rank in range(len(bounds) + 1)
        ]
        terms.append(_range_code(axis, bounds, codes))

    # Sort out-of-month timestamps last; even one would widen its page's min/max range.
    curve_length = 2 ** (RANK_BITS * len(favour))
    terms += [
        when(in_stored_month(name), 0).otherwise(curve_length)
        for name in timestamp_cols
    ]
    return row_count, reduce(add, terms)


def _spread_bits(rank: int, stride: int) -> int:
    return sum((rank >> bit & 1) << bit * stride for bit in range(RANK_BITS))


def _range_code(value: Column, bounds: Sequence[float], codes: Sequence[int]) -> Column:
    """Build an expression that maps `value` to its bin's code by binary search over `bounds`."""
    if not bounds:
        return lit(codes[0]).cast("bigint")
    middle = len(bounds) // 2
    upper_code = _range_code(value, bounds[middle + 1 :], codes[middle + 1 :])
    lower_code = _range_code(value, bounds[:middle], codes[: middle + 1])
    return when(value > bounds[middle], upper_code).otherwise(lower_code)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance `df` for a partitioned write to avoid one small file per task and partition.

    Each partition is salted across a few tasks, and Spark splits any that are still too large.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % MIN_TASKS)
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")


def repartition_out_of_month_rows(fact_df: DataFrame) -> DataFrame:
    """Prepare fact rows for a write partitioned by pickup month.

    Nearly all pickups fall in their stored month and need no shuffle. Only out-of-month rows are
    shuffled, to avoid writing a small file per task and month.
    """
    is_in_month = in_stored_month("tpep_pickup_datetime").eqNullSafe(True)
    out_of_month_df = fact_df.filter(~is_in_month).withColumn(
        "_month", month_key("tpep_pickup_datetime")
    )
    return fact_df.filter(is_in_month).unionAll(
        repartition_for_write(out_of_month_df, ["_month"]).drop("_month")
    )
