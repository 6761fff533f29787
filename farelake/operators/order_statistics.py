"""Exact medians, percentiles and other order statistics for groups of any size.

Spark's `percentile` buffers a whole group in one task's memory, and a window sorts it in one task.
Instead, a first pass builds a histogram of narrow value bands per group to locate the band that
contains each target position. A second pass processes only those bands, subdividing any that are
too large. Only aggregated counts are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    when,
)

from farelake.functions.missing import nan_to_null
from farelake.functions.numbers import value_band
from farelake.operators.joins import join_null_safe
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize

# Adjacent bands have a relative difference in magnitude of about 1 / BAND_RESOLUTION.
BAND_RESOLUTION = 256

# Maximum number of distinct values per group that a single task sorts.
MAX_SORTED_VALUES = 1_000_000

type Position = Callable[[Column], Column]


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function that computes ceil(n * numerator / denominator) in integer arithmetic."""
    return lambda n: call_function(
        "div", n * numerator + (denominator - 1), lit(denominator)
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return the values at the given positions in each group's ascending sort order.

    `positions` maps each output column to a function from group size to a 1-based position.
    Null and NaN values are ignored. The leading output columns are `keys` and `value_count`.
    """
    is_double = dict(df.dtypes)[value_col] == "double"
    values = df.select(
        *keys, (nan_to_null(value_col) if is_double else col(value_col)).alias("value")
    )
    banded = values.withColumn("band", value_band("value", BAND_RESOLUTION))
    in_range = {
        name: position(col("value_count")).between(col("first"), col("last"))
        for name, position in positions.items()
    }
    contains_target = reduce(or_, in_range.values())

    bands = (
        banded.groupBy(*keys, "band")
        .agg(count("value").alias("count"), lit(0).alias("below"))
        .transform(_add_position_ranges, keys, "band")
        .withColumn("value_count", F.sum("count").over(Window.partitionBy(*keys)))
        .filter(contains_target)
        .selectExpr(
            *keys, "band", "value_count", "first - 1 AS below", "count AS band_rows"
        )
    )
    bands = materialize(bands, "bands")

    # From here on, a band is identified by its offset: the number of lower values in its group.
    band_keys = [*keys, "value_count", "below"]
    band_values = join_null_safe(banded, broadcast_if_small(bands), [*keys, "band"])
    candidates = band_values.groupBy(*band_keys, "value").count()
    if not bands.filter(col("band_rows") > max_sorted).isEmpty():
        candidates = _narrow_bands(candidates, band_keys, contains_target, max_sorted)
    return (
        _add_position_ranges(candidates, band_keys, "value")
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.max(when(cond, col("value"))).alias(name)
                for name, cond in in_range.items()
            )
        )
    )


def _add_position_ranges(
    counts: DataFrame, within: Sequence[str], order: str
) -> DataFrame:
    """Add the `first` and `last` sorted positions of the `count` values each row represents."""
    running_count = F.sum("count").over(Window.partitionBy(*within).orderBy(order))
    with_last = counts.withColumn("last", col("below") + running_count)
    return with_last.withColumn("first", expr("last - count + 1"))


def _narrow_bands(
    candidates: DataFrame,
    band_keys: Sequence[str],
    contains_target: Column,
    max_sorted: int,
) -> DataFrame:
    """Narrow the bands until each has at most `max_sorted` distinct values.

    Each iteration splits them into equal-width sub-bands and keeps those with a target position.
    """
    while True:
        candidates = materialize(candidates, "candidates")
        band_stats = candidates.groupBy(*band_keys).agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
        band_stats = materialize(band_stats, "spans")
        if band_stats.filter(col("size") > max_sorted).isEmpty():
            return candidates

        sub_band = expr(
            f"floor(try_divide(value - low, high - low) * {BAND_RESOLUTION})"
        )
        binned = join_null_safe(
            candidates, broadcast_if_small(band_stats), band_keys
        ).withColumn("part", sub_band)
        sub_bands = binned.groupBy(*band_keys, "part").agg(
            F.sum("count").alias("count")
        )
        sub_bands = (
            _add_position_ranges(sub_bands, band_keys, "part")
            .filter(contains_target)
            .select(*band_keys, "part", "first")
        )
        matched = join_null_safe(
            binned,
            broadcast_if_small(materialize(sub_bands, "parts")),
            [*band_keys, "part"],
        )
        candidates = matched.withColumn("below", col("first") - 1).select(
            *candidates.columns
        )


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles per group, interpolating linearly between adjacent values.

    `quantiles` maps each output column to a quantile between 0 and 1, e.g. 0.5 for the median.
    """
    positions = {}
    percentile_cols = []
    for name, q in quantiles.items():
        positions[f"{name}_low"] = lambda n, q=q: floor((n - 1) * q) + 1
        positions[f"{name}_high"] = lambda n, q=q: ceil((n - 1) * q) + 1
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        weight = (col("value_count") - 1) * q % 1
        interpolated = low * (1 - weight) + high * weight
        percentile_cols.append(
            when(low == high, low).otherwise(interpolated).alias(name)
        )
    return compute_order_statistics(df, keys, value_col, positions).select(
        *keys, "value_count", *percentile_cols
    )
