"""Measure distribution drift in trip data between consecutive stored months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit

from farelake.functions.numbers import clamp, value_band
from farelake.functions.trips import duration_micros
from farelake.operators.order_statistics import BAND_RESOLUTION
from farelake.runtime.frames import broadcast_if_small
from farelake.runtime.scratch import materialize
from farelake.schemas import STORED_MONTH
from farelake.sources.tables import read_trips

MEASURES = ("fare_amount", "total_amount", "trip_distance", "duration")

_COMPARISON_COLUMNS = (
    "measure",
    *STORED_MONTH,
    "previous_year",
    "previous_month",
    "value_count",
)


def measure_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive stored months.

    The distance is the maximum absolute difference between two empirical CDFs. These are
    accumulated within narrow value bands and then across bands, so no task sorts a whole month.
    """
    trips = trips.withColumn("duration", duration_micros().cast("double"))
    sides = broadcast_if_small(
        materialize(_build_comparison_sides(trips), "drift-sides")
    )
    value_counts = (
        trips.unpivot(list(STORED_MONTH), list(MEASURES), "measure", "value")
        .dropna()
        .groupBy("measure", *STORED_MONTH, "value")
        .count()
        .withColumnsRenamed({"data_year": "side_year", "data_month": "side_month"})
        .join(sides, ["measure", "side_year", "side_month"])
        .select(
            *_COMPARISON_COLUMNS,
            "previous_count",
            "value",
            value_band("value", BAND_RESOLUTION).alias("band"),
            expr("if(is_previous, 0, count) AS own"),
            expr("if(is_previous, count, 0) AS previous"),
        )
    )

    # The default RANGE frame includes all rows with the same value, so ties are counted together.
    band_window = Window.partitionBy(
        *_COMPARISON_COLUMNS, "previous_count", "band"
    ).orderBy("value")
    bands = (
        value_counts.withColumn("gap", _cdf_difference(band_window))
        .groupBy(*_COMPARISON_COLUMNS, "previous_count", "band")
        .agg(
            F.min("gap").alias("lowest"),
            F.max("gap").alias("highest"),
            F.sum("own").alias("own"),
            F.sum("previous").alias("previous"),
        )
    )
    comparison_window = Window.partitionBy(*_COMPARISON_COLUMNS).orderBy("band")
    preceding_window = comparison_window.rowsBetween(Window.unboundedPreceding, -1)
    ks_distance = expr("max(greatest(abs(carried + lowest), abs(carried + highest)))")
    return (
        bands.withColumn(
            "carried", coalesce(_cdf_difference(preceding_window), lit(0.0))
        )
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(clamp(ks_distance, 0.0, 1.0).alias("drift"))
    )


def _cdf_difference(window: WindowSpec) -> Column:
    current = F.sum("own").over(window)
    previous = F.sum("previous").over(window)
    return current / col("value_count") - previous / col("previous_count")


def _build_comparison_sides(trips: DataFrame) -> DataFrame:
    """Return two rows per comparison: one for the current month and one for the previous month."""
    measure_window = Window.partitionBy("measure").orderBy(*STORED_MONTH)
    return (
        trips.groupBy(*STORED_MONTH)
        .agg(*(count(name).alias(name) for name in MEASURES))
        .unpivot(list(STORED_MONTH), list(MEASURES), "measure", "value_count")
        .filter("value_count > 0")
        .withColumns(
            {
                "previous_year": lag("data_year").over(measure_window),
                "previous_month": lag("data_month").over(measure_window),
                "previous_count": lag("value_count").over(measure_window),
            }
        )
        .filter("previous_count IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, data_year, data_month, false, previous_year, previous_month, true) "
            "AS (side_year, side_month, is_previous)",
        )
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of fare, total, distance and duration."""
    return measure_drift(read_trips(spark, data_dir))
