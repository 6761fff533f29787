"""Monthly completeness checks: late-arriving data and checksums for verifying copies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, md5, trunc

from farelake.functions.trips import months_late, pickup_date
from farelake.operators.conform import conform_trips
from farelake.operators.measures import trip_count
from farelake.schemas import FACT, STORED_MONTH, TRIP_COLUMNS
from farelake.sources.tables import read_fact, read_trips


def trace_completeness(trips: DataFrame) -> DataFrame:
    """Compute added trips, revenue and cumulative completeness by pickup month and arrival delay.

    This shows how long a month's rows in the daily mart keep changing. A trip stored before its
    pickup month counts as on time.
    """
    arrivals = (
        trips.dropna(subset="pickup_datetime")
        .groupBy(
            trunc(pickup_date(), "month").alias("month_start"),
            greatest(months_late(), lit(0)).alias("months_late"),
        )
        .agg(
            trip_count("added_trips"),
            expr("coalesce(sum(total_amount), 0) AS added_revenue"),
        )
    )
    month_window = Window.partitionBy("month_start")
    running_window = month_window.orderBy("months_late")
    trip_sum = F.sum("added_trips")
    revenue_sum = F.sum("added_revenue")
    return arrivals.withColumns(
        {
            "revenue_so_far": revenue_sum.over(running_window),
            "share_of_trips_known": trip_sum.over(running_window)
            / trip_sum.over(month_window),
        }
    )


def compute_month_checksums(fact: DataFrame) -> DataFrame:
    """Compute a checksum per stored month that is order-independent but sensitive to duplicates.

    Use it to compare two tables, or a table and a reissued file, without shuffling their rows.
    """
    # Spark's hash functions skip nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in TRIP_COLUMNS)
    checksum = expr(f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28)))")
    return (
        conform_trips(fact, FACT)
        .groupBy(*STORED_MONTH)
        .agg(trip_count("row_count"), md5(checksum.cast("string")).alias("fingerprint"))
    )


def revenue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's trips and revenue accumulate as later files arrive."""
    return trace_completeness(read_trips(spark, data_dir))


def month_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a checksum per stored month, for verifying copies and detecting reissues."""
    return compute_month_checksums(read_fact(spark, data_dir))
