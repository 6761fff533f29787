"""Refund reconciliation. A refund arrives as a copy of the original ride with negated amounts.

Staging drops the negative rows but keeps the refunded trips, so the marts report gross revenue.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least

from farelake.functions.trips import pickup_date
from farelake.operators.staging import is_valid_trip, rename_trips
from farelake.schemas import RIDE_KEY
from farelake.sources.tables import read_fact

AMOUNTS = ("fare_amount", "total_amount")
CHARGE_KEY = (*RIDE_KEY, *AMOUNTS)


def normalize_charges(fact: DataFrame) -> DataFrame:
    """Normalize valid trips and refunds to charges: ride key, amounts and an `is_refund` flag.

    Refund amounts are negated so that a refund has the same charge key as its original trip.
    """
    # Subtract from zero instead of using unary minus to avoid producing negative zero.
    amount_exprs = (
        f"if(fare_amount < 0, 0 - {name}, {name}) AS {name}" for name in AMOUNTS
    )
    trips_and_refunds = rename_trips(
        fact.filter(is_valid_trip() | (col("fare_amount") < 0))
    )
    return trips_and_refunds.selectExpr(
        *RIDE_KEY, "fare_amount < 0 AS is_refund", *amount_exprs
    )


def match_refunds(charges: DataFrame) -> DataFrame:
    """Count the `refunds`, `trips` and `matched` pairs for each charge key.

    Aggregating instead of joining makes matching null-safe and avoids fan-out on duplicate keys.
    """
    return (
        charges.groupBy(*CHARGE_KEY)
        .agg(
            expr("count_if(is_refund) AS refunds"),
            expr("count_if(NOT is_refund) AS trips"),
        )
        .withColumn("matched", least("refunds", "trips"))
    )


def net_daily_revenue(fact: DataFrame) -> DataFrame:
    """Compute daily trip counts and gross and net revenue. Each refund cancels at most one trip."""
    return (
        match_refunds(normalize_charges(fact))
        .filter("trips > 0")
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            expr("sum(trips) AS total_trips"),
            expr("sum(matched) AS cancelled_trips"),
            expr("coalesce(sum(trips * total_amount), 0) AS gross_revenue"),
            expr(
                "coalesce(sum(nullif(trips - matched, 0) * total_amount), 0) AS net_revenue"
            ),
        )
    )


def cancel_refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue net of refunds."""
    return net_daily_revenue(read_fact(spark, data_dir))
