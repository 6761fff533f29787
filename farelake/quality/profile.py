"""Column-level profiling of trip data by stored month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.operators.conform import conform_trips
from farelake.runtime.frames import union_all
from farelake.schemas import FACT, STORED_MONTH, TRIP, names_by_type
from farelake.sources.tables import read_fact

_NUMERIC_TYPES = ("bigint", "double")


def profile_columns(fact: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and numeric statistics per month and column.

    Columns of the same data type are profiled together. Each group scans only its own columns, so
    the total I/O amounts to one table scan.
    """
    conformed = conform_trips(fact, FACT)
    return union_all(
        _profile_column_group(conformed, columns, data_type in _NUMERIC_TYPES)
        for data_type, columns in names_by_type(TRIP).items()
    )


def _profile_column_group(
    fact: DataFrame, columns: list[str], is_numeric: bool
) -> DataFrame:
    numeric_value = "double(value)" if is_numeric else "double(NULL)"
    return (
        fact.unpivot(list(STORED_MONTH), columns, "column_name", "value")
        .groupBy(*STORED_MONTH, "column_name", "value")
        .agg(expr("count(*) AS uses"))
        .groupBy(*STORED_MONTH, "column_name")
        .agg(
            expr("sum(uses) AS row_count"),
            expr("sum(if(value IS NULL, uses, 0)) AS missing_count"),
            expr("count(value) AS distinct_count"),
            expr(f"min({numeric_value}) AS min_value"),
            expr(f"max({numeric_value}) AS max_value"),
            expr(
                f"sum({numeric_value} * uses) / sum(nvl2(value, uses, NULL)) AS mean_value"
            ),
        )
    )


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twenty trip columns of the fact table by month."""
    return profile_columns(read_fact(spark, data_dir))
