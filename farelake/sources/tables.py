"""Readers for the tables in a data directory, each a Parquet file or folder `<name>.parquet`.

A warehouse root uses this layout. Schemas are explicit, so opening a table triggers no Spark job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.months import Month, distinct_months
from farelake.operators.staging import enrich, stage


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full fact table, including invalid rows."""
    return read_table(spark, data_dir, schemas.FACT_TABLE, schemas.FACT)


def read_trips(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read and enrich valid trips, retaining the stored month and the fact columns in `keep`."""
    return enrich(stage(read_fact(spark, data_dir), [*schemas.STORED_MONTH, *keep]))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones", schemas.ZONE)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.LEDGER_TABLE, schemas.LEDGER)


def read_csv_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines", schemas.CSV_LINE)


def read_requested_months(spark: SparkSession, data_dir: str) -> list[Month]:
    """Return the distinct months in scheduled or manual load requests, including invalid ones."""
    requests_df = read_table(spark, data_dir, "load_requests", schemas.LOAD_REQUEST)
    return distinct_months(requests_df, ("load_year", "load_month"))
