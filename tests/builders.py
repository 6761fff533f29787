"""Test data builders for trips, tables and monthly source files. All values are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake import schemas
from farelake.months import Month
from farelake.operators.staging import enrich, stage
from farelake.sources.monthly_files import MonthlyFiles, file_name

NAN = float("nan")
DECEMBER = Month(2024, 12)
JANUARY = Month(2025, 1)
FEBRUARY = Month(2025, 2)
MARCH = Month(2025, 3)

TABLE_SCHEMAS = {
    "yellow_taxi": schemas.FACT,
    "taxi_zones": schemas.ZONE,
    "ingestion_log": schemas.LEDGER,
    "load_requests": schemas.LOAD_REQUEST,
    "trip_csv_lines": schemas.CSV_LINE,
}

# Columns that have mixed-case names in the source files.
MIXED_CASE_COLUMNS = (
    "VendorID",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "Airport_fee",
)


def trip(
    pickup: str | datetime | None = "2025-01-10 12:00", minutes: float = 10, **changes
) -> dict:
    """Build a default fact row, partitioned by its pickup month unless overridden in `changes`."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start and start + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "data_year": start.year if start else 2025,
        "data_month": start.month if start else 1,
    } | changes


def refund_of(row: dict, **changes) -> dict:
    negated = {
        name: row[name] and -row[name] for name in ("fare_amount", "total_amount")
    }
    return row | negated | changes


def to_arrow_table(
    rows: Iterable[Mapping], schema: StructType = schemas.FACT
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_fact_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows), schemas.FACT)


def make_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return enrich(stage(make_fact_df(spark, rows), schemas.STORED_MONTH))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Tables not provided are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_source_table(rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table of trips with the standard monthly source file schema."""
    return to_arrow_table(rows, schemas.TRIP).rename_columns(
        {name.lower(): name for name in MIXED_CASE_COLUMNS}
    )


def write_source_file(
    source: MonthlyFiles, month: Month, rows: Iterable[Mapping] | pa.Table
) -> Path:
    path = Path(source.folder) / file_name(month)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_source_table(rows), path
    )
    return path


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def list_data_files(url: str) -> list[Path]:
    """Recursively list the non-hidden Parquet part files in a local directory."""
    folder = Path(url.removeprefix("file:"))
    relative_paths = (
        path.relative_to(folder) for path in folder.rglob("part-*.parquet")
    )
    return sorted(
        folder / path
        for path in relative_paths
        if not path.parts[0].startswith(("_", "."))
    )
