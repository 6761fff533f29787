"""Helpers for creating small DataFrames, and for collecting or broadcasting with size checks."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.functions.missing import quote_identifier

# Tens of megabytes for the narrow tables that this project broadcasts.
MAX_BROADCAST_ROWS = 1_000_000
# Additional size allowed for variable-width columns, such as strings and arrays.
MAX_BROADCAST_BYTES = 32 << 20

_VARIABLE_WIDTH = ("string", "binary", "array", "map", "struct")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. They are embedded in the plan, so no Python task runs."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `max_rows`."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a result expected to have at most `max_rows` rows; raise ValueError otherwise."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(f"expected at most {max_rows} rows of {df.columns}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the row and byte limits."""
    variable_width_columns = (
        name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_WIDTH)
    )
    size_exprs = (
        f"coalesce(sum(octet_length(string({quote_identifier(name)}))), 0)"
        for name in variable_width_columns
    )
    row_count, *column_bytes = df.selectExpr("count(*)", *size_exprs).first()
    is_small = row_count <= max_rows and sum(column_bytes) <= MAX_BROADCAST_BYTES
    return broadcast(df) if is_small else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
