"""Conform monthly source files to the fact table schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farelake.functions.missing import quote_identifier
from farelake.months import Month
from farelake.schemas import TRIP


class ColumnChanges(NamedTuple):
    """Columns that are dropped, null-filled or cast when conforming a source file."""

    dropped: list[str]
    null_filled: list[str]
    retyped: list[str]


def conform_trips(df: DataFrame, target_schema: StructType = TRIP) -> DataFrame:
    """Select and cast the columns of `df` to match `target_schema`.

    Columns are matched by name, ignoring case and position. Missing columns are null-filled and
    extra columns are dropped. NaN and empty strings become null; other values are preserved.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    return df.selectExpr(
        *(
            f"CAST({_clean_field_sql(source_fields.get(field.name))} AS {field.dataType.simpleString()}) "
            f"AS {field.name}"
            for field in target_schema
        )
    )


def _clean_field_sql(field: StructField | None) -> str:
    if field is None:
        return "NULL"
    column = quote_identifier(field.name)
    match field.dataType:
        case DoubleType() | FloatType():
            return f"nanvl({column}, NULL)"
        case StringType():
            return f"nullif({column}, '')"
        case TimestampType():
            # Writers without TIMESTAMP_NTZ support store wall-clock time as if it were UTC.
            epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
            return f"timestampadd(MICROSECOND, unix_micros({column}), {epoch})"
        case _:
            return column


def diff_columns(
    source_schema: StructType, target_schema: StructType = TRIP
) -> ColumnChanges:
    """Return the column changes needed to conform `source_schema` to `target_schema`."""
    target_types = {field.name: field.dataType for field in target_schema}
    source_cols = {field.name.lower() for field in source_schema}
    return ColumnChanges(
        dropped=[
            field.name
            for field in source_schema
            if field.name.lower() not in target_types
        ],
        null_filled=[name for name in target_types if name not in source_cols],
        retyped=[
            f.name
            for f in source_schema
            if target_types.get(f.name.lower(), f.dataType) != f.dataType
        ],
    )


def null_out_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, leaving other columns unchanged."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if dtype == "double"
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
    )


def add_stored_month(trips: DataFrame, month: Month) -> DataFrame:
    """Set the partition columns to the source file's `month`, regardless of pickup time."""
    return trips.withColumns(
        {"data_year": lit(month.year), "data_month": lit(month.month)}
    )


def select_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])
