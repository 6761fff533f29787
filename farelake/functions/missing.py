"""Helpers for missing values, which the source feeds encode as null, NaN or an empty string."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, nanvl


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(column: Column | str) -> Column:
    return nanvl(column, lit(None))


def is_positive(column: Column | str) -> Column:
    """Check that a value is above zero, excluding NaN, which Spark orders above all numbers."""
    return (as_column(column) > 0) & ~isnan(column)


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(column) < math.inf
