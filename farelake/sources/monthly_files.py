"""Readers for the published monthly Parquet files, whose schemas can vary by month."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from farelake.months import Month
from farelake.operators.conform import diff_columns, conform_trips, add_stored_month
from farelake.runtime import storage
from farelake.runtime.frames import create_small_df, union_all
from farelake.runtime.threads import run_concurrently
from farelake.schemas import FACT, TRIP

log = logging.getLogger(__name__)

# Matches the publisher's file names, capturing the year and the month.
FILE_NAME_PATTERN = r"yellow_tripdata_(\d{1,4})-(\d{2})\.parquet"

# Spark error conditions for non-retryable read failures.
_UNREADABLE_FILE_ERRORS = (
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "COLUMN_ALREADY_EXISTS",
)


class FileRejected(ValueError):
    """Raised when a file fails validation. `check` names the first check that it failed."""

    def __init__(self, check: str, message: str) -> None:
        super().__init__(message)
        self.check = check


def file_name(month: Month) -> str:
    return f"yellow_tripdata_{month}.parquet"


@dataclass(frozen=True)
class MonthlyFiles:
    """A folder of monthly files. A large month may be a folder of part files with the same name."""

    spark: SparkSession
    folder: str

    def months(self) -> list[Month]:
        """List the months that have a file, in chronological order."""
        names = storage.list_names(self.spark, self.folder)
        matches = (re.fullmatch(FILE_NAME_PATTERN, name) for name in names)
        return sorted(Month(int(match[1]), int(match[2])) for match in matches if match)

    def version(self, month: Month) -> str | None:
        """Return a token that changes when the month's file is replaced, or None if missing."""
        path = f"{self.folder}/{file_name(month)}"
        return (
            storage.version(self.spark, path)
            if storage.exists(self.spark, path)
            else None
        )

    def read_month(self, month: Month) -> DataFrame:
        """Read the month's file with its source schema, which may differ between months."""
        path = f"{self.folder}/{file_name(month)}"
        if not storage.exists(self.spark, path):
            raise FileNotFoundError(path)
        try:
            return self.spark.read.parquet(path)
        except (Py4JJavaError, PySparkException) as error:
            if any(condition in str(error) for condition in _UNREADABLE_FILE_ERRORS):
                raise FileRejected(
                    "unreadable", f"{path} is no usable Parquet file"
                ) from error
            raise

    def read_months(
        self, months: Sequence[Month] | None = None
    ) -> dict[Month, DataFrame]:
        """Read the files for `months`, defaulting to all available months."""
        months = self.months() if months is None else months
        return dict(
            zip(
                months,
                run_concurrently(self.spark, self.read_month, months),
                strict=True,
            )
        )

    def read_conformed(self) -> DataFrame:
        """Read all files, validated or not, and conform them to the fact table's schema.

        Logs the columns that are dropped, null-filled or cast in each file.
        """
        monthly_dfs = self.read_months()
        for month, df in monthly_dfs.items():
            if any(changes := diff_columns(df.schema)):
                log.warning("%s is conformed with %s", file_name(month), changes)
        return read_as_fact_rows(self.spark, monthly_dfs)


def read_as_fact_rows(
    spark: SparkSession, monthly_dfs: Mapping[Month, DataFrame]
) -> DataFrame:
    """Conform `monthly_dfs` to the fact table's schema and union them, without a shuffle."""
    conformed_dfs = [
        add_stored_month(conform_trips(df), month) for month, df in monthly_dfs.items()
    ]
    return (
        union_all(conformed_dfs) if conformed_dfs else create_small_df(spark, [], FACT)
    )


def detect_schema_drift(
    spark: SparkSession, monthly_dfs: Mapping[Month, DataFrame]
) -> DataFrame:
    """Report the columns that are dropped, null-filled or cast when conforming each file."""
    return create_small_df(
        spark,
        [
            (file_name(month), *diff_columns(df.schema))
            for month, df in monthly_dfs.items()
        ],
        "file_name string, dropped_columns array<string>, null_filled_columns array<string>, "
        "retyped_columns array<string>",
    )


def find_drifted_columns(
    spark: SparkSession, monthly_dfs: Mapping[Month, DataFrame]
) -> DataFrame:
    """Like `detect_schema_drift`, but return one row per drifted column in each file.

    Each row has the `action`, the source and target types, and the file's row count.
    """

    def describe_drift(month: Month) -> list[tuple]:
        source_types = dict(monthly_dfs[month].dtypes)
        target_types = {field.name: field.dataType.simpleString() for field in TRIP}
        dropped, null_filled, retyped = diff_columns(monthly_dfs[month].schema)
        changes = [(name, "dropped", source_types[name], None) for name in dropped]
        changes += [
            (name, "null_filled", None, target_types[name]) for name in null_filled
        ]
        changes += [
            (n.lower(), "converted", source_types[n], target_types[n.lower()])
            for n in retyped
        ]
        row_count = monthly_dfs[month].count() if changes else None
        return [(file_name(month), *change, row_count) for change in changes]

    return create_small_df(
        spark,
        [
            row
            for rows in run_concurrently(spark, describe_drift, monthly_dfs)
            for row in rows
        ],
        "file_name string, column_name string, action string, file_type string, "
        "table_type string, row_count bigint",
    )
