"""Fact table export as headerless CSV chunks for database bulk loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.operators.conform import conform_trips
from farelake.runtime.scratch import create_scratch_folder
from farelake.schemas import FACT
from farelake.sources.tables import read_fact

CHUNK_ROWS = 100_000

# Quotes are doubled, null is an empty unquoted field, and whitespace and microseconds are kept.
BULK_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_bulk_csv(
    fact_df: DataFrame, folder: str, chunk_rows: int = CHUNK_ROWS
) -> None:
    """Write a `month=YYYY-MM` partition for each stored month, without a shuffle.

    Each file has at most `chunk_rows` rows, with all columns in table order. Re-exporting a month
    overwrites its partition.
    """
    month = expr("concat(data_year, '-', lpad(data_month, 2, '0'))")
    writer = (
        conform_trips(fact_df, FACT)
        .withColumn("month", month)
        .write.partitionBy("month")
    )
    writer.options(
        **BULK_CSV_OPTIONS,
        maxRecordsPerFile=chunk_rows,
        partitionOverwriteMode="dynamic",
    ).csv(folder, mode="overwrite")


def read_bulk_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back as fact rows, failing on malformed records."""
    reader = spark.read.schema(FACT).options(
        **BULK_CSV_OPTIONS, recursiveFileLookup=True
    )
    return reader.csv(folder, multiLine=True, mode="FAILFAST")


def export_bulk_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Export the fact table for bulk loading, and return the rows read back from the export."""
    folder = folder or create_scratch_folder(spark, "export")
    write_bulk_csv(read_fact(spark, data_dir), folder, chunk_rows)
    return read_bulk_csv(spark, folder)
