"""Partition-level overwrites and upserts for Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.months import MAX_MONTHS, Month, distinct_months
from farelake.operators.joins import replace_rows
from farelake.operators.layout import MIN_TASKS
from farelake.runtime import storage
from farelake.runtime.frames import collect_bounded, create_small_df
from farelake.schemas import STORED_MONTH

# Caps trip files at roughly 100 MB, regardless of how many rows a task writes.
MAX_ROWS_PER_FILE = 5_000_000


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite).

    Tasks write to a staging directory, and partitions are committed only after all tasks have
    finished. A failed job therefore leaves the table unchanged, and `df` may be read from `path`.
    """
    writer = df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def replace_months(df: DataFrame, path: str, months: Sequence[Month]) -> None:
    """Overwrite `months` with the materialized `df`, truncating any month that has no rows in it."""
    overwrite_partitions(df, path, STORED_MONTH)
    empty_df = df.drop(*STORED_MONTH).limit(0)
    for month in set(months) - set(distinct_months(df)):
        if storage.exists(df.sparkSession, f"{path}/{month.partition}"):
            empty_df.write.parquet(f"{path}/{month.partition}", mode="overwrite")


def get_partition_values(df: DataFrame, partition_col: str) -> list[int]:
    """Return the distinct values of a non-null integer month or year partition column."""
    return [
        row[0]
        for row in collect_bounded(df.select(partition_col).distinct(), MAX_MONTHS)
    ]


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def upsert_partitions(
    updates_df: DataFrame, path: str, keys: Sequence[str], partition_col: str
) -> None:
    """Upsert rows by key, rewriting only the partitions present in `updates_df`.

    Intended for aggregate tables with small partitions. A row's key must determine its partition.
    The operation is idempotent.
    """
    affected_partitions = get_partition_values(updates_df, partition_col)
    if not affected_partitions:
        return
    existing_df = read_or_empty(updates_df.sparkSession, path, updates_df.schema)
    merged_df = replace_rows(
        existing_df.filter(col(partition_col).isin(affected_partitions)),
        updates_df,
        updates_df,
        keys,
    )
    overwrite_partitions(
        merged_df.coalesce(MIN_TASKS * len(affected_partitions)), path, [partition_col]
    )
