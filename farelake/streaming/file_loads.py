"""Streaming ingestion of monthly files from a landing directory.

The stream carries file paths rather than rows, because each file has its own schema and is
validated as a whole. Files must be written atomically, as `fetch_months` does.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from farelake.months import MAX_MONTHS, Month, distinct_months, stored_month_filter
from farelake.plans.load import Outcome, Status, backfill, file_report, raise_failures
from farelake.runtime.frames import collect_bounded, create_small_df, union_all
from farelake.schemas import STORED_MONTH
from farelake.sources.monthly_files import FILE_NAME_PATTERN, MonthlyFiles
from farelake.streaming.runner import FILE_SOURCE_OPTIONS, start
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import get_loaded_months, scan_trips
from farelake.warehouse.partitions import overwrite_partitions, read_or_empty

REJECTED_TABLE = "rejected_files"

_REJECTED_SCHEMA = "failed_check string, message string, file_version string, data_year int, data_month int"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_file_ingestion(
    warehouse: Warehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Watch `landing_dir` and load new files as they arrive.

    Rejected files are recorded and skipped. The file source never emits the same path twice, so
    they are checked for replacement at startup and in every batch. A failed write stops the query
    before the batch is committed, so a restart retries it and skips the months already loaded.
    """
    source = MonthlyFiles(warehouse.spark, landing_dir)

    def load_months(new_months: Sequence[Month]) -> None:
        versions = {month: source.version(month) for month in new_months}
        if versions := versions | _find_corrected_files(warehouse, source):
            outcomes = backfill(warehouse, source, versions)
            _record_rejections(warehouse, outcomes, versions)
            raise_failures(outcomes)

    load_months([])
    files_df = warehouse.spark.readStream.load(
        landing_dir, "binaryFile", _LISTING_SCHEMA, **FILE_SOURCE_OPTIONS
    )
    path_pattern = f"/{FILE_NAME_PATTERN}(?:/[^/]+)?$"
    months_df = files_df.filter(col("path").rlike(path_pattern)).select(
        regexp_extract("path", path_pattern, 1).cast("int").alias("data_year"),
        regexp_extract("path", path_pattern, 2).cast("int").alias("data_month"),
    )
    writer = months_df.writeStream.foreachBatch(
        lambda batch, _: load_months(distinct_months(batch))
    )
    return start(writer, warehouse, "file_loads", every)


def _find_corrected_files(
    warehouse: Warehouse, source: MonthlyFiles
) -> dict[Month, str]:
    """Return the current version of each rejected file that has since been replaced."""
    rejected_rows = collect_bounded(read_rejected_files(warehouse), MAX_MONTHS)
    rejected_versions = {
        Month(row.data_year, row.data_month): row.file_version for row in rejected_rows
    }
    current_versions = {month: source.version(month) for month in rejected_versions}
    return {
        month: version
        for month, version in current_versions.items()
        if version not in (None, rejected_versions[month])
    }


def _record_rejections(
    warehouse: Warehouse,
    outcomes: Sequence[Outcome],
    versions: Mapping[Month, str | None],
) -> None:
    rejected_rows = [
        (
            outcome.error.check,
            str(outcome.error),
            versions[outcome.month],
            *outcome.month,
        )
        for outcome in outcomes
        if outcome.status is Status.REJECTED
    ]
    if rejected_rows:
        rejected_df = create_small_df(warehouse.spark, rejected_rows, _REJECTED_SCHEMA)
        overwrite_partitions(rejected_df, warehouse.path(REJECTED_TABLE), STORED_MONTH)


def read_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the rejected files whose months are still not loaded, with the check each failed."""
    rejected_df = read_or_empty(
        warehouse.spark, warehouse.path(REJECTED_TABLE), _REJECTED_SCHEMA
    )
    return rejected_df.filter(
        ~stored_month_filter(get_loaded_months(warehouse, distinct_months(rejected_df)))
    )


def report_file_loads(warehouse: Warehouse) -> DataFrame:
    """Return one row per processed file with its status, stored row count and ledger entries."""
    tables = (scan_trips(warehouse), read_rejected_files(warehouse))
    processed_months = distinct_months(
        union_all(table.select(*STORED_MONTH) for table in tables)
    )
    return file_report(warehouse, processed_months).selectExpr(
        "file_year",
        "file_month",
        "if(rows_stored > 0, 'loaded', 'rejected') AS status",
        "* EXCEPT (file_year, file_month)",
    )
