"""Load historical trips from CSV, either rejecting invalid files or quarantining bad lines."""

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from farelake.runtime import storage
from farelake.runtime.frames import collect_bounded, create_small_df
from farelake.runtime.scratch import materialize, get_shared_folder, stored
from farelake.schemas import CSV_TRIP
from farelake.sources import fetch
from farelake.sources.csv_lines import numbered_lines, parse_files, parse_lines, parsing
from farelake.sources.tables import read_csv_line_table
from farelake.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

CSV_TRIPS_TABLE = "yellow_taxi_data"
REJECTED_FILES_TABLE = "refused_csv_files"
SALVAGED_TABLE = "salvaged_csv_trips"
MALFORMED_LINES_TABLE = "malformed_csv_lines"

REJECTED_FILE_SCHEMA = "file_name string, malformed_lines long, line_no long, reason string, bad_column string"


@contextmanager
def read_trips_csv(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield typed trips from the valid files in `folder` and a materialized rejection report.

    A single malformed line rejects the whole file. The report identifies the first such line.
    """
    with numbered_lines(spark, folder, names) as lines, parsing(spark):
        parsed = parse_lines(lines)
        # Spark would push a filter on `reason` down to the scan, duplicating all the parsing.
        parse_error = expr(
            "nvl2(reason, array(struct(line_no, reason, bad_column)), NULL)"
        )
        rejected = (
            parsed.select("file_name", explode(parse_error).alias("fault"))
            .groupBy("file_name")
            .agg(count("*").alias("malformed_lines"), F.min("fault").alias("first"))
        )
        rejected = materialize(
            rejected.select("file_name", "malformed_lines", "first.*"), "refused"
        )
        yield parsed.join(rejected, "file_name", "anti").select(
            *CSV_TRIP.names
        ), rejected


def load_csv_files(
    warehouse: Warehouse, folder: str, table: str = CSV_TRIPS_TABLE
) -> DataFrame:
    """Overwrite `table` with trips from the valid files in `folder` and return the new table.

    Trips are written once, partitioned by source file. The output of valid files is then moved
    into a new, empty version of the table. Only suspect files are reread, to get line numbers.
    Rejected files are recorded in a separate table, each with its first malformed line.
    """
    spark = warehouse.spark
    with (
        warehouse.next_edition(
            table, create_small_df(spark, [], CSV_TRIP)
        ) as version_dir,
        storage.temporary_folder(spark, warehouse.root, "_parsed") as parsed_dir,
    ):
        suspect_files = _write_by_file(spark, folder, parsed_dir)
        for partition in storage.list_names(spark, f"{parsed_dir}/kind=trip"):
            if unquote(partition.removeprefix("file_name=")) not in suspect_files:
                _move_files(spark, f"{parsed_dir}/kind=trip/{partition}", version_dir)
        rejected = _load_suspect_files(spark, folder, suspect_files, version_dir)
    warehouse.publish_table(REJECTED_FILES_TABLE, rejected)
    return warehouse.table(table)


def fetch_and_load_csv(
    warehouse: Warehouse,
    base_url: str,
    names: Iterable[str],
    table: str = CSV_TRIPS_TABLE,
    wait_seconds: float = fetch.WAIT_SECONDS,
) -> DataFrame:
    """Download files from `base_url` and run `load_csv_files`. Load nothing if a download fails."""
    spark = warehouse.spark
    with storage.temporary_folder(
        spark, get_shared_folder(spark), "farelake-landing"
    ) as landing_dir:
        downloads = fetch.fetch_files(
            spark, names, base_url, landing_dir, wait_seconds=wait_seconds
        )
        if failed := [file.file_name for file in downloads if file.error]:
            raise FileNotFoundError(
                f"could not fetch {', '.join(failed)} from {base_url}"
            )
        return load_csv_files(warehouse, landing_dir, table)


def _write_by_file(spark: SparkSession, folder: str, parsed_dir: str) -> set[str]:
    """Write all lines partitioned by kind and file; return the names of possibly invalid files."""
    lines = parse_files(spark, folder)
    with parsing(spark):
        lines.write.parquet(parsed_dir, "append", ["kind", "file_name"])
    non_trip_lines = (
        spark.read.schema(lines.schema).parquet(parsed_dir).filter("kind != 'trip'")
    )
    suspect_files = non_trip_lines.groupBy("file_name").count().filter("count > 1")
    file_count = len(storage.list_names(spark, folder))
    return {row.file_name for row in collect_bounded(suspect_files, file_count)}


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    for name in storage.list_names(spark, source):
        storage.rename(
            spark, f"{source}/{name}", f"{target}/part-{uuid.uuid4().hex}.parquet"
        )


def _load_suspect_files(
    spark: SparkSession, folder: str, suspect_files: set[str], version_dir: str
) -> DataFrame:
    """Validate files line by line, append valid ones to `version_dir` and report the rest."""
    if not suspect_files:
        return create_small_df(spark, [], REJECTED_FILE_SCHEMA)
    with read_trips_csv(spark, folder, sorted(suspect_files)) as (trips, rejected):
        rejected_count = rejected.count()
        if rejected_count < len(suspect_files):
            trips.write.parquet(version_dir, "append")
    log.warning(
        "files refused: %d; see the table %s", rejected_count, REJECTED_FILES_TABLE
    )
    return rejected


def salvage_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Publish all well-formed lines as trips, then quarantine and return the malformed lines."""
    with parsing(warehouse.spark), stored(parse_lines(lines), "csv-parsed") as parsed:
        valid = parsed.filter("reason IS NULL")
        malformed = parsed.filter("reason IS NOT NULL")
        warehouse.publish_table(SALVAGED_TABLE, valid.select(*CSV_TRIP.names))
        return warehouse.publish_table(
            MALFORMED_LINES_TABLE, malformed.drop(*CSV_TRIP.names)
        )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load valid lines from the CSV line table and return the malformed ones with their reasons."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return salvage_lines(warehouse, read_csv_line_table(spark, data_dir))
