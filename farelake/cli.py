"""Load, validate, model and analyse monthly cab-trip records with Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelake.models.marts import open_warehouse
from farelake.months import Month
from farelake.operators.conform import null_out_nans
from farelake.operators.layout import cluster_for_lookups, cluster_trips
from farelake.plans import (
    csv_backfill,
    csv_load,
    database_sync,
    load,
    migrate,
    reissue,
    transform,
)
from farelake.quality.gate import gate_report
from farelake.reports import REPORTS
from farelake.runtime.session import build_session
from farelake.schemas import FACT_TABLE
from farelake.sources import bulk_csv, fetch, jdbc
from farelake.sources.monthly_files import MonthlyFiles, detect_schema_drift
from farelake.streaming import dedupe, demand, file_loads, models, refunds, spells
from farelake.streaming.runner import await_queries, read_trip_stream
from farelake.warehouse import compaction
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import scan_trips

MAX_DISPLAY_ROWS = 50

STREAMS = {
    "enriched-trips": [models.start_enriching],
    "daily-revenue": [models.start_daily_revenue],
    "demand": [demand.start_demand_windows, demand.start_setting_strays_aside],
    "spells": [spells.start_tracking_spells],
    "first-arrivals": [dedupe.start_deduplicating],
    "refunds": [refunds.start_matching_refunds],
}

LAYOUTS = {"pickup-time": cluster_trips, "lookups": cluster_for_lookups}

type Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _fetch(spark: SparkSession, given: Namespace) -> DataFrame:
    """Download monthly files from the publisher to the source folder, with retries."""
    return fetch.fetch_months(spark, given.months, given.publisher, given.source.folder)


def _validate(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run the quality gate on monthly files and report schema drift without loading them."""
    files = given.source.read_months(given.months or None)
    return (
        gate_report(spark, files)
        .join(detect_schema_drift(spark, files), "file_name")
        .sort("file_name")
    )


def _load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Validate and load source files for months that are not yet in the warehouse."""
    months = given.months or None
    return _build_load_report(
        given,
        load.backfill(
            given.warehouse, given.source, months, **_get_layout_kwargs(given)
        ),
    )


def _ingest(spark: SparkSession, given: Namespace) -> DataFrame:
    """Download, validate and load the requested months that are not yet in the warehouse."""
    outcomes = load.fetch_and_load(
        given.warehouse, given.publisher, given.months, **_get_layout_kwargs(given)
    )
    return _build_load_report(given, outcomes)


def _get_layout_kwargs(given: Namespace) -> dict[str, Callable]:
    return {"layout": LAYOUTS[given.layout]} if given.layout else {}


def _build_load_report(given: Namespace, outcomes: Sequence[load.Outcome]) -> DataFrame:
    load.raise_failures(outcomes, given.strict)
    return load.load_report(given.warehouse, outcomes).sort("load_year", "load_month")


def _run(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load all new files, rebuild the marts and run the data tests."""
    return transform.run_pipeline(
        given.warehouse, given.source, **_get_layout_kwargs(given)
    )


def _watch(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load monthly files as they land in the source folder."""
    await_queries(
        file_loads.start_file_ingestion(
            given.warehouse, given.source.folder, given.every
        )
    )
    return file_loads.report_file_loads(given.warehouse)


def _diff(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compare stored months with their reissued files."""
    diff_fn = (
        reissue.explain_reissued_months
        if given.by_ride
        else reissue.diff_reissued_months
    )
    return diff_fn(given.warehouse, given.source, scan_trips(given.warehouse))


def _refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Overwrite stored months with their reissued files."""
    return reissue.refresh_reissued_months(
        given.warehouse, given.source, **_get_layout_kwargs(given)
    )


def _update_marts(spark: SparkSession, given: Namespace) -> DataFrame:
    """Incrementally update the marts with months loaded or refreshed since the last build."""
    return transform.update_marts(given.warehouse)


def _compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact monthly partitions of the fact table that have too many files."""
    return compaction.compact_months(given.warehouse, given.file_rows)


def _sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a SQL query against the warehouse's fact table, ledger, views and marts."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(
        open_warehouse(spark, given.warehouse.root).database
    )
    try:
        return spark.sql(given.query)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def _load_csv(spark: SparkSession, given: Namespace) -> DataFrame:
    """Overwrite the historical trips table with the valid CSV files in a folder."""
    return csv_load.load_csv_files(given.warehouse, given.folder)


def _ingest_csv(spark: SparkSession, given: Namespace) -> DataFrame:
    """Download CSV files and overwrite the historical trips table with the valid ones."""
    return csv_load.fetch_and_load_csv(given.warehouse, given.publisher, given.files)


def _backfill_csv(spark: SparkSession, given: Namespace) -> DataFrame:
    """Download CSV files for missing months and backfill them into the fact table."""
    warehouse = given.warehouse
    outcomes = csv_backfill.backfill_csv(
        warehouse, given.publisher, given.files, **_get_layout_kwargs(given)
    )
    load.raise_failures(outcomes, given.strict)
    return csv_backfill.backfill_report(warehouse, given.files, outcomes)


def _export_csv(spark: SparkSession, given: Namespace) -> None:
    """Write the fact table to a folder as CSV chunks for a database's bulk loader."""
    bulk_csv.write_bulk_csv(scan_trips(given.warehouse), given.folder, given.chunk_rows)


def _export_database(spark: SparkSession, given: Namespace) -> None:
    """Export a warehouse table to a relational database, overwriting the target table."""
    warehouse = given.warehouse
    df = (
        scan_trips(warehouse)
        if given.table == FACT_TABLE
        else warehouse.table(given.table)
    )
    jdbc.export_table(
        null_out_nans(df), _build_database_config(given), given.target, given.chunk_rows
    )


def _sync_database(spark: SparkSession, given: Namespace) -> DataFrame:
    """Sync missing months from the fact table to a relational database."""
    outcomes = database_sync.sync_months(
        scan_trips(given.warehouse), _build_database_config(given), given.chunk_rows
    )
    load.raise_failures(outcomes)
    return database_sync.sync_report(spark, _build_database_config(given), outcomes)


def _import_database(spark: SparkSession, given: Namespace) -> DataFrame:
    """Bootstrap an empty warehouse from a relational database's fact table and ledger."""
    return migrate.import_database(given.warehouse, _build_database_config(given))


def _build_database_config(given: Namespace) -> jdbc.Database:
    lines = given.properties.read_text().splitlines() if given.properties else []
    return jdbc.Database(
        given.url, dict(line.split("=", 1) for line in lines if "=" in line)
    )


def _stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that updates a table as fact files arrive in a folder."""
    jobs = STREAMS[given.job]
    await_queries(
        *(
            job(given.warehouse, read_trip_stream(spark, given.folder), given.every)
            for job in jobs
        )
    )


def _report(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run the named report. Any tables it builds are stored in the warehouse."""
    report = REPORTS[given.name]
    accepts_warehouse = "warehouse" in inspect.signature(report).parameters
    kwargs = {"warehouse": given.warehouse} if accepts_warehouse else {}
    return report(spark, given.data or given.warehouse.root, **kwargs)


OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--source": {"required": True, "help": "folder of the monthly Parquet files"},
    "--publisher": {
        "required": True,
        "help": "web address or folder that offers the files",
    },
    "--folder": {"required": True, "help": "folder of the files"},
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--properties": {
        "type": Path,
        "help": "file of key=value lines, such as user and password",
    },
    "--table": {"default": FACT_TABLE, "help": "table in the warehouse"},
    "--target": {"default": jdbc.EXPORT_TABLE, "help": "table in the database"},
    "--chunk-rows": {
        "type": int,
        "default": bulk_csv.CHUNK_ROWS,
        "help": "rows per file or batch",
    },
    "--file-rows": {
        "type": int,
        "default": compaction.TARGET_ROWS_PER_FILE,
        "help": "rows a file",
    },
    "--layout": {
        "choices": LAYOUTS,
        "help": "favour pickup time, or also locations and payment",
    },
    "--every": {"help": "keep running and look this often, such as '10 minutes'"},
    "--strict": {
        "action": "store_true",
        "help": "also fail on a missing or rejected file",
    },
    "--by-ride": {
        "action": "store_true",
        "help": "tell corrections from additions and removals",
    },
    "--data": {"help": "folder of the input tables, if they are not in the warehouse"},
    "--output": {
        "help": "new folder to write the whole result to, instead of showing its start"
    },
    "months": {"nargs": "*", "type": Month.parse, "metavar": "YYYY-MM"},
    "files": {"nargs": "+", "metavar": "FILE"},
    "query": {"metavar": "QUERY"},
    "job": {"choices": STREAMS},
    "name": {"choices": REPORTS, "metavar": "NAME"},
}

COMMANDS: dict[str, tuple[Command, str]] = {
    "fetch": (_fetch, "--publisher --source months"),
    "validate": (_validate, "--source months"),
    "load": (_load, "--source --warehouse --layout --strict months"),
    "ingest": (_ingest, "--publisher --warehouse --layout --strict months"),
    "run": (_run, "--source --warehouse --layout"),
    "watch": (_watch, "--source --warehouse --every"),
    "diff": (_diff, "--source --warehouse --by-ride"),
    "refresh": (_refresh, "--source --warehouse --layout"),
    "update-marts": (_update_marts, "--warehouse"),
    "compact": (_compact, "--warehouse --file-rows"),
    "sql": (_sql, "--warehouse query"),
    "load-csv": (_load_csv, "--folder --warehouse"),
    "ingest-csv": (_ingest_csv, "--publisher --warehouse files"),
    "backfill-csv": (_backfill_csv, "--publisher --warehouse --layout --strict files"),
    "export-csv": (_export_csv, "--warehouse --folder --chunk-rows"),
    "export-database": (
        _export_database,
        "--warehouse --table --url --properties --target --chunk-rows",
    ),
    "sync-database": (_sync_database, "--warehouse --url --properties --chunk-rows"),
    "import-database": (_import_database, "--url --properties --warehouse"),
    "stream": (_stream, "job --folder --warehouse --every"),
    "report": (_report, "name --warehouse --data"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options.split(), "--output"):
            subparser.add_argument(option, **OPTIONS[option])
    report_descriptions = (
        f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
    )
    subparsers.choices["report"].epilog = "\n".join(report_descriptions)
    subparsers.choices["report"].formatter_class = RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)

    spark = build_session()
    if "warehouse" in args:
        args.warehouse = Warehouse(spark, args.warehouse)
    if "source" in args:
        args.source = MonthlyFiles(spark, args.source)
    result = args.command(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
