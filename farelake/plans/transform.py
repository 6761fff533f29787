"""Build the marts from monthly files, by full refresh or incrementally by month."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelake.models.incremental import (
    LOCATION_MART,
    DAILY_MART,
    MARTS,
    Mart,
    ensure_marts,
    merge_months,
    find_stale_months,
)
from farelake.models.marts import publish_models
from farelake.models.views import STAGED_VIEW
from farelake.months import Month
from farelake.operators.layout import Layout, cluster_trips
from farelake.operators.measures import order_by_date, order_by_trips
from farelake.plans.load import backfill, raise_failures
from farelake.quality.data_tests import NOT_NULL_COLUMNS, check_not_null
from farelake.quality.gate import passing_files
from farelake.runtime.frames import collect_bounded
from farelake.sources.monthly_files import MonthlyFiles, read_as_fact_rows
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import filter_months_with_rows, scan_current_trips

log = logging.getLogger(__name__)

TEST_RESULTS_TABLE = "data_test_results"


def run_data_tests(warehouse: Warehouse) -> DataFrame:
    """Run not-null tests on the published staged view, store the results and log any failures."""
    results = check_not_null(warehouse.table(STAGED_VIEW))
    published = warehouse.publish_table(TEST_RESULTS_TABLE, results)
    for test in collect_bounded(published.filter("NOT passed"), len(NOT_NULL_COLUMNS)):
        log.warning("%s is null in %d trips", test.column_name, test.failures)
    return published


def run_pipeline(
    warehouse: Warehouse, source: MonthlyFiles, layout: Layout = cluster_trips
) -> DataFrame:
    """Load all new files, rebuild the models, run the data tests and return the daily mart.

    If a write fails, the marts are still built from the other months before the error is raised.
    """
    outcomes = backfill(warehouse, source, layout=layout)
    publish_models(warehouse)
    run_data_tests(warehouse)
    raise_failures(outcomes)
    return order_by_date(warehouse.table(DAILY_MART.name))


def update_marts(warehouse: Warehouse) -> DataFrame:
    """Merge the months that were loaded or replaced since the last build into both marts.

    Trips from other months are not scanned. Returns the daily mart with a `change` column.
    """
    fact = scan_current_trips(warehouse)
    ensure_marts(warehouse, fact)
    if stale_months := find_stale_months(warehouse, fact):
        return order_by_date(merge_months(warehouse, fact, stale_months)[DAILY_MART])
    return order_by_date(
        warehouse.table(DAILY_MART.name).withColumn("change", lit("unchanged"))
    )


def read_marts(warehouse: Warehouse) -> DataFrame:
    """Return the union of both stored marts, filling missing columns with null."""
    daily, locations = (
        warehouse.table(m.name).withColumn("mart", lit(m.name)) for m in MARTS
    )
    combined = daily.unionByName(locations, allowMissingColumns=True)
    return combined.select(
        "mart", DAILY_MART.key, LOCATION_MART.key, *DAILY_MART.measures
    )


def merge_new_files(
    warehouse: Warehouse, source: MonthlyFiles, fact: DataFrame
) -> DataFrame:
    """Merge valid files for months missing from `fact` into its marts; return the daily mart."""
    source_months = source.months()
    loaded_months = filter_months_with_rows(fact, source_months)
    new_files = source.read_months(
        [month for month in source_months if month not in loaded_months]
    )
    return order_by_date(_merge_files(warehouse, fact, new_files)[DAILY_MART])


def merge_reissued_files(
    warehouse: Warehouse, source: MonthlyFiles, fact: DataFrame
) -> DataFrame:
    """Replace months in the marts of `fact` with valid reissued files; return the location mart."""
    _merge_files(
        warehouse,
        fact,
        source.read_months(filter_months_with_rows(fact, source.months())),
    )
    return order_by_trips(warehouse.table(LOCATION_MART.name))


def _merge_files(
    warehouse: Warehouse, fact: DataFrame, files: Mapping[Month, DataFrame]
) -> dict[Mart, DataFrame]:
    ensure_marts(warehouse, fact)
    valid_files = passing_files(warehouse.spark, files)
    return merge_months(
        warehouse, read_as_fact_rows(warehouse.spark, valid_files), list(valid_files)
    )
