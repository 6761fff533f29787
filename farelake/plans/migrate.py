"""Migrate an existing fact table and ledger from a relational database."""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from farelake.months import MAX_MONTHS, Month
from farelake.operators.conform import conform_trips
from farelake.runtime.frames import collect_bounded
from farelake.schemas import FACT, FACT_TABLE, LEDGER, LEDGER_TABLE
from farelake.sources.jdbc import Database, read_query
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import bootstrap_trips_table, scan_trips
from farelake.warehouse.ledger import adopt_ledger, reconcile, scan_ledger


def build_day_predicates(month: Month) -> list[str]:
    """Build SQL predicates that partition all rows of a stored month by pickup day."""
    pickup_col = '"tpep_pickup_datetime"'
    bounds = [f"'{datetime(*month, 1) + timedelta(days)}'" for days in range(1, 31)]
    ranges = [
        f"{pickup_col} >= {low} AND {pickup_col} < {high}"
        for low, high in pairwise(bounds)
    ]
    ranges += [
        f"{pickup_col} < {bounds[0]}",
        f"{pickup_col} >= {bounds[-1]}",
        f"{pickup_col} IS NULL",
    ]
    month_predicate = f'"data_year" = {month.year:d} AND "data_month" = {month.month:d}'
    return [f"{month_predicate} AND {predicate}" for predicate in ranges]


def import_database(
    warehouse: Warehouse,
    database: Database,
    fact_table: str = FACT_TABLE,
    ledger_table: str = LEDGER_TABLE,
) -> DataFrame:
    """Bootstrap an empty warehouse from the database and reconcile its trips with the ledger.

    Each task reads one day of one month, so the database can use partition pruning and indexes.
    """
    spark = warehouse.spark
    months_query = f'SELECT DISTINCT "data_year", "data_month" FROM {fact_table}'
    months = collect_bounded(read_query(spark, database, months_query), MAX_MONTHS)
    predicates = [
        predicate
        for month in months
        for predicate in build_day_predicates(Month(*month))
    ]
    if predicates:
        trips = read_query(spark, database, f"SELECT * FROM {fact_table}", predicates)
        bootstrap_trips_table(warehouse, conform_trips(trips, FACT))

    entries = read_query(spark, database, f"SELECT * FROM {ledger_table}")
    renamed = entries.withColumnsRenamed({"year": "load_year", "month": "load_month"})
    adopt_ledger(warehouse, renamed.to(LEDGER))
    return reconcile(scan_trips(warehouse), scan_ledger(warehouse))
