"""Build both marts in one pass and update them incrementally without rescanning old months.

A monthly file affects mart rows outside that month: late-arriving trips belong to earlier dates,
and location totals span all months. The marts are therefore derived from a small subtotals table
of sums and counts per stored month, date and location. A merge replaces the given months in that
table and recomputes the affected mart rows.

The subtotals table also records each source month's version in the `edition` column: a hash of
the month's file names, which changes on every load or refresh.
"""

import hashlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from farelake.functions.trips import pickup_date
from farelake.months import MAX_MONTHS, Month, files_by_month, stored_month_filter
from farelake.operators.joins import join_null_safe, replace_rows
from farelake.operators.layout import repartition_for_write
from farelake.operators.measures import (
    TRIP_MEASURES,
    measures_from_subtotals,
    compute_subtotals,
)
from farelake.operators.staging import enrich, stage
from farelake.runtime import storage
from farelake.runtime.frames import collect_bounded, union_all
from farelake.runtime.scratch import materialize
from farelake.runtime.threads import run_concurrently
from farelake.schemas import STORED_MONTH
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.partitions import replace_months

SUBTOTALS_TABLE = "trip_subtotals"


class Mart(NamedTuple):
    """An aggregate table with one row of `measures` per `key` value."""

    name: str
    key: str
    measures: tuple[str, ...]

    def rows_from(self, subtotals: DataFrame) -> DataFrame:
        """Roll up `subtotals` to this mart's grain."""
        totals = subtotals.groupBy(self.key).agg(*measures_from_subtotals())
        return totals.select(self.key, *self.measures)


DAILY_MART = Mart("daily_revenue", "pickup_date", (*TRIP_MEASURES, "total_tips"))
LOCATION_MART = Mart("location_summary", "pickup_location_id", TRIP_MEASURES)
MARTS = (DAILY_MART, LOCATION_MART)


def _get_month_versions(fact_df: DataFrame) -> dict[Month, str]:
    return {
        month: hashlib.sha256("/".join(file_names).encode()).hexdigest()[:16]
        for month, file_names in files_by_month(fact_df).items()
    }


def _build_versioned_subtotals(fact_df: DataFrame) -> DataFrame:
    keys = [pickup_date().alias(DAILY_MART.key), LOCATION_MART.key, *STORED_MONTH]
    subtotals = repartition_for_write(
        compute_subtotals(enrich(stage(fact_df, STORED_MONTH)), keys), STORED_MONTH
    )
    version_exprs = (
        when(stored_month_filter([month]), version)
        for month, version in _get_month_versions(fact_df).items()
    )
    return subtotals.withColumn("edition", coalesce(*version_exprs, lit("unknown")))


def find_stale_months(warehouse: Warehouse, fact_df: DataFrame) -> list[Month]:
    """Return the months whose recorded version differs from that of the stored table `fact_df`.

    No trip data is scanned. A month with no valid trips has no subtotals, so it is always stale.
    """
    versions_df = (
        warehouse.table(SUBTOTALS_TABLE).select(*STORED_MONTH, "edition").distinct()
    )
    recorded_versions = {
        (Month(*row[:2]), row.edition)
        for row in collect_bounded(versions_df, MAX_MONTHS)
    }
    return sorted(
        {month for month, _ in recorded_versions ^ _get_month_versions(fact_df).items()}
    )


def rebuild_marts(warehouse: Warehouse, fact_df: DataFrame) -> None:
    """Rebuild both marts from a single scan of `fact_df`.

    The subtotals are published last so their recorded versions are never ahead of the marts.
    """
    new_subtotals = _build_versioned_subtotals(fact_df)
    with (
        _track_mart_update(warehouse),
        warehouse.next_edition(
            SUBTOTALS_TABLE, new_subtotals, STORED_MONTH
        ) as version_dir,
    ):
        subtotals = warehouse.spark.read.schema(new_subtotals.schema).parquet(
            version_dir
        )

        def publish_mart(mart: Mart) -> None:
            warehouse.publish_table(mart.name, mart.rows_from(subtotals))

        run_concurrently(warehouse.spark, publish_mart, MARTS)


def ensure_marts(warehouse: Warehouse, fact_df: DataFrame) -> None:
    """Build the marts from `fact_df` unless they and their versioned subtotals already exist."""
    tables_exist = all(
        map(warehouse.has_files, (SUBTOTALS_TABLE, DAILY_MART.name, LOCATION_MART.name))
    )
    if not tables_exist or "edition" not in warehouse.table(SUBTOTALS_TABLE).columns:
        rebuild_marts(warehouse, fact_df)


def merge_months(
    warehouse: Warehouse, fact_df: DataFrame, months: Sequence[Month]
) -> dict[Mart, DataFrame]:
    """Merge the given `months` of `fact_df` into both stored marts.

    The months' previous contributions are replaced, so the merge is idempotent.
    Return each mart with an added `change` column: inserted, updated or unchanged.
    """
    new_subtotals = materialize(
        _build_versioned_subtotals(fact_df.filter(stored_month_filter(months))),
        "subtotals",
    )
    stored_subtotals = warehouse.table(SUBTOTALS_TABLE)
    affected_subtotals = stored_subtotals.filter(
        stored_month_filter(months)
    ).unionByName(new_subtotals)
    merged_subtotals = stored_subtotals.filter(
        ~stored_month_filter(months)
    ).unionByName(new_subtotals)

    def upsert_mart(interrupted: bool, mart: Mart) -> DataFrame:
        target_df = warehouse.table(mart.name)
        keys = [mart.key]
        key_sources = (
            (affected_subtotals, target_df, merged_subtotals)
            if interrupted
            else (affected_subtotals,)
        )
        affected_keys = union_all(df.select(*keys) for df in key_sources).distinct()
        updates_df = mart.rows_from(
            join_null_safe(merged_subtotals, affected_keys, keys, "left_semi")
        )
        existing_keys = target_df.select(*keys, lit("updated").alias("change"))
        updates_df = join_null_safe(updates_df, existing_keys, keys, "left").fillna(
            {"change": "inserted"}
        )
        merged_df = replace_rows(
            target_df.withColumn("change", lit("unchanged")),
            affected_keys,
            updates_df,
            keys,
        )
        merged_df = materialize(merged_df, "mart")
        warehouse.publish_table(mart.name, merged_df.drop("change"))
        return merged_df

    with _track_mart_update(warehouse) as interrupted:
        merged_marts = run_concurrently(
            warehouse.spark, partial(upsert_mart, interrupted), MARTS
        )
        # Replace the subtotals last: a retry after a failure needs the old ones to find stale months.
        replace_months(new_subtotals, warehouse.path(SUBTOTALS_TABLE), months)
        warehouse.recover_partitions(SUBTOTALS_TABLE)
    return dict(zip(MARTS, merged_marts, strict=True))


@contextmanager
def _track_mart_update(warehouse: Warehouse) -> Iterator[bool]:
    """Yield whether the previous update was interrupted, in which case any mart row may be wrong."""
    spark = warehouse.spark
    marker_path = f"{warehouse.root}/_marts_state"
    interrupted = (
        storage.exists(spark, marker_path)
        and storage.read_bytes(spark, marker_path) != b"whole"
    )
    storage.write_bytes(spark, marker_path, b"changing")
    yield interrupted
    storage.write_bytes(spark, marker_path, b"whole")
