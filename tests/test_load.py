"""Tests for monthly loads, reloads and refreshes, including invalid files and write failures."""

import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when
from farelake.operators.layout import cluster_trips
from farelake.plans.reissue import (
    CHANGE_TABLE,
    diff_reissued_months,
    explain_reissued_months,
    refresh_reissued_months,
)
from farelake.plans.transform import (
    run_pipeline,
    merge_new_files,
    merge_reissued_files,
    update_marts,
)
from farelake.schemas import FACT_TABLE, LEDGER_TABLE
from farelake.warehouse.fact import list_partitions
from tests.builders import (
    DECEMBER,
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    list_data_files,
    make_fact_df,
    write_source_file,
    trip,
    collect_tuples,
)

POISON_FARE = 666.0


def failing_layout(trips_df, row_count):
    """Apply the default layout, injecting a write failure on rows with POISON_FARE."""
    fare = col("fare_amount")
    fare_or_error = when(fare == POISON_FARE, raise_error("disk full")).otherwise(fare)
    return cluster_trips(trips_df, row_count).withColumn("fare_amount", fare_or_error)


def list_fact_files(warehouse):
    return list_data_files(warehouse.path(FACT_TABLE))


def test_diff_counts_duplicates_and_persists_changed_rows(spark, warehouse, source):
    null_row = trip(None, tip_amount=None, store_and_fwd_flag=None)
    equivalent_row = null_row | {"tip_amount": NAN, "store_and_fwd_flag": ""}
    existing_rows = [
        trip(),
        trip(),
        trip(total_amount=5),
        equivalent_row,
        trip("2025-02-01"),
    ]
    write_source_file(source, JANUARY, [trip()] * 4 + [trip(total_amount=6), null_row])
    write_source_file(source, FEBRUARY, [])
    write_source_file(source, MARCH, [trip("2025-03-01")])

    summary_df = diff_reissued_months(
        warehouse, source, make_fact_df(spark, existing_rows)
    )
    assert sorted(collect_tuples(summary_df)) == [
        (2025, 1, 3, 3, 1, 30, 5),
        (2025, 2, 0, 0, 1, 0, 12),
    ]
    changes_df = warehouse.table(CHANGE_TABLE)
    assert sorted(
        collect_tuples(changes_df, "data_month", "change", "total_amount", "copies")
    ) == [
        (1, "added", 6, 1),
        (1, "added", 12, 2),
        (1, "removed", 5, 1),
        (2, "removed", 12, 1),
    ]


def test_trip_on_both_sides_of_diff_is_classified_as_corrected(
    spark, warehouse, source
):
    existing_rows = [trip(), trip(None), trip(vendorid=2), trip(vendorid=3, extra=1.0)]
    corrected_row = trip(None, tip_amount=5.0, total_amount=15.0)
    write_source_file(
        source,
        JANUARY,
        [trip(), corrected_row, trip(vendorid=3), trip(vendorid=4), trip(vendorid=4)],
    )

    result_df = explain_reissued_months(
        warehouse, source, make_fact_df(spark, existing_rows)
    )
    assert sorted(collect_tuples(result_df.drop("data_year", "data_month"))) == [
        ("added", None, 1, 24),
        ("corrected", "extra", 1, 0),
        ("corrected", "tip_amount,total_amount", 1, 3),
        ("withdrawn", None, 1, -12),
    ]


def test_merges_load_only_valid_files_for_eligible_months(spark, warehouse, source):
    fact_df = make_fact_df(
        spark, [trip("2024-12-01", pulocationid=1), trip(pulocationid=2)]
    )
    write_source_file(source, DECEMBER, [])
    write_source_file(source, JANUARY, [trip(pulocationid=3)] * 3)
    write_source_file(source, FEBRUARY, [trip("2025-02-01", pulocationid=4)] * 2)
    write_source_file(source, MARCH, [trip(pulocationid=5)])

    daily_df = merge_new_files(warehouse, source, fact_df)
    assert collect_tuples(daily_df, "change") == [
        ("unchanged",),
        ("unchanged",),
        ("inserted",),
    ]
    locations_df = merge_reissued_files(warehouse, source, fact_df)
    assert collect_tuples(locations_df, "pickup_location_id", "total_trips") == [
        (3, 3),
        (4, 2),
        (1, 1),
    ]
