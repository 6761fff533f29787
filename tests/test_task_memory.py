"""Tests that no task buffers its entire input split in memory, regardless of split size."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from farelake.analytics.fleet import next_pickup_wait
from farelake.plans.reissue import (
    diff_fact_rows,
    explain_changes,
    explain_reissued_months,
)
from farelake.runtime.session import setting
from farelake.schemas import FACT_TABLE
from farelake.sources.tables import read_fact
from farelake.warehouse import fact
from tests.builders import (
    JANUARY,
    list_data_files,
    make_fact_df,
    write_source_file,
    trip,
    collect_tuples,
    write_tables,
)
from tests.measuring import measured


@pytest.fixture
def data_dir(tmp_path):
    """Write three months of data, each with 100 round trips starting 15 minutes apart."""
    rows = [
        trip(datetime(2025, month, 1) + timedelta(minutes=15 * i), dolocationid=10)
        for i in range(100)
        for month in (1, 2, 3)
    ]
    return write_tables(tmp_path / "data", yellow_taxi=rows)


def test_diff_compares_rows_only_after_shuffle(spark, data_dir):
    stored_df = read_fact(spark, data_dir)
    with measured(spark) as metrics:
        changes_df = diff_fact_rows(stored_df, stored_df.filter("data_month < 3"))
        assert (
            collect_tuples(changes_df, "data_month", "change", "copies")
            == [(3, "removed", 1)] * 100
        )
    assert metrics.scan_memory_bytes == 0


def test_diff_treats_signed_zeros_as_equal(spark):
    stored_df, reissued_df = (
        make_fact_df(spark, [trip(extra=zero)]) for zero in (0.0, -0.0)
    )
    assert diff_fact_rows(stored_df, reissued_df).isEmpty()


def test_mixed_months_are_written_without_sorting(spark, data_dir):
    with measured(spark) as metrics:
        partitions_df = fact.month_partition_catalog(spark, data_dir)
    assert sorted(collect_tuples(partitions_df, "data_month", "row_count")) == [
        (1, 100),
        (2, 100),
        (3, 100),
    ]
    assert metrics.written_rows == 300 and metrics.scan_memory_bytes == 0


def test_writes_all_partitions_when_task_exceeds_open_file_limit(spark, warehouse):
    rows = [
        trip(datetime(year, month, 1))
        for year in (2023, 2024)
        for month in range(1, 13)
    ]
    fact.overwrite_month_partitions(
        warehouse, make_fact_df(spark, rows * 2).coalesce(1)
    )
    assert collect_tuples(fact.list_partitions(warehouse), "row_count") == [(2,)] * 24


def test_next_pickup_wait_does_not_buffer_events_during_scan(spark, data_dir):
    with measured(spark) as metrics:
        waits = next_pickup_wait(spark, data_dir).collect()
    assert sum(row.matched_dropoffs for row in waits) == 297
    assert {row.avg_wait_minutes for row in waits} == {5}
    assert metrics.scan_memory_bytes == 0


def test_explain_reissued_months_does_not_buffer_stored_rows(
    spark, warehouse, source, data_dir
):
    write_source_file(
        source, JANUARY, [trip("2025-01-01", dolocationid=10, tip_amount=3.0)]
    )
    with measured(spark) as metrics:
        summary_df = explain_reissued_months(
            warehouse, source, read_fact(spark, data_dir)
        )
    assert sorted(collect_tuples(summary_df, "kind", "rides")) == [
        ("corrected", 1),
        ("withdrawn", 99),
    ]
    assert metrics.scan_memory_bytes == 0


def test_changes_are_grouped_by_ride_only_after_shuffle(spark, data_dir):
    changes_df = read_fact(spark, data_dir).selectExpr(
        "*", "'added' AS change", "2L AS copies"
    )
    with measured(spark) as metrics:
        summary_rows = collect_tuples(
            explain_changes(changes_df), "kind", "rides", "amount_change"
        )
    assert summary_rows == [("added", 100, 2400.0)] * 3
    assert metrics.scan_memory_bytes == 0


def test_ride_with_null_timestamps_is_counted_once_across_partitions(spark):
    stored_df = make_fact_df(
        spark, [trip(None, tip_amount=float(tip)) for tip in range(50)]
    )
    reissued_df = make_fact_df(spark, [trip(None, tip_amount=50.0), trip()])
    summary_df = explain_changes(diff_fact_rows(stored_df, reissued_df))
    assert sorted(
        collect_tuples(summary_df, "kind", "changed_columns", "rides", "amount_change")
    ) == [
        ("added", None, 1, 12.0),
        ("corrected", "tip_amount", 1, -49 * 12.0),
    ]


@pytest.mark.parametrize("months", [fact.MAX_OPEN_FILES, 30])
def test_split_with_too_many_months_is_repartitioned(spark, warehouse, months):
    rows = [trip(datetime(2020 + i // 12, i % 12 + 1, 1)) for i in range(months)]
    # AQE would otherwise coalesce this small dataset into a single task.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        fact.overwrite_month_partitions(
            warehouse, make_fact_df(spark, rows * 2).coalesce(1)
        )
    files_by_task = Counter(
        f.name.split("-")[1] for f in list_data_files(warehouse.path(FACT_TABLE))
    )
    assert max(files_by_task.values()) < fact.MAX_OPEN_FILES
    assert (
        collect_tuples(fact.list_partitions(warehouse), "row_count") == [(2,)] * months
    )


def test_long_history_with_few_months_per_split_is_not_shuffled(spark, warehouse):
    first_year_df, second_year_df = (
        make_fact_df(
            spark, [trip(datetime(year, month, 1)) for month in range(1, 13)] * 20
        )
        for year in (2023, 2024)
    )
    with measured(spark) as metrics:
        fact.overwrite_month_partitions(
            warehouse, first_year_df.coalesce(2).unionAll(second_year_df.coalesce(2))
        )
    assert metrics.written_rows == 480 and metrics.shuffled_rows < 100
