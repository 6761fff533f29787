"""Warehouse maintenance tests: failed rebuilds, incremental updates, new sessions and compaction."""

import pytest
from pyspark.sql.functions import assert_true, lit, raise_error
from farelake.models import star
from farelake.models.incremental import LOCATION_MART, DAILY_MART
from farelake.models.marts import open_warehouse, publish_models
from farelake.models.views import summarize_views, publish_views
from farelake.plans.transform import update_marts
from farelake.runtime import storage
from farelake.schemas import FACT_TABLE, STORED_MONTH
from farelake.warehouse import compaction
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import overwrite_month_partitions, scan_trips
from farelake.warehouse.partitions import overwrite_partitions
from tests.builders import (
    list_data_files,
    make_fact_df,
    to_arrow_table,
    trip,
    make_trips_df,
    collect_tuples,
)
from tests.comparing import assert_same_rows
from tests.test_models import assert_marts_match_full_rebuild


def test_failed_rebuild_preserves_published_table(spark, warehouse):
    warehouse.publish_table("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish_table(
            "numbers", spark.range(9).filter("raise_error('disk full') IS NULL")
        )
    assert warehouse.table("numbers").count() == 3
    doubled_df = warehouse.table("numbers").selectExpr("2 * id AS doubled")
    assert sorted(collect_tuples(warehouse.publish_table("numbers", doubled_df))) == [
        (0,),
        (2,),
        (4,),
    ]


@pytest.mark.parametrize(("renames", "expected"), [(1, 3), (2, 5)])
def test_table_is_recovered_after_interrupted_swap(
    spark, warehouse, monkeypatch, renames, expected
):
    warehouse.publish_table("numbers", spark.range(3))
    allowed_calls = iter(range(renames))
    original_rename = storage.rename
    with monkeypatch.context() as patched, pytest.raises((StopIteration, RuntimeError)):
        patched.setattr(
            storage,
            "rename",
            lambda *args: (next(allowed_calls), original_rename(*args)),
        )
        warehouse.publish_table("numbers", spark.range(5))
    restarted_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_restarted"
    )
    assert restarted_warehouse.table("numbers").count() == expected


def test_update_marts_reads_only_new_and_overwritten_partitions(spark, warehouse):
    december = [trip("2024-12-01")]
    january = [trip(pulocationid=7)] * 3
    overwrite_month_partitions(
        warehouse, make_fact_df(spark, [*december, trip("2025-01-02")])
    )
    publish_models(warehouse)
    february = [trip("2024-12-01", data_year=2025, data_month=2)]
    overwrite_month_partitions(warehouse, make_fact_df(spark, january + february))
    list_data_files(warehouse.path(FACT_TABLE))[0].write_text(
        "no longer readable, and not read"
    )

    assert collect_tuples(update_marts(warehouse), "total_trips") == [(2,), (3,)]
    assert_marts_match_full_rebuild(warehouse, december + january + february)
    files_before_rerun = list_data_files(warehouse.root)
    update_marts(warehouse)
    assert list_data_files(warehouse.root) == files_before_rerun


@pytest.mark.parametrize("replaced_again", [False, True])
def test_update_marts_recovers_from_partial_failure(
    spark, warehouse, monkeypatch, replaced_again
):
    old_rows = [trip("2025-01-02")]
    new_rows = [trip(pulocationid=7)] * 2
    overwrite_month_partitions(warehouse, make_fact_df(spark, old_rows))
    publish_models(warehouse)
    overwrite_month_partitions(warehouse, make_fact_df(spark, new_rows))
    original_publish = warehouse.publish_table

    def publish_only_daily(name, df):
        return original_publish(
            name, df.filter(assert_true(lit(name == DAILY_MART.name)).isNull())
        )

    with monkeypatch.context() as patched, pytest.raises(Exception, match="not true"):
        patched.setattr(warehouse, "publish_table", publish_only_daily)
        update_marts(warehouse)
    assert collect_tuples(
        warehouse.table(LOCATION_MART.name), "pickup_location_id"
    ) == [(10,)]
    if replaced_again:
        overwrite_month_partitions(
            warehouse, make_fact_df(spark, new_rows := [trip("2025-01-30")])
        )
    update_marts(warehouse)
    assert_marts_match_full_rebuild(warehouse, new_rows)


def test_views_are_restored_with_current_data_and_isolated_per_warehouse(
    spark, tmp_path
):
    for name, trip_count in (("one", 1), ("other", 5)):
        warehouse = Warehouse(spark, str(tmp_path / name))
        overwrite_month_partitions(
            warehouse, make_fact_df(spark, [trip()] * trip_count)
        )
        publish_views(warehouse)
        overwrite_month_partitions(
            warehouse, make_fact_df(spark, [trip("2025-02-01", 40)])
        )
        spark.sql(f"DROP VIEW {warehouse.full_name('enriched')}")

    new_session = spark.newSession()
    warehouses = {
        name: open_warehouse(new_session, str(tmp_path / name), name)
        for name in ("one", "other")
    }
    assert collect_tuples(summarize_views(warehouses)) == [
        ("one", "staged", 2, 24, None),
        ("one", "enriched", 2, 24, 25),
        ("other", "staged", 6, 72, None),
        ("other", "enriched", 6, 72, 15),
    ]
    assert new_session.sql("SELECT * FROM other.enriched").count() == 6
    with pytest.raises(FileNotFoundError):
        open_warehouse(new_session, str(tmp_path / "absent"))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    rows = [trip()] * 7 + [trip(None), trip(fare_amount=-1)] + [trip("2025-02-01")]
    path = warehouse.path(FACT_TABLE)
    overwrite_partitions(make_fact_df(spark, rows), path, STORED_MONTH, rows_per_file=1)
    original_files = list_data_files(path)
    failing_col = raise_error("disk full").cast("date").alias("day")
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(compaction, "date_of_pickup", lambda: failing_col)
        compaction.compact_months(warehouse, 4)
    assert list_data_files(path) == original_files

    report_df = compaction.compact_months(warehouse, 4)
    assert sorted(row[1:5] for row in collect_tuples(report_df)) == [
        (1, 9, 3, 9),
        (2, 1, 1, 1),
    ]
    assert_same_rows(scan_trips(warehouse), to_arrow_table(rows))
    compacted_files = list_data_files(path)
    compaction.compact_months(warehouse, 4)
    assert (
        list_data_files(path) == compacted_files
        and original_files[-1] in compacted_files
    )


def test_trip_keys_are_independent_of_row_order_and_other_months(spark):
    january = [trip(), trip(), trip(vendorid=None), trip(payment_type=None), trip(None)]
    single_month_df = star.build_trip_facts(make_trips_df(spark, january))
    multi_month_df = star.build_trip_facts(
        make_trips_df(spark, [trip(data_month=2), *january[::-1]])
    )
    assert_same_rows(multi_month_df.filter("data_month = 1"), single_month_df)
