"""Tests for shared storage, size limits and the query plan properties needed at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from farelake.analytics import fleet, revenue, routes
from farelake.graph import paths
from farelake.months import stored_month_filter
from farelake.operators.measures import daily_revenue
from farelake.quality import cleaning, drift, outliers, vendors
from farelake.runtime import storage
from farelake.runtime.frames import broadcast_if_small, collect_bounded
from farelake.runtime.scratch import materialize, get_shared_folder, stored
from farelake.runtime.session import setting
from farelake.sketches import sample
from farelake.sources.tables import read_fact, read_trips
from farelake.warehouse.catalog import Warehouse
from farelake.warehouse.fact import bootstrap_trips_table, scan_trips
from farelake.warehouse.lookups import preview_trips, filter_by_values
from tests.builders import JANUARY
from tests.comparing import assert_same_rows
from tests.measuring import measured


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_reusing_database_with_different_root_raises(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "the team's 100% folder"), "shared_name"
    )
    assert warehouse.publish_table("numbers", spark.range(3)).count() == 3
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "another"), "shared_name")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 2"):
        collect_bounded(spark.range(3), 2)


def test_broadcast_respects_row_limit(spark, plan_of):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for limit, expected in ((10, True), (9, False)):
            joined_df = spark.range(99).join(
                broadcast_if_small(spark.range(10), limit), "id"
            )
            assert ("BroadcastHashJoin" in plan_of(joined_df)) == expected


def test_mart_uses_column_pruning_and_predicate_pushdown(spark, small_data, plan_of):
    plan = plan_of(daily_revenue(read_trips(spark, small_data)))
    assert (
        "GreaterThan(fare_amount,0.0)" in plan
        and "GreaterThan(trip_distance,0.0)" in plan
    )
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert "partial_sum" in plan and plan.count(") Exchange") == 1


def test_month_filter_prunes_partitions(spark, warehouse, small_data, plan_of):
    bootstrap_trips_table(warehouse, read_fact(spark, small_data))
    january_df = scan_trips(warehouse).filter(stored_month_filter([JANUARY]))
    assert re.search(r"PartitionFilters: \[.*data_month", plan_of(january_df))
    assert all(
        "data_year=2025/data_month=1/" in file for file in january_df.inputFiles()
    )


def test_short_value_list_is_pushed_down_and_matches_join_fallback(
    spark, small_data, plan_of
):
    fact_df = read_fact(spark, small_data)
    values_df = spark.range(50, 60)
    pushdown_df, joined_df = (
        filter_by_values(fact_df, "pulocationid", values_df, limit) for limit in (10, 9)
    )
    assert "In(pulocationid" in plan_of(pushdown_df)
    assert_same_rows(joined_df, pushdown_df)


def test_preview_applies_window_group_limit_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(preview_trips(spark, small_data))
    )


@pytest.mark.parametrize(
    "report",
    [
        fleet.peak_concurrent_trips,
        fleet.next_pickup_wait,
        fleet.shareable_trips,
        revenue.revenue_per_mile_deciles,
        routes.route_duration_percentiles,
        routes.route_summary,
        paths.fastest_location_paths,
        drift.monthly_distribution_drift,
        outliers.route_fare_outliers,
        vendors.vendor_reporting_gaps,
    ],
)
def test_reports_avoid_cross_joins_unbounded_aggregates_and_python_udfs(
    spark, small_data, report
):
    expensive_op_pattern = (
        r"Cartesian|NestedLoop|collect_list|collect_set|percentile\(|EvalPython|InArrow"
    )
    with measured(spark) as metrics:
        report(spark, small_data).collect()
    assert metrics.plans and not any(
        re.search(expensive_op_pattern, plan) for plan in metrics.plans
    )


def test_deduplication_shuffles_and_writes_table_once(spark, usual_data):
    row_count = read_fact(spark, usual_data).count()
    with measured(spark) as metrics:
        cleaning.dedupe_trips(spark, usual_data)
    assert 0.9 * row_count < metrics.written_rows <= metrics.shuffled_rows <= row_count


def test_next_pickup_wait_scans_table_once(spark, usual_data):
    with measured(spark) as metrics:
        fleet.next_pickup_wait(spark, usual_data).collect()
    assert metrics.read_rows <= read_fact(spark, usual_data).count()


def test_sampling_skewed_stratum_scans_twice_and_shuffles_few_rows(spark):
    row_count = 300_000
    fare = expr("if(id % 3 = 0, 0.5D, id)")
    constants = {name: lit(1) for name in (*sample.STRATUM_KEY, *sample.DETAIL_COLUMNS)}
    trips_df = materialize(
        spark.range(row_count).withColumns(constants | {"fare_amount": fare}), "trips"
    )
    with measured(spark) as metrics:
        sampled_rows = sample.draw_stratified_sample(trips_df).collect()
    assert (
        metrics.read_rows < 2.1 * row_count and metrics.shuffled_rows < 0.1 * row_count
    )
    assert (
        len(sampled_rows) == 3000
        and abs(sum(row.fare_amount == 0.5 for row in sampled_rows) - 1000) <= 1
    )


def test_broadcast_respects_byte_limit(spark, plan_of, monkeypatch):
    monkeypatch.setattr("farelake.runtime.frames.MAX_BROADCAST_BYTES", 100)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for length, expected in ((50, True), (51, False)):
            text_df = spark.range(2).withColumn("text", lit("x" * length))
            joined_df = spark.range(99).join(broadcast_if_small(text_df), "id")
            assert ("BroadcastHashJoin" in plan_of(joined_df)) == expected


def test_scratch_table_is_deleted_on_context_exit(spark):
    with stored(spark.range(3), "numbers") as numbers_df:
        file = numbers_df.inputFiles()[0]
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file)
