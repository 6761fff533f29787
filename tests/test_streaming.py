"""Tests that streaming jobs match batch results across restarts and micro-batch replays."""

import os
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.operators.conform import conform_trips
from farelake.operators.measures import daily_revenue
from farelake.streaming import (
    dedupe,
    demand,
    file_loads,
    models,
    refunds,
    sinks,
    spells,
)
from farelake.streaming.runner import await_queries, read_trip_stream
from tests import awkward
from tests.builders import (
    DECEMBER,
    FEBRUARY,
    JANUARY,
    make_fact_df,
    write_source_file,
    refund_of,
    to_arrow_table,
    trip,
    make_trips_df,
    collect_tuples,
)
from tests.comparing import assert_same_rows
from tests.measuring import measured

ROWS = awkward.generate_fact_rows(size=400)
ROWS_SORTED_BY_MONTH = sorted(
    ROWS, key=lambda row: (row["data_year"], row["data_month"])
)


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a helper that writes rows to a new input file and runs jobs until they catch up."""
    input_dir = tmp_path / "arrivals"
    file_counter = count()
    input_dir.mkdir()

    def write_and_process(rows, *jobs):
        if rows:
            pq.write_table(
                to_arrow_table(rows), input_dir / f"{next(file_counter)}.parquet"
            )
        await_queries(
            *(
                job(warehouse, read_trip_stream(warehouse.spark, str(input_dir)))
                for job in jobs
            )
        )

    return write_and_process


@pytest.fixture
def stop_after(monkeypatch):
    """Return a helper that fails a stream right after a write step to force a batch replay."""

    def run_with_failure(module, step_name, run_stream):
        original_write = getattr(module, step_name)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("power cut")

        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(module, step_name, write_then_fail)
            run_stream()

    return run_with_failure


def split_into_thirds(rows):
    size = len(rows) // 3
    return rows[:size], rows[size : 2 * size], rows[2 * size :]


def split_in_and_out_of_month(spark, rows):
    """Split valid trips into in-month trips with a pickup location and out-of-month trips."""
    in_month, out_of_month = [], []
    for row in make_trips_df(spark, rows).collect():
        pickup = row.pickup_datetime
        if not pickup or (pickup.year, pickup.month) != (row.data_year, row.data_month):
            out_of_month.append(row)
        elif row.pickup_location_id is not None:
            in_month.append(row)
    return in_month, out_of_month


def test_enriched_trips_are_appended_exactly_once(spark, warehouse, deliver):
    for rows in ([], *split_into_thirds(ROWS), []):
        deliver(rows, models.start_enriching)
    expected_df = make_trips_df(spark, ROWS).drop("data_year", "data_month")
    assert_same_rows(models.read_enriched(warehouse), expected_df)


def test_processing_time_trigger_ingests_files_regardless_of_age(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    stream_df = read_trip_stream(spark, str(input_dir), files_per_batch=1)
    query = models.start_enriching(warehouse, stream_df, every="100 milliseconds")
    try:
        for file_number, mtime in enumerate([time.time(), 0], start=1):
            pq.write_table(to_arrow_table([trip()]), tmp_path / "next")
            os.utime(tmp_path / "next", (mtime, mtime))
            (tmp_path / "next").rename(input_dir / f"{file_number}.parquet")
            # The first call may return early if a directory listing began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                query.isActive
                and models.read_enriched(warehouse).count() == file_number
            )
    finally:
        query.stop()


def test_daily_mart_handles_late_trips_and_batch_replay(
    spark, warehouse, deliver, stop_after
):
    first, second, third = split_into_thirds(ROWS)
    deliver(first, models.start_daily_revenue)
    stop_after(
        sinks, "upsert_partitions", lambda: deliver(second, models.start_daily_revenue)
    )
    deliver(third, models.start_daily_revenue)
    deliver([trip("2024-02-01")], models.start_daily_revenue)
    expected_df = daily_revenue(make_trips_df(spark, [*ROWS, trip("2024-02-01")]))
    assert_same_rows(models.read_daily_revenue(warehouse), expected_df)


def test_each_in_month_trip_is_counted_in_four_sliding_windows(
    spark, warehouse, deliver
):
    edge_cases = [trip("2025-03-31 23:59:59"), trip("2025-03-01 00:00")]
    for rows in (
        *split_into_thirds(ROWS_SORTED_BY_MONTH + edge_cases[:1]),
        edge_cases[1:],
    ):
        deliver(rows, demand.start_demand_windows, demand.start_setting_strays_aside)

    in_month, out_of_month = split_in_and_out_of_month(
        spark, ROWS_SORTED_BY_MONTH + edge_cases
    )
    expected, slide = Counter(), timedelta(minutes=15)
    for row in in_month:
        latest_start = (
            row.pickup_datetime - (row.pickup_datetime - datetime.min) % slide
        )
        for start in (latest_start - offset * slide for offset in range(4)):
            expected[row.pickup_location_id, start, start + 4 * slide] += 1
    actual = collect_tuples(demand.read_demand_windows(warehouse))
    assert sorted((row[:3], row[3]) for row in actual) == sorted(expected.items())
    assert demand.read_out_of_month_trips(warehouse).count() == len(out_of_month)


def test_session_windows_span_batches_and_months_and_include_open_sessions(
    spark, warehouse, deliver
):
    pickup_times = [
        "2025-03-31 23:50",
        "2025-04-01 00:05",
        "2025-04-01 00:20:00.000001",
    ]
    edge_cases = [trip(pickup, pulocationid=77) for pickup in pickup_times]
    assert spells.read_spells(warehouse).count() == 0
    for rows in (
        *split_into_thirds(ROWS_SORTED_BY_MONTH + edge_cases[:1]),
        edge_cases[1:],
    ):
        deliver(rows, spells.start_tracking_spells)

    expected = defaultdict(list)
    in_month, _ = split_in_and_out_of_month(spark, ROWS_SORTED_BY_MONTH + edge_cases)
    for row in sorted(in_month, key=lambda row: row.pickup_datetime):
        sessions = expected[row.pickup_location_id]
        if not sessions or row.pickup_datetime - sessions[-1][-1] > timedelta(
            minutes=15
        ):
            sessions.append([])
        sessions[-1].append(row.pickup_datetime)
    actual = collect_tuples(spells.read_spells(warehouse))
    assert sorted(row[:4] for row in actual) == sorted(
        (location_id, session[0], session[-1], len(session))
        for location_id, sessions in expected.items()
        for session in sessions
    )
    assert [len(session) for session in expected[77]] == [2, 1]
    assert sum(row[4] for row in actual) == pytest.approx(
        sum(row.fare_amount for row in in_month)
    )


@pytest.mark.parametrize(
    ("job", "read", "counts"),
    [
        (
            demand.start_demand_windows,
            demand.read_demand_windows,
            [1] * 10 + [2] * 2 + [3] * 2,
        ),
        (spells.start_tracking_spells, spells.read_spells, [1, 1, 3]),
    ],
)
def test_out_of_order_and_replayed_trips_are_counted_exactly_once(
    warehouse, deliver, stop_after, job, read, counts
):
    deliver(
        [trip("2025-06-01"), trip("2025-01-31 23:45"), trip("2025-02-01 00:15")], job
    )
    stop_after(
        sinks, "overwrite_partitions", lambda: deliver([trip("2024-01-05")], job)
    )
    deliver([trip("2025-02-01 00:00")], job)
    assert sorted(row.total_trips for row in read(warehouse).collect()) == counts


def test_late_row_does_not_shuffle_its_month_partition(spark, warehouse):
    month_rows = [trip(minutes=duration) for duration in range(3000)]
    month_rows += map(refund_of, month_rows[::3])
    late_df = make_fact_df(spark, [month_rows[0], refund_of(month_rows[1])])
    for process_batch in (
        partial(
            dedupe.store_first_arrivals, warehouse.path(dedupe.FIRST_ARRIVALS_TABLE)
        ),
        partial(refunds.match_batch, warehouse),
    ):
        process_batch(make_fact_df(spark, month_rows), 0)
        with measured(spark) as metrics:
            process_batch(late_df, 1)
        assert 0 < metrics.shuffled_rows < 20
    assert dedupe.read_first_arrivals(warehouse).count() == 4001
    assert refunds.read_refund_matches(warehouse).filter("trips = 2").count() == 1


def test_deduplicates_across_restarts_and_batch_replay(
    spark, warehouse, deliver, stop_after
):
    first, second, _ = split_into_thirds(ROWS)
    deliver(first, dedupe.start_deduplicating)
    stop_after(
        dedupe,
        "store_first_arrivals",
        lambda: deliver(second, dedupe.start_deduplicating),
    )
    deliver(ROWS, dedupe.start_deduplicating)
    expected_df = conform_trips(make_fact_df(spark, ROWS)).distinct()
    assert_same_rows(dedupe.read_first_arrivals(warehouse), expected_df)


def test_refunds_match_regardless_of_arrival_order(warehouse, deliver, stop_after):
    early_trip = trip(None, vendorid=1, total_amount=None)
    late_trip = trip(vendorid=2, total_amount=0.0)
    missing_trip = trip("2077-01-01", vendorid=3)
    job = refunds.start_matching_refunds

    deliver(
        [
            early_trip,
            early_trip,
            refund_of(late_trip),
            refund_of(missing_trip),
            trip(vendorid=4),
        ],
        job,
    )
    second_batch = [refund_of(early_trip, data_month=6), refund_of(late_trip)]
    stop_after(refunds, "match_batch", lambda: deliver(second_batch, job))
    deliver([late_trip, missing_trip | {"trip_distance": 0}], job)

    matches_df = refunds.read_refund_matches(warehouse).orderBy("vendor_id")
    assert collect_tuples(
        matches_df, "fare_amount", "total_amount", "refunds", "trips", "matched"
    ) == [
        (10, None, 1, 2, 1),
        (10, 0, 2, 1, 1),
        (10, 12, 1, 0, 0),
    ]


def test_source_files_are_loaded_exactly_once(warehouse, source, stop_after):
    def run_ingestion():
        await_queries(file_loads.start_file_ingestion(warehouse, source.folder))

    write_source_file(source, FEBRUARY, [trip("2025-02-01")])
    write_source_file(source, DECEMBER, [])
    Path(source.folder, "notes.txt").write_text("not a monthly file")
    stop_after(file_loads, "raise_failures", run_ingestion)
    write_source_file(source, JANUARY, [trip(), trip()])
    run_ingestion()

    assert sorted(collect_tuples(file_loads.report_file_loads(warehouse))) == [
        (2024, 12, "rejected", 0, None, 0),
        (2025, 1, "loaded", 2, 24, 1),
        (2025, 2, "loaded", 1, 12, 1),
    ]
    assert collect_tuples(
        file_loads.read_rejected_files(warehouse), "failed_check"
    ) == [("empty",)]

    write_source_file(source, DECEMBER, [trip("2024-12-01")])
    run_ingestion()
    assert min(collect_tuples(file_loads.report_file_loads(warehouse))) == (
        2024,
        12,
        "loaded",
        1,
        12,
        1,
    )
    assert file_loads.read_rejected_files(warehouse).isEmpty()
