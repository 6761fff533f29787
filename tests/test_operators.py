"""Tests that order statistics match a full sort and that the data layout enables file skipping."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from farelake.functions.wallclock import HOUR, floor_to, from_micros, to_micros
from farelake.operators.layout import BY_LOOKUP_COLUMNS, cluster_trips
from farelake.operators.order_statistics import (
    quantile_position,
    compute_percentiles,
    compute_order_statistics,
)
from farelake.runtime.frames import create_small_df
from tests.builders import NAN, make_fact_df, trip, collect_tuples

VALUES = st.one_of(
    st.floats(allow_nan=False),
    st.floats(1, 1.001),
    st.sampled_from([None, NAN, 0.0, -0.0, 1.0]),
)
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), VALUES), min_size=40, max_size=120
    )
)
def test_order_statistics_match_sorted_list(spark, rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None and not math.isnan(value):
            groups[key].append(value)
    positions = {f"at_{step}": quantile_position(step, 7) for step in range(1, 8)}

    result_df = compute_order_statistics(
        create_small_df(spark, rows, "key int, x double"), ["key"], "x", positions
    )
    assert {key: stats for key, *stats in collect_tuples(result_df)} == {
        key: [
            len(values),
            *(sorted(values)[-(-len(values) * step // 7) - 1] for step in range(1, 8)),
        ]
        for key, values in groups.items()
    }


def test_skewed_bucket_is_split_until_within_sort_limit(spark):
    skewed_values = [5 + step * 1e-12 for step in range(900)] + [5.0] * 99 + [5.001]
    rows = [(None, value) for value in skewed_values] + [(1, math.inf), (1, -2.0)]
    positions = {f"at_{step}": quantile_position(step, 20) for step in (1, 10, 20)}

    df = create_small_df(spark, rows, "key int, x double")
    result_df = compute_order_statistics(df, ["key"], "x", positions, max_sorted=10)
    assert collect_tuples(result_df.orderBy("key")) == [
        (None, 1000, 5.0, sorted(skewed_values)[499], 5.001),
        (1, 2, -2, -2, math.inf),
    ]
    assert spark.read.parquet(*result_df.inputFiles()).count() <= 3 * 10 + 2


def test_percentiles_interpolate_like_numpy(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.gauss(0, 50) for _ in range(size)] for size in (1, 2, 3, 11, 5000)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.99, "greatest": 1.0}

    result_df = compute_percentiles(
        create_small_df(spark, rows, "size int, x double"), ["size"], "x", probabilities
    )
    assert {
        size: percentiles for size, _, *percentiles in collect_tuples(result_df)
    } == {
        size: pytest.approx(list(np.quantile(values, list(probabilities.values()))))
        for size, values in groups.items()
    }


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.datetimes(), min_size=10))
def test_wall_clock_arithmetic_is_exact_in_any_year(spark, times):
    times = [
        *times,
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = to_micros("time")
    result_df = create_small_df(spark, zip(times), "time timestamp_ntz").select(
        from_micros(micros).alias("same"),
        from_micros(floor_to(micros, HOUR)).alias("hour"),
    )
    assert result_df.toArrow().to_pydict() == {
        "same": times,
        "hour": [time.replace(minute=0, second=0, microsecond=0) for time in times],
    }


def collect_partition_ranges(df, *columns):
    min_max_exprs = [agg_func(name) for name in columns for agg_func in (F.min, F.max)]
    by_partition = df.withColumn("task", spark_partition_id()).groupBy("task")
    return [row[1:] for row in by_partition.agg(count("*"), *min_max_exprs).collect()]


def test_each_clustering_column_enables_file_skipping(spark, monkeypatch):
    monkeypatch.setattr("farelake.operators.layout.MIN_TASKS", 64)
    rng = random.Random(0)
    rows = [
        trip(
            datetime(2025, 1, 1) + timedelta(days=31 * rng.random()),
            pulocationid=rng.randrange(265),
            dolocationid=rng.randrange(265),
            payment_type=rng.randrange(6),
        )
        for _ in range(20_000)
    ]
    for row in rng.sample(rows, 600):
        row["tpep_pickup_datetime"] = datetime(
            rng.choice([2001, 2077]), 1, rng.randint(1, 31)
        )
    clustered_df = cluster_trips(
        make_fact_df(spark, rows), len(rows), BY_LOOKUP_COLUMNS
    )
    file_stats = collect_partition_ranges(clustered_df, *BY_LOOKUP_COLUMNS)
    for index, lookup_value in enumerate([datetime(2025, 1, 3), 20, 240, 5]):
        files_scanned = sum(
            stats[1 + 2 * index] <= lookup_value <= stats[2 + 2 * index]
            for stats in file_stats
        )
        assert files_scanned <= 0.75 * len(file_stats), BY_LOOKUP_COLUMNS[index]


def test_hot_key_is_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "2025 AS data_year",
        "1 AS data_month",
        "if(id < 0, localtimestamp(), NULL) AS tpep_pickup_datetime",
    )
    partition_sizes = collect_partition_ranges(cluster_trips(duplicates_df, 80_000))
    assert max(partition_sizes) == (10_000,)


def test_clustering_uses_one_partition_per_million_trips(spark):
    trips_df = spark.range(10_000_000).selectExpr(
        "2025 AS data_year",
        "1 AS data_month",
        "timestamp_millis(id) AS tpep_pickup_datetime",
    )
    assert len(collect_partition_ranges(cluster_trips(trips_df))) == 10
