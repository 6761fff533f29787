"""Tests for quality gate thresholds and schema drift handling."""

from datetime import UTC, datetime

import pyarrow as pa
import pytest
from farelake.schemas import FACT
from farelake.sources.monthly_files import detect_schema_drift
from tests.builders import (
    DECEMBER,
    JANUARY,
    NAN,
    write_source_file,
    trip,
    collect_tuples,
)

VALID_TRIP = trip()
NO_FARE = trip(fare_amount=None)
NAN_FARE = trip(fare_amount=NAN)
NO_PICKUP = trip(None)


def test_files_with_schema_drift_are_conformed_to_fact_schema(spark, source):
    drifted_columns = {
        "FARE_AMOUNT": pa.array([NAN, 1.5], pa.float32()),
        "a.note": ["x", "y"],
        "passenger_count": pa.array([2, None], pa.int32()),
        "vendorid": [2.0, NAN],
        "store_and_fwd_flag": ["", " n"],
        "tpep_pickup_datetime": [datetime(2025, 3, 9, 2, 30, 0, 7, UTC), None],
    }
    write_source_file(source, DECEMBER, pa.table(drifted_columns))
    write_source_file(source, JANUARY, [VALID_TRIP])

    conformed_df = source.read_conformed()
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FACT
    ]
    selected_columns = [name for name in drifted_columns if name != "a.note"]
    assert collect_tuples(
        conformed_df, *selected_columns, "total_amount", "data_month"
    ) == [
        (None, 2, 2, None, datetime(2025, 3, 9, 2, 30, 0, 7), None, 12),
        (1.5, None, None, " n", None, None, 12),
        (10, 1, 1, "N", datetime(2025, 1, 10, 12), 12, 1),
    ]
    december_drift, january_drift = detect_schema_drift(
        spark, source.read_months()
    ).collect()
    assert december_drift.dropped_columns == ["a.note"]
    assert (
        len(december_drift.null_filled_columns) == 15
        and len(december_drift.retyped_columns) == 4
    )
    assert january_drift[1:] == ([], [], [])
