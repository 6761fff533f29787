"""Tests for file downloads, CSV ingestion, and CSV and database exports."""

import gzip
import io
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from farelake.plans import csv_load
from farelake.plans.migrate import import_database
from farelake.schemas import FACT
from farelake.sources.bulk_csv import read_bulk_csv, write_bulk_csv
from farelake.sources.monthly_files import file_name
from tests.awkward import CSV_FILES
from tests.builders import (
    NAN,
    make_fact_df,
    trip,
    collect_tuples,
)

COMPARED_COLUMNS = (
    "vendorid",
    "tpep_pickup_datetime",
    "store_and_fwd_flag",
    "fare_amount",
    "total_amount",
)
VALID_ROWS = [
    (1, datetime(2021, 3, 14, 2, 30), " y ", 1.5, None),
    (2**63 - 1, datetime(2020, 2, 29, 23, 59, 59), 'a,"b"', 2, None),
    (None, None, None, None, None),
    (0, None, 'a""b', -0.5, None),
    (0, None, 'a""b', -0.5, None),
]


def test_csv_load_uses_per_file_headers_and_rejects_malformed_file(warehouse, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    for name, lines in CSV_FILES.items():
        (csv_dir / name).write_bytes(
            gzip.compress("\r\n".join(lines).encode("utf-8-sig"))
        )
    for _ in range(2):
        loaded_df = csv_load.load_csv_files(warehouse, str(csv_dir))
        assert Counter(collect_tuples(loaded_df, *COMPARED_COLUMNS)) == Counter(
            VALID_ROWS
        )
    rejected_df = warehouse.table(csv_load.REJECTED_FILES_TABLE)
    assert collect_tuples(rejected_df) == [
        ("damaged.csv.gz", 18, 3, "field_count", None)
    ]


def test_bulk_csv_writes_headerless_chunks_partitioned_by_month(spark, tmp_path):
    edge_case = trip(
        "2024-12-01 00:00:00.000001", 1, store_and_fwd_flag='a,"b"', tip_amount=NAN
    )
    write_bulk_csv(
        make_fact_df(spark, [trip()] * 7 + [edge_case]).coalesce(1),
        str(tmp_path),
        chunk_rows=3,
    )

    chunks = Path(tmp_path, "month=2025-01").glob("*.csv")
    assert sorted(len(chunk.read_text().splitlines()) for chunk in chunks) == [1, 3, 3]
    [december_file] = Path(tmp_path, "month=2024-12").glob("*.csv")
    assert december_file.read_text() == (
        '1,2024-12-01 00:00:00.000001,2024-12-01 00:01:00.000001,1.0,2.0,,"a,""b""",'
        "10,20,1,10.0,,,,,,12.0,,,,2024,12\n"
    )
    assert read_bulk_csv(spark, str(tmp_path)).count() == 8


def test_line_equal_to_header_is_loaded_if_it_matches_schema(warehouse, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "fits [1] 5%").write_text(
        "store_and_fwd_flag\nN\nstore_and_fwd_flag"
    )
    (tmp_path / "csv" / "unfit").write_text("VendorID\n1\nVendorID")
    loaded_df = csv_load.load_csv_files(warehouse, str(tmp_path / "csv"))
    assert sorted(collect_tuples(loaded_df, "store_and_fwd_flag")) == [
        ("N",),
        ("store_and_fwd_flag",),
    ]
