"""Tests for the side outputs persisted by data quality jobs and for monthly checksums."""

from farelake.quality.completeness import compute_month_checksums
from tests.builders import NAN, make_fact_df, trip, collect_tuples


def test_checksum_depends_on_content_not_row_order(spark):
    a = trip(extra=1.0, mta_tax=None)
    b = trip(None, tip_amount=None)
    monthly_batches = [
        [a, a, b],
        [b | {"tip_amount": NAN}, a, a],
        [a, b, b],
        [b, b, b],
        [a, trip(extra=None, mta_tax=1.0), b],
        [a, a | {"store_and_fwd_flag": "n"}, b],
    ]
    rows = [
        row | {"data_month": month}
        for month, batch in enumerate(monthly_batches, start=1)
        for row in batch
    ]
    checksums_df = compute_month_checksums(make_fact_df(spark, rows)).orderBy(
        "data_month"
    )
    first, *others = collect_tuples(checksums_df, "fingerprint")
    assert first == others[0] and len(set(others)) == len(others)
