"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run `statement` in DuckDB with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding error in doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in double_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
