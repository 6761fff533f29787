"""Tests that every report returns one row per ID, even when all other columns are null."""

import pytest

from farelake.llm.cli import REPORTS
from farelake.runtime.frames import create_small_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
BOUNDARY_IDS = [-(2**63), 0, 2**63 - 1]


@pytest.fixture(scope="module")
def blank_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name, schema in TABLE_SCHEMAS.items():
        rows = [(key, *[None] * schema.count(",")) for key in BOUNDARY_IDS]
        create_small_df(spark, rows, schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_id_when_other_columns_are_null(
    spark, blank_data, name
):
    assert (
        sorted(row[0] for row in REPORTS[name](spark, blank_data).collect())
        == BOUNDARY_IDS
    )
