"""Check corpus reports against their reference SQL definitions, where one exists."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.definitions import load_sql
from farelake.llm import queries
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, replace_words

SQL_NAMES_BY_QUERY = {
    queries.benchmark_contamination: "benchmark_overlaps",
    queries.near_duplicates: "near_duplicate_groups",
    queries.archived_pages: "archive_records",
}


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 90),
        replace_words(prose(1, 90), 30),
        *EDGE_CASE_TEXTS,
    ]
    ids = list(range(len(texts)))
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "benchmark": {"item_id": ids[2:12], "text": [*texts[:9], "ha ha"]},
        "pages": {"page_id": ids, "url": texts, "html": texts},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("report", SQL_NAMES_BY_QUERY)
def test_report_matches_sql_definition(spark, request, report, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(load_sql("llm", SQL_NAMES_BY_QUERY[report]), data_dir)
    assert_same_rows(report(spark, data_dir), expected)
