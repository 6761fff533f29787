from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from farelake.runtime.frames import create_small_df
from farelake.runtime.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    junk,
    prose,
    rude,
)
from tests.llm.test_packing import ids_of

PASSAGE, ITEM = prose(1000, 70), prose(1001, 25)


def make_corpus_df(docs_df):
    return corpora.add_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus and return its data directory.

    The corpus starts with high-quality documents at even IDs and low-quality ones at odd IDs,
    followed by one case per pipeline stage and then toxic documents.
    """
    texts = {
        doc_id: (junk if doc_id % 2 else prose)(doc_id, 80) for doc_id in range(60)
    }
    texts |= {
        60: f"{prose(0, 80)} again",
        61: f"{prose(61, 90)} {PASSAGE}",
        62: f"{PASSAGE}\n{prose(62, 90)}",
        63: f"{prose(63, 90)} {ITEM}",
        64: None,
        65: "too short",
    }
    texts |= {doc_id: rude(doc_id, 80) for doc_id in range(200, 240)}
    labels = [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(40)] + [
        (doc_id, 1, 1) for doc_id in range(200, 230)
    ]
    tables = {
        "documents": make_corpus_df(make_documents_df(spark, texts)),
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, folder):
    tokens_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = {doc_id: prose(doc_id, 80) for doc_id in range(0, 60, 2)}
    expected |= {61: f"{prose(61, 90)} {PASSAGE}", 62: prose(62, 90)}
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_on_edge_case_rows(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "no id"),
        (100, "same id"),
        (0, prose(0, 80)),
    ]
    rows += [(2, f"{prose(2, 90)} {prose(0, 80)}")]
    docs_df = make_corpus_df(create_small_df(spark, rows, "doc_id long, text string"))
    result_df = materialize(stage(spark, docs_df, folder), name)
    assert result_df.dtypes == docs_df.dtypes and {0, 2} <= set(
        collect_by_id(result_df)
    )
    assert result_df.filter(col("n_chars") != length("text")).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert materialize(
        stage(spark, make_corpus_df(make_documents_df(spark, [])), folder), name
    ).isEmpty()
