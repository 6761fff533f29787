import zlib
from collections import defaultdict
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import tokens
from farelake.llm.hilbert import hilbert_keys
from farelake.llm.packing import assemble_sequences, pack_documents
from farelake.llm.queries import packed_pieces
from farelake.runtime.session import setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_column,
    add_conflicting_columns,
)

TOKENIZER = Tokenizer.from_file(tokens.vocabulary_path())
FRAGMENTS = [
    *"aZs1 \n\t.,'!é\xa0\N{EM SPACE}\x85\x1cà日",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | TRICKY_TEXT | st.text(), min_size=1, max_size=5))
def test_cached_encoder_matches_reference_tokenizer(texts):
    token_ids, offsets = tokens.encoder_for(tokens.vocabulary_path()).encode(
        pa.array(texts, pa.string())
    )
    assert [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        *map(ids_of, texts)
    ]


def test_undersized_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 4)
    monkeypatch.setattr(tokens, "CACHED_IDS", 2000)
    encoder = tokens.Encoder(tokens.vocabulary_path())
    for text in [prose(seed % 3, 300) for seed in range(9)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.Encoder(tokens.vocabulary_path().replace("byte_bpe_50k", "word_bpe_49k"))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_covers_all_tokens_contiguously_and_clusters_by_language(
    spark, usual_data
):
    texts = read_column(usual_data, "documents", "text")
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, usual_data).orderBy("sequence_id", "offset").collect()
    position, doc_offsets = 0, defaultdict(int)
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert (
            0 < piece.length <= 1024 - piece.offset
            and piece.start == doc_offsets[piece.doc_id]
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        position += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert all(left.curve_key <= right.curve_key for left, right in pairwise(pieces))

    lang_by_doc = read_column(usual_data, "documents", "lang")
    doc_order = [doc_id for doc_id, _ in groupby(piece.doc_id for piece in pieces)]
    same_lang_rates = [
        np.mean([lang_by_doc[a] == lang_by_doc[b] for a, b in pairwise(order)])
        for order in (doc_order, texts)
    ]
    assert same_lang_rates[0] > same_lang_rates[1] + 0.3


def test_packing_edge_case_rows_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), *["the same text"] * 60]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts))
    packed_df = pack_documents(
        docs_df.union(docs_df), sequence_length=64, separator_id=50256
    )
    with setting(spark, "spark.sql.shuffle.partitions", "23"):
        repacked_df = pack_documents(
            make_documents_df(spark, texts, 1), sequence_length=64, separator_id=50256
        )
    assert sorted(packed_df.collect()) == sorted(repacked_df.collect())

    sequences = (
        assemble_sequences(packed_df, 64, padding_id=7).orderBy("sequence_id").collect()
    )
    doc_order = dict.fromkeys(doc_id for row in sequences for doc_id in row.doc_ids)
    expected = [
        token for doc_id in doc_order for token in [*ids_of(texts[doc_id]), 50256]
    ]
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert len(doc_order) == len(texts) and token_stream == expected + [7] * (
        -len(expected) % 64
    )


def test_pack_documents_handles_empty_input(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
