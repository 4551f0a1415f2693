"""Tests for token counts against the reference tokenizer's encoding of full texts."""

import pytest
from tokenizers import Tokenizer

from ledgermill.llm import queries
from ledgermill.llm.bpe import get_tokenizer_path
from ledgermill.llm.token_counts import count_tokens
from tests.llm.samples import make_documents_df, sort_rows, make_edge_case_rows
from tests.support import read_table_rows, tuples

TOKENIZER_FILE = "byte_bpe_50k.json"


def compute_reference_counts(rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE)).encode_batch(
        texts, False, False
    )
    return sort_rows(
        (doc_id, len(text.encode()), len(encoding), len(encoding) > 1024)
        for (doc_id, _), text, encoding in zip(rows, texts, encodings)
    )


@pytest.mark.parametrize("frequent_terms", [0, 40])
def test_edge_case_counts_match_reference_on_both_join_paths(
    spark, scratch, frequent_terms
):
    rows = [*make_edge_case_rows(), (1, " a" * 1024), (2, " a" * 1025)]
    docs_df = make_documents_df(spark, rows)
    counts_df = count_tokens(
        docs_df,
        get_tokenizer_path(TOKENIZER_FILE),
        scratch,
        frequent_terms=frequent_terms,
    )
    assert tuples(counts_df) == compute_reference_counts(rows)


def test_query_matches_reference_tokenizer(spark, shared_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shared_dir, "documents")
    ]
    assert tuples(
        queries.document_token_counts(spark, shared_dir)
    ) == compute_reference_counts(rows)


def test_rejects_non_byte_level_tokenizer(spark, scratch):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []),
            get_tokenizer_path("word_bpe_49k.json"),
            scratch,
        )


def test_empty_input_returns_no_rows(spark, scratch):
    assert count_tokens(
        make_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILE), scratch
    ).isEmpty()
