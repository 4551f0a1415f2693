"""Test the tree encoder against reference BPE and tiktoken, and check lossless round trips."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.llm import bpe, queries
from tests.llm.samples import make_documents_df, sort_rows, make_edge_case_rows
from tests.support import make_df, plan_of, read_table_rows, tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> tuple[dict, tiktoken.Encoding]:
    ranks = bpe.read_ranks(bpe.get_tokenizer_path(name))
    encoding = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ranks, encoding


def reference_bpe(data: bytes, ranks: dict) -> tuple:
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(pairs)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return tuple(ranks[part] for part in parts)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=40),
    st.text("ab", max_size=40),
)
@settings(deadline=None, database=None, max_examples=400)
def test_join_matches_encoding_of_concatenation_for_any_vocabulary(merges, left, right):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(merges, 256)
    }
    encoder = bpe.TreeEncoder(ranks)
    expected = reference_bpe((left + right).encode(), ranks)
    assert (
        encoder.join(encoder.reduce(left.encode()), encoder.reduce(right.encode()))
        == expected
    )
    assert encoder.reduce((left + right).encode()) == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    (ranks, encoding), rows = vocabulary(name), make_edge_case_rows()
    encoded_df = make_documents_df(spark, rows).select(
        "doc_id", bpe.encode("text", ranks).alias("ids")
    )
    assert tuples(encoded_df.withColumn("back", bpe.decode("ids", ranks))) == sort_rows(
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [104] * 5000 + [999]]
    df = make_df(spark, "id int, ids array<int>", list(enumerate(id_lists)))
    decoded = [
        data for _, data in tuples(df.select("id", bpe.decode("ids", BYTE_RANKS)))
    ]
    assert decoded == [b"hi", b"", None, None, None, None, None]


def test_query_encodes_once_and_matches_tiktoken(spark, shared_dir):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected, (_, encoding) = [], vocabulary()
    for row in read_table_rows(shared_dir, "documents"):
        ids = encoding.encode_ordinary(row["text"])
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(serialized_ids),
                sha256_hex(row["text"]),
            )
        )
    result_df = queries.token_round_trip(spark, shared_dir)
    assert tuples(result_df) == sort_rows(expected)
    assert plan_of(result_df).count("makeValid") == 1


def test_empty_input_returns_no_rows(spark):
    ranks, _ = vocabulary("byte_bpe_50k.tiktoken")
    assert (
        make_documents_df(spark, []).select(bpe.round_trip("text", ranks)).collect()
        == []
    )
