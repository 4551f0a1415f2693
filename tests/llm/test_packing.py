"""Tests for sequence packing: exact token ID round trips, and swap search against brute force."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgermill.llm import packing, queries
from ledgermill.llm.bpe import get_tokenizer_path
from ledgermill.llm.swap_search import SwapSearch
from ledgermill.llm.token_ids import CHUNK_CHARS, Encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
)
from tests.support import make_df, collect_rows, read_table_rows, tuples

TOKENIZER_FILE = "byte_bpe_50k.json"


def compute_reference_pieces(rows: list[tuple], capacity: int = 2048) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = list(range(len(ids), 0, -capacity))[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return sort_rows(pieces)


def count_gapless_sequences(packed_df, capacity: int = 2048) -> int:
    sequences = defaultdict(list)
    for sequence_id, *span in tuples(packed_df, "sequence_id", "offset", "length"):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        *offsets, total_length = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans] and total_length <= capacity
    return len(sequences)


def pack_by_linear_search(bins: list[list[int]], capacity: int) -> list[list[int]]:
    sizes = [size for bin_sizes in bins for size in bin_sizes]
    item_ids = iter(range(len(sizes)))
    items_by_bin = [[next(item_ids) for _ in bin_sizes] for bin_sizes in bins]
    SwapSearch(sizes, items_by_bin, capacity).run()
    assert sorted(item for items in items_by_bin for item in items) == list(
        range(len(sizes))
    )
    return sorted(
        sorted(sizes[item] for item in items) for items in items_by_bin if items
    )


@pytest.mark.parametrize(
    "before, after",
    [
        ([[60], [30], [40]], [[30], [40, 60]]),
        ([[60, 30], [40, 45]], [[30, 45], [40, 60]]),
        ([[60, 15, 20], [40, 50]], [[15, 20, 50], [40, 60]]),
        ([[47, 48], [26, 26, 26]], [[26, 26, 48], [26, 47]]),
        # Best-fit decreasing gets no further than these three bins.
        ([[40, 40], [30, 30, 30], [30]], [[30, 30, 40], [30, 30, 40]]),
    ],
    ids=["move", "one for one", "two for one", "one for two", "a bin empties"],
)
def test_swap_search_applies_each_swap_type(before, after):
    assert pack_by_linear_search(before, 100) == after


@pytest.mark.parametrize("seed", range(20))
def test_swap_search_terminates_at_local_optimum(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1 + 15 * seed, 600) for _ in range(60)]
    bins = pack_by_linear_search([[size] for size in sizes], 1000)
    assert max(map(sum, bins)) <= 1000
    for target, source in permutations(bins, 2):
        for num_removed, num_added in ((0, 1), (1, 1), (2, 1), (1, 2)):
            gains = {
                sum(added) - sum(removed)
                for removed in combinations(target, num_removed)
                for added in combinations(source, num_added)
            }
            assert sum(target) <= sum(source) or gains.isdisjoint(
                range(1, 1001 - sum(target))
            )


@pytest.mark.parametrize(
    "name, goes_by_rank", [(TOKENIZER_FILE, True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, goes_by_rank):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [*filter(None, EDGE_CASE_TEXTS[:-2]), " ", "  ", "\n", "'s", "x"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "".join(rng.choices(fragments, k=9000)),
        " " * 3 * CHUNK_CHARS + "a",
    ]
    encoder = Encoder(get_tokenizer_path(name))
    assert encoder.goes_by_rank == goes_by_rank
    for text in texts:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, scratch):
    rows = make_edge_case_rows() + [
        (size, " a" * size) for size in (2046, 2047, 2048, 4095)
    ]
    expected = compute_reference_pieces(rows)
    pieces_df = packing.split_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER_FILE)
    )
    packed_df = packing.pack_pieces(pieces_df, scratch)
    assert tuples(packed_df, *pieces_df.columns) == expected

    sequences = collect_rows(packing.assemble_sequences(packed_df))
    assert len(sequences) == count_gapless_sequences(packed_df)
    unpacked = [
        (
            piece["doc_id"],
            piece["piece"],
            row["ids"][4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for row in sequences
        for piece in row["pieces"]
    ]
    assert sort_rows(unpacked) == sort_rows(
        (*piece[:2], piece[4]) for piece in expected
    )


def test_extra_rounds_reclaim_space_wasted_by_small_shards(spark, scratch):
    rng = random.Random(2)
    lengths = [rng.randint(1, 70) for _ in range(1000)] + [20] * 500
    schema = "length int, piece_key string, own string, offset string"
    pieces_df = make_df(spark, schema, [(length, "a", "b", "c") for length in lengths])
    single_round_df, multi_round_df = (
        packing.pack_pieces(pieces_df, scratch, 100, 40, threshold)
        for threshold in (9, 0.01)
    )
    assert tuples(multi_round_df, "length", "piece_key", "own") == [
        (n, "a", "b") for n in sorted(lengths)
    ]
    assert count_gapless_sequences(multi_round_df, 100) < count_gapless_sequences(
        single_round_df, 100
    )
    assert count_gapless_sequences(multi_round_df, 100) <= 1.015 * sum(lengths) / 100


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, scratch):
    pieces_df = packing.split_into_pieces(
        make_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILE)
    )
    assert packing.pack_pieces(pieces_df, scratch).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            make_df(spark, "length int", [(None,), (0,), (1,), (2049,)]), scratch
        )


def test_query_matches_reference_ids_and_wastes_at_most_one_sequence(spark, shared_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shared_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in compute_reference_pieces(rows)
    ]
    packed_df = queries.packed_pieces(spark, shared_dir)
    assert (
        tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        count_gapless_sequences(packed_df)
        < sum(piece[3] for piece in expected) / 2048 + 2
    )
