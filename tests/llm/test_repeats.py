"""Tests for column-wise suffix sorting and repeated-substring removal against brute force."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from ledgermill.llm import arrays, bwt, queries, repeats
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    make_prose,
)
from tests.support import read_table_rows, tuples


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the document ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            first_doc_by_window.setdefault(text[start : start + window_size], doc_id)
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, remaining))
    return sort_rows(results)


@pytest.mark.parametrize("chunk_entries", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00ac\xf4"])
def test_sort_suffixes_returns_suffix_and_lcp_arrays(tmp_path, alphabet, chunk_entries):
    rng = random.Random(chunk_entries)
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(25)]
    data, offsets = arrays.flatten_bytes(pa.array(strings))
    suffixes = sorted(
        (bytes(data[start:end]), start)
        for begin, end in pairwise(offsets)
        for start in range(begin, end + 1)
    )
    expected = [
        (start, len(os.path.commonprefix([previous, suffix])))
        for (previous, _), (suffix, start) in pairwise(suffixes)
        if len(suffix) >= 3
    ]
    actual = bwt.sort_suffixes(
        data, offsets, 3, fs.LocalFileSystem(), str(tmp_path), chunk_entries
    )
    assert list(zip(*actual)) == expected
    assert not list(tmp_path.iterdir())


def test_each_window_is_in_one_piece_and_equal_windows_share_an_anchor():
    passage = make_prose(0, 60)
    config = repeats.RepeatSearchConfig()
    texts = [
        "",
        "x" * 49,
        "x" * 50,
        "x" * 400,
        make_prose(1, 7000) + passage,
        passage + "!",
        "short",
    ]
    data, offsets = arrays.flatten_bytes(pa.array(texts))
    anchor_by_window, starts = {}, []
    for _, start, end, anchor in zip(*repeats.split_by_anchor(data, offsets, config)):
        for pos in range(start, end - 49):
            starts.append(pos)
            assert (
                anchor_by_window.setdefault(bytes(data[pos : pos + 50]), anchor)
                == anchor
            )
    assert starts == [
        pos for begin, end in pairwise(offsets) for pos in range(begin, end - 49)
    ]
    assert not len(repeats.split_by_anchor(data[:0], np.array([0, 0]), config).rows)


@pytest.mark.parametrize(
    "search",
    [
        repeats.RepeatSearchConfig(),
        repeats.RepeatSearchConfig(16, 3, collection_pieces=100),
    ],
)
def test_removal_matches_brute_force_with_and_without_hot_anchors(
    spark, scratch, search
):
    base_text = make_prose(10, 200, "bb")
    boilerplate = make_prose(11, 25, "cc")
    window_text = make_prose(12, 40)[: search.window]
    rows = [
        (seed, apply_random_edits(base_text, seed, seed % 4)) for seed in range(-3, 12)
    ]
    rows += [
        (seed, f"{make_prose(seed, 9)} {boilerplate} {make_prose(-seed, 9)}")
        for seed in range(20, 50)
    ]
    rows += [
        (60, f"<{window_text}>"),
        (61, f"[{window_text}]"),
        (62, f"({window_text[:-1]})"),
        (63, window_text),
    ]
    rows += [(70, "a" * 90), (71, "ab " * 40), (72, f"{make_prose(13, 30)} " * 3)]
    # Documents 80 and 81 contain a repeated window only if a match crosses their boundary.
    rows += [
        (80, window_text[:8]),
        (81, window_text[8:]),
        *make_edge_case_rows(long_words=12_000),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = repeats.remove_repeats(
        docs_df, repeats.find_repeats(docs_df, scratch, search)
    )
    assert tuples(deduplicated_df) == brute_force(rows, search.window)


def test_splits_hot_anchor_concentrated_in_few_documents(spark, scratch, monkeypatch):
    config = repeats.RepeatSearchConfig(hot_pieces=200)
    repeated_text = make_prose(14, 30)[:46]
    rows = [
        (doc_id, "".join(f"{repeated_text}{doc_id * i:08}" for i in range(500)))
        for doc_id in (1, 2, 3)
    ]
    docs_df = make_documents_df(spark, rows)
    group_sizes = []
    original_shared_pieces = repeats._shared_pieces

    def shared_pieces_spy(*args):
        pieces_df = original_shared_pieces(*args)
        keys_df = pieces_df.where("piece IS NOT NULL").selectExpr(
            "nvl(anchor, xxhash64(piece)) AS key"
        )
        group_sizes.extend(size for _, size in keys_df.groupBy("key").count().collect())
        return pieces_df

    monkeypatch.setattr(repeats, "_shared_pieces", shared_pieces_spy)
    deduplicated_df = repeats.remove_repeats(
        docs_df, repeats.find_repeats(docs_df, scratch, config)
    )
    assert tuples(deduplicated_df) == brute_force(rows, config.window)
    assert max(group_sizes) < config.hot_pieces


def test_trimming_preserves_columns_and_utf8_boundaries(spark, scratch):
    passage = make_prose(1, 30, "bb")
    long_text = make_prose(2, 110_000)
    # The characters before the passage share their last UTF-8 byte; those after it share their first.
    rows = [
        (1, f"é{passage}ä"),
        (2, f"aĩ{passage}öz"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    rows += [(6, f"{long_text}.{passage}"), (None, passage)]
    docs_df = make_documents_df(spark, rows)
    trimmed_df = repeats.trim_documents(docs_df, repeats.find_repeats(docs_df, scratch))
    assert trimmed_df.columns == docs_df.columns
    expected = [
        rows[0],
        (2, "az"),
        (4, None),
        (5, ""),
        (6, f"{long_text}."),
        (None, passage),
    ]
    assert tuples(trimmed_df, "doc_id", "text") == expected


def test_query_matches_brute_force(spark, shared_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shared_dir, "documents")
    ]
    assert tuples(queries.repeated_passages(spark, shared_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(rows, 50)
    ]


def test_empty_input_returns_no_rows(spark, scratch):
    docs_df = make_documents_df(spark, [])
    repeats_df = repeats.find_repeats(docs_df, scratch)
    assert (
        repeats_df.isEmpty() and repeats.remove_repeats(docs_df, repeats_df).isEmpty()
    )
