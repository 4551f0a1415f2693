"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
import re
import string

import pyarrow as pa
import pytest

from ledgermill.llm import decontamination, queries
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    make_prose,
)
from tests.support import make_df, read_table_rows, tuples

ITEMS_SCHEMA = "item_id bigint, text string, doc_id string"
WORD_PATTERN = re.compile(
    f"[^{re.escape(string.whitespace + string.punctuation)}]+".encode()
)


def shingles(text: str | None, widths=(5,)) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").encode().lower())
    windows = (
        (start, width)
        for width in widths
        for start in range(max(len(words) - width, 0) + 1)
    )
    return {tuple(words[start : start + width]) for start, width in windows if words}


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_sets = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    widths = {
        len(shingle) for _, item_shingles in item_sets for shingle in item_shingles
    }
    return sort_rows(
        {
            (doc_id, item_id, overlap, overlap / len(item_shingles))
            for doc_id, doc_shingles in (
                (doc_id, shingles(text, widths)) for doc_id, text in rows
            )
            for item_id, item_shingles in item_sets
            if 4 * (overlap := len(item_shingles & doc_shingles))
            >= 3 * len(item_shingles)
        }
    )


def make_benchmark_df(spark, items):
    return make_df(spark, ITEMS_SCHEMA, [(*item, "in the way") for item in items])


@pytest.mark.parametrize("index_bytes", [1 << 20, 20_000])
def test_finds_items_of_all_sizes_with_single_or_sharded_index(
    spark, scratch, index_bytes
):
    rng = random.Random(0)
    sizes = [5, 6, 7, 9, 12, 20, 21, 36, 37, 70, 150, 600]
    items = [(size, make_prose(size, size, "bb")) for size in sizes]
    rows = make_edge_case_rows()
    for doc_id in range(200):
        size, item = rng.choice(items)
        leaked_text = apply_random_edits(item, doc_id, rng.randint(0, size // 12))
        prefix = make_prose(doc_id, rng.randrange(900))
        rows.append((doc_id, f"{prefix} ({leaked_text}) {make_prose(-doc_id, 9)}"))
    items += [
        items[0],
        (None, items[1][1]),
        (1, None),
        (2, "?!"),
        (3, "A"),
        (4, make_prose(2, 40)),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark_df, scratch, index_bytes=index_bytes
    )
    expected = brute_force(rows, items)
    assert tuples(leaks_df) == expected and len(expected) > 150

    contaminated_ids = {row[0] for row in expected}
    flags = tuples(
        decontamination.flag_contaminated(docs_df, leaks_df), "doc_id", "contaminated"
    )
    assert flags == sort_rows(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    )
    clean_df = decontamination.drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert tuples(clean_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[0] not in contaminated_ids
    )


def test_threshold_is_inclusive_and_matches_need_not_be_contiguous(spark, scratch):
    words = [f"w{i}" for i in range(44)]
    rows = [
        (1, " ".join(words[:34]).upper()),
        (2, " ".join(words[:33])),
        (3, " ".join([*words[22:], make_prose(1, 110_000), *words[:22]])),
    ]
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(words))])
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, rows), benchmark_df, scratch
    )
    assert tuples(leaks_df) == [(1, 7, 30, 0.75), (3, 7, 36, 0.9)]
    assert decontamination.find_leaks(
        make_documents_df(spark, rows), benchmark_df.limit(0), scratch
    ).isEmpty()


def test_handles_short_items_and_shared_boilerplate(spark, scratch):
    boilerplate = "which of the following statements is true about the"
    items = [
        (seed, f"{boilerplate} {make_prose(seed, 2 + seed % 20, 'bb')}")
        for seed in range(2000)
    ]
    rows = [(1, f"{make_prose(1, 300)} {boilerplate} {make_prose(2, 300)}")]
    index = decontamination.ItemIndex(
        pa.table(list(zip(*items)), ["item_id", "text"]),
        decontamination.ContainmentConfig(),
    )
    assert index.candidates(pa.array([rows[0][1]])) == {}

    rows += [
        (seed, f"{make_prose(seed, 50)} {apply_random_edits(text, seed, 1)}")
        for seed, text in items[2:99]
    ]
    rows += [
        (
            100,
            f"{make_prose(3, 5000)} Four short words, together! {make_prose(4, 5000)}",
        )
    ]
    items += [(-1, "four short words together"), (-2, "short together")]
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), scratch
    )
    expected = brute_force(rows, items)
    assert (
        tuples(leaks_df) == expected
        and len(expected) > 20
        and (100, -1, 1, 1.0) in expected
    )


def test_query_matches_brute_force(spark, shared_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shared_dir, "documents")
    ]
    items = [tuple(row.values()) for row in read_table_rows(shared_dir, "benchmark")]
    contaminated_ids = {row[0] for row in brute_force(rows, items)}
    flags = tuples(
        queries.benchmark_contamination(spark, shared_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == sort_rows(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in rows
    )
