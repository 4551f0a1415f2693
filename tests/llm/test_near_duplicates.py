"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import near_duplicates, near_links, queries
from ledgermill.llm.minhash import MinHash
from ledgermill.llm.text import TokenizedBlock
from tests.brute_force import find_connected_components
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    make_prose,
)
from tests.support import make_df, read_table_rows, tuples


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingled = [(doc_id, shingles(text)) for doc_id, text in rows]
    by_id = dict(
        sorted(
            (row for row in shingled if row[0] is not None), key=lambda row: len(row[1])
        )
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(by_id.items(), 2)
        if left
        and 4 * len(left) >= 3 * len(right)
        and 7 * len(left & right) >= 3 * (len(left) + len(right))
    ]
    cluster_ids = {
        doc_id: min(members)
        for doc_id, members in find_connected_components(by_id, edges).items()
    }
    return sort_rows(
        (key, len(shingle_set), cluster_ids.get(key), cluster_ids.get(key) == key)
        for key, shingle_set in shingled
    )


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_clusters_match_brute_force_when_buckets_span_many_cells(spark, scratch):
    base_text = make_prose(7, 140, "bb")
    passage = make_prose(8, 70, "cc")
    # The base text is omitted, so many of its edited copies connect only through one or two others.
    rows = [
        (seed, apply_random_edits(base_text, seed, 1 + seed % 4)) for seed in range(150)
    ]
    rows += [
        (200 + seed, f"{passage} {make_prose(seed, 5 + seed)}") for seed in range(40)
    ]
    rows += [
        (300 - step, make_numbered_words("c", 10 * step, 10 * step + 100))
        for step in range(25)
    ]
    rows += [(400 + i, " \n"[i % 2].join(["Same", "few", "WORDS"])) for i in range(30)]
    rows += [
        (-5, make_numbered_words("t", 0, 79)),
        (501, make_numbered_words("t", 0, 104)),
    ]
    rows += [
        (510, make_numbered_words("u", 0, 78)),
        (511, make_numbered_words("u", 0, 104)),
        (520, ""),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    clusters_df = near_duplicates.cluster_near_duplicates(
        docs_df, scratch, cell_shingles=3000
    )
    expected = brute_force(rows)
    assert tuples(clusters_df) == expected
    assert {(501, 100, -5, False), (511, 100, 511, True), (300, 96, 276, False)} <= set(
        expected
    )

    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df, clusters_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df, "doc_id") == [row[:1] for row in expected if row[3]]


def test_hash_collisions_create_no_links_and_chains_are_contracted(
    spark, scratch, monkeypatch
):
    # These two words are constructed to collide under the fast hash.
    colliding_words = ['z[%.lktq"<}"584!', 'z[)(ijx/"<y(890c']
    assert len(set(TokenizedBlock(pa.array(colliding_words)).hashes())) == 1
    rows = [
        *enumerate(colliding_words),
        (2, " ".join(f"a b c d {word}" for word in colliding_words)),
    ]
    rows += [(3, "x " * 9), (4, "x " * 7)]
    rows += [
        (20 - step, make_numbered_words("c", 10 * step, 10 * step + 100))
        for step in range(6)
    ]
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 0)
    clusters_df = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, rows), scratch
    )
    assert tuples(clusters_df) == brute_force(rows)


@pytest.fixture
def effort(monkeypatch):
    """Return a dict that records a run's visit and link counts after hub screening."""
    counts = {}
    original_find_links = near_links.links_between_groups

    def find_links_spy(candidates, meetings, minhash):
        links_df = original_find_links(candidates, meetings, minhash)
        counts.update(visits=meetings.where("visits").count(), links=links_df.count())
        return links_df

    monkeypatch.setattr(near_links, "links_between_groups", find_links_spy)
    return counts


def test_revised_and_heavily_edited_copies_avoid_all_pairs_comparison(
    spark, scratch, effort
):
    original = make_numbered_words("w", 0, 150)
    revised = f"{make_numbered_words('w', 0, 120)} {make_numbered_words('v', 0, 30)}"
    rows = [(seed, apply_random_edits(original, seed, 1)) for seed in range(200)]
    rows += [(seed, apply_random_edits(revised, seed, 1)) for seed in range(200, 350)]
    rows += [(seed, apply_random_edits(original, seed, 7)) for seed in range(350, 750)]
    clusters_df = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, rows), scratch, cell_shingles=9000
    )
    assert tuples(clusters_df) == brute_force(rows)
    assert effort["links"] < 50 and effort["visits"] < 400


def test_hub_is_split_across_cells_and_resolved_duplicates_skip_shingling(
    spark, scratch, monkeypatch
):
    captured = {}
    original_screen_hubs = near_links.screen_hubs
    original_reaches = near_links._reaches

    def screen_hubs_spy(*args):
        screened_df = original_screen_hubs(*args)
        captured.setdefault("seats", screened_df.collect())
        return screened_df

    def reaches_spy(candidates, minhash):
        captured["shingled"] = {
            row.doc_id for row in candidates.select("doc_id").collect()
        }
        return original_reaches(candidates, minhash)

    monkeypatch.setattr(near_links, "screen_hubs", screen_hubs_spy)
    monkeypatch.setattr(near_links, "_reaches", reaches_spy)
    duplicate_rows = [
        (doc_id, f"{make_numbered_words('w', 0, 100)} end{doc_id}")
        for doc_id in range(300)
    ]
    passage = make_numbered_words("p", 0, 64)
    overlap_rows = [
        (doc_id, f"{passage} {make_numbered_words(f'{doc_id}q', 0, 40)}")
        for doc_id in range(300, 400)
    ]
    docs_df = make_documents_df(spark, duplicate_rows + overlap_rows)
    clusters_df = near_duplicates.cluster_near_duplicates(
        docs_df, scratch, cell_shingles=30_000
    )
    assert tuples(clusters_df) == brute_force(duplicate_rows + overlap_rows)

    likely_matches = [row for row in captured["seats"] if row.is_likely]
    assert (
        len(captured["seats"]) > 350 and len(likely_matches) == len(duplicate_rows) - 1
    )
    assert max(Counter((row.hub, row.cell) for row in likely_matches).values()) <= 30
    assert captured["shingled"] and min(captured["shingled"]) >= len(duplicate_rows)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_b_bit_minhash_estimates_correct_for_random_collisions(spark, bits):
    minhash = MinHash(bits=bits)
    pairs = [
        (
            shift,
            make_numbered_words(f"{pair}w", 0, 304),
            make_numbered_words(f"{pair}w", shift, shift + 304),
        )
        for shift in (0, 100, 300)
        for pair in range(40)
    ]
    pairs_df = make_df(spark, "shift int, a string, b string", pairs)
    sketches_df = pairs_df.select(
        "shift", *(minhash.sketch(side)["bits"].alias(side) for side in "ab")
    )
    estimates = [
        minhash.estimate(np.array(a), np.array(b)) for _, a, b in tuples(sketches_df)
    ]
    means = np.reshape(estimates, (3, 40)).mean(axis=1)
    assert means == pytest.approx([1.0, 0.5, 0.0], abs=0.03)

    results = sketches_df.select(
        "a", "b", minhash.resembles(sketches_df.a, sketches_df.b)
    ).collect()
    assert all(
        minhash.may_link(np.array(a), np.array(b)) == is_similar
        for a, b, is_similar in results
    )


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="miss too many"):
        MinHash(band_rows=16)


def test_query_matches_brute_force(spark, shared_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shared_dir, "documents")
    ]
    assert tuples(queries.near_duplicate_clusters(spark, shared_dir)) == brute_force(
        rows
    )
