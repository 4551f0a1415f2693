"""Tests for spelling variant grouping against brute force. The misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from ledgermill.llm import spelling
from tests.llm.plain_spelling import find_spelling_variants
from tests.llm.samples import make_documents_df, make_edge_case_rows
from tests.support import make_df, tuples


def vocabulary(spark, counts):
    return make_df(spark, "word string, n bigint", list(counts.items()))


def make_similar_word_counts() -> dict[str, int]:
    rng = random.Random(1)
    words = ["".join(rng.choices("abÿ😀", k=rng.randint(1, 9))) for _ in range(3000)]
    words += [
        "ab" * 40,
        "ab" * 39 + "a",
        "ab" * 39 + "aÿ",
        *("a" * size for size in (63, 64, 65)),
    ]
    return {word: rng.choice((5, 5, 24, 25, 125, 700, 4000)) for word in words}


def test_resolves_canonical_forms_ties_and_long_chains(spark, scratch):
    counts = {
        "colour": 25,
        "colours": 5,
        "coloux": 6,
        "Àbacus": 50,
        "zbacus": 50,
        "abacus": 10,
    }
    chain = {"linked" + "x" * step: 5**step for step in range(1, 12)}
    variants_df = spelling.group_variants(
        vocabulary(spark, counts | chain | {"oclour": 5}), scratch
    )
    assert tuples(variants_df.where("word NOT LIKE 'linked%'")) == [
        ("abacus", "zbacus", "zbacus", 10, 2, 50),
        ("colour", None, "colour", 25, 2, None),
        ("colours", "colour", "colour", 5, 1, 25),
        ("coloux", None, "coloux", 6, 1, None),
        ("oclour", None, "oclour", 5, 0, None),
        ("zbacus", None, "zbacus", 50, 2, None),
        ("Àbacus", None, "Àbacus", 50, 2, None),
    ]
    assert tuples(variants_df.where("word LIKE 'linked%'"), "root") == [
        (max(chain),)
    ] * len(chain)


@pytest.mark.parametrize("bits_per_letter, segment_bytes", [(3, 2048), (0.05, 1 << 20)])
def test_result_is_independent_of_segment_size_and_false_positives(
    spark, scratch, bits_per_letter, segment_bytes
):
    counts = make_similar_word_counts()
    words_df = vocabulary(spark, counts)
    variants_df = spelling.group_variants(
        words_df, scratch, 5, bits_per_letter, segment_bytes
    )
    assert tuples(variants_df) == find_spelling_variants(counts)


def test_few_false_positives_reach_the_join(spark, scratch):
    counts = make_similar_word_counts()
    num_true_pairs = sum(row[4] for row in find_spelling_variants(counts)) // 2
    candidates_df = spelling.probe_edits(
        vocabulary(spark, counts), scratch, 3, spelling.SEGMENT_BYTES
    )
    assert num_true_pairs <= candidates_df.count() <= 1.01 * num_true_pairs


def test_handles_edge_case_rows_and_very_long_words(spark, scratch):
    rows = make_edge_case_rows() * 5 + [
        (1, ("é" + "a" * 3000 + " ") * 25),
        (2, "Straße×÷ STRAßE " * 9),
    ]
    words_per_doc = (re.findall("[A-Za-zÀ-ÿ]{6,}", text or "") for _, text in rows)
    counts = Counter(
        word.encode().lower().decode() for words in words_per_doc for word in words
    )
    words_df = spelling.count_words(
        spelling.extract_words(make_documents_df(spark, rows))
    )
    actual = tuples(spelling.group_variants(words_df, scratch))
    assert actual == find_spelling_variants(
        {word: n for word, n in counts.items() if n >= 5}
    )
    assert ("a" * 3001, "é" + "a" * 3000) in {row[:2] for row in actual}


def test_empty_input_returns_no_rows(spark, scratch):
    words_df = spelling.count_words(
        spelling.extract_words(make_documents_df(spark, []))
    )
    assert spelling.group_variants(words_df, scratch).isEmpty()
