"""Test the class-based bigram model against a reference implementation of its definition."""

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import class_model, class_moves, queries
from tests.llm.samples import make_documents_df, make_edge_case_rows, make_prose
from tests.support import (
    assert_same_rows,
    select_columns,
    collect_rows,
    read_table_rows,
)

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        "",
    ]


def compute_base_metrics(doc_id: int, text: str, counts: Counter, total: int) -> dict:
    tokens = tokenize(text)
    denominator = total + 0.5 * (len(counts) + 1)
    score = math.fsum(
        math.log10((counts[token] + 0.5) / denominator) for token in tokens
    )
    return dict(
        zip(
            BASE_COLUMNS,
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            ),
        )
    )


def log_likelihood(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> float:
    class_bigrams = class_model.aggregate_by_class(bigrams, assignments, num_classes)
    terms = [
        sum(n * math.log(n) for n in counts.flat if n)
        for counts in (class_bigrams, class_bigrams.sum(0))
    ]
    return terms[0] - 2 * terms[1]


def test_exchange_clustering_recovers_true_classes_at_local_optimum():
    rng = np.random.default_rng(0)
    bigrams = np.zeros((13, 13))
    for _ in range(400):
        sentence = [
            rng.integers(1 + 4 * class_id, 5 + 4 * class_id)
            for class_id in (0, 1, 1, 2, 0, 2)
        ]
        for previous, unit in pairwise([0, *sentence, 0]):
            bigrams[previous, unit] += 1
    assignments = class_model.exchange_clustering(bigrams, 4)
    assert sorted(map(set, assignments[1:].reshape(3, 4)), key=min) == [{1}, {2}, {3}]
    best_likelihood = log_likelihood(bigrams, assignments, 4)
    for unit in range(1, 13):
        for class_id in (1, 2, 3):
            candidate = np.where(np.arange(13) == unit, class_id, assignments)
            assert log_likelihood(bigrams, candidate, 4) <= best_likelihood + 1e-6


def test_proposed_move_gains_match_recomputed_objective():
    rng = np.random.default_rng(3)
    num_words = 30
    num_classes = 5
    tokens = np.repeat(rng.integers(0, num_words, 300), rng.integers(1, 4, 300))
    bigrams = np.zeros((num_words, num_words))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 7)
    assignments, seeds = np.insert(
        rng.integers(1, num_classes, (2, num_words - 1)), 0, 0, axis=1
    )
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(num_classes)[assignments]
    counts = (
        np.stack([off_diagonal, off_diagonal.T, bigrams - off_diagonal], axis=1)
        @ membership
    )
    contexts = class_moves.ContextCounts(*counts.nonzero(), counts[counts > 0])
    class_bigrams = contexts.class_bigrams(assignments, num_classes)
    assert (
        class_bigrams
        == class_model.aggregate_by_class(bigrams, assignments, num_classes)
    ).all()

    def objective(candidate: np.ndarray) -> float:
        return log_likelihood(bigrams, candidate, num_classes) - math.log(
            num_classes
        ) * sum(candidate != seeds)

    proposed, gains = class_moves.propose_moves(
        class_bigrams, contexts, assignments, seeds
    )
    single_moves = [
        np.where(np.arange(num_words) == word, proposed, assignments)
        for word in range(num_words)
    ]
    assert gains == pytest.approx(
        [objective(candidate) - objective(assignments) for candidate in single_moves]
    )
    assert sum(gains > 0) > 5 and proposed[0] == 0 and proposed[1:].all()


def test_rare_long_and_same_suffix_words_get_correct_classes(spark, scratch):
    rng = np.random.default_rng(4)
    word_groups = [[f"{stem}{i}ing" for i in range(700)] for stem in ("n", "v" * 70)]
    texts = [
        " ".join(
            f"the {noun} will {verb}"
            for noun, verb in zip(*map(rng.permutation, word_groups))
        )
        for _ in range(8)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    model = class_model.train_class_model(docs_df, scratch, 5, 3, 1, block_words=300)
    vocabulary = {row["term"]: row for row in model.vocabulary.collect()}
    assert (
        len({vocabulary[word]["seed"] for group in word_groups for word in group}) == 1
    )
    group_classes = [
        {vocabulary[word]["word_class"] for word in group}
        for group in (*word_groups, ["the"], ["will"])
    ]
    assert sorted(group_classes, key=min) == [{1}, {2}, {3}, {4}]


def test_edge_case_scores_match_reference(spark, scratch):
    train_rows = [
        *enumerate(make_prose(seed, 80) for seed in range(10, 40)),
        *make_edge_case_rows(long_words=9)[::2],
    ]
    train_rows.append((99, f"{make_prose(10, 80)} " * 6000))
    model = class_model.train_class_model(
        make_documents_df(spark, train_rows), scratch, 6, 20, 16, 0.05, 200
    )
    assert not model.vocabulary.where("word_class != seed").isEmpty()
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    rows = [*make_edge_case_rows(), train_rows[0]]
    words = sorted(
        {token for _, text in [*rows, *train_rows] for token in tokenize(text)}
    )
    class_of = dict(zip(words, model.class_of_unit[model.units.of(pa.array(words))]))
    class_of |= dict(model.vocabulary.select("term", "word_class").collect())
    transition_counts = Counter(
        (class_of[a], class_of[b])
        for _, text in train_rows
        for a, b in pairwise(["", *tokenize(text)])
    )
    token_counts = Counter(map(class_of.get, counts.elements()))
    type_counts = Counter(map(class_of.get, counts))

    def log_probability(previous: str, word: str) -> float:
        transition = (transition_counts[class_of[previous], class_of[word]] + 0.5) / (
            token_counts[class_of[previous]] + 0.5 * 6
        )
        emission = (counts[word] + 0.5) / (
            token_counts[class_of[word]] + 0.5 * (type_counts[class_of[word]] + 1)
        )
        return math.log10(transition * emission)

    expected = [
        compute_base_metrics(doc_id, text, counts, counts.total())
        | {
            "score": math.fsum(
                log_probability(*pair) for pair in pairwise(["", *tokenize(text)])
            )
        }
        for doc_id, text in rows
    ]
    scores_df = class_model.score_documents(
        make_documents_df(spark, rows), model, scratch, frequent_terms=30
    )
    assert_same_rows(scores_df.drop("perplexity"), expected)


def test_empty_training_set_treats_all_tokens_as_unknown(spark, scratch):
    model = class_model.train_class_model(
        make_documents_df(spark, []), scratch, 10, 4, 4
    )
    (row,) = class_model.score_documents(
        make_documents_df(spark, [(1, "a b")]), model, scratch
    ).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0.0, -3.0, 10.0))
    assert class_model.score_documents(
        make_documents_df(spark, []), model, scratch
    ).isEmpty()


def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(spark, shared_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(shared_dir, "documents")
    }
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    actual = collect_rows(queries.language_model_scores(spark, shared_dir))
    expected = [
        compute_base_metrics(doc_id, text, counts, total)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(select_columns(actual, *BASE_COLUMNS), expected)
    assert (
        np.mean([row["score"] > row["base_score"] for row in actual if row["held_out"]])
        > 0.9
    )
