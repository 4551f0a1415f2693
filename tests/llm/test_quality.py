"""Tests for the attention-based quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import quality, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
)
from tests.support import make_df, collect_rows, read_table_rows, tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_prose(seed: int, num_words: int, start: int) -> str:
    """Return prose with one deliberately corrupted passage beginning at word index `start`."""
    words = make_prose(seed, num_words).split()
    words[start : start + 32] = [
        f"{word.upper()}$$$" for word in words[start : start + 32]
    ]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    good_rows = [(seed, make_prose(seed, 100 + 5 * seed)) for seed in range(60)]
    bad_rows = [
        (100 + seed, make_corrupted_prose(seed, 100 + 5 * seed, seed))
        for seed in range(60)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in good_rows + bad_rows]
    labels += [labels[0], (5, None), (None, 0), (900, 0), (901, None)]
    docs_df = make_documents_df(
        spark, [*good_rows, *bad_rows, good_rows[0], (None, "a"), (901, None)]
    )
    return quality.train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), max_documents=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = quality.Weights(
        *(rng.normal(0, 0.3, w.shape) for w in quality.init_weights())
    )
    features = rng.normal(size=(9, quality.NUM_FEATURES))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(trial_weights: quality.Weights) -> float:
        scores = quality.AttentionPass(trial_weights, features, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = quality.AttentionPass(weights, features, offsets).gradients(labels)
    for name, values in weights._asdict().items():
        delta = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: values + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-4
        )


def test_attention_locates_corrupted_passage_in_unseen_text(spark, model):
    docs_df = make_documents_df(
        spark, [(1, make_prose(500, 960)), (2, make_corrupted_prose(501, 960, 29 * 32))]
    )
    clean, corrupted = quality.score_quality(docs_df, model).orderBy("doc_id").collect()
    assert (clean.predicted, corrupted.predicted) == (1, 0)
    assert (corrupted.n_passages, corrupted.key_passage) == (30, 29)
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and tuples(filtered_df, "doc_id") == [
        (1,)
    ]


def test_training_uses_every_passage_of_long_text(spark):
    text = make_corrupted_prose(1, 300 * quality.PASSAGE_WORDS, 32)
    docs_df = make_documents_df(spark, [(1, text)])
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 0)])
    trained_model = quality.train_quality_model(docs_df, labels_df)
    features, _ = quality.extract_passage_features(pa.array([text]))
    assert len(features) == 300 and trained_model.mean == pytest.approx(
        features.mean(axis=0)
    )


def test_scores_match_per_passage_forward_pass(spark, model):
    def compute_reference_score(text: str | None) -> float:
        weights = model.weights
        pooled = 0
        total_attention = 0
        for passage in quality.extract_passage_features(pa.array([text or ""]))[0]:
            scaled = (passage - model.mean) / model.spread
            encoded = np.tanh(scaled @ weights.encoder + weights.encoder_bias)
            gated = np.tanh(encoded @ weights.content) / (
                1 + np.exp(-encoded @ weights.gate)
            )
            attention = np.exp(gated @ weights.attention)
            pooled = pooled + attention * encoded
            total_attention = total_attention + attention
        return 1 / (
            1
            + np.exp(
                -(pooled / total_attention @ weights.output + weights.output_bias[0])
            )
        )

    texts = [*EDGE_CASE_TEXTS, make_prose(1, 500), make_corrupted_prose(2, 500, 77)]
    scored_rows = tuples(
        quality.score_quality(make_documents_df(spark, list(enumerate(texts))), model)
    )
    assert [row[1] for row in scored_rows] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    per_text_features = [
        quality.extract_passage_features(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert np.array_equal(
        quality.extract_passage_features(texts)[0], np.concatenate(per_text_features)
    )


def test_scores_every_edge_case_row(spark, model):
    rows = make_edge_case_rows()
    scored_rows = collect_rows(
        quality.score_quality(make_documents_df(spark, rows), model)
    )
    assert len(scored_rows) == len(rows)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in scored_rows)


@pytest.mark.parametrize("labels, predicted", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_training_handles_empty_or_single_class_labels(spark, labels, predicted):
    docs_df = make_documents_df(spark, [(1, make_prose(1, 50))])
    trained_model = quality.train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert quality.score_quality(docs_df, trained_model).first().predicted == predicted


def test_held_out_recall_is_high_for_both_classes(spark, shared_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(shared_dir, "labels")
    }
    held_out_rows = collect_rows(
        queries.quality_scores(spark, shared_dir).where("held_out")
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in held_out_rows
            if true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) > 0.85
