"""Multiple-instance quality classifier trained on document-level labels.

Each document is a bag of passages. A small network encodes each passage, gated attention pools the
encodings, and the pooled vector is scored (Ilse, Tomczak and Welling, ICML 2018). A single
low-quality passage can therefore determine a long document's score, where mean pooling would hide it.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.llm.text import TokenizedBlock, apply_text_udf

PASSAGE_WORDS = 32
ACCEPT_THRESHOLD = 0.5

# Features are surface statistics rather than vocabulary, so the model is language-agnostic.
_BYTE_CLASSES = (
    *(
        group.encode()
        for group in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(character.encode() for character in " \n" + string.punctuation),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    bytes(range(0x80)),
)
_BYTE_TO_CLASS = bytes(
    next(index for index, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTH_BINS + 3

_ENCODING, _ATTENTION = 32, 16
_STEPS = 1200
_BAGS_PER_STEP = 48
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.1


class Weights(NamedTuple):
    """The network's parameters, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Trained weights, with the mean and scale used to standardize the input features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 6000
) -> QualityModel:
    """Train a classifier on ``labels.quality`` (1 is good, 0 is bad), joined to texts on ``doc_id``.

    Training uses a bounded sample: the ``max_documents`` labelled documents with the lowest id
    hash. All their passages are included, and the features take about as much memory as the text.
    Rows with a null id or label are dropped; duplicate ids are reduced to their minimum label and
    text. If there are no labelled documents, the model scores everything 0.5.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .where(F.col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    bag = apply_text_udf(_build_training_bags, "array<float>", "text")
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", bag.alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not sample.num_rows:
        return QualityModel(
            np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), init_weights()
        )

    bags = sample["bag"].combine_chunks()
    features = bags.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    bounds = arrays.list_bounds(bags) // NUM_FEATURES
    targets = sample["label"].to_numpy() > 0
    return QualityModel(mean, scale, _fit((features - mean) / scale, bounds, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each input row using all of its passages, without a shuffle.

    Returns ``doc_id``, ``score`` (the probability of good quality), ``predicted`` (1 if the score
    is at least 0.5), ``n_passages``, ``key_passage`` (the zero-based index of the passage with the
    highest attention; the first on a tie) and its attention weight, ``key_weight``.
    A null text, or one without words, counts as one empty passage. A task holds all passages of a
    text in memory, regardless of its length. Empty input yields no rows.
    """
    scored = docs.select("doc_id", _prediction_column(model).alias("judged")).select(
        "doc_id", "judged.*"
    )
    predicted = (F.col("score") >= ACCEPT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "score", predicted, "n_passages", "key_passage", "key_weight"
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as 1, preserving all columns."""
    return docs.where(_prediction_column(model)["score"] >= ACCEPT_THRESHOLD)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into evenly sized passages; return their features and each text's row bounds."""
    words = TokenizedBlock(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    bounds = arrays.sizes_to_bounds(passage_counts)
    text_idx = arrays.owners(bounds)
    passage_idx = arrays.concat_ranges(0, passage_counts)
    first_word = (
        words.bounds[text_idx]
        + passage_idx * word_counts[text_idx] // passage_counts[text_idx]
    )
    first_byte = words.text_bounds[text_idx]
    first_byte[passage_idx > 0] = words.starts[first_word[passage_idx > 0]]
    word_to_passage = arrays.owners(np.append(first_word, words.bounds[-1]))
    byte_to_passage = arrays.owners(np.append(first_byte, words.text_bounds[-1]))

    def histogram(
        passage: np.ndarray, bin_idx: np.ndarray | int = 0, n_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            passage * n_bins + bin_idx, minlength=len(text_idx) * n_bins
        ).reshape(-1, n_bins)

    byte_classes = np.frombuffer(
        words.raw.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    byte_histogram = histogram(byte_to_passage, byte_classes, len(_BYTE_CLASSES))
    passage_word_keys = word_to_passage << 32 | (words.hashes() >> 32).astype(np.int64)
    word_stats = np.hstack(
        [
            histogram(
                word_to_passage,
                np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            ),
            histogram(word_to_passage[~arrays.run_start_mask(passage_word_keys)]),
            histogram(arrays.distinct(passage_word_keys) >> 32),
        ]
    )
    passage_lengths = histogram(word_to_passage)
    ratios = [
        byte_histogram / byte_histogram.sum(axis=1, keepdims=True),
        word_stats / np.maximum(passage_lengths, 1),
        passage_lengths / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(ratios)).astype(np.float32), bounds


def init_weights() -> Weights:
    """Return seeded random weights with a zero-initialized output layer."""
    rng = np.random.default_rng(0)

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        encoder=init_layer(NUM_FEATURES, _ENCODING),
        encoder_bias=np.zeros(_ENCODING),
        content=init_layer(_ENCODING, _ATTENTION),
        gate=init_layer(_ENCODING, _ATTENTION),
        attention=init_layer(_ATTENTION),
        output=np.zeros(_ENCODING),
        output_bias=np.zeros(1),
    )


class AttentionPass:
    """Forward pass over bags of passages. Every bag must be non-empty."""

    def __init__(self, weights: Weights, features: np.ndarray, bounds: np.ndarray):
        self.weights = weights
        self.features = features
        self.bag = arrays.owners(bounds)
        starts = bounds[:-1]
        self.encoded = np.tanh(features @ weights.encoder + weights.encoder_bias)
        self.content = np.tanh(self.encoded @ weights.content)
        self.gate = _sigmoid(self.encoded @ weights.gate)
        logits = (self.content * self.gate) @ weights.attention
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[self.bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self.bag]
        self.pooled = np.add.reduceat(self.attention[:, None] * self.encoded, starts)
        self.scores = _sigmoid(self.pooled @ weights.output + weights.output_bias)

    def gradients(self, targets: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss against the bag labels."""
        weights = self.weights
        error = (self.scores - targets) / len(targets)
        weighted_error = error[self.bag] * self.attention
        d_logits = weighted_error * (
            (self.encoded - self.pooled[self.bag]) @ weights.output
        )
        d_gated = np.outer(d_logits, weights.attention) * self.gate
        d_content = d_gated * (1 - self.content**2)
        d_gate = d_gated * self.content * (1 - self.gate)
        d_encoded = (
            np.outer(weighted_error, weights.output)
            + d_content @ weights.content.T
            + d_gate @ weights.gate.T
        ) * (1 - self.encoded**2)
        return Weights(
            encoder=self.features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=self.encoded.T @ d_content,
            gate=self.encoded.T @ d_gate,
            attention=d_logits @ (self.content * self.gate),
            output=error @ self.pooled,
            output_bias=error.sum(keepdims=True),
        )


def _fit(features: np.ndarray, bounds: np.ndarray, targets: np.ndarray) -> Weights:
    """Train on random mini-batches of bags using AdamW with linear learning rate decay."""
    rng = np.random.default_rng(0)
    weights = init_weights()
    bag_sizes = np.diff(bounds)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, _STEPS + 1):
        bag_idx = rng.integers(len(targets), size=_BAGS_PER_STEP)
        batch = features[
            arrays.concat_ranges(bounds[bag_idx], bag_sizes[bag_idx])
        ].astype(np.float64)
        forward = AttentionPass(
            weights, batch, arrays.sizes_to_bounds(bag_sizes[bag_idx])
        )
        learning_rate = _LEARNING_RATE * (1 - step / (_STEPS + 1))
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            weights, forward.gradients(targets[bag_idx]), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return weights


def _build_training_bags(texts: pa.Array) -> pa.Array:
    features, bounds = extract_passage_features(texts)
    return arrays.to_list_array(features.ravel(), bounds * NUM_FEATURES)


def _prediction_column(model: QualityModel) -> Column:
    return_type = (
        "score double, n_passages bigint, key_passage bigint, key_weight double"
    )
    return apply_text_udf(partial(_predict_batch, model), return_type, "text")


def _predict_batch(model: QualityModel, texts: pa.Array) -> pa.Array:
    features, bounds = extract_passage_features(texts)
    forward = AttentionPass(
        model.weights, (features - model.mean) / model.spread, bounds
    )
    top_passage_idx = np.lexsort((-forward.attention.round(12), forward.bag))[
        bounds[:-1]
    ]
    return arrays.to_struct_array(
        score=forward.scores,
        n_passages=np.diff(bounds),
        key_passage=top_passage_idx - bounds[:-1],
        key_weight=forward.attention[top_passage_idx],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
