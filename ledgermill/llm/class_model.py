"""Document scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes are learned by two-stage exchange clustering (Martin, Liermann and Ney, 1998). The coarse
stage clusters *units*: individual frequent words, and hash buckets of words that share a suffix.
Its bigram matrix has a fixed size and is collected to the driver. It assigns every word a seed
class, which is also the final class for out-of-vocabulary (OOV) words. The fine stage,
``word_exchange``, then runs in Spark and can reassign any word in the vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays, lexicon, word_exchange
from ledgermill.llm.class_moves import n_log_n
from ledgermill.llm.text import TokenizedBlock, blocks, sanitize_text
from ledgermill.llm.word_exchange import CLASS_BITS, Keys
from ledgermill.sources.scratch import Scratch

# Appended to every text. Words are never empty, so it cannot collide with one.
END = ""
PSEUDO_COUNT = 0.5

_SUFFIX_BYTES = 3
_COARSE_TOLERANCE = 1e-4
_SCORING_BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps tokens to unit IDs: 0 for the end token, then frequent words, then suffix buckets."""

    words: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.words) + self.endings

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit ID of each token."""
        unit_ids = (
            pc.index_in(tokens, self.words).fill_null(-1).to_numpy().astype(np.int64)
        )
        data, bounds = arrays.flatten_bytes(tokens)
        rare_idx = np.flatnonzero(unit_ids < 0)
        suffix_lengths = np.minimum(
            bounds[rare_idx + 1] - bounds[rare_idx], _SUFFIX_BYTES
        )
        suffixes = arrays.sliding_uint64(data)[bounds[rare_idx + 1] - suffix_lengths]
        suffixes <<= (64 - 8 * suffix_lengths).astype(np.uint64)
        unit_ids[rare_idx] = len(self.words) + arrays.mix64(suffixes) % self.endings
        return unit_ids


@dataclass(frozen=True)
class ClassModel:
    """A trained class bigram model.

    ``vocabulary`` stays a DataFrame, so it can be arbitrarily large. Its columns are ``term``,
    ``count``, ``word_class`` and ``seed`` (the class of the term's unit).
    """

    vocabulary: DataFrame
    units: UnitVocabulary
    class_of_unit: np.ndarray
    class_bigrams: np.ndarray
    words_in_class: np.ndarray

    def log_steps(self) -> np.ndarray:
        """Return the log10 probability of each class transition followed by an OOV emission."""
        smoothed = self.class_bigrams + PSEUDO_COUNT
        transition_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
        emission_totals = self.class_bigrams.sum(axis=0) + PSEUDO_COUNT * (
            self.words_in_class + 1
        )
        return np.log10(transition_probs * PSEUDO_COUNT / emission_totals)


def train_class_model(
    docs: DataFrame,
    scratch: Scratch,
    num_classes: int = 48,
    max_frequent_words: int = 1024,
    num_suffix_buckets: int = 1024,
    tolerance: float = word_exchange.TOLERANCE,
    block_words: int = word_exchange.BLOCK_WORDS,
) -> ClassModel:
    """Train a class bigram model on all tokens in ``docs``, without deduplicating rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token with its own class is
    appended. ``max_frequent_words`` and ``num_suffix_buckets`` only affect the seed classes. Words
    are then reassigned until the expected relative improvement in perplexity drops below
    ``tolerance``; on a tie, a word keeps its class. Empty input yields a uniform distribution over
    classes and words.
    """
    if not 2 <= num_classes <= 1 << CLASS_BITS or tolerance <= 0:
        raise ValueError(
            f"Need 2 to {1 << CLASS_BITS} classes and a positive tolerance"
        )
    with Scratch(docs.sparkSession) as local_scratch:
        term_counts = local_scratch.stage(lexicon.count_terms(docs, tokens_of))
        frequent = lexicon.collect_frequent_terms(
            term_counts.where(F.col("term") != END), max_frequent_words
        )
        units = UnitVocabulary(
            pa.array([END, *frequent["term"].to_pylist()]), num_suffix_buckets
        )
        class_of_unit = exchange_clustering(
            _collect_unit_bigrams(docs, units), num_classes
        )

        keys = Keys.for_vocabulary(term_counts.count(), block_words)
        seeded_terms = term_counts.mapInArrow(
            partial(_assign_seed_classes, keys, units, class_of_unit),
            "term string, count bigint, key bigint, seed bigint",
        )
        assignments, class_bigrams = word_exchange.cluster_words(
            docs, tokens_of, seeded_terms, keys, num_classes, local_scratch, tolerance
        )
        vocabulary = scratch.stage(
            seeded_terms.join(assignments.hint("merge"), "key").drop("key")
        )
    class_sizes = dict(vocabulary.groupBy("word_class").count().collect())
    words_in_class = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(num_classes)]
    )
    return ClassModel(vocabulary, units, class_of_unit, class_bigrams, words_in_class)


def score_documents(
    docs: DataFrame,
    model: ClassModel,
    scratch: Scratch,
    frequent_terms: int = lexicon.MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Score each document under the model, returning one row per input row.

    ``score`` is the log10 probability of the whole text and ``perplexity`` is the per-token
    perplexity. ``base_score`` is the log10 probability under a smoothed unigram model, a baseline
    for measuring what the classes add. ``n_known`` is how many of the ``n_tokens`` occur in the
    training corpus, whose size is ``train_tokens``. A null or empty text is scored as just the end
    token. Rows with null or duplicate IDs are scored separately, and empty input returns no rows.
    A task needs several times a text's size in memory, which matters for very long texts.

    Up to ``frequent_terms`` of the most frequent words are shipped to tasks for a map-side lookup.
    The rest are joined with the vocabulary, where none of them is a hot key. The result does not
    depend on this setting.
    """
    # In both models, a word seen c times is (c + a) / a times as likely as an OOV word, where a is
    # the pseudocount.
    vocabulary = model.vocabulary.withColumn(
        "gain", F.log10(F.col("count") / PSEUDO_COUNT + 1)
    )
    frequent = lexicon.collect_frequent_terms(
        vocabulary.drop("seed"), frequent_terms
    ).drop_columns("count")
    train_tokens = int(model.class_bigrams.sum())
    vocab_size = int(model.words_in_class.sum())
    oov_log_prob = math.log10(
        PSEUDO_COUNT / (train_tokens + PSEUDO_COUNT * (vocab_size + 1))
    )
    score = F.col("as_unseen") + F.col("gain")

    with Scratch(docs.sparkSession) as local_scratch:
        classified_docs = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).mapInArrow(
            partial(_classify_tokens, model.units, model.class_of_unit, frequent),
            "doc_id bigint, n_known bigint, gain double, classes binary, "
            "rare array<struct<term: string, place: bigint>>",
        )
        keyed_docs = local_scratch.stage(
            classified_docs.withColumn("row_key", F.monotonically_increasing_id())
        )
        doc_totals = _join_rare_words(keyed_docs, vocabulary).mapInArrow(
            partial(_score_as_unseen, model.log_steps()),
            "doc_id bigint, n_known bigint, gain double, n_tokens bigint, as_unseen double",
        )
        scores = doc_totals.select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (F.col("n_tokens") * oov_log_prob + F.col("gain")).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
        return scratch.stage(scores)


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Split each text into words and append the end token."""
    words = TokenizedBlock(texts)
    lengths = np.insert(words.lengths, words.bounds[1:], len(END))
    tokens = arrays.to_binary_array(
        words.data[words.in_word], arrays.sizes_to_bounds(lengths)
    )
    return arrays.to_list_array(
        tokens.view(pa.string()), words.bounds + np.arange(len(words.bounds))
    )


def exchange_clustering(bigrams: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster units by greedily moving each to the class that maximizes the bigram likelihood.

    Class 0 is reserved for unit 0. The log-likelihood is the sum of ``n log n`` over class bigram
    counts, minus twice the same sum over class counts.
    """
    unit_counts = bigrams.sum(axis=0)
    units_by_count = 1 + np.argsort(-unit_counts[1:], kind="stable")
    assignments = np.zeros(len(bigrams), np.int64)
    assignments[units_by_count] = 1 + np.arange(len(units_by_count)) % (num_classes - 1)
    class_bigrams = aggregate_by_class(bigrams, assignments, num_classes)

    improvement = math.inf
    while improvement > _COARSE_TOLERANCE * unit_counts.sum():
        improvement = 0.0
        for unit in units_by_count[unit_counts[units_by_count] > 0]:
            old_class = assignments[unit]
            self_loops = bigrams[unit, unit]
            following = np.bincount(assignments, bigrams[unit], num_classes)
            preceding = np.bincount(assignments, bigrams[:, unit], num_classes)
            following[old_class] -= self_loops
            preceding[old_class] -= self_loops
            _add_unit(class_bigrams, old_class, -following, -preceding, -self_loops)
            gains = _compute_class_gains(
                class_bigrams, following, preceding, self_loops, unit_counts[unit]
            )
            best_class = 1 + np.argmax(gains[1:])
            assignments[unit] = (
                best_class if gains[best_class] > gains[old_class] else old_class
            )
            improvement += gains[assignments[unit]] - gains[old_class]
            _add_unit(
                class_bigrams, assignments[unit], following, preceding, self_loops
            )
    return assignments


def aggregate_by_class(
    bigrams: np.ndarray, class_of_unit: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[class_of_unit]
    return membership.T @ bigrams @ membership


def _add_unit(
    class_bigrams: np.ndarray,
    class_id: int,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += following
    class_bigrams[:, class_id] += preceding
    class_bigrams[class_id, class_id] += self_loops


def _compute_class_gains(
    class_bigrams: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: float,
    unit_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain from adding a currently unassigned unit to each class."""
    baseline = n_log_n(class_bigrams)
    cell_gains = (
        n_log_n(class_bigrams + following)
        + n_log_n(class_bigrams.T + preceding)
        - baseline
        - baseline.T
    )
    new_diagonal = class_bigrams.diagonal() + following + preceding + self_loops
    np.fill_diagonal(cell_gains, n_log_n(new_diagonal) - baseline.diagonal())
    class_counts = class_bigrams.sum(axis=0) + following
    return cell_gains.sum(axis=1) - 2 * (
        n_log_n(class_counts + unit_count) - n_log_n(class_counts)
    )


def _map_tokens_to_units(
    units: UnitVocabulary, token_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current unit ID for each token.

    The first token of a text is treated as following an end token.
    """
    unit_ids = units.of(token_lists.flatten())
    return np.roll(unit_ids, 1), unit_ids


def _collect_unit_bigrams(docs: DataFrame, units: UnitVocabulary) -> np.ndarray:
    """Count unit bigrams per partition, sum the partial counts by unit, and collect the matrix."""
    schema = "cells array<bigint>, counts array<bigint>"
    sparse_rows = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(partial(_count_bigrams, units), f"unit bigint, {schema}")
        .groupBy("unit")
        .applyInArrow(_make_row_reducer(len(units)), schema)
        .toArrow()
    )
    bigrams = np.zeros((len(units), len(units)))
    flat_idx, counts = (
        pc.list_flatten(column).to_numpy() for column in sparse_rows.columns
    )
    bigrams.flat[flat_idx] = counts
    return bigrams


def _count_bigrams(
    units: UnitVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_units = len(units)
    counts = np.zeros(num_units * num_units, np.int64)
    for block in blocks(batches):
        previous, current = _map_tokens_to_units(units, tokens_of(block["text"]))
        np.add.at(counts, previous * num_units + current, 1)
    flat_idx = np.flatnonzero(counts)
    bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(flat_idx // num_units)), len(flat_idx)
    )
    yield pa.record_batch(
        {
            "unit": flat_idx[bounds[:-1]] // num_units,
            "cells": arrays.to_list_array(flat_idx, bounds),
            "counts": arrays.to_list_array(counts[flat_idx], bounds),
        }
    )


def _make_row_reducer(num_units: int) -> Callable:
    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts = np.zeros(num_units, np.int64)
        unit = 0
        for batch in batches:
            unit = batch["unit"][0].as_py()
            flat_idx, counts = (
                batch[name].flatten().to_numpy() for name in ("cells", "counts")
            )
            np.add.at(row_counts, flat_idx % num_units, counts)
        nonzero_idx = np.flatnonzero(row_counts)
        yield pa.record_batch(
            {
                "cells": [unit * num_units + nonzero_idx],
                "counts": [row_counts[nonzero_idx]],
            }
        )

    return sum_partial_counts


def _assign_seed_classes(
    keys: Keys,
    units: UnitVocabulary,
    class_of_unit: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keyed_batch = batch.append_column("key", pa.array(keys.of(batch["term"])))
        yield keyed_batch.append_column(
            "seed", pa.array(class_of_unit[units.of(batch["term"])])
        )


def _classify_tokens(
    units: UnitVocabulary,
    class_of_unit: np.ndarray,
    frequent: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each text as class IDs, one byte per token.

    Rare words are provisionally treated as OOV and listed for the later vocabulary join.
    """
    missing_idx = frequent.num_rows
    gains, word_classes = (
        np.append(frequent[name], 0) for name in ("gain", "word_class")
    )
    for block in blocks(batches, _SCORING_BLOCK_BYTES):
        token_lists = tokens_of(block["text"])
        tokens = token_lists.flatten()
        bounds = arrays.list_bounds(token_lists)
        lookup_idx = (
            pc.index_in(tokens, frequent["term"]).fill_null(missing_idx).to_numpy()
        )
        rare_idx = np.flatnonzero(lookup_idx == missing_idx)
        rare_terms = tokens.take(rare_idx)
        rare_bounds = rare_idx.searchsorted(bounds)
        token_classes = word_classes[lookup_idx].astype(np.uint8)
        token_classes[rare_idx] = class_of_unit[units.of(rare_terms)]
        positions = rare_idx - bounds[arrays.owners(rare_bounds)]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_known": np.diff(bounds) - np.diff(rare_bounds),
                "gain": arrays.segment_sums(gains[lookup_idx], bounds),
                "classes": arrays.to_binary_array(token_classes, bounds),
                "rare": arrays.to_list_array(
                    arrays.to_struct_array(term=rare_terms, place=positions),
                    rare_bounds,
                ),
            }
        )


def _join_rare_words(keyed_docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join rare words with the vocabulary and add their counts and gains to each document.

    ``moved`` holds the bit-packed position and class of each token whose class is not its seed.
    """
    packed_assignment = F.shiftleft("place", CLASS_BITS) + F.col("word_class")
    rare_stats = (
        keyed_docs.select("row_key", F.inline("rare"))
        .join(vocabulary, "term")
        .groupBy("row_key")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum("gain").alias("rare_gain"),
            F.collect_list(
                F.when(F.col("word_class") != F.col("seed"), packed_assignment)
            ).alias("moved"),
        )
    )
    return keyed_docs.join(rare_stats, "row_key", "left").select(
        "doc_id",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (F.col("gain") + F.zeroifnull("rare_gain")).alias("gain"),
        "classes",
        "moved",
    )


def _score_as_unseen(
    log_steps: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_classes, bounds = arrays.flatten_bytes(batch["classes"])
        token_classes = token_classes.copy()
        row_idx = arrays.owners(arrays.list_bounds(batch["moved"]))
        positions, new_classes = np.divmod(
            batch["moved"].flatten().to_numpy(), 1 << CLASS_BITS
        )
        token_classes[bounds[row_idx] + positions] = new_classes
        log_probs = arrays.segment_sums(
            log_steps[np.roll(token_classes, 1), token_classes], bounds
        )
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "n_known", "gain")
        }
        yield pa.record_batch(
            {**passthrough_columns, "n_tokens": np.diff(bounds), "as_unseen": log_probs}
        )
