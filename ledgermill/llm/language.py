"""Language identification for documents that may mix languages.

A document is modelled as a bag of short phrases, each in a single language. Phrase likelihoods come
from per-language byte trigram profiles. Expectation-maximisation (EM) estimates each language's
share of the document. Languages are then selected greedily in descending order of share, as long as
each improves the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, TACL 2014).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.llm.text import (
    SPACE,
    TokenizedBlock,
    blocks,
    apply_text_udf,
    sanitize_text,
    build_translation_table,
)

UNDETERMINED_LANGUAGE = "und"
PHRASE_WORDS = 3
# EM has converged for a document once the L1 change in its shares is at most this value.
EM_TOLERANCE = 1e-4

_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.01
_MAX_BUFFERED_LANGUAGES = 128
# Floor on a phrase's likelihood relative to its best language, so that a single phrase, such as a
# name, cannot rule out a language.
_MIN_ODDS = 1e-4
_LETTER_WORD_RULE = build_translation_table(
    string.whitespace + string.punctuation + string.digits
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Sparse profiles of hashed byte trigrams, with per-language offsets in ``bounds``.

    ``log_odds`` is each trigram's log-likelihood ratio against a trigram unseen in that language.
    """

    languages: tuple[str, ...]
    bounds: np.ndarray
    buckets: np.ndarray
    log_odds: np.ndarray

    def tables(self) -> Iterator[np.ndarray]:
        """Yield a dense array of log odds by bucket for each language."""
        for start, end in pairwise(self.bounds):
            table = np.zeros(_NUM_BUCKETS, np.float32)
            table[self.buckets[start:end]] = self.log_odds[start:end]
            yield table


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train trigram profiles on all rows with a non-null ``lang``, without deduplicating rows.

    Counts are pre-aggregated within each task before the shuffle, so a dominant language does not
    cause skew. Any number of languages is supported, and each profile takes at most 384 KB
    regardless of row count.
    """
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = labelled_docs.mapInArrow(
        _count_trigrams, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("lang")
    )
    labels = totals["lang"].combine_chunks().dictionary_encode()
    language_idx = labels.indices.to_numpy()
    counts = totals["n"].to_numpy()
    bounds = language_idx.searchsorted(np.arange(len(labels.dictionary) + 1))
    trigram_probs = (
        counts / np.maximum(arrays.segment_sums(counts, bounds), 1)[language_idx]
    )
    log_odds = np.log1p(
        trigram_probs * (1 - _SMOOTHING) * _NUM_BUCKETS / _SMOOTHING
    ).astype(np.float32)
    buckets = totals["bucket"].to_numpy().astype(np.uint16)
    return LanguageProfiles(
        tuple(labels.dictionary.to_pylist()), bounds, buckets, log_odds
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, mixture`` for each input row, without a shuffle.

    ``mixture`` lists the selected languages and their shares, starting with the primary language,
    ``lang_pred``. Ties are broken alphabetically. Each additional language must improve the
    log-likelihood by more than ``penalty * log(1 + num_phrases)``. ``score`` is the primary
    language's share among all languages, smoothed towards a uniform prior for short texts.

    A text with no letters, or any text when ``profiles`` is empty, gets ``und``, a score of 0 and
    an empty mixture. A task holds a text's full language-by-phrase matrix in memory. Empty input
    returns no rows.
    """
    prediction = apply_text_udf(
        partial(_identify_batch, profiles, penalty), _PREDICTION_SCHEMA, "text"
    )
    return docs.select("doc_id", prediction.alias("answer")).select(
        "doc_id", "answer.*"
    )


def fit_mixtures(
    likelihoods: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit language shares with EM and return them with each document's log-likelihood.

    ``likelihoods`` has shape (languages, phrases) and the shares have shape (languages, documents).
    ``bounds`` must give each document at least one phrase.
    """
    phrase_counts = np.diff(bounds)
    shares = np.full((len(likelihoods), len(phrase_counts)), 1 / len(likelihoods))
    active_docs = np.arange(len(phrase_counts))
    active_likelihoods = likelihoods
    active_counts = phrase_counts
    while len(active_docs) and len(likelihoods) > 1:
        posteriors = active_likelihoods * np.repeat(
            shares[:, active_docs], active_counts, axis=1
        )
        posteriors /= posteriors.sum(axis=0)
        new_shares = (
            np.add.reduceat(
                posteriors, arrays.sizes_to_bounds(active_counts)[:-1], axis=1
            )
            / active_counts
        )
        unconverged = (
            np.abs(new_shares - shares[:, active_docs]).sum(axis=0) > EM_TOLERANCE
        )
        shares[:, active_docs] = new_shares
        if not unconverged.all():
            active_docs = active_docs[unconverged]
            active_likelihoods = active_likelihoods[
                :, np.repeat(unconverged, active_counts)
            ]
            active_counts = active_counts[unconverged]
    marginal_likelihoods = (likelihoods * np.repeat(shares, phrase_counts, axis=1)).sum(
        axis=0
    )
    return shares, np.add.reduceat(np.log(marginal_likelihoods), bounds[:-1])


def _hash_trigrams(words: TokenizedBlock) -> np.ndarray:
    """Return the hash bucket of the trigram centred on each word byte, padding words with spaces."""
    padded = np.pad(words.data, 1, constant_values=SPACE).astype(np.uint32)
    packed = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[words.in_word]
    return (packed * 0x9E3779B1 >> (32 - _BUCKET_BITS)).astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count trigrams per language, flushing the least recently used one when the buffer is full."""
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush_oldest() -> pa.RecordBatch:
        counts = counts_by_lang.pop(lang := next(iter(counts_by_lang)))
        # Always include bucket 0 so that a language with no trigrams still produces a row.
        buckets = np.union1d(np.flatnonzero(counts), [0])
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )

    for block in blocks(batches):
        for lang in block["lang"].unique().to_pylist():
            words = TokenizedBlock(
                block["text"].filter(pc.equal(block["lang"], lang)), _LETTER_WORD_RULE
            )
            counts_by_lang[lang] = counts_by_lang.pop(lang, 0) + np.bincount(
                _hash_trigrams(words), minlength=_NUM_BUCKETS
            )
            if len(counts_by_lang) > _MAX_BUFFERED_LANGUAGES:
                yield flush_oldest()
    while counts_by_lang:
        yield flush_oldest()


def _identify_batch(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> pa.Array:
    is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_scorable &= bool(profiles.languages)
    primary_idx = np.full(len(texts), len(profiles.languages))
    scores = np.zeros(len(texts))
    mixture_sizes = np.zeros(len(texts), np.int64)
    selected_idx = np.empty(0, np.int64)
    selected_shares = np.empty(0)

    if is_scorable.any():
        likelihoods, bounds = _compute_phrase_likelihoods(
            profiles, texts.filter(is_scorable)
        )
        phrase_counts = np.diff(bounds)
        all_shares, _ = fit_mixtures(likelihoods, bounds)
        ranking = np.argsort(-all_shares, axis=0, kind="stable")
        ranked_likelihoods = np.take_along_axis(
            likelihoods, np.repeat(ranking, phrase_counts, axis=1), axis=0
        )
        shares = _select_languages(
            ranked_likelihoods, bounds, penalty * np.log1p(phrase_counts)
        ).T
        primary_idx[is_scorable], mixture_sizes[is_scorable] = ranking[0], (
            shares > 0
        ).sum(axis=1)
        scores[is_scorable] = (
            phrase_counts * all_shares.max(axis=0) + 1 / len(ranking)
        ) / (phrase_counts + 1)
        selected_idx = ranking.T[shares > 0]
        selected_shares = shares[shares > 0]

    labels = pa.array([*profiles.languages, UNDETERMINED_LANGUAGE])
    mixture = arrays.to_struct_array(
        lang=labels.take(selected_idx), share=selected_shares
    )
    return arrays.to_struct_array(
        lang_pred=labels.take(primary_idx),
        score=scores.clip(0, 1),
        mixture=arrays.to_list_array(mixture, arrays.sizes_to_bounds(mixture_sizes)),
    )


def _compute_phrase_likelihoods(
    profiles: LanguageProfiles, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language phrase likelihoods and each text's phrase offsets.

    Likelihoods are relative to each phrase's most likely language.
    """
    words = TokenizedBlock(texts, _LETTER_WORD_RULE)
    first_word_idx, bounds = arrays.split_segments(words.bounds, PHRASE_WORDS)
    trigrams = _hash_trigrams(words)
    starts = arrays.sizes_to_bounds(words.lengths)[first_word_idx]
    log_odds = np.array(
        [np.add.reduceat(table[trigrams], starts) for table in profiles.tables()]
    )
    # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
    odds = np.exp((log_odds - log_odds.max(axis=0)).astype(np.float64) / 3)
    return np.maximum(odds, _MIN_ODDS), bounds


def _select_languages(
    ranked_likelihoods: np.ndarray, bounds: np.ndarray, min_gain: np.ndarray
) -> np.ndarray:
    """Greedily select languages and return shares by rank and document, with 0 for unselected ones."""
    shares = np.zeros((len(ranked_likelihoods), len(min_gain)))
    shares[:1], prev_log_likelihood = fit_mixtures(ranked_likelihoods[:1], bounds)
    is_improving = np.ones(len(min_gain), bool)
    for num_languages in range(2, len(ranked_likelihoods) + 1):
        candidate_shares, log_likelihood = fit_mixtures(
            ranked_likelihoods[:num_languages], bounds
        )
        is_improving &= log_likelihood - prev_log_likelihood > min_gain
        if not is_improving.any():
            break
        shares[:num_languages, is_improving], prev_log_likelihood = (
            candidate_shares[:, is_improving],
            log_likelihood,
        )
    return shares
