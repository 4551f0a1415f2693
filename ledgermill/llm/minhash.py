"""b-bit MinHash sketches of word shingle sets (Li and Koenig, WWW 2010).

Full MinHash values are used only for the LSH band keys. Only the lowest bits of each are stored,
packed into a few integers, so similarity can be estimated by popcount from 64 bytes per document.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.llm.text import (
    SHINGLE_WORDS,
    TokenizedBlock,
    apply_text_udf,
    build_shingle_set,
)

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, bits array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their ``width``-word shingle sets
    is at least ``percent`` percent. Each of the two prefilters before the exact check has a false
    negative rate of at most ``miss_chance`` at the threshold, and a much lower one above it.
    """

    percent: int = 75
    width: int = SHINGLE_WORDS
    minima: int = 256
    band_rows: int = 4
    bits: int = 2
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.minima % 64 or self.minima % self.band_rows:
            raise ValueError("The minima must fill whole bands and whole 64-bit words")
        if not self.least_bands:
            raise ValueError(
                "These bands miss too many pairs; use more minima or fewer band rows"
            )

    @property
    def least_bands(self) -> int:
        """The minimum number of matching bands required of a candidate pair."""
        match_prob = (self.percent / 100) ** self.band_rows
        return _binomial_lower_quantile(
            self.minima // self.band_rows, match_prob, self.miss_chance
        )

    @cached_property
    def least_estimate(self) -> float:
        """The estimated similarity that a candidate pair must exceed."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self._corrected(
            _binomial_lower_quantile(self.minima, match_prob, self.miss_chance) - 0.5
        )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles`` (distinct), the word ``digest``, ``bands`` and ``bits``.

        The first two use the words themselves, because the fast hashes are not collision resistant.
        """
        return apply_text_udf(self._sketch_texts, _SKETCH_SCHEMA, text)

    def shingles(self, text: Column | str) -> Column:
        """Return a text's shingle hashes, including duplicates."""
        return apply_text_udf(self._hash_texts, "array<bigint>", text)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` with ``overlap`` shared shingles."""
        return F.floor(overlap * (100 + self.percent) / self.percent) - size

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one b-bit signature and each of ``others``."""
        planes = (
            (signature ^ others)
            .view(np.uint64)
            .reshape(-1, self.bits, self.minima // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return self._corrected(self.minima - mismatches)

    def may_link(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose estimated similarity warrants an exact check."""
        return self.estimate(signature, others) > self.least_estimate

    def resembles(self, left: Column, right: Column) -> Column:
        """Return the equivalent of ``may_link`` for two ``bits`` columns, evaluated in the JVM."""
        n_words = self.minima // 64
        differences = [left[i].bitwiseXOR(right[i]) for i in range(self.bits * n_words)]
        mismatch_masks = (
            reduce(Column.bitwiseOR, differences[i::n_words]) for i in range(n_words)
        )
        mismatches = sum(map(F.bit_count, mismatch_masks))
        return self._corrected(self.minima - mismatches) > self.least_estimate

    def links(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _corrected(
        self, n_matches: float | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """Convert a match count to a similarity, correcting for random collisions in the low bits."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)

    def _hash_texts(self, texts: pa.Array) -> pa.Array:
        shingles, bounds = TokenizedBlock(texts).shingle_hashes(self.width)
        return arrays.to_list_array(shingles.view(np.int64), bounds)

    def _sketch_texts(self, texts: pa.Array) -> pa.Array:
        tokenized = TokenizedBlock(texts)
        shingles, bounds = tokenized.shingle_hashes(self.width)
        shingle_sets = [
            arrays.distinct(shingles[start:end]) for start, end in pairwise(bounds)
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        minima = self._minima(
            np.concatenate(shingle_sets), arrays.sizes_to_bounds(sizes[sizes > 0])
        )
        for row in np.flatnonzero(sizes < np.diff(bounds)):
            sizes[row] = len(build_shingle_set(texts[row].as_py(), self.width))
        digests = [
            hashlib.blake2b(words, digest_size=24).digest()
            for words in tokenized.sequences()
        ]

        bands = minima.reshape(-1, self.band_rows).sum(axis=1)
        planes = np.stack([minima >> bit & 1 for bit in range(self.bits)], axis=1)
        packed = np.packbits(planes.astype(bool))
        sketch_bounds = arrays.sizes_to_bounds(sizes > 0)
        return arrays.to_struct_array(
            n_shingles=sizes,
            digest=pa.array(digests),
            bands=arrays.to_list_array(
                bands.view(np.int64), sketch_bounds * (self.minima // self.band_rows)
            ),
            bits=arrays.to_list_array(
                packed.view(np.int64), sketch_bounds * (self.minima * self.bits // 64)
            ),
        )

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the MinHash matrix, with one row per set and one column per hash function.

        Each minimum is rehashed with its function's seed, so its low bits are well mixed too.
        """
        values = shingles.astype(np.uint32)
        seeds = arrays.hash_multipliers(self.minima)
        minima = np.empty((self.minima, len(bounds) - 1), np.uint32)
        hashed = np.empty_like(values)
        masks = (seeds >> 32).astype(np.uint32)
        factors = seeds.astype(np.uint32)
        for row, mask, factor in zip(minima, masks, factors):
            np.multiply(np.bitwise_xor(values, mask, out=hashed), factor, out=hashed)
            np.minimum.reduceat(hashed, bounds[:-1], out=row)
        return arrays.mix64(minima.T + seeds)


def _binomial_lower_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest k such that P(X < k) <= ``tail_prob`` for a binomial variable X."""
    failure_prob = 1 - success_prob
    pmf = (
        math.comb(trials, n) * success_prob**n * failure_prob ** (trials - n)
        for n in range(trials)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(pmf))
