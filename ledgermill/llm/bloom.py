"""Blocked Bloom filters over a vocabulary, sharded by word length.

A word sets one bit in each of the eight 64-bit lanes of one block, so a probe costs a single cache
line (Putze, Sanders and Singler, 2007). Shards are laid out contiguously in one array of blocks.
Executors build the blocks, which are collected and broadcast in *segments* of a given size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays

LANES = 8
BLOCK_BYTES = 8 * LANES
# Words of this length or longer share the last shard.
LAST_SHARD = 64

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_LANE_NAMES = [f"lane_{lane}" for lane in range(LANES)]


class WordHasher:
    """Polynomial hasher over code points that rehashes single-character edits in constant time."""

    def __init__(self, words: pa.Array):
        self.words = words.to_pylist()
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.letters = np.frombuffer(
            "".join(self.words).encode("utf-32-le"), "<u4"
        ).astype("u8")
        bounds = arrays.sizes_to_bounds(self.lengths)
        self.owners, self.places = arrays.owners(bounds), arrays.concat_ranges(
            0, self.lengths
        )
        self._weights = np.cumprod(np.full(self.lengths.max(), _HASH_BASE, np.uint64))[
            self.places
        ]
        prefix_sums = np.cumsum(np.append(np.uint64(0), self.letters * self._weights))
        self.hashes = np.diff(prefix_sums[bounds])
        self._before = prefix_sums[:-1] - prefix_sums[bounds[self.owners]]
        self._after = prefix_sums[bounds[self.owners + 1]] - prefix_sums[1:]

    def without(self, indices: np.ndarray) -> np.ndarray:
        """For each index, return the hash of its word with that character deleted."""
        return self._before[indices] + self._after[indices] * _INVERSE_HASH_BASE

    def replaced(self, indices: np.ndarray, letter: str) -> np.ndarray:
        """For each index, return the hash of its word with that character set to ``letter``."""
        return (
            self.hashes[self.owners[indices]]
            + (ord(letter) - self.letters[indices]) * self._weights[indices]
        )


@dataclass(frozen=True)
class Shards:
    """Shard layout: the first block of each word length's shard, plus the end of the last shard."""

    bounds: np.ndarray

    @classmethod
    def sized_for(cls, words_df: DataFrame, bits_per_letter: float) -> "Shards":
        """Size each shard by its total character count.

        Longer words get more bits because they have more edits that could be false positives.
        """
        char_counts_df = words_df.groupBy(get_word_shard("word")).agg(
            F.sum(F.length("word"))
        )
        block_counts = np.zeros(LAST_SHARD + 1, np.int64)
        for shard, char_count in char_counts_df.collect():
            block_counts[shard] = 1 + char_count * bits_per_letter // (8 * BLOCK_BYTES)
        return cls(arrays.sizes_to_bounds(block_counts))

    def segments(self, max_bytes: int) -> list[range]:
        """Split the blocks into contiguous ranges of at most ``max_bytes``."""
        step = max(1, max_bytes // BLOCK_BYTES)
        end = int(self.bounds[-1])
        return [range(start, min(start + step, end)) for start in range(0, end, step)]

    def within(self, blocks: range) -> tuple[int, int]:
        """Return the first and last shard that overlap the block range."""
        first, last = self.bounds.searchsorted([blocks[0], blocks[-1]], "right") - 1
        return int(first), int(last)

    def block_of(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the block index for each hash and word length, or -1 if the shard is empty."""
        shards = np.minimum(lengths, LAST_SHARD)
        sizes = np.diff(self.bounds)[shards]
        offsets = (arrays.mix64(hashes) >> 1).view(np.int64) % np.maximum(sizes, 1)
        return np.where(sizes > 0, self.bounds[shards] + offsets, -1)


@dataclass(frozen=True)
class BloomSegment:
    """A contiguous range of Bloom filter blocks, with ``bits`` indexed by block and lane."""

    shards: Shards
    blocks: range
    bits: np.ndarray

    def positives(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the indices of the probes that map to this segment and have all their bits set."""
        block_indices = self.shards.block_of(hashes, lengths) - self.blocks.start
        candidates = np.flatnonzero(
            (block_indices >= 0) & (block_indices < len(self.blocks))
        )
        selectors = _bit_selectors(hashes)
        for lane in range(LANES):
            candidates = candidates[
                self.bits[block_indices[candidates], lane]
                & _lane_bit_mask(selectors[candidates], lane)
                != 0
            ]
        return candidates


def get_word_shard(word_col: str) -> Column:
    """Return the shard index of each word in ``word_col``."""
    return F.least(F.length(word_col), F.lit(LAST_SHARD))


def build_blocks(words_df: DataFrame, shards: Shards) -> DataFrame:
    """Build the filter from the ``word`` column, with one row of lanes per non-empty ``block``."""
    schema = ", ".join(f"{name} bigint" for name in ("block", *_LANE_NAMES))
    masks_df = words_df.select("word").mapInArrow(
        partial(_compute_block_masks, shards), schema
    )
    return masks_df.groupBy("block").agg(
        *(F.bit_or(name).alias(name) for name in _LANE_NAMES)
    )


def collect_bits(blocks_df: DataFrame, blocks: range) -> np.ndarray:
    """Collect a segment's ``bits`` to the driver from the output of ``build_blocks``."""
    table = blocks_df.where(F.col("block").between(blocks[0], blocks[-1])).toArrow()
    bits = np.zeros((len(blocks), LANES), np.int64)
    for lane, name in enumerate(_LANE_NAMES):
        bits[table["block"].to_numpy() - blocks.start, lane] = table[name].to_numpy()
    return bits.view(np.uint64)


def _bit_selectors(hashes: np.ndarray) -> np.ndarray:
    return arrays.mix64(~hashes)


def _lane_bit_mask(selectors: np.ndarray, lane: int) -> np.ndarray:
    return 1 << (selectors >> 6 * lane & 63)


def _compute_block_masks(
    shards: Shards, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hasher = WordHasher(batch["word"])
        selectors = _bit_selectors(hasher.hashes)
        lane_masks = [
            _lane_bit_mask(selectors, lane).view(np.int64) for lane in range(LANES)
        ]
        block_indices = shards.block_of(hasher.hashes, hasher.lengths)
        yield pa.record_batch(
            [block_indices, *lane_masks], names=["block", *_LANE_NAMES]
        )
