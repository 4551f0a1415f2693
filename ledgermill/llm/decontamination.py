"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its word shingles found in that document.
MinHash estimates Jaccard similarity, which is near zero for a short item and a long document.
Items are therefore partitioned by size (as in Zhu et al., VLDB 2016), and each partition splits
documents into windows of matching size. The containment threshold then gives a lower bound on the
MinHash collision probability, which determines the partition's number of hash functions. Every
candidate is verified against the exact shingle sets.

Items that share boilerplate would all collide with every document containing it. These items use
prefix filtering instead: each is indexed under just enough of its rarest shingles that any leak
must contain at least one of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.llm.selection import exclude_ids
from ledgermill.llm.text import (
    PUNCTUATION_TABLE,
    SHINGLE_WORDS,
    TokenizedBlock,
    blocks,
    build_shingle_set,
    sanitize_text,
)
from ledgermill.relational import alias_columns, prefilter_by_keys, union_by_name
from ledgermill.sources.scratch import Scratch
from ledgermill.tasks import flat_map, map_batches

_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, n_shared bigint, containment double"
_FILTER_MASK = (1 << 22) - 1
# Approximate index size per item, excluding its text.
_ITEM_OVERHEAD_BYTES = 1024
# A shingle shared by more than this many items is treated as boilerplate.
_CROWDING_THRESHOLD = 8
_ITEM_CACHE_SIZE = 1024


@dataclass(frozen=True)
class ContainmentConfig:
    """Leak criteria, and the accepted false negative rate for a leak exactly at the threshold.

    Text is split on ASCII whitespace and punctuation, and A-Z is lowercased.
    """

    threshold: float = 0.75
    width: int = SHINGLE_WORDS
    miss_chance: float = 1e-6

    def hash_functions(self, min_shingles: int, window: int) -> int:
        """Return the number of hash functions needed to stay within ``miss_chance``.

        A collision occurs when the item's minimum-hash shingle appears in the document and is also
        the minimum of its window there. The shared shingles do not need to be contiguous.
        """
        if window == 1:
            return 1
        collision_prob = self.threshold * min_shingles / (min_shingles + window)
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    config: ContainmentConfig = ContainmentConfig(),
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``doc_id, item_id, n_shared, containment`` for each item contained in a document.

    The index is shipped to the tasks, so documents are never shuffled. Its size is estimated up
    front: a benchmark that needs more than ``index_bytes`` is split into even shards, with one scan
    of the documents per shard.

    An item shorter than one shingle matches wherever all its words appear consecutively. Null texts
    and texts without words match nothing, and empty input returns no rows. Rows that share an ID,
    including null, are merged into one result with the maximum of each metric. A task holds all
    shingles of a text in memory at once.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    estimated_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_shards = math.ceil(estimated_bytes / index_bytes)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))

    shard_leaks = []
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        ).toArrow()
        search = partial(_search_indexes, _build_indexes_by_width(shard_items, config))
        shard_leaks.append(scratch.stage(map_batches(texts, search, _LEAKS_SCHEMA)))
    return _aggregate_max_overlap(union_by_name(*shard_leaks))


def find_leaks_in_trimmed_docs(
    docs: DataFrame,
    original_docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Run ``find_leaks`` on documents with passages removed, which can hide most of an item.

    An item also counts as a leak if the text with the same ID in ``original_docs`` contained it and
    at least one of its shingles remains in the trimmed text.
    """
    original_leaks = find_leaks(original_docs, benchmark, scratch, config).select(
        "doc_id", "item_id"
    )
    texts = prefilter_by_keys(
        docs.select(F.col("doc_id").cast("bigint"), "text"), original_leaks, ["doc_id"]
    )
    items = benchmark.select(
        F.col("item_id").alias("id"), sanitize_text().alias("item")
    )
    candidates = texts.join(
        original_leaks.join(items, F.expr("item_id <=> id")), "doc_id"
    )
    pairs = candidates.select(
        "doc_id", "item_id", sanitize_text().alias("text"), "item"
    )
    residual_leaks = scratch.stage(
        flat_map(pairs, partial(_compute_residual_overlap, config.width), _LEAKS_SCHEMA)
    )
    return _aggregate_max_overlap(
        union_by_name(find_leaks(docs, benchmark, scratch, config), residual_leaks)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the maximum ``containment`` for each input row.

    Both metrics are 0 for uncontaminated documents.
    """
    leak_summary = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        *alias_columns(n_items=F.count("*"), containment=F.max("containment"))
    )
    joined = docs.select("doc_id").join(
        leak_summary, F.expr("doc_id <=> leaking_id"), "left"
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    metric_columns = ["n_items", "containment"]
    return joined.select("doc_id", contaminated, *metric_columns).fillna(
        0, metric_columns
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ID appears in ``leaks``, preserving all columns."""
    return exclude_ids(docs, leaks)


class SizePartition:
    """MinHash signatures of the items whose shingle count is in ``(window / 2, window]``."""

    def __init__(
        self,
        window: int,
        entries: list[tuple[int, np.ndarray]],
        config: ContainmentConfig,
    ):
        item_indices, shingle_sets = zip(*entries)
        sizes = [len(item_shingles) for item_shingles in shingle_sets]
        shingles = np.concatenate(shingle_sets)
        starts = arrays.sizes_to_bounds(sizes)[:-1]
        self.window = window
        self.functions = config.hash_functions(min(sizes), window)
        multipliers = arrays.hash_multipliers(self.functions)
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        self.items = np.array(item_indices, np.int32)[np.argsort(minhashes, axis=1)]
        self.minima = np.sort(minhashes, axis=1)

    def collisions(
        self, hash_idx: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return positions in ``minhashes`` and the items they collide with under one hash function."""
        item_minhashes = self.minima[hash_idx]
        starts = item_minhashes.searchsorted(minhashes, "left")
        ends = item_minhashes.searchsorted(minhashes, "right")
        positions = np.repeat(np.arange(len(minhashes)), ends - starts)
        return (
            positions,
            self.items[hash_idx][arrays.concat_ranges(starts, ends - starts)],
        )


class ItemIndex:
    """MinHash index of benchmark items at least one shingle long, in power-of-two size partitions."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self.rule = config
        self.ids = items["item_id"].combine_chunks()
        self.texts = items["text"].combine_chunks()
        entries_by_window: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_idx, shingles in _entries(
            list(_hash_shingle_sets(items, config.width)), config.threshold
        ):
            entries_by_window.setdefault(
                1 << (len(shingles) - 1).bit_length(), []
            ).append((item_idx, shingles))
        self.partitions = [
            SizePartition(window, entries_by_window[window], config)
            for window in sorted(entries_by_window)
        ]

        # Almost no windows match, so prefilter with this bitmap to skip most binary searches.
        self._in_use = np.zeros(_FILTER_MASK + 1, bool)
        for partition in self.partitions:
            self._in_use[partition.minima.view(np.int64) & _FILTER_MASK] = True

    def candidates(self, texts: pa.Array) -> dict[int, set[int]]:
        """Map each text's index to the items its windows collide with, omitting texts with none."""
        shingles, bounds = TokenizedBlock(texts, PUNCTUATION_TABLE).shingle_hashes(
            self.rule.width
        )
        levels, window = [], 1
        for partition in self.partitions:
            starts, bounds = arrays.split_segments(bounds, partition.window // window)
            levels.append((partition, starts, arrays.owners(bounds)))
            window = partition.window

        candidates_by_text: dict[int, set[int]] = {}
        num_hashes = max(
            (partition.functions for partition in self.partitions), default=0
        )
        for hash_idx, multiplier in enumerate(arrays.hash_multipliers(num_hashes)):
            minhashes = shingles * multiplier
            # Windows are nested, so each level's MinHashes are reduced from the previous level's.
            for partition, starts, window_to_text in levels:
                minhashes = np.minimum.reduceat(minhashes, starts)
                filter_hits = np.flatnonzero(
                    self._in_use[minhashes.view(np.int64) & _FILTER_MASK]
                )
                if hash_idx < partition.functions and len(filter_hits):
                    positions, item_indices = partition.collisions(
                        hash_idx, minhashes[filter_hits]
                    )
                    for text_idx, item_idx in zip(
                        window_to_text[filter_hits[positions]].tolist(),
                        item_indices.tolist(),
                    ):
                        candidates_by_text.setdefault(text_idx, set()).add(item_idx)
        return candidates_by_text


def _aggregate_max_overlap(leaks: DataFrame) -> DataFrame:
    max_metrics = alias_columns(
        n_shared=F.max("n_shared"), containment=F.max("containment")
    )
    return leaks.groupBy("doc_id", "item_id").agg(*max_metrics)


def _hash_shingle_sets(items: pa.Table, width: int) -> Iterator[np.ndarray]:
    for block in blocks(items.to_batches()):
        shingles, bounds = TokenizedBlock(
            block["text"], PUNCTUATION_TABLE
        ).shingle_hashes(width)
        yield from (
            arrays.distinct(shingles[start:end]) for start, end in pairwise(bounds)
        )


def _entries(
    shingle_sets: list[np.ndarray], threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield an ``(item index, shingles)`` entry for each item.

    An item containing boilerplate instead yields one entry for each of its rarest shingles.
    """
    unique_shingles, item_counts = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )
    for item_idx, shingles in enumerate(shingle_sets):
        frequencies = item_counts[unique_shingles.searchsorted(shingles)]
        if frequencies.max() <= _CROWDING_THRESHOLD:
            yield item_idx, shingles
        else:
            max_missing = np.count_nonzero(
                np.arange(len(shingles)) / len(shingles) >= threshold
            )
            rarest_idx = np.argsort(frequencies, kind="stable")[: max_missing + 1]
            yield from ((item_idx, shingles[[position]]) for position in rarest_idx)


def _get_shingle_width(item: str, width: int) -> int:
    return min(
        width, len(item.encode().translate(PUNCTUATION_TABLE).split(maxsplit=width))
    )


def _build_indexes_by_width(
    items: pa.Table, config: ContainmentConfig
) -> list[ItemIndex]:
    widths = np.array(
        [_get_shingle_width(text, config.width) for text in items["text"].to_pylist()]
    )
    distinct_widths = sorted(set(widths.tolist()) - {0})
    return [
        ItemIndex(items.filter(widths == width), replace(config, width=width))
        for width in distinct_widths
    ]


def _search_indexes(
    indexes: list[ItemIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    @lru_cache(_ITEM_CACHE_SIZE)
    def get_item_shingles(index: ItemIndex, item: int) -> set[bytes]:
        return build_shingle_set(
            index.texts[item].as_py(), index.rule.width, PUNCTUATION_TABLE
        )

    for block in blocks(batches):
        for index in indexes:
            for row_idx, candidate_items in index.candidates(block["text"]).items():
                doc_id = block["doc_id"][row_idx].as_py()
                text = block["text"][row_idx].as_py()
                doc_shingles = build_shingle_set(
                    text, index.rule.width, PUNCTUATION_TABLE
                )
                for item in candidate_items:
                    item_shingles = get_item_shingles(index, item)
                    num_shared = len(item_shingles & doc_shingles)
                    if (
                        containment := num_shared / len(item_shingles)
                    ) >= index.rule.threshold:
                        yield doc_id, index.ids[item].as_py(), num_shared, containment


def _compute_residual_overlap(
    width: int, doc_id: int, item_id: int, text: str, item: str
) -> Iterator[tuple]:
    width = _get_shingle_width(item, width)
    doc_shingles, item_shingles = (
        build_shingle_set(content, width, PUNCTUATION_TABLE) for content in (text, item)
    )
    if num_shared := len(item_shingles & doc_shingles):
        yield doc_id, item_id, num_shared, num_shared / len(item_shingles)
