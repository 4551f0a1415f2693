"""Distributed exchange clustering of a full vocabulary (after Uszkoreit and Brants, 2008).

Words are partitioned into *blocks* by a hashed key; words with colliding keys move together. Bigram
counts are staged once, in bounded-size chunks (*strips*) keyed by the neighbour's block. Each sweep
joins the strips to the neighbours' classes, aggregates each word's counts by class, and proposes a
move for every word. Only the class bigram matrix is collected to the driver.

Arrays are serialized as binary columns, which Spark copies without per-element processing.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays, class_moves
from ledgermill.llm.class_moves import FOLLOWING, ITSELF, PRECEDING, ContextCounts
from ledgermill.llm.lexicon import Splitter
from ledgermill.llm.text import TokenizedBlock, blocks, sanitize_text
from ledgermill.sources.scratch import Scratch

BLOCK_WORDS = 1 << 15
TOLERANCE = 0.01
CLASS_BITS = 8

# A *cell* is a bit-packed integer: the word's key, the neighbour's side, and the neighbour's class.
_SIDE_BITS, _MOST_KEY_BITS = 2, 53
# Extra key bits beyond what the vocabulary needs, so fewer than 1 word in 65,536 has a collision.
_SPARE_KEY_BITS = 16
_TEXT_BLOCK_BYTES = 1 << 22
_MAX_MERGE_CELLS = 1 << 20
_CELLS_PER_STRIP = 1 << 17
_TOKENS_PER_SALT = 1 << 21
_MAX_SKEWED_BLOCKS = 4096
_STATE_SCHEMA = "block bigint, seeds binary, assigned binary"

ArrayRow = dict[str, np.ndarray]
ValueCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _ExchangeIteration:
    """A class assignment with its class bigram counts, objective value and proposed moves.

    Words with the same most frequent context form a *cohort*; ``gains`` holds the estimated
    objective gain of each cohort.
    """

    proposals: DataFrame
    pairs: np.ndarray
    objective: float
    gains: np.ndarray

    def chances(self, move_fraction: float) -> np.ndarray:
        """Return each cohort's move probability if only the top ``move_fraction`` of them move."""
        ranks = np.argsort(np.argsort(-self.gains, kind="stable"))
        return np.clip(move_fraction * np.count_nonzero(self.gains) - ranks, 0, 1)


@dataclass(frozen=True)
class Keys:
    """Hashes words to ``bits``-bit keys. A block is a range of ``block_width`` keys."""

    bits: int
    block_width: int

    @classmethod
    def for_vocabulary(cls, words: int, words_per_block: int = BLOCK_WORDS) -> "Keys":
        """Size the key space for ``words`` words, with about ``words_per_block`` in each block."""
        bits = min(words.bit_length() + _SPARE_KEY_BITS, _MOST_KEY_BITS)
        return cls(bits, -(-(1 << bits) // max(1, math.ceil(words / words_per_block))))

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the key of each token. Key 0 is reserved for the empty token."""
        words = TokenizedBlock(tokens)
        keys = np.zeros(len(tokens), np.int64)
        keys[np.diff(words.bounds) > 0] = np.maximum(
            words.hashes() >> (64 - self.bits), 1
        )
        return keys


def cluster_words(
    docs: DataFrame,
    split: Splitter,
    vocabulary: DataFrame,
    keys: Keys,
    classes: int,
    scratch: Scratch,
    tolerance: float = TOLERANCE,
) -> tuple[DataFrame, np.ndarray]:
    """Return the ``word_class`` of each ``key`` and the class bigram count matrix.

    ``vocabulary`` holds the ``key``, ``count`` and initial class (``seed``) of every token in
    ``docs``. Simultaneous moves can cancel out, so a sweep is accepted only if it increases the
    objective, and the fraction of cohorts that move is halved after a sweep with too little gain.
    Iteration stops when the estimated gain of the proposed moves is at most ``tolerance`` nats per
    token, which is roughly the same relative change in perplexity.
    """
    block = F.expr(f"key div {keys.block_width}").alias("block")
    members = scratch.stage(
        vocabulary.select(block, "key", "seed", "count")
        .groupBy("block")
        .applyInArrow(
            _pack_block_members,
            "block bigint, keys binary, seeds binary, tokens bigint",
        )
    )

    with Scratch(docs.sparkSession) as local_scratch:
        strips = local_scratch.stage(_build_bigram_strips(docs, split, members, keys))
        sweep = partial(_sweep, strips, keys.block_width, classes, scratch)
        best, move_fraction = (
            sweep(members.select("block", "seeds", F.col("seeds").alias("assigned"))),
            1.0,
        )
        min_gain = tolerance * best.pairs.sum()
        for attempt in count():
            if (move_probs := best.chances(move_fraction)) @ best.gains <= min_gain:
                break
            next_state = _map_array_rows(
                best.proposals,
                partial(_apply_moves, move_probs, attempt),
                _STATE_SCHEMA,
            )
            candidate = sweep(local_scratch.stage(next_state))
            if candidate.objective - best.objective <= min_gain:
                move_fraction /= 2
            if candidate.objective > best.objective:
                best = candidate

    assignments = (
        members.select("block", "keys")
        .join(best.proposals, "block")
        .select("keys", "assigned")
    )
    return (
        assignments.mapInArrow(_emit_word_classes, "key bigint, word_class bigint"),
        best.pairs,
    )


def _build_bigram_strips(
    docs: DataFrame, split: Splitter, members: DataFrame, keys: Keys
) -> DataFrame:
    """Count each bigram in both directions and split the counts into strips.

    Blocks are salted in proportion to their token count to mitigate skew from frequent words. Salt
    counts are collected only for the largest blocks; all others use the minimum of those counts.
    """
    required_salts = F.ceil(F.col("tokens") / _TOKENS_PER_SALT)
    salt_counts = dict(
        members.orderBy(F.desc("tokens"))
        .select("block", required_salts)
        .take(_MAX_SKEWED_BLOCKS)
    )
    min_salts = min(salt_counts.values(), default=1)
    salted = docs.select(sanitize_text().alias("text")).mapInArrow(
        partial(
            _count_neighbours,
            split,
            keys,
            lambda block: salt_counts.get(block, min_salts),
        ),
        "block bigint, salt bigint, neighbours binary, runs binary, cells binary, counts binary",
    )
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.greatest(required_salts, F.lit(min_salts)) - 1)
    )
    header_rows = members.select("block", exploded_salt.alias("salt"), "keys")
    partitioned = (
        header_rows.unionByName(salted, allowMissingColumns=True)
        .repartition("block", "salt")
        .sortWithinPartitions("block", "salt", F.col("keys").isNull())
    )
    schema = "block bigint, places binary, cells binary, runs binary, counts binary"
    return _map_array_rows(partitioned, _split_into_strips, schema)


def _sweep(
    strips: DataFrame,
    block_width: int,
    classes: int,
    scratch: Scratch,
    state: DataFrame,
) -> _ExchangeIteration:
    with Scratch(strips.sparkSession) as local_scratch:
        partial_counts = _map_array_rows(
            strips.join(state.select("block", "assigned"), "block"),
            partial(_count_by_class, block_width),
            "block bigint, cells binary, counts binary",
        )
        context_counts = partial_counts.groupBy("block").applyInArrow(
            _sum_contexts, "block bigint, runs binary, slots binary, counts binary"
        )
        contexts = local_scratch.stage(context_counts.join(state, "block"))

        matrix_entries = contexts.mapInArrow(
            partial(_count_class_bigrams, classes), "pos bigint, col bigint"
        )
        pairs = _sum_by_position(matrix_entries, classes**2).reshape(classes, classes)
        schema = (
            f"{_STATE_SCHEMA}, proposed binary, cohorts binary, figures array<double>"
        )
        proposals = scratch.stage(
            _map_array_rows(contexts, partial(_propose_moves, pairs), schema)
        )
    num_reassigned, *gains = _sum_by_position(
        proposals.select(F.posexplode("figures")), 1 + 3 * classes
    )
    return _ExchangeIteration(
        proposals, pairs, class_moves.objective(pairs, num_reassigned), np.array(gains)
    )


def _sum_by_position(entries: DataFrame, size: int) -> np.ndarray:
    """Sum ``col`` by ``pos`` into a dense array of length ``size``."""
    totals = entries.groupBy("pos").agg(F.sum("col").alias("col")).toArrow()
    return np.bincount(totals["pos"].to_numpy(), totals["col"].to_numpy(), size)


def _pack_block_members(words: pa.Table) -> pa.Table:
    words = words.sort_by([("key", "ascending"), ("seed", "ascending")])
    keys, seeds, counts = (words[name].to_numpy() for name in ("key", "seed", "count"))
    is_first = arrays.run_start_mask(keys)
    block = words["block"][0].as_py()
    row = dict(
        block=block,
        keys=keys[is_first],
        seeds=seeds[is_first],
        tokens=int(counts.sum()),
    )
    return pa.table(_pack_rows([row]))


def _count_neighbours(
    split: Splitter,
    keyed: Keys,
    salts: Callable[[int], int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count bigrams by neighbour block. Cells here and in the strips omit the neighbour's class."""
    partition_id = TaskContext.get().partitionId()
    for texts in blocks(batches, _TEXT_BLOCK_BYTES):
        tokens = split(texts["text"]).flatten().dictionary_encode()
        keys, ranks = np.unique(keyed.of(tokens.dictionary), return_inverse=True)
        current = ranks[tokens.indices.to_numpy()]
        previous = np.roll(current, 1)
        differs = previous != current
        preceding = (
            previous << 32
            | current << _SIDE_BITS
            | np.where(differs, PRECEDING, ITSELF)
        )
        following = (current << 32 | previous << _SIDE_BITS | FOLLOWING)[differs]
        bigrams, counts = _run_length_encode(
            np.sort(np.concatenate([preceding, following]))
        )
        word, side = _split_bits(bigrams & 0xFFFFFFFF, _SIDE_BITS)
        cells = keys[word] << _SIDE_BITS | side
        run_lengths = np.bincount(bigrams >> 32)
        bounds = arrays.sizes_to_bounds(run_lengths)
        yield _pack_rows(
            dict(
                block=block,
                salt=partition_id % salts(block),
                neighbours=keys[block_slice],
                runs=run_lengths[block_slice],
                cells=cells[bounds[block_slice.start] : bounds[block_slice.stop]],
                counts=counts[bounds[block_slice.start] : bounds[block_slice.stop]],
            )
            for block, block_slice in _iter_slices_by_block(keys, keyed.block_width)
        )


def _split_into_strips(rows: Iterator[ArrayRow]) -> Iterator[ArrayRow]:
    """Sum duplicate bigrams, encode each neighbour as its index in its block, and sort by cell."""
    for (block, _), group in groupby(rows, itemgetter("block", "salt")):
        keys = next(group)["keys"]
        for chunk in _concat_row_arrays(
            group, ("neighbours", "runs", "cells", "counts")
        ):
            cells, ranks = np.unique(chunk["cells"], return_inverse=True)
            neighbour_indices = np.repeat(
                keys.searchsorted(chunk["neighbours"]), chunk["runs"]
            )
            bigrams, counts = _sum_counts_by_value(
                ranks << 32 | neighbour_indices, chunk["counts"]
            )
            for start in range(0, len(bigrams), _CELLS_PER_STRIP):
                strip_slice = slice(start, start + _CELLS_PER_STRIP)
                ranks, neighbour_indices = _split_bits(bigrams[strip_slice], 32)
                ranks, run_lengths = _run_length_encode(ranks)
                yield dict(
                    block=block,
                    places=neighbour_indices,
                    cells=cells[ranks],
                    runs=run_lengths,
                    counts=counts[strip_slice],
                )


def _count_by_class(block_width: int, strips: Iterator[ArrayRow]) -> Iterator[ArrayRow]:
    for strip in strips:
        cells = np.repeat(strip["cells"] << CLASS_BITS, strip["runs"])
        cells, counts = _sum_counts_by_value(
            cells | strip["assigned"][strip["places"]], strip["counts"]
        )
        for block, block_slice in _iter_slices_by_block(
            cells >> (_SIDE_BITS + CLASS_BITS), block_width
        ):
            yield dict(
                block=block, cells=cells[block_slice], counts=counts[block_slice]
            )


def _sum_contexts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a block's word-by-class counts. Every word has a neighbour, so none is skipped."""
    cells = counts = np.zeros(0, np.int64)
    for chunk in _concat_row_arrays(_unpack_rows(batches), ("cells", "counts")):
        cells, counts = _sum_counts_by_value(
            np.append(cells, chunk["cells"]), np.append(counts, chunk["counts"])
        )
    keys, slots = _split_bits(cells, _SIDE_BITS + CLASS_BITS)
    yield _pack_rows(
        [
            dict(
                block=key[0].as_py(),
                runs=_run_length_encode(keys)[1],
                slots=slots,
                counts=counts,
            )
        ]
    )


def _decode_contexts(row: ArrayRow) -> ContextCounts:
    word_indices = arrays.owners(arrays.sizes_to_bounds(row["runs"]))
    return ContextCounts(
        word_indices, *_split_bits(row["slots"], CLASS_BITS), row["counts"]
    )


def _count_class_bigrams(
    classes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _unpack_rows(batches):
        pairs = (
            _decode_contexts(row)
            .class_bigrams(row["assigned"], classes)
            .astype(np.int64)
            .ravel()
        )
        yield pa.record_batch({"cell": np.flatnonzero(pairs), "n": pairs[pairs > 0]})


def _propose_moves(pairs: np.ndarray, rows: Iterator[ArrayRow]) -> Iterator[ArrayRow]:
    """Propose moves for each block.

    ``figures`` holds the number of words outside their seed class, followed by each cohort's gain.
    """
    for row in rows:
        state = {key: row[key] for key in ("block", "seeds", "assigned")}
        contexts = _decode_contexts(row)
        proposed, gains = class_moves.propose_moves(
            pairs, contexts, row["assigned"], row["seeds"]
        )
        cohorts = contexts.commonest(len(pairs))
        num_reassigned = np.count_nonzero(row["assigned"] != row["seeds"])
        stats = np.append(num_reassigned, np.bincount(cohorts, gains)).tolist()
        yield dict(state, proposed=proposed, cohorts=cohorts, figures=stats)


def _apply_moves(
    chances: np.ndarray, attempt: int, rows: Iterator[ArrayRow]
) -> Iterator[ArrayRow]:
    for row in rows:
        random_draws = np.random.default_rng([attempt, row["block"]]).random(
            len(row["seeds"])
        )
        assigned = np.where(
            random_draws < chances[row["cohorts"]], row["proposed"], row["assigned"]
        )
        yield dict(block=row["block"], seeds=row["seeds"], assigned=assigned)


def _emit_word_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _unpack_rows(batches):
        yield pa.record_batch({"key": row["keys"], "word_class": row["assigned"]})


def _split_bits(values: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return values >> low_bits, values & ((1 << low_bits) - 1)


def _run_length_encode(sorted_values: np.ndarray) -> ValueCounts:
    starts = np.flatnonzero(arrays.run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _sum_counts_by_value(values: np.ndarray, counts: np.ndarray) -> ValueCounts:
    """Return the sorted distinct values and the summed count of each."""
    min_value = values.min()
    count_bits = int(counts.max()).bit_length()
    # Sorting bit-packed integers is several times faster than an argsort.
    if int(values.max() - min_value).bit_length() + count_bits < 64:
        sorted_values, counts = _split_bits(
            np.sort((values - min_value) << count_bits | counts), count_bits
        )
    else:
        order = np.argsort(values)
        sorted_values = values[order] - min_value
        counts = counts[order]
    run_ends = np.append(np.flatnonzero(sorted_values[1:] != sorted_values[:-1]), -1)
    return sorted_values[run_ends] + min_value, np.diff(
        np.cumsum(counts)[run_ends], prepend=0
    )


def _iter_slices_by_block(
    keys: np.ndarray, block_width: int
) -> Iterator[tuple[int, slice]]:
    block_ids, run_lengths = _run_length_encode(keys // block_width)
    bounds = arrays.sizes_to_bounds(run_lengths).tolist()
    return zip(block_ids.tolist(), map(slice, bounds, bounds[1:]))


def _concat_row_arrays(
    rows: Iterable[ArrayRow], columns: tuple[str, ...]
) -> Iterator[ArrayRow]:
    """Concatenate the given array columns across rows, in chunks of a bounded number of cells."""
    for batch in _batch_rows(rows, lambda row: len(row["cells"]), _MAX_MERGE_CELLS):
        yield {
            name: np.concatenate([row.pop(name) for row in batch]) for name in columns
        }


def _batch_rows(
    rows: Iterable[ArrayRow], size_fn: Callable, limit: int
) -> Iterator[list[ArrayRow]]:
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        if (batch_size := batch_size + size_fn(row)) >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _map_array_rows(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, with binary columns decoded as arrays."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(_unpack_rows(batches))
        output_batches = _batch_rows(
            results, lambda row: sum(map(np.size, row.values())), _CELLS_PER_STRIP
        )
        return map(_pack_rows, output_batches)

    return rows.mapInArrow(map_partition, schema)


def _pack_rows(rows: Iterable[ArrayRow]) -> pa.RecordBatch:
    """Serialize non-negative integer arrays at their minimum byte width, followed by that width."""

    def pack(values: object) -> object:
        if not isinstance(values, np.ndarray):
            return values
        width = max(1, -(-int(values.max()).bit_length() // 8))
        low_bytes = np.ndarray(
            len(values), f"V{width}", values.astype("<i8"), strides=(8,)
        )
        return np.ascontiguousarray(low_bytes).tobytes() + width.to_bytes(8, "big")

    return pa.RecordBatch.from_pylist(
        [{name: pack(row[name]) for name in row} for row in rows]
    )


def _unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[ArrayRow]:
    def unpack(data: bytes) -> np.ndarray:
        width = data[-1]
        strided_view = np.ndarray(
            (len(data) - 8) // width, "<i8", data, strides=(width,)
        )
        return strided_view & ((1 << min(8 * width, 63)) - 1)

    for batch in batches:
        for row in batch.to_pylist():
            yield {
                name: unpack(value) if type(value) is bytes else value
                for name, value in row.items()
            }
