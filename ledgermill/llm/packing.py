"""Pack documents into training sequences, without splitting any document that fits in one.

Every piece starts in its own sequence. Spark hash-partitions the underfull sequences into shards of
bounded size, and ``swap_search`` swaps pieces between a shard's sequences until some are empty.
Sequences that remain underfull are repartitioned with a new seed, so each round mixes them
differently. These rounds use only keys and lengths; token ids are shuffled once, in the final join.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm import arrays
from ledgermill.llm.swap_search import SwapSearch
from ledgermill.llm.text import blocks, sanitize_text
from ledgermill.llm.token_ids import Encoder
from ledgermill.relational import alias_columns, union_by_name
from ledgermill.sources.scratch import Scratch

SEQUENCE_TOKENS = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "piece_key bigint, length bigint, sequence_id bigint, offset bigint, fill bigint"
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length`` and ``ids`` as ``TOKEN_ID_DTYPE`` bytes.

    Each document is encoded with the ``tokenizers`` file and terminated with ``end_id``; a null or
    empty text yields only that id. Only documents longer than ``capacity`` are split, with every
    piece but the first full. Duplicate rows and rows with a null id are included. A task holds one
    whole text and its token ids in memory.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_split, Encoder(tokenizer_path), capacity, end_id),
        _PIECES_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    scratch: Scratch,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = 8192,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Bin-pack pieces into few sequences, adding a ``sequence_id`` and a contiguous ``offset``.

    Every row, including duplicates, is placed once and keeps its other columns. A ``length`` that
    is null or not between 1 and ``capacity`` raises ``ValueError``. Pieces of equal length are
    interchangeable. Sharding uses row keys, so duplicate texts do not cause skew. Iteration stops
    when the sequence count reaches the lower bound set by the token count, or when a round saves no
    more than a ``tolerance`` fraction of the sequences.
    """
    fill = F.col("fill")
    length = F.col("length").cast("bigint").alias("length")
    with Scratch(pieces.sparkSession) as work:
        keyed_cols = alias_columns(
            own=F.struct("*"), piece_key=F.monotonically_increasing_id()
        )
        keyed = work.stage(
            pieces.drop("sequence_id", "offset").select(*keyed_cols, length)
        )
        invalid_count_expr = F.count_if(~F.zeroifnull("length").between(1, capacity))
        n_tokens, n_invalid = keyed.agg(
            F.zeroifnull(F.sum("length")), invalid_count_expr
        ).first()
        if n_invalid:
            raise ValueError(f"{n_invalid} pieces do not have 1 to {capacity} tokens")

        initial_exprs = ("piece_key AS sequence_id", "0L AS offset", "length AS fill")
        placed, full_dfs, prev_excess = (
            keyed.selectExpr("piece_key", "length", *initial_exprs),
            [],
            math.inf,
        )
        for round_no in count():
            underfull = placed.where(fill < capacity)
            n_pieces, excess = _count_pieces_and_excess(underfull, capacity)
            if not excess or prev_excess - excess <= tolerance * n_tokens / capacity:
                break
            full_dfs.append(placed.where(fill == capacity))
            n_shards, prev_excess = math.ceil(n_pieces / shard_pieces), excess
            placed = work.stage(_repack_shards(underfull, capacity, n_shards, round_no))

        placements = union_by_name(*full_dfs, placed).select(
            "piece_key", "sequence_id", "offset"
        )
        return scratch.stage(
            keyed.join(placements, "piece_key").select("own.*", *placements.columns[1:])
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``n_tokens``, ``ids`` and ordered ``pieces``.

    The piece offsets can be used to build an attention mask. No group is larger than one sequence.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(
        *alias_columns(n_tokens=F.sum("length"), parts=parts)
    )
    content_cols = alias_columns(
        ids=F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
        pieces=F.transform("parts", lambda part: part.dropFields("ids")),
    )
    return grouped.select("sequence_id", "n_tokens", *content_cols)


def _tokenize_and_split(
    encoder: Encoder, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        encoded = [encoder.encode(text) for text in block["text"].to_pylist()]
        sizes = np.array([len(ids) + 1 for ids in encoded])
        ids = np.insert(np.concatenate(encoded), np.cumsum(sizes - 1), end_id).astype(
            TOKEN_ID_DTYPE
        )
        piece_counts = -(-sizes // capacity)
        row = arrays.owners(arrays.sizes_to_bounds(piece_counts))
        piece = arrays.concat_ranges(0, piece_counts)
        end = sizes[row] - (piece_counts[row] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        byte_bounds = arrays.sizes_to_bounds(end - start) * TOKEN_ID_DTYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": arrays.to_binary_array(ids.view(np.uint8), byte_bounds),
            }
        )


def _count_pieces_and_excess(underfull: DataFrame, capacity: int) -> tuple[int, int]:
    """Return the piece count and the number of sequences above the minimum their tokens require."""
    agg_exprs = (
        F.count("*"),
        F.expr("count_if(offset = 0)"),
        F.zeroifnull(F.sum("length")),
    )
    n_pieces, n_sequences, n_tokens = underfull.agg(*agg_exprs).first()
    return n_pieces, (n_sequences * capacity - n_tokens) // capacity


def _repack_shards(
    underfull: DataFrame, capacity: int, n_shards: int, seed: int
) -> DataFrame:
    shard = F.pmod(F.xxhash64("sequence_id", F.lit(seed)), F.lit(n_shards)).alias(
        "shard"
    )
    by_shard = underfull.select(shard, "piece_key", "length", "sequence_id").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        lambda pieces: _repack_shard(pieces, capacity), _PLACEMENT_SCHEMA
    )


def _repack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack one shard. Pieces are sorted first so that task retries are deterministic."""
    pieces = pieces.sort_by("piece_key")
    by_sequence = {}
    for index, sequence_id in enumerate(pieces["sequence_id"].to_pylist()):
        by_sequence.setdefault(sequence_id, []).append(index)
    bins = list(by_sequence.values())
    SwapSearch(pieces["length"].to_pylist(), bins, capacity).run()

    ordered_pieces = pieces.take(list(chain.from_iterable(bins)))
    keys = ordered_pieces["piece_key"].to_numpy()
    lengths = ordered_pieces["length"].to_numpy()
    bin_bounds = arrays.sizes_to_bounds([len(items) for items in bins])
    token_offsets = arrays.sizes_to_bounds(lengths)
    bin_start, bin_end = (
        bin_bounds[arrays.owners(bin_bounds) + side] for side in (0, 1)
    )
    return pa.table(
        {
            "piece_key": keys,
            "length": lengths,
            "sequence_id": keys[bin_start],
            "offset": token_offsets[:-1] - token_offsets[bin_start],
            "fill": token_offsets[bin_end] - token_offsets[bin_start],
        }
    )
