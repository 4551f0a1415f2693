"""Byte-level BPE encoding and decoding as tree reductions.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. Each pre-token is split in
half recursively down to short leaves, and the encoded halves are joined bottom-up. Leaves and token
boundaries repeat far more often than whole words, so most of the work is served from cache.

A join only needs to inspect tokens near the boundary. If a merge crossed the boundary between two
adjacent tokens, it would also do so with that pair in isolation, since merges elsewhere do not
affect their merge order. A sequence is therefore the encoding of its bytes if and only if every
adjacent pair encodes to itself. The join re-encodes a window around the boundary, doubling it to
the left and extending it one token at a time to the right, until that holds at both ends.
"""

import base64
import os
import sys
from array import array
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ledgermill.llm import arrays
from ledgermill.llm.pre_tokens import SPLIT_PATTERN, SplitFn, make_splitter
from ledgermill.llm.text import iter_block_slices, apply_text_udf
from ledgermill.tasks import make_arrow_udf

LEAF_BYTES = 6
_REMEMBERED_PIECES = 600_000
_REMEMBERED_PARTS = 150_000
_REMEMBERED_BYTES = 192
_FAN_IN, _BLOCK_TOKENS = 64, 1 << 19

Ranks = Mapping[bytes, int]
Tokens = tuple[int, ...]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and rank per line. Only the driver needs the file."""
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(text: Column | str, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode each text as an array of token IDs, which is empty for null or empty text.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. Duplicate
    rows are preserved, and empty input gives empty output. A task holds each text and all its IDs
    in memory, however long the text is.
    """
    return apply_text_udf(
        partial(TreeEncoder(ranks).encode_texts, make_splitter(pattern)),
        "array<int>",
        text,
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode token IDs to bytes; null if the array is null or contains a null or unknown ID."""
    return make_arrow_udf(
        partial(_decode, pa.array(_build_decode_table(ranks))), "binary"
    )(ids)


def round_trip(
    text: Column | str, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> Column:
    """Round-trip each text in one worker, returning a struct of ``ids`` and ``decoded`` bytes."""
    encoder = TreeEncoder(ranks)
    split = make_splitter(pattern)
    decode_table = pa.array(_build_decode_table(ranks))

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode_texts(split, texts)
        return arrays.to_struct_array(
            ids=ids, decoded=pa.concat_arrays(list(_decode(decode_table, ids)))
        )

    return apply_text_udf(round_trip, "ids array<int>, decoded binary", text)


class TreeEncoder:
    """Divide-and-conquer BPE encoder with bounded, worker-local caches."""

    def __init__(self, ranks: Ranks):
        self._ranks = dict(ranks)
        self._spelling = _build_decode_table(ranks)

    def encode_texts(self, split: SplitFn, texts: pa.Array) -> pa.Array:
        """Encode each text by concatenating its pre-tokens' IDs; merges never cross pre-tokens."""
        split_texts = map(split, texts.to_pylist())
        packed = [
            b"".join(map(self._pieces.__getitem__, pre_tokens))
            for pre_tokens in split_texts
        ]
        bounds = arrays.sizes_to_bounds([len(id_bytes) // 4 for id_bytes in packed])
        return arrays.to_list_array(np.frombuffer(b"".join(packed), np.int32), bounds)

    def reduce(self, data: bytes) -> Tokens:
        """Encode both halves recursively and join them. The result is the same as ``merge``."""
        if len(data) <= LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if self._stay_apart(left, right):
            return left + right
        joined = list(left)
        for consumed, token in enumerate(right, start=1):
            lookback = 1
            while True:
                window_bytes = b"".join(
                    [
                        self._spelling[token_id]
                        for token_id in (*joined[-lookback:], token)
                    ]
                )
                window = self._windows[window_bytes]
                if self._stay_apart(joined[-lookback - 1 : -lookback], window):
                    break
                lookback *= 2
            joined[-lookback:] = window
            if self._stay_apart(window, right[consumed : consumed + 1]):
                break
        return (*joined, *right[consumed:])

    def merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost on ties."""
        size, ranks = len(data), self._ranks
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        pairs = ((ranks.get(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, boundary, end = heappop(heap)
            if end_of[start] != boundary or end_of[boundary] != end:
                continue
            end_of[start], end_of[boundary], start_of[end] = end, 0, start
            if (
                start > 0
                and (rank := ranks.get(data[start_of[start] : end])) is not None
            ):
                heappush(heap, (rank, start_of[start], start, end))
            if (
                end < size
                and (rank := ranks.get(data[start : end_of[end]])) is not None
            ):
                heappush(heap, (rank, start, end, end_of[end]))
        return tuple(ranks[data[start:end]] for start, end in enumerate(end_of) if end)

    def _stay_apart(self, left: Sequence[int], right: Sequence[int]) -> bool:
        return (
            not left
            or not right
            or self._seams[left[-1] * len(self._spelling) + right[0]]
        )

    def _is_seam(self, pair_key: int) -> bool:
        tokens = left_id, right_id = divmod(pair_key, len(self._spelling))
        return (
            self._windows[self._spelling[left_id] + self._spelling[right_id]] == tokens
        )

    def _packed_ids(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        tokens = (self._ranks[data],) if data in self._ranks else self.reduce(data)
        return array("i", tokens).tobytes()

    @cached_property
    def _pieces(self) -> "_Memo":
        return _Memo(self._packed_ids, _REMEMBERED_PIECES)

    @cached_property
    def _windows(self) -> "_Memo":
        return _Memo(self.merge, _REMEMBERED_PARTS)

    @cached_property
    def _seams(self) -> "_Memo":
        return _Memo(self._is_seam, _REMEMBERED_PARTS)


class _Memo(dict):
    """Memoization cache that stores only small keys and evicts all entries when full."""

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> object:
        result = self._compute(key)
        if len(self) >= self._capacity:
            self.clear()
        if sys.getsizeof(key) <= _REMEMBERED_BYTES:
            self[key] = result
        return result


def _build_decode_table(ranks: Ranks) -> list[bytes | None]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]


def _decode(spellings: pa.Array, id_lists: pa.ListArray) -> Iterator[pa.Array]:
    """Look up each token's bytes, then concatenate adjacent nodes in a tree reduction."""
    for row_slice in iter_block_slices(
        np.diff(arrays.list_bounds(id_lists)), _BLOCK_TOKENS
    ):
        block = id_lists[row_slice]
        ids = block.flatten().fill_null(-1).to_numpy()
        bounds = arrays.list_bounds(block)
        nodes = spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(spellings))))
        while np.diff(bounds).max() > _FAN_IN:
            starts, bounds = arrays.split_segments(bounds, _FAN_IN)
            nodes = pc.binary_join(
                arrays.to_list_array(nodes, np.append(starts, len(nodes))), b""
            )
        roots = pc.binary_join(arrays.to_list_array(nodes, bounds), b"")
        yield pc.if_else(block.is_valid(), roots, None)
