"""Column-wise suffix sorting for a collection of short strings.

Implements the construction of Bauer, Cox, Rosone and Sciortino (WABI 2012). Step j inserts every
string's suffix of length j into the collection's Burrows-Wheeler transform (BWT), adding one symbol
per string, and updates the longest common prefix (LCP) array. Both are stored in a file that each
step reads once and writes once, sequentially.

If suffix S is preceded by symbol c, the rank of cS is the number of suffixes that start with a
smaller symbol plus the number of earlier occurrences of c in the BWT. Its LCP with its predecessor
is one more than the minimum LCP since the previous c.
"""

import uuid
from collections.abc import Iterator
from contextlib import nullcontext
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from ledgermill.llm import arrays

# Sentinel that marks the start of a string. This byte never occurs in UTF-8.
START_SYMBOL = 255
MAX_LENGTH = 254
CHUNK_ENTRIES = 1 << 17


class LcpUpdates(NamedTuple):
    """LCP updates for one step, sorted by position.

    ``strings`` holds the string index for newly inserted entries and -1 for existing ones.
    """

    positions: np.ndarray
    lcps: np.ndarray
    strings: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    bounds: np.ndarray,
    min_length: int,
    files: fs.FileSystem,
    scratch_dir: str,
    chunk_entries: int = CHUNK_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP values for suffixes of at least ``min_length`` bytes.

    Suffixes are given as start offsets into ``data``. Each LCP is relative to the preceding suffix
    of any length and never extends past the end of a string. Ties are ordered by string index.
    """
    lengths = np.diff(bounds)
    string_count = len(bounds) - 1
    if lengths.max(initial=0) > MAX_LENGTH:
        raise ValueError(f"Strings may have at most {MAX_LENGTH} bytes")
    updates = LcpUpdates(
        np.arange(string_count),
        np.zeros(string_count, np.uint8),
        np.arange(string_count, dtype=np.int32),
    )
    insertions = []
    with _TransformFile(files, scratch_dir, chunk_entries) as transform:
        for length in range(lengths.max(initial=0) + 1):
            new_indices = np.flatnonzero(updates.strings >= 0)
            string_ids, positions = (
                updates.strings[new_indices],
                updates.positions[new_indices],
            )
            starts = bounds[string_ids + 1] - length
            symbols = np.full(len(new_indices), START_SYMBOL, np.uint8)
            has_prev_symbol = lengths[string_ids] > length
            symbols[has_prev_symbol] = data[starts[has_prev_symbol] - 1]
            if length >= min_length:
                insertions.append((positions, starts))
            updates = _compute_next_updates(
                transform.rewrite(updates, positions, symbols, string_ids), string_count
            )
        starts, positions = _resolve_final_positions(insertions, transform.size)
        return starts, transform.lcps_at(positions)


class _TransformFile:
    """File-backed BWT and LCP array, stored as two bytes per suffix and rewritten at each step."""

    def __init__(self, files: fs.FileSystem, scratch_dir: str, chunk_entries: int):
        self._files = files
        self._chunk_entries = chunk_entries
        self._folder = f"{scratch_dir}/{uuid.uuid4().hex}"
        self._path = None
        self.size = 0

    def __enter__(self) -> "_TransformFile":
        self._files.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_dir(self._folder)

    def rewrite(
        self,
        updates: LcpUpdates,
        positions: np.ndarray,
        symbols: np.ndarray,
        string_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rewrite the file with new symbols inserted and LCP updates applied.

        Yields each chunk's entries, along with the offsets and string IDs of its new entries.
        """
        old_path, self._path = self._path, f"{self._folder}/{uuid.uuid4().hex}"
        self.size += len(positions)
        input_context = (
            self._files.open_input_stream(old_path) if old_path else nullcontext()
        )
        with input_context as source, self._files.open_output_stream(
            self._path
        ) as sink:
            for start, stop in self._chunks():
                insert_slice = slice(*positions.searchsorted([start, stop]))
                update_slice = slice(*updates.positions.searchsorted([start, stop]))
                new_offsets = positions[insert_slice] - start
                entries, is_old = np.empty(stop - start, "<u2"), np.ones(
                    stop - start, bool
                )
                entries[new_offsets], is_old[new_offsets] = symbols[insert_slice], False
                if old_count := len(entries) - len(new_offsets):
                    entries[is_old] = np.frombuffer(source.read(2 * old_count), "<u2")
                lcps = entries.view(np.uint8)[1::2]
                lcps[updates.positions[update_slice] - start] = updates.lcps[
                    update_slice
                ]
                sink.write(entries)
                yield entries, new_offsets, string_ids[insert_slice]
        if old_path:
            self._files.delete_file(old_path)

    def lcps_at(self, positions: np.ndarray) -> np.ndarray:
        """Read the LCP values at ``positions``, which must be in ascending order."""
        lcps = np.empty(len(positions), np.uint8)
        with self._files.open_input_stream(self._path) as stream:
            for start, stop in self._chunks():
                chunk_slice = slice(*positions.searchsorted([start, stop]))
                entries = np.frombuffer(stream.read(2 * (stop - start)), "<u2")
                lcps[chunk_slice] = entries[positions[chunk_slice] - start] >> 8
        return lcps

    def _chunks(self) -> Iterator[tuple[int, int]]:
        starts = range(0, self.size, self._chunk_entries)
        return (
            (start, min(start + self._chunk_entries, self.size)) for start in starts
        )


def _compute_next_updates(
    chunks: Iterator[tuple[np.ndarray, ...]], string_count: int
) -> LcpUpdates:
    """Compute the next step's insert positions and LCP values from the current step's chunks."""
    symbol_counts = np.zeros(START_SYMBOL, np.int64)
    running_min_lcps = np.full(START_SYMBOL, -1, np.int16)
    chunk_results = [
        tuple(np.empty(0, dtype) for dtype in (np.uint8, np.int64, np.uint8, np.int32))
    ]

    for entries, new_offsets, string_ids in chunks:
        symbols = entries.astype(np.uint8)
        lcps = np.append(
            (entries >> 8).astype(np.uint8), np.full(2, MAX_LENGTH, np.uint8)
        )
        order = np.argsort(symbols, kind="stable")
        bucket_bounds = symbols.searchsorted(
            np.arange(START_SYMBOL + 1, dtype=np.uint8), sorter=order
        )
        present_symbols = np.flatnonzero(np.diff(bucket_bounds))
        is_new = np.zeros(len(entries), bool)
        string_id_at = np.full(len(entries), -1, np.int32)
        is_new[new_offsets], string_id_at[new_offsets] = True, string_ids

        # Inserting a suffix affects its own LCP and that of the next suffix with the same symbol.
        is_affected = is_new.take(order[: bucket_bounds[-1]])
        is_affected[1:] |= is_affected[:-1]
        is_affected[bucket_bounds[present_symbols]] = True
        affected_indices = np.flatnonzero(is_affected)
        symbol_bounds = affected_indices.searchsorted(bucket_bounds)
        first_indices = symbol_bounds[present_symbols]
        affected_counts = np.diff(symbol_bounds)
        offsets = order[affected_indices]
        range_starts = order[affected_indices - 1] + 1
        range_starts[first_indices] = 0
        new_lcps = _range_minima(lcps, range_starts, offsets + 1) + 1
        new_lcps[first_indices] = np.minimum(
            new_lcps[first_indices], running_min_lcps[present_symbols] + 1
        )
        affected_symbols = np.repeat(
            np.arange(START_SYMBOL, dtype=np.uint8), affected_counts
        )
        ranks = affected_indices + np.repeat(
            symbol_counts - bucket_bounds[:-1], affected_counts
        )
        chunk_results.append((affected_symbols, ranks, new_lcps, string_id_at[offsets]))

        symbol_counts += np.diff(bucket_bounds)
        running_min_lcps = np.minimum(running_min_lcps, lcps.min())
        tail_starts = order[bucket_bounds[present_symbols + 1] - 1] + 1
        running_min_lcps[present_symbols] = _range_minima(
            lcps, tail_starts, len(entries) + 1
        )

    affected_symbols, ranks, new_lcps, string_ids = map(
        np.concatenate, zip(*chunk_results)
    )
    order = np.argsort(affected_symbols, kind="stable")
    positions = (
        string_count
        + arrays.sizes_to_bounds(symbol_counts).take(affected_symbols)
        + ranks
    )
    return LcpUpdates(positions[order], new_lcps[order], string_ids[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    """Return the minimum of each range.

    Ranges are passed in reverse order so that ``reduceat`` does not scan the gaps between them.
    """
    indices = np.empty(2 * len(starts), np.intp)
    indices[::-2], indices[-2::-2] = stops, starts
    return np.minimum.reduceat(values, indices)[-2::-2]


def _resolve_final_positions(
    insertions: list[tuple[np.ndarray, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes' start offsets and final positions by replaying insertions in reverse."""
    start_at = np.full(size, -1, np.int32)
    free_slots = np.arange(size, dtype=np.int32)
    for positions, starts in reversed(insertions):
        start_at[free_slots[positions]] = starts
        free_slots = np.delete(free_slots, positions)
    positions = np.flatnonzero(start_at >= 0)
    return start_at[positions], positions
