"""Exact substring deduplication across documents, using suffix sorting.

A byte is removed if it is covered by a *window* (a fixed-length substring) that also occurs in a
document with a smaller id. Equal windows are adjacent in the suffix array, which ``bwt`` builds
column by column. That is sequential and takes one step per byte of the longest string, so Spark
first partitions the corpus into many independent collections of short strings, without losing any
match:

1. A window's *anchor* is its minimizer: the minimum hash over its substrings of about half its
   length. Equal windows have equal anchors. A run of windows with the same anchor is a *piece*.
2. Only pieces whose anchor occurs in at least two documents can match. They are shuffled by anchor.
3. Each task sorts the suffixes of its distinct pieces to find each window's first document.

An anchor with very many pieces is a *hot* key, whether it occurs in many documents or repeats in a
few. To avoid skew, its pieces are split into single windows that are partitioned by their own hash,
and each task emits such a window only for the first of its documents that contains it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm import arrays, bwt
from ledgermill.llm.selection import exclude_ids
from ledgermill.llm.text import BLOCK_BYTES, iter_block_slices, blocks, sanitize_text
from ledgermill.relational import (
    filter_without_pushdown,
    alias_columns,
    skew_safe_join,
    union_by_name,
)
from ledgermill.sources.folders import resolve_task_file_system
from ledgermill.sources.scratch import Scratch
from ledgermill.tasks import ROWS_PER_BATCH, make_arrow_udf

MAX_HOT_ANCHORS = 1 << 20

_ROW_KEY = ["doc_id", "text_hash"]
_PIECES_SCHEMA = "doc_id bigint, text_hash int, length int, anchor bigint, piece binary, starts array<int>"
_SPANS_SCHEMA = "doc_id bigint, text_hash int, start int, end int"
_SPAN_ARRAY_TYPE = "array<struct<start: int, end: int>>"
_COUNTING_BLOCK_BYTES = 1 << 23
_HASHING_CHUNK = 1 << 15
_STRING_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The window length in bytes, plus two tuning parameters that affect only performance."""

    window: int = 50
    hot_pieces: int = 2000
    collection_pieces: int = 50_000

    def __post_init__(self):
        if not 8 <= self.window <= 160:
            raise ValueError("A window has 8 to 160 bytes")

    @property
    def anchor_bytes(self) -> int:
        """The length of the substrings hashed to select a window's anchor."""
        return max(8, self.window // 2 - 1)


def find_repeats(
    docs: DataFrame, scratch: Scratch, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash`` and the maximal ``spans`` to remove for each affected document.

    Windows are matched against the original input and never cross document boundaries. Repeats
    within one document, or between rows with the same id, are kept. Rows with a null id or a null
    or empty text are ignored, and empty input yields no rows. The task that splits a very long
    text into pieces needs many times the text's size in memory.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        *alias_columns(text_hash=F.hash("text"), text=sanitize_text()),
    )
    with Scratch(spark) as staging:
        duplicates = staging.stage(_find_exact_duplicates(texts, search.window))
        originals = exclude_ids(texts, duplicates, _ROW_KEY)
        with Scratch(spark) as anchor_staging:
            shared = anchor_staging.stage(_find_shared_anchors(originals, search))
            pieces = staging.stage(_shared_pieces(originals, shared, search))
        find_spans = partial(
            _find_repeated_spans, search, *resolve_task_file_system(staging.uri)
        )
        partition_key = F.coalesce("anchor", F.xxhash64("piece"))
        matched_spans = (
            pieces.where("piece IS NOT NULL")
            .select(*_ROW_KEY, "starts", "piece", partition_key.alias("key"))
            .repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(find_spans, _SPANS_SCHEMA)
        )
        known_repeats = pieces.where("piece IS NULL").withColumn(
            "start", F.explode("starts")
        )
        spans = union_by_name(
            matched_spans,
            known_repeats.withColumn("end", F.expr("start + length")),
            duplicates,
        )
        spans_by_doc = spans.groupBy(_ROW_KEY).agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        merged_spans = make_arrow_udf(_merge_spans, _SPAN_ARRAY_TYPE)("spans")
        return scratch.stage(spans_by_doc.withColumn("spans", merged_spans))


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return ``doc_id, n_bytes``, the removed ``spans`` and the ``kept`` bytes for each input row.

    A null text is treated as empty. A span may begin or end inside a multi-byte character.
    Duplicate rows each get the same result, and empty input yields no rows.
    """
    joined, spans = _join_spans(docs, repeats)
    text = sanitize_text(docs["text"]).cast("binary")
    return joined.select(
        docs["doc_id"],
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.coalesce(spans, F.array().cast(_SPAN_ARRAY_TYPE)).alias("spans"),
        _kept(text, spans, whole_characters=False).alias("kept"),
    )


def trim_documents(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the repeated spans from ``text``, preserving all other columns.

    A character partly covered by a span is removed entirely, and documents trimmed to an empty
    string are dropped. Texts without repeats, including null and empty ones, are unchanged.
    """
    joined, spans = _join_spans(docs, repeats)
    trimmed_text = _kept(
        sanitize_text(docs["text"]).cast("binary"), spans, whole_characters=True
    )
    trimmed = joined.select(
        F.struct(docs["*"]).dropFields("text").alias("others"),
        F.when(docs["text"].isNotNull(), trimmed_text.cast("string")).alias("text"),
        spans.isNull().alias("untouched"),
    )
    columns = [
        F.col(name) if name == "text" else F.col("others")[name]
        for name in docs.columns
    ]
    remaining = filter_without_pushdown(trimmed, F.expr("untouched OR text != ''"))
    return remaining.select(columns).toDF(*docs.columns)


class Pieces(NamedTuple):
    """The row indices, byte offsets and anchors of the pieces in a block of texts."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "Pieces":
        """Return the pieces selected by ``mask``."""
        return Pieces(*(column[mask] for column in self))


def split_by_anchor(
    data: np.ndarray, bounds: np.ndarray, search: RepeatSearchConfig
) -> Pieces:
    """Split texts so that each window lies in exactly one piece, which has that window's anchor."""
    window = search.window
    n_candidates = search.window - search.anchor_bytes + 1
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - window + 1, _HASHING_CHUNK):
        chunk = data[offset : offset + _HASHING_CHUNK + window - 1]
        min_hashes = _sliding_minima(
            _hash_substrings(chunk, search.anchor_bytes), n_candidates
        )
        chunk_run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes))
        run_starts.append(offset + chunk_run_starts)
        anchors.append(min_hashes[chunk_run_starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    is_new_anchor = arrays.run_start_mask(anchors)
    run_starts = run_starts[is_new_anchor]
    anchors = anchors[is_new_anchor].view(np.int64)

    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = arrays.distinct(np.concatenate([run_starts, bounds, start_limits]))
    # Cap the piece length: in periodic text, one anchor can span arbitrarily many windows.
    starts, _ = arrays.split_segments(split_points, n_candidates)
    ends = np.append(starts[1:], len(data))[: len(starts)] + window - 1
    rows = bounds.searchsorted(starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    starts = starts[in_bounds]
    piece_anchors = anchors[run_starts.searchsorted(starts, "right") - 1]
    return Pieces(rows[in_bounds], starts, ends[in_bounds], piece_anchors)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    lane_hashes = arrays.sliding_uint64(data) * 0x9E3779B97F4A7C15
    lane_hashes ^= lane_hashes >> 32
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes += lane_hashes[offset : offset + len(hashes)]
        hashes *= 0xBF58476D1CE4E5B9
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_exact_duplicates(texts: DataFrame, window: int) -> DataFrame:
    """Return one full-length span for each document that exactly duplicates an earlier one."""
    digests = texts.select(
        *_ROW_KEY,
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("end"),
    ).where(F.col("end") >= window)
    first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = skew_safe_join(digests, first_ids, ["digest"]).where(
        "doc_id > first_id"
    )
    return duplicates.select(*_ROW_KEY, F.lit(0).alias("start"), "end")


def _find_shared_anchors(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the ``doc_id, anchor`` pairs whose anchor also occurs in another document.

    In each block of texts, one row per anchor carries the block's count of ``pieces`` and receives
    the overall ``total``. The other rows have a count of 0 and are already known to be shared within
    their block, so their keys are salted to keep frequent anchors from skewing the shuffle.
    """
    schema = "anchor bigint, doc_id bigint, documents bigint, pieces bigint"
    counts = texts.select("doc_id", "text").mapInArrow(
        partial(_count_anchors, search), schema
    )
    salted = F.expr("if(documents = 0, anchor ^ doc_id, anchor)")
    doc_count, piece_count = (
        F.sum(name).over(Window.partitionBy("anchor")) for name in counts.columns[2:]
    )
    return (
        counts.withColumn("anchor", salted)
        .withColumns({"owners": doc_count, "total": piece_count})
        .where("documents = 0 OR owners > 1")
        .select("doc_id", salted.alias("anchor"), "pieces", "total")
    )


def _count_anchors(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _COUNTING_BLOCK_BYTES):
        pieces = split_by_anchor(*arrays.flatten_bytes(block["text"]), search)
        anchors, anchor_idx, piece_counts = np.unique(
            pieces.anchors, return_inverse=True, return_counts=True
        )
        anchor_idx, rows = np.divmod(
            arrays.distinct(anchor_idx * len(block) + pieces.rows), len(block)
        )
        counts = np.zeros((2, len(anchor_idx)), np.int64)
        counts[:, arrays.run_start_mask(anchor_idx)] = (
            np.bincount(anchor_idx),
            piece_counts,
        )
        columns = [anchors[anchor_idx], block["doc_id"].take(rows), *counts]
        yield pa.record_batch(
            columns, names=["anchor", "doc_id", "documents", "pieces"]
        )


def _shared_pieces(
    texts: DataFrame, shared: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return candidate pieces. A null ``piece`` is a known repeat; a null ``anchor``, a single window."""
    # The per-anchor totals sum to this, which bounds how many anchors can reach the hot threshold.
    total_pieces = shared.agg(F.zeroifnull(F.sum("pieces"))).first()[0]
    hot_threshold = max(search.hot_pieces, total_pieces // MAX_HOT_ANCHORS + 1)
    hot = (
        shared.where(F.col("total") >= hot_threshold)
        .select("anchor")
        .distinct()
        .toArrow()
    )
    anchors_by_doc = shared.groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors")
    )
    extract = partial(_extract_shared_pieces, search, np.sort(hot["anchor"].to_numpy()))
    return (
        texts.join(anchors_by_doc, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(extract, _PIECES_SCHEMA)
    )


def _extract_shared_pieces(
    search: RepeatSearchConfig, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_id_cache: dict[bytes, int] = {}
    for block in blocks(batches):
        data, bounds = arrays.flatten_bytes(block["text"])
        pieces = split_by_anchor(data, bounds, search)
        shared_anchors = np.sort(block["anchors"].flatten().to_numpy())
        pieces = pieces.where(arrays.isin_sorted(pieces.anchors, shared_anchors))
        is_hot = arrays.isin_sorted(pieces.anchors, hot)
        cold = pieces.where(~is_hot)
        yield from _build_piece_rows(
            block, bounds, cold, _extract_substrings(data, cold.starts, cold.ends)
        )

        if len(first_id_cache) > _STRING_CACHE_SIZE:
            first_id_cache.clear()
        ids = block["doc_id"].to_pylist()
        parts = _split_hot_pieces(
            data.tobytes(), ids, pieces.where(is_hot), search.window, first_id_cache
        )
        windows = _merge_known_repeats(parts)
        while chunk := list(islice(windows, ROWS_PER_BATCH)):
            *positions, strings = zip(*chunk)
            unanchored = Pieces(
                *map(np.array, positions), anchors=pa.nulls(len(chunk), pa.int64())
            )
            yield from _build_piece_rows(
                block, bounds, unanchored, pa.array(strings, pa.binary())
            )


def _split_hot_pieces(
    data: bytes,
    ids: list[int],
    pieces: Pieces,
    window: int,
    first_id_cache: dict[bytes, int],
) -> Iterator[tuple[int, int, int, bytes | None]]:
    for row, start, end in zip(
        pieces.rows.tolist(), pieces.starts.tolist(), pieces.ends.tolist()
    ):
        if first_id_cache.setdefault(data[start:end], ids[row]) < ids[row]:
            yield row, start, end, None
            continue
        for offset in range(start, end - window + 1):
            string = data[offset : offset + window]
            is_repeat = first_id_cache.setdefault(string, ids[row]) < ids[row]
            yield row, offset, offset + window, None if is_repeat else string


def _merge_known_repeats(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each run of overlapping known repeats into one span, passing other parts through."""
    span = None
    for row, start, end, string in parts:
        if string is not None:
            yield row, start, end, string
        elif span and span[0] == row and start <= span[2]:
            span = row, span[1], end, None
        else:
            if span:
                yield span
            span = row, start, end, None
    if span:
        yield span


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    lengths = ends - starts
    max_length = lengths.max(initial=1)
    padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    flat_bytes = padded[np.arange(max_length) < lengths[:, None]]
    return arrays.to_binary_array(flat_bytes, arrays.sizes_to_bounds(lengths))


def _build_piece_rows(
    block: pa.RecordBatch, bounds: np.ndarray, pieces: Pieces, strings: pa.Array
) -> list[pa.RecordBatch]:
    """Build one row per document and distinct piece, listing all of its start offsets."""
    key_cols = {
        **{name: block[name].take(pieces.rows) for name in _ROW_KEY},
        "length": (pieces.ends - pieces.starts).astype(np.int32),
        "anchor": pieces.anchors,
        "piece": strings,
    }
    occurrences = pa.table(
        key_cols | {"start": (pieces.starts - bounds[pieces.rows]).astype(np.int32)}
    )
    grouped = occurrences.group_by(list(key_cols), use_threads=False).aggregate(
        [("start", "list")]
    )
    return grouped.rename_columns([*key_cols, "starts"]).to_batches()


def _find_repeated_spans(
    search: RepeatSearchConfig,
    files: fs.FileSystem,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a span for each run of a piece's windows that also occur in an earlier document."""
    for pieces in _rebatch_by_key(batches, search.collection_pieces):
        first_ids, bounds = _find_first_doc_ids(pieces, search.window, files, folder)
        row = arrays.owners(bounds)
        offset = arrays.concat_ranges(0, np.diff(bounds))
        is_repeat = first_ids < pieces["doc_id"].to_numpy()[row]
        continues_run = is_repeat & np.roll(is_repeat, 1) & (offset > 0)
        is_run_start = is_repeat & ~continues_run
        is_run_end = is_repeat & ~np.roll(continues_run, -1)

        runs = pieces.select([*_ROW_KEY, "starts"]).take(row[is_run_start])
        run_idx = arrays.owners(arrays.list_bounds(runs["starts"]))
        piece_starts = runs["starts"].flatten().to_numpy()
        span_cols = {
            "start": (piece_starts + offset[is_run_start][run_idx]).astype(np.int32),
            "end": (piece_starts + offset[is_run_end][run_idx] + search.window).astype(
                np.int32
            ),
        }
        yield pa.record_batch(
            {name: runs[name].take(run_idx) for name in _ROW_KEY} | span_cols
        )


def _find_first_doc_ids(
    pieces: pa.RecordBatch, window: int, files: fs.FileSystem, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest ``doc_id`` containing each window, and each piece's bounds in that array."""
    ids = pieces["doc_id"].to_numpy()
    encoded = pieces["piece"].dictionary_encode()
    string_idx = encoded.indices.to_numpy()
    data, bounds = arrays.flatten_bytes(encoded.dictionary)
    lengths = np.diff(bounds)
    string_first_ids, string_keys = np.full((2, len(lengths)), ids.max())
    np.minimum.at(string_first_ids, string_idx, ids)
    string_keys[string_idx] = pieces["key"].to_numpy()
    first_ids = np.repeat(string_first_ids, lengths)

    # A string with a unique key cannot share a window with another string, so it can skip the sort.
    is_key_start = arrays.run_start_mask(string_keys)
    shares_key = ~(is_key_start & np.roll(is_key_start, -1))
    positions = np.flatnonzero(np.repeat(shares_key, lengths))
    collection = data[positions], arrays.sizes_to_bounds(lengths[shares_key])
    suffixes, lcps = bwt.sort_suffixes(*collection, window, files, folder)
    group_bounds = np.append(np.flatnonzero(lcps < window), len(suffixes))
    group_min_ids = np.minimum.reduceat(
        first_ids[positions[suffixes]], group_bounds[:-1]
    )
    first_ids[positions[suffixes]] = np.repeat(group_min_ids, np.diff(group_bounds))

    n_windows = lengths[string_idx] - window + 1
    return first_ids[
        arrays.concat_ranges(bounds[string_idx], n_windows)
    ], arrays.sizes_to_bounds(n_windows)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` into about ``rows`` rows each, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        if sum(map(len, buffered)) + len(batch) >= rows and (
            split_idx := keys.searchsorted(keys[-1])
        ):
            yield pa.concat_batches([*buffered, batch[:split_idx]])
            buffered, batch = [], batch[split_idx:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def _merge_spans(span_lists: pa.ListArray) -> Iterator[pa.Array]:
    """Merge each document's overlapping or adjacent spans."""
    for rows in iter_block_slices(np.diff(arrays.list_bounds(span_lists)), 1 << 18):
        block = span_lists[rows]
        row_prefix = arrays.owners(arrays.list_bounds(block)) << 32
        starts, ends = (
            np.sort(row_prefix + field.to_numpy())
            for field in block.flatten().flatten()
        )
        is_new_span = np.append(True, starts[1:] > ends[:-1])
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        spans = arrays.to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        yield arrays.to_list_array(
            spans, (starts >> 32).searchsorted(np.arange(len(block) + 1))
        )


def _join_spans(docs: DataFrame, repeats: DataFrame) -> tuple[DataFrame, Column]:
    join_condition = [
        docs["doc_id"] == repeats["doc_id"],
        F.hash(docs["text"]) == repeats["text_hash"],
    ]
    return docs.join(repeats, join_condition, "left"), repeats["spans"]


def _kept(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_spans(rows: pa.StructArray) -> Iterator[pa.Array]:
        sizes = pc.binary_length(rows.field("text")).to_numpy()
        for row_slice in iter_block_slices(sizes, BLOCK_BYTES):
            yield pa.array(
                [
                    b"".join(iter_kept_parts(**row))
                    for row in rows[row_slice].to_pylist()
                ],
                pa.binary(),
            )

    def iter_kept_parts(text: bytes, spans: list[dict] | None) -> Iterator[bytes]:
        offsets = [
            0,
            *(offset for span in spans or () for offset in span.values()),
            len(text),
        ]
        for start, end in zip(offsets[::2], offsets[1::2]):
            part = text[start:end]
            yield part.decode(errors="ignore").encode() if whole_characters else part

    return make_arrow_udf(remove_spans, "binary")(
        F.struct(text.alias("text"), spans.alias("spans"))
    )
